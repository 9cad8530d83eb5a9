"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are densities of words from a learned lexicon, their closeness to
second-person pronouns, capitals, punctuation and obfuscated spellings. The
lexicon holds words and word beginnings that are much more common in toxic texts
of the training sample than in the others. The trees' scores are calibrated by
isotonic regression on rows that the trees were not fitted to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows

#: Bound on the training sample: so many labelled rows of each class at most.
ROWS_PER_CLASS = 6000
#: Bound on the lexicon.
LEXICON_ENTRIES = 4000

_FOLDS = 4
_STEM = 5
_TREES, _DEPTH, _RATE, _BINS = 60, 3, 0.15, 32

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
#: Characters that stand for letters in disguised words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

_WORD = re.compile(r"[^\W\d_]+")
#: Stand-ins before a letter; the letter before them is looked up when one is found.
_STAND_IN = re.compile(r"[013457@$!*]+(?=[^\W\d_])")
_TOKEN = re.compile(r"[^\s]*")
_PUNCTUATION = re.compile(r"[!?*#]")
FEATURES = (
    "words", "hits", "hit_share", "strong_hits", "stem_hits", "near_second_person", "second_person",
    "capitals", "punctuation", "disguised", "disguised_hits",
)


def disguised_words(text: str) -> list[str]:
    """Words with digits or signs between their letters, with likely letters put back."""
    out, end = [], 0
    for m in _STAND_IN.finditer(text):
        at = m.start()
        if at >= end and at and text[at - 1].isalpha():
            start = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at)) + 1
            end = _TOKEN.match(text, at).end()
            out += _WORD.findall(text[start:end].lower().translate(LOOKALIKES))[:1]
    return out


def _stem(word: str) -> str:
    return "^" + word[:_STEM]


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The feature values of one whole text, in the order of ``FEATURES``."""
    text = text or ""
    words = _WORD.findall(text.lower())
    n = max(len(words), 1)
    hits = [(i, w) for i, w in enumerate(words) if w in lexicon]
    stems = sum(1 for w in words if "^" + w[:_STEM] in lexicon)
    pronouns = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and pronouns:
        at = np.array(pronouns)
        where = np.array([i for i, _ in hits])
        right = np.searchsorted(at, where).clip(0, len(at) - 1)
        left = (right - 1).clip(0)
        near = int((np.minimum(abs(at[right] - where), abs(at[left] - where)) <= 5).sum())
    disguised = disguised_words(text)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    capitals = np.count_nonzero((data - np.uint8(65)) < 26)
    return [
        float(np.log1p(n)), len(hits), len(hits) / n, sum(lexicon[w] for _, w in hits), stems, near,
        len(pronouns) / n, capitals / max(len(text), 1), len(_PUNCTUATION.findall(text)) / max(len(text), 1),
        len(disguised) / n, sum(1 for w in disguised if w in lexicon or _stem(w) in lexicon),
    ]


def _fold(doc_id: int) -> int:
    return (doc_id * 2654435761 >> 7) % _FOLDS


def _lexicon_from(counts: dict[str, np.ndarray], totals: np.ndarray) -> dict[str, float]:
    """Entries by log-odds of being in a toxic text, from document counts (clean, toxic)."""
    scored = {}
    for entry, (clean, toxic) in counts.items():
        odds = np.log((toxic + 0.1) / (totals[1] + 1)) - np.log((clean + 0.5) / (totals[0] + 1))
        if toxic >= 3 and odds >= 2:
            scored[entry] = (float(odds), float(toxic))
    best = sorted(scored, key=lambda e: (-scored[e][0] * np.log(scored[e][1]), e))[:LEXICON_ENTRIES]
    return {e: scored[e][0] for e in best}


@dataclass
class Tree:
    """A full binary tree: per inner node a feature and a limit, per leaf a value."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        for _ in range(_DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.feature[node]] > self.limit[node])
        return self.value[node - (2**_DEPTH - 1)]


@dataclass
class ToxicityModel:
    """Lexicon, trees, and the calibration curve from tree score to probability."""

    lexicon: dict[str, float] = field(default_factory=dict)
    base: float = 0.0
    trees: list[Tree] = field(default_factory=list)
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.0]))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((_RATE * t.predict(x) for t in self.trees), np.zeros(len(x)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a trace of the raw score keeps its order inside flat steps."""
        raw = self.raw(x)
        return 0.998 * np.interp(raw, *self.curve) + 0.001 + 0.001 * np.tanh(raw / 8)


def _grow(bins: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray) -> Tree:
    """Grow one tree level by level on binned features, by the gain in squared gradient."""
    inner = 2**_DEPTH - 1
    feature, limit = np.zeros(inner, int), np.full(inner, np.inf)
    node = np.zeros(len(bins), int)
    for level in range(_DEPTH):
        first, count = 2**level - 1, 2**level
        best = np.full(count, 1e-6)
        cut = np.full(count, -1)
        for f, e in enumerate(edges):
            key = (node - first) * _BINS + bins[:, f]
            sums = [np.bincount(key, v, count * _BINS).reshape(count, _BINS) for v in (gradient, weight)]
            (g, w), (g_all, w_all) = (s.cumsum(1)[:, :-1] for s in sums), (s.sum(1, keepdims=True) for s in sums)
            gain = g**2 / (w + 1) + (g_all - g) ** 2 / (w_all - w + 1) - g_all**2 / (w_all + 1)
            gain[(w < 1) | (w_all - w < 1)] = 0
            gain[:, len(e) :] = 0
            at = gain.argmax(1)
            better = gain[np.arange(count), at] > best
            best[better] = gain[np.arange(count), at][better]
            feature[first : first + count][better], cut[better] = f, at[better]
            limit[first : first + count][better] = e[at[better]] if len(e) else np.inf
        split = cut[node - first]
        goes = (split >= 0) & (bins[np.arange(len(bins)), feature[node]] > split)
        node = 2 * node + 1 + goes
    leaf = node - inner
    value = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
    return Tree(feature, limit, value)


def boost(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, list[Tree]]:
    """Fit boosted trees with logistic loss; each row counts by its weight."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS)[1:-1])) for c in x.T]
    edges = [np.unique(np.concatenate([e, [0.0, 0.5, 1.5]]))[: _BINS - 1] for e in edges]
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], 1)
    share = ((weight * y).sum() + 0.5) / (weight.sum() + 1)
    base = float(np.log(share / (1 - share)))
    score, trees = np.full(len(y), base), []
    for _ in range(_TREES):
        p = 1 / (1 + np.exp(-score))
        trees.append(_grow(bins, edges, weight * (y - p), weight * p * (1 - p)))
        score += _RATE * trees[-1].predict(x)
    return base, trees


def isotonic(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the labels, by pooling neighbours that fall."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # weighted sum of labels, weight, weighted sum of scores
    for s, label, w in zip(score[order], y[order], weight[order], strict=True):
        blocks.append([float(w * label), float(w), float(w * s)])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    means = np.array(blocks)
    return means[:, 2] / means[:, 1], means[:, 0] / means[:, 1]


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``ROWS_PER_CLASS`` rows of each class take part, chosen by a hash of
    doc_id. They are weighted by the number of rows that they stand for, so the
    model learns the share of toxic texts in the whole table. Each fold's features come from a lexicon learned without that fold.
    Without rows of both classes, every text scores close to the known class.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marked = marked.agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [marked.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(ROWS_PER_CLASS) for c in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The chosen rows are bounded by ROWS_PER_CLASS, so their side may be broadcast.
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: Counter = Counter()
        for doc_id, text, toxic in rows:
            words = set(_WORD.findall((text or "").lower()))
            side = _fold(doc_id) * 2 + toxic
            seen.update((e, side) for e in words | {_stem(w) for w in words} | {""})
            if len(seen) > 500_000:
                yield from ((e, side, n) for (e, side), n in seen.items())
                seen.clear()
        yield from ((e, side, n) for (e, side), n in seen.items())

    parts = map_rows(sample, count, "entry string, side int, n long")
    columns = [F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(f"n{s}") for s in range(2 * _FOLDS)]
    table = parts.groupBy("entry").agg(*columns)
    toxic = sum(F.col(f"n{s}") for s in range(1, 2 * _FOLDS, 2))
    clean = sum(F.col(f"n{s}") for s in range(0, 2 * _FOLDS, 2))
    total = np.array((table.where("entry = ''").collect() or [[0] * (2 * _FOLDS + 1)])[0][1:], float).reshape(_FOLDS, 2)
    if not total.sum(0).all():
        known = float(total.sum(0)[1] > 0)
        return ToxicityModel(curve=(np.array([0.0]), np.array([known])))
    odds = F.log((toxic + 0.1) / (clean + 0.5)) * F.log(toxic + 1.0)
    likely = table.where((F.col("entry") != "") & (toxic >= 3)).orderBy(odds.desc(), "entry").limit(2 * LEXICON_ENTRIES)
    counts = {r[0]: np.array(r[1:], float).reshape(_FOLDS, 2) for r in likely.collect()}
    without = [
        _lexicon_from({e: c.sum(0) - c[f] for e, c in counts.items()}, total.sum(0) - total[f]) for f in range(_FOLDS)
    ]

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, toxic in rows:
            yield doc_id, toxic, features(text, without[_fold(doc_id)])

    found = sorted(map_rows(sample, measure, "doc_id long, toxic int, x array<double>").collect())
    x, y = np.array([r.x for r in found]), np.array([r.toxic for r in found], float)
    aside = np.arange(len(y)) % 4 == 0
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        aside = np.zeros(len(y), bool)
    rows = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    weight = np.array([max(1.0, rows[c] / ROWS_PER_CLASS) for c in (0, 1)])[y.astype(int)]
    weight /= weight.mean()  # the trees' limits on a node's weight are meant for the sample's size
    base, trees = boost(x[~aside], y[~aside], weight[~aside])
    model = ToxicityModel(_lexicon_from({e: c.sum(0) for e, c in counts.items()}, total.sum(0)), base, trees)
    judged = aside if aside.any() else ~aside
    model.curve = isotonic(model.raw(x[judged]), y[judged], weight[judged])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and score, from 0 to 1.

    The whole text counts; a null text scores like an empty one. Null and
    repeated doc_ids are scored row by row, and other columns are ignored.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        waiting: list[tuple] = []
        for doc_id, text in rows:
            waiting.append((doc_id, features(text, model.lexicon)))
            if len(waiting) == 1000:
                yield from settle(waiting)
                waiting.clear()
        if waiting:
            yield from settle(waiting)

    def settle(waiting: list[tuple]) -> Iterator[tuple]:
        scores = model.scores(np.array([x for _, x in waiting]))
        yield from ((doc_id, float(s)) for (doc_id, _), s in zip(waiting, scores, strict=True))

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(columns, work, "doc_id long, score double")
