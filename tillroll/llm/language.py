"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every
position a probability for each language. The document's answer is the mean over
its letters. Gates and states use piecewise-linear activations, and texts are
read in lower case. Training runs in numpy by backpropagation through time on a bounded sample of short excerpts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, small_batches

#: Bound on the training sample: about so many excerpts of so many characters per language.
EXCERPTS, EXCERPT_CHARS = 400, 400
UNKNOWN = "und"

_HIDDEN, _TRAIN_STEPS, _TRAIN_BATCH, _TRAIN_LENGTH = 8, 350, 128, 48
#: Texts are read in segments of this many bytes, so many at a time.
_SEGMENT, _BLOCK = 128, 1024
_LETTER = re.compile(r"[^\W\d_]")
_LETTER_BYTE = np.zeros(256, np.float32)
_LETTER_BYTE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class LanguageModel:
    """Weights by direction (0 forward, 1 backward): input table, recurrence; and the output layer."""

    languages: list[str]
    table: np.ndarray  # [2, 256, 3 * hidden]: update gate, reset gate, candidate
    recur: np.ndarray  # [2, hidden, 3 * hidden]
    out: np.ndarray  # [2 * hidden, languages]
    bias: np.ndarray

    def states(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states [time, direction, row, hidden] for bytes [row, time]; each direction in its own order."""
        rows, length = data.shape
        size = self.recur.shape[1]
        # [time, direction, row]: both directions look up one table, the backward one in its second half.
        both = np.stack([data.T.astype(np.intp), data[:, ::-1].T.astype(np.intp) + 256], 1)
        table = self.table.reshape(512, 3 * size)
        states, steps = np.empty((length, 2, rows, size), np.float32), []
        h = np.zeros((2, rows, size), np.float32)
        into, back = (np.empty((2, rows, 3 * size), np.float32) for _ in range(2))
        for t in range(length):
            table.take(both[t], 0, into, "clip")
            np.matmul(h, self.recur, back)
            gates = into[..., : 2 * size] + back[..., : 2 * size]
            np.clip(gates, 0, 1, gates)
            update, reset = gates[..., :size], gates[..., size:]
            new = reset * back[..., 2 * size :]
            new += into[..., 2 * size :]
            np.clip(new, -1, 1, new)
            if keep:
                steps.append((h, gates, new, back[..., 2 * size :].copy()))
            h = np.subtract(h, new, out=states[t])
            h *= update
            h += new
        return states, steps

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities [time, row, language] from both directions' states."""
        size, n = states.shape[-1], len(self.languages)
        scores = states[:, 0] @ self.out[:size] + states[::-1, 1] @ self.out[size:]
        scores += self.bias
        np.clip(scores, -40, 40, scores)
        np.exp(scores, out=scores)
        scores /= scores @ np.ones((n, 1), np.float32)
        return scores

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """Sums over each row's letters of the language probabilities."""
        found = self.probabilities(self.states(data)[0])
        return np.einsum("trl,tr->rl", found, _LETTER_BYTE[data.T])


def train(excerpts: list[tuple[str, str]], seed: int = 7) -> LanguageModel | None:
    """Fit a model to (text, language) pairs by backpropagation through time; None without pairs."""
    if not excerpts:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in excerpts})
    by_language: list[list[np.ndarray]] = [[] for _ in languages]
    for text, lang in sorted(excerpts):
        data = np.frombuffer(text.lower().encode("utf-8", "replace").ljust(_TRAIN_LENGTH, b"\0"), np.uint8)
        by_language[languages.index(lang)].append(data)
    size, n = _HIDDEN, len(languages)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = LanguageModel(
        languages, normal(2, 256, 3 * size), normal(2, size, 3 * size), normal(2 * size, n), np.zeros(n, np.float32)
    )
    model.table[..., : 2 * size] += 0.5  # gates start half open
    weights = [model.table, model.recur, model.out, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, _TRAIN_STEPS + 1):
        target = rng.integers(0, n, _TRAIN_BATCH)
        data = np.empty((_TRAIN_BATCH, _TRAIN_LENGTH), np.uint8)
        for i, k in enumerate(target):
            text = by_language[k][rng.integers(len(by_language[k]))]
            at = rng.integers(0, len(text) - _TRAIN_LENGTH + 1)
            data[i] = text[at : at + _TRAIN_LENGTH]
        rate = 0.02 * (1 - step / (_TRAIN_STEPS + 1))
        for w, g, m, v in zip(weights, _gradients(model, data, target), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def _gradients(model: LanguageModel, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over the letters' positions."""
    rows, length = data.shape
    size = model.recur.shape[1]
    states, steps = model.states(data, keep=True)
    error = model.probabilities(states)
    error[:, np.arange(rows), target] -= 1
    weight = _LETTER_BYTE[data.T]
    error *= (weight / max(weight.sum(), 1))[..., None]
    ahead, behind = states[:, 0], states[::-1, 1]
    to_out = np.concatenate([np.einsum("trh,trl->hl", s, error) for s in (ahead, behind)])
    from_out = np.stack([error @ model.out[:size].T, (error @ model.out[size:].T)[::-1]], 1)
    to_table, to_recur = np.zeros_like(model.table), np.zeros_like(model.recur)
    carried = np.zeros((2, rows, size), np.float32)
    back = model.recur.transpose(0, 2, 1)
    inputs = np.empty((length, 2, rows, 3 * size), np.float32)
    for t in reversed(range(length)):
        h, gates, new, candidate = steps[t]
        update, reset = gates[..., :size], gates[..., size:]
        d = carried + from_out[t]
        d_new = d * (1 - update) * (abs(new) < 1)
        slope = (gates > 0) & (gates < 1)
        d_gates = np.concatenate([d * (h - new), d_new * candidate], -1) * slope
        d_back = np.concatenate([d_gates, d_new * reset], -1)
        inputs[t] = np.concatenate([d_gates, d_new], -1)
        to_recur += h.transpose(0, 2, 1) @ d_back
        carried = d * update + d_back @ back
    for way, seen in enumerate((data.T, data[:, ::-1].T)):
        one_hot = (seen.reshape(-1, 1) == np.arange(256)).astype(np.float32)
        to_table[way] = one_hot.T @ inputs[:, way].reshape(-1, 3 * size)
    return [to_table, to_recur, to_out, error.sum((0, 1))]


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model to ``labelled`` (doc_id, text, lang).

    Takes about ``EXCERPTS`` rows per language, chosen by a hash of doc_id, and
    from each an excerpt at a hashed position. Rows without a text or language
    are left out.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string").alias("text"), "lang").where(
        "lang is not null and text is not null and doc_id is not null"
    )
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.lit(0.0)
    for lang, n in counts.items():
        chance = F.when(F.col("lang") == lang, min(1.0, EXCERPTS / n)).otherwise(chance)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), room) + 1
    excerpt = F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS))
    sample = rows.where(draw < chance).select(excerpt.alias("text"), "lang").limit(2 * EXCERPTS * len(counts))
    return train([(r.text, r.lang) for r in sample.collect() if _LETTER.search(r.text)])


def _read(rows: Iterable[tuple], model: LanguageModel | None) -> Iterator[tuple]:
    """(key, language, score) for every (key, text), in any order; many texts are read together."""

    def settle(waiting: list[tuple]) -> Iterator[tuple]:
        data = np.concatenate([segments for _, segments in waiting])
        sums = np.concatenate([model.pooled(data[i : i + _BLOCK]) for i in range(0, len(data), _BLOCK)])
        starts = np.cumsum([0, *(len(s) for _, s in waiting[:-1])])
        totals = np.add.reduceat(sums, starts)
        for (key, _), total in zip(waiting, totals, strict=True):
            best = int(total.argmax())
            yield key, model.languages[best], min(1.0, float(total[best] / total.sum()))

    waiting, segments = [], 0
    for key, text in rows:
        if model is None or text is None or not _LETTER.search(text):
            yield key, UNKNOWN, 0.0
            continue
        data = text.lower().encode("utf-8", "replace")
        count = -(-len(data) // _SEGMENT)
        padded = np.frombuffer(data.ljust(count * _SEGMENT, b"\0"), np.uint8)
        waiting.append((key, padded.reshape(count, _SEGMENT)))
        segments += count
        if segments >= _BLOCK:
            yield from settle(waiting)
            waiting, segments = [], 0
    if waiting:
        yield from settle(waiting)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    The whole text is read. A text that is null or has no letter is ``und`` with
    score 0, as is every text when there is no model. Null and repeated doc_ids
    are predicted row by row, and other columns are ignored.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(columns, lambda rows: _read(rows, model), "doc_id long, lang_pred string, score double")


def fill_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts in no language; where ``lang`` is null, the predicted one is filled in.

    Rows are judged one by one in a single pass, and all columns stay.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def predicted(texts: pd.Series) -> pd.Series:
        found = {place: lang for place, lang, _ in _read(enumerate(texts), model)}
        return pd.Series([found[i] for i in range(len(texts))], dtype=object)

    # Marked as not deterministic, so that Spark doesn't run the model twice for a row.
    found = predicted.asNondeterministic()(F.col("text").cast("string"))
    judged = docs.select(F.struct(*docs.columns).alias("row"), found.alias("found")).where(F.col("found") != UNKNOWN)
    filled = judged.withColumn("lang", F.coalesce("row.lang", "found"))
    return filled.select(*(F.col("lang") if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))
