"""Find credentials in text by known shapes and by a battery of randomness tests.

Known shapes are values assigned to a password-like name, cloud access keys,
and long hexadecimal runs. Besides these, every long run of key-like characters
is tested for randomness in the encoding it seems to use (hexadecimal, base32 or
base64):

* chi-squared: are the encoding's symbols used evenly?
* runs: do values above and below the middle of the alphabet alternate as they should?
* serial correlation: is a symbol independent of the one before it?

A run is a discovery when it passes all three as random and its characters are at
the same time unlike those of ordinary words, by a chi-squared test. The words'
characters are counted over all documents, so a short text or a list of keys is
judged like any other. The second p-value is held to a false-discovery rate over
the whole corpus, separately for each length class, since short runs are many and
tell little.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows

#: Share of false discoveries accepted among the runs reported in a length class.
FALSE_DISCOVERIES = 0.001
#: A run is not random if any of the three tests is this unlikely under randomness.
NOT_RANDOM = 0.001
KINDS = ("assign", "access", "hex", "random")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: A run that isn't random may still hold a key, as a path does: its parts between these characters are tested too.
_PARTS = [re.compile(r"[A-Za-z0-9+_-]{20,}"), re.compile(r"[A-Za-z0-9+]{20,}")]

_ENCODINGS = [
    ("0123456789abcdef", re.compile(r"[0-9a-f]+")),
    ("0123456789ABCDEF", re.compile(r"[0-9A-F]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", re.compile(r"[A-Z2-7]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", re.compile(r"[A-Za-z0-9+/]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", re.compile(r"[A-Za-z0-9_-]+")),
]


#: Characters of about a thousand letters of English, so that a table without prose has ordinary words too.
_LETTERS = dict(
    zip(
        "etaoinshrdlcumwfgypbvkjxqz",
        (127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20, 20, 19, 15, 10, 8, 2, 2, 1, 1),
        strict=True,
    )
)
_PROSE = np.full(128, 0.5)
for _letter, _n in _LETTERS.items():
    _PROSE[[ord(_letter), ord(_letter.upper())]] += _n, _n / 25


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> tuple[float, str]:
    """The least p-value of the three tests, and the alphabet of the inferred encoding."""
    alphabet = next((a for a, shape in _ENCODINGS if shape.fullmatch(run)), None)
    if alphabet is None:
        return 0.0, ""
    values, n, k = np.array([alphabet.index(c) for c in run]), len(run), len(alphabet)
    counts = np.bincount(values, minlength=k)
    chi = k / n * float((counts.astype(float) ** 2).sum()) - n
    even = (chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = values >= k / 2
    ups = int(high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * ups * (n - ups) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    if spread <= 0:
        return 0.0, alphabet
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n)
    return min(_two_sided(even), _two_sided((runs - expected) / math.sqrt(spread)), _two_sided(serial)), alphabet


def word_characters(docs: DataFrame) -> np.ndarray:
    """How often ordinary words have each ASCII character, over all documents.

    Everything outside the long runs counts, so keys don't count as words.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(256, np.int64)
        for (text,) in rows:
            rest = _RUN.sub("", text or "").encode("utf-8", "replace")
            counts += np.bincount(np.frombuffer(rest, np.uint8), minlength=256)
        yield from ((c, int(counts[c])) for c in range(128))

    parts = map_rows(docs.select(F.col("text").cast("string")), work, "character int, n long")
    counts = _PROSE.copy()
    for r in parts.groupBy("character").agg(F.sum("n").alias("n")).collect():
        counts[r.character] += r.n
    return counts


def word_likeness(run: str, alphabet: str, characters: np.ndarray) -> float:
    """Probability that characters of ordinary words differ from their frequencies as much as ``run`` does.

    A chi-squared test in which rare symbols share a class, so that the run is
    expected to have at least one character of each class. A run in capitals, as
    of a constant's name, is compared with the words' letters in either case.
    """
    n = len(run)
    symbols = np.array([ord(c) for c in alphabet])
    shares = characters[symbols]
    if min(sum(map(str.islower, run)), sum(map(str.isupper, run))) <= n / 10:
        shares = shares + [characters[ord(c.swapcase())] if c.isalpha() else 0 for c in alphabet]
    order = np.argsort(shares, kind="stable")
    expected = n * shares[order] / shares.sum()
    seen = np.bincount([ord(c) for c in run], minlength=128)[symbols[order]]
    ends = []
    waiting = 0.0
    for at, e in enumerate(expected):
        waiting += e
        if waiting >= 1:
            ends.append(at + 1)
            waiting = 0.0
    starts = [0, *ends[:-1]]  # what is left after the last full class belongs to it
    expected, seen = np.add.reduceat(expected, starts), np.add.reduceat(seen, starts)
    free = max(len(starts) - 1, 1)
    # Wilson and Hilferty: the cube root of chi-squared is close to normal.
    root = (float(((seen - expected) ** 2 / expected).sum()) / free) ** (1 / 3)
    z = (root - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    return max(math.erfc(z / math.sqrt(2)) / 2, 1e-300)


def known_shapes(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of secrets with a known shape; per kind leftmost and not overlapping."""
    out = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        out += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return out + [("hex", *m.span()) for m in _HEX.finditer(text)]


def tested_runs(text: str) -> Iterator[tuple[int, str, str]]:
    """(start, run, alphabet) of every long run; the alphabet is empty where the run isn't random.

    Of a run that isn't random, the parts between slashes follow, and then those between all separators.
    """
    waiting = [(m.start(), m[0], 0) for m in _RUN.finditer(text)]
    for start, run, depth in waiting:
        if run.islower() and run.isalpha():  # one case and no digit: a long word
            yield start, run, ""
            continue
        least, alphabet = randomness(run)
        yield start, run, alphabet if least >= NOT_RANDOM else ""
        if least < NOT_RANDOM:
            for at in range(depth, len(_PARTS)):
                parts = [(start + m.start(), m[0], at + 1) for m in _PARTS[at].finditer(run)]
                if [p[1] for p in parts] != [run]:
                    waiting += parts
                    break


def random_runs(text: str, characters: np.ndarray) -> list[tuple[int, int, int, float]]:
    """(start, end, length class, p-value) of the runs that pass as random."""
    return [
        (start, start + len(run), len(run).bit_length(), word_likeness(run, alphabet, characters))
        for start, run, alphabet in tested_runs(text)
        if alphabet
    ]


def discovery_limits(docs: DataFrame, characters: np.ndarray, rate: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """For each length class, the largest p-value that keeps the false-discovery rate.

    Benjamini-Hochberg over all runs of all documents. The runs are counted by
    length class and by tenths of the p-value's exponent, so the driver gets a
    table of fixed size.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: dict[tuple[int, int], int] = {}
        for (text,) in rows:
            for _, run, alphabet in tested_runs(text or ""):
                kind, tenth = len(run).bit_length(), 0
                if alphabet:
                    tenth = int(-10 * math.log10(word_likeness(run, alphabet, characters)))
                counts[kind, tenth] = counts.get((kind, tenth), 0) + 1
        for (kind, tenth), n in counts.items():
            yield kind, tenth, n

    parts = map_rows(docs.select(F.col("text").cast("string")), work, "kind int, tenth int, n long")
    table = parts.groupBy("kind", "tenth").agg(F.sum("n").alias("n")).collect()
    limits: dict[int, float] = {}
    for kind in {r.kind for r in table}:
        rows = sorted((r for r in table if r.kind == kind), key=lambda r: -r.tenth)
        total, seen = sum(r.n for r in rows), 0
        for r in rows:
            seen += r.n
            p = 10 ** (-r.tenth / 10)
            if r.tenth and p * total / seen <= rate:
                limits[kind] = p
    return limits


def spans_of(text: str | None, characters: np.ndarray, limits: dict[int, float]) -> list[tuple[str, int, int]]:
    """All secrets of a text, by start and then by kind; random runs only where no known shape lies."""
    text = text or ""
    found = known_shapes(text)
    for start, end, kind, p in random_runs(text, characters):
        if p <= limits.get(kind, -1.0) and not any(a < end and start < b for _, a, b in found):
            found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``spans``.

    ``spans`` is an array of (kind, start, end) in code points, end exclusive. A
    null or empty text has none. Null and repeated doc_ids are reported row by
    row, and other columns are ignored.
    """
    characters = word_characters(docs)
    limits = discovery_limits(docs, characters, rate)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = spans_of(text, characters, limits)
            yield doc_id, [{"kind": k, "start": a, "end": b} for k, a, b in found]

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(columns, work, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and other columns stay."""
    characters = word_characters(docs)
    limits = discovery_limits(docs, characters, rate)

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(lambda t: t if t is None else _replaced(t, spans_of(t, characters, limits), mark))

    return docs.withColumn("text", redact(F.col("text").cast("string")))


def _replaced(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])
