"""Mine phrases whose words come together far more often than chance would have it.

Phrases are counted in three passes: words, pairs of frequent words, then longer
runs of frequent pairs. A phrase can't be frequent unless all of its parts are,
so each pass skips what the one before it has ruled out.

In each pass a task turns the phrases of its documents into a sorted list and
that list into a minimal automaton with counts, cut into ranges of phrases.
Each range's automata are then united and their counts added up. To score a
phrase, the counts of its parts are needed, which lie in other ranges: every
range sends one automaton of the parts that it asks for, which is composed with
the counts there. A part that many phrases share is so asked for once per range.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import automata
from tillroll.llm.automata import BREAK
from tillroll.llm.batches import map_rows
from tillroll.llm.components import checkpointed
from tillroll.llm.text import slice_hashes

#: Fewest occurrences of a phrase.
LEAST_COUNT = 100
#: Most words of a phrase.
LONGEST = 5
#: Phrases to report for each language.
BEST = 2000
UNKNOWN = "und"

#: Bits of the filter that names frequent words and pairs. False hits cost time only.
FILTER_BITS = 1 << 26
#: Phrases that place the ranges' borders, and the text they come from. Borders affect balance only.
BORDER_SAMPLE, BORDER_TEXT = 20_000, 4_000_000
#: Text per range of phrases.
RANGE_BYTES = 32_000_000
#: Text that is worked on at a time, and phrases that a task holds before it passes them on.
_BUFFER, _HELD = 1_000_000, 600_000

#: Capitals become small letters, marks line feeds, and blanks breaks. A zero byte in a
#: word is written as 0xFF, which UTF-8 never uses, so that phrases sort word by word.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r \t\0", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 10 + b"\0\0\xff"
)
_BLANKS = re.compile(b"\0\0+")


def _shown(part: bytes) -> str:
    return part.replace(BREAK, b" ").replace(b"\xff", b"\0").decode("utf-8", "replace")


def _chunks(rows: Iterable[tuple]) -> Iterator[tuple[bytes, bytes]]:
    """(language, prepared text) in pieces of about ``_BUFFER`` bytes that cut no phrase."""
    waiting: dict[bytes, list[bytes]] = defaultdict(list)
    size = 0

    def ready() -> Iterator[tuple[bytes, bytes]]:
        for lang, texts in waiting.items():
            data, start = _BLANKS.sub(BREAK, b"\n".join(texts)), 0
            while start < len(data):
                end = data.find(b"\n", start + _BUFFER)
                yield lang, data[start : end if end >= 0 else len(data)]
                start = end if end >= 0 else len(data)
        waiting.clear()

    for lang, text in rows:
        waiting[lang.replace(BREAK, b"\xff")].append(text.translate(_PLAIN))
        size += len(text)
        if size >= _BUFFER:
            yield from ready()
            size = 0
    yield from ready()


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(3)) % np.uint64(FILTER_BITS)


def _runs(data: bytes, lengths: range, known: np.ndarray | None) -> Iterator[list[bytes]]:
    """All phrases of the given numbers of words whose parts of one word less may be frequent."""
    if known is None:
        yield [w for w in data.replace(b"\n", BREAK).split(BREAK) if w]
        return
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 0) & (raw != 10)
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    part = lengths[0] - 1  # words of the parts that the filter knows
    if len(starts) <= part:
        return
    joined = (starts[1:] == ends[:-1] + 1) & (raw[ends[:-1]] == 0)
    first, last = starts[: len(starts) - part + 1], ends[part - 1 :]
    bits = _bit(slice_hashes(raw, first, last))
    frequent = (known[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    if part > 1:
        frequent &= joined
    # A run of k words holds as many parts, from its first word on, less their own length.
    whole = frequent[:-1] & frequent[1:] & joined[part - 1 :]
    for words in lengths:
        at = np.flatnonzero(whole)
        yield [data[s:e] for s, e in zip(starts[at].tolist(), ends[at + words - 1].tolist(), strict=True)]
        whole = whole[:-1] & whole[1:]


def _cut(counts: list[tuple[bytes, int]], borders: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Automata of a sorted list, one for each range that it touches."""
    start = 0
    while start < len(counts):
        number = bisect_right(borders, counts[start][0])
        end = len(counts)
        if number < len(borders):
            end = bisect_left(counts, (borders[number],), start)
        yield number, automata.dump(automata.build(counts[start:end]))
        start = end


def _count(lengths: range, borders: list[bytes], known: Broadcast | None) -> Callable:
    """Work for a partition: its phrases' counts as automata, one per range."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: dict[bytes, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[tuple]:
            for lang, found in counts.items():
                entries = [(lang, found.total())] if known is None else []
                entries += [(lang + BREAK + phrase, found[phrase]) for phrase in sorted(found)]
                yield from _cut(entries, borders)
            counts.clear()

        for lang, data in _chunks(rows):
            for phrases in _runs(data, lengths, known and known.value):
                counts[lang].update(phrases)
            if sum(map(len, counts.values())) > _HELD:
                yield from passed_on()
        yield from passed_on()

    return work


def _by_range(tables: DataFrame, ranges: int, order: str = "range") -> DataFrame:
    return tables.repartition(ranges, "range").sortWithinPartitions("range", *([order] if order != "range" else []))


def _unite(parts: DataFrame, ranges: int) -> DataFrame:
    """One automaton per range, of the phrases that are frequent over all parts."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, group in groupby(rows, lambda row: row[0]):
            whole = automata.union((automata.load(data) for _, data in group), LEAST_COUNT)
            if whole[-1][1]:
                yield number, automata.dump(whole)

    return checkpointed(map_rows(_by_range(parts, ranges), work, "range int, counts binary"))


def _filter(tables: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase of ``tables``; its size is fixed by ``FILTER_BITS``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, data in rows:
            for phrase, _ in automata.items(automata.load(data)):
                raw = np.frombuffer(phrase.partition(BREAK)[2], np.uint8)
                if len(raw):
                    bit = int(_bit(slice_hashes(raw, np.array([0]), np.array([len(raw)])))[0])
                    yield bit >> 5, 1 << (bit & 31)

    bits = map_rows(tables, work, "word int, bits long").groupBy("word").agg(F.bit_or("bits"))
    out = np.zeros(FILTER_BITS >> 5, np.uint32)
    for word, value in bits.toLocalIterator():
        out[word] = value
    return out.view(np.uint8)


def _borders(docs: DataFrame) -> tuple[list[bytes], int]:
    """Borders that deal words and pairs evenly to ranges, from a sample of documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, data in _chunks(rows):
            for piece in data.split(b"\n"):
                words = [w for w in piece.split(BREAK) if w]
                yield from ((lang + BREAK + BREAK.join(words[i : i + 2]),) for i in range(len(words)))

    sample = map_rows(docs.sample(min(1.0, BORDER_TEXT / max(size, 1)), 0), work, "phrase binary").distinct()
    phrases = sorted(bytes(r[0]) for r in sample.orderBy(F.xxhash64("phrase")).limit(BORDER_SAMPLE).collect())
    return [phrases[i * len(phrases) // ranges] for i in range(1, ranges) if phrases], ranges


def count_phrases(docs: DataFrame) -> tuple[DataFrame, list[bytes], int]:
    """Counts of all frequent phrases of ``docs`` (lang, text), as one automaton per range, and the ranges.

    The counts of a language's phrases follow its name, which itself has the
    number of all of its words.
    """
    borders, ranges = _borders(docs)
    spark = docs.sparkSession
    levels: list[DataFrame] = []
    known = None
    for lengths in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        parts = map_rows(docs, _count(lengths, borders, known), "range int, counts binary")
        levels.append(_unite(parts, ranges))
        if lengths[0] < 3:
            known = spark.sparkContext.broadcast(_filter(levels[-1]))
    return _unite(levels[0].union(levels[1]).union(levels[2]), ranges), borders, ranges


def _parts(phrase: bytes) -> tuple[list[bytes], list[bytes]]:
    """For each cut of a phrase, shortest first part first: its first parts, and what follows them."""
    lang, *words = phrase.split(BREAK)
    cuts = range(1, len(words))
    return [BREAK.join([lang, *words[:k]]) for k in cuts], [BREAK.join([lang, *words[k:]]) for k in cuts]


def _score_phrases(counts: DataFrame, borders: list[bytes], ranges: int) -> DataFrame:
    """Every frequent phrase of two words or more with its weakest cut.

    ``covered`` lists its parts of one word less that occur nowhere else.
    """

    def ask(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, data in rows:
            wanted = set()
            for phrase, _ in automata.items(automata.load(data)):
                heads, tails = _parts(phrase)
                wanted.update(heads, tails, [phrase.partition(BREAK)[0]] if heads else [])
            for target, asked in _cut(sorted((p, 1) for p in wanted), borders):
                yield target, number, asked

    def answer(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, lambda row: row[0]):
            own = None
            for _, asker, data in group:
                if asker < 0:
                    own = automata.load(data)
                elif own:
                    yield asker, 0, automata.dump(automata.compose(automata.load(data), own))

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, lambda row: row[0]):
            own = automata.load(next(group)[2])
            known = {phrase: n for _, _, data in group for phrase, n in automata.items(automata.load(data))}
            for phrase, a in automata.items(own):
                heads, tails = _parts(phrase)
                if not heads:
                    continue
                lang, _, text = phrase.partition(BREAK)
                n = known[lang]
                cuts = [(1000 * a * n // (known[h] * known[t]), k) for k, (h, t) in enumerate(zip(heads, tails, strict=True))]
                least, k = min(cuts)
                inner = [p for p in {heads[-1], tails[0]} if known[p] == a and len(heads) > 1]
                covered = [_shown(p.partition(BREAK)[2]) for p in inner]
                yield _shown(lang), _shown(text), a, known[heads[k]], known[tails[k]], n, least, covered

    own = counts.select("range", F.lit(-1).alias("asker"), "counts")
    asked = map_rows(counts, ask, "range int, asker int, counts binary")
    answers = map_rows(_by_range(own.union(asked), ranges, "asker"), answer, "range int, asker int, counts binary")
    schema = "lang string, phrase string, a long, l long, r long, n long, score long, covered array<string>"
    return map_rows(_by_range(own.union(answers), ranges, "asker"), score, schema)


def mine_collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language of ``docs`` (lang, text), with rank, counts and score.

    A phrase has two to five words, occurs at least ``LEAST_COUNT`` times, and
    not only inside one longer phrase. Its score is a thousand times the ratio
    of its count to the one expected from its two parts, at the cut where that
    is lowest. A null text has no words, and a null language is ``UNKNOWN``.
    Repeated rows count each time, and other columns are ignored.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.where("text is not null").select(
        lang.cast("binary").alias("lang"), F.col("text").cast("string").cast("binary").alias("text")
    )
    scored = checkpointed(_score_phrases(*count_phrases(texts)))
    # A phrase that lies in a longer one as often also lies in one that has one word more.
    covered = scored.select("lang", F.explode("covered").alias("phrase")).distinct()
    left = scored.drop("covered").join(covered, ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task gets all phrases of a common language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    in_part = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    front = left.withColumn("rank", in_part).where(F.col("rank") <= best)
    ranked = front.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
