"""Near-duplicate texts by Order MinHash and banded alignment.

A text's five-word shingles are labelled by occurrence, so that repeats differ.
Each sketch takes the three labelled shingles with the smallest hashes and keeps
them in text order. Two texts share a sketch often if they share most shingles
in the same order, and rarely otherwise. Texts that share a sketch are candidates.

A candidate pair is verified by aligning the two texts' shingles within a band
around the diagonal. Its similarity is the number of shingles aligned in order
over the number in either text. Texts with the same words are one class and are
aligned once.

In a large group of candidates, each text is first aligned with its nearest ones
only, which joins most near copies. Then every pair that this has left apart is
compared by shingle counts, in blocks, and aligned if the counts allow it. So no
candidate pair that could join two classes goes unchecked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.components import checkpointed, connected_components
from tillroll.llm.text import label_occurrences, mix, shingles, words

SIMILARITY = 0.8
SKETCHES, PICKS = 14, 3
#: Up to so many texts in a sketch's group, each is aligned with all others.
SMALL_GROUP = 24
#: In a larger group, each is aligned with so many of the texts before it that share the most sketches.
NEAREST = 4
#: Texts of a large group that are compared at a time; a text looks back over one such window.
WINDOW = 2000
#: Texts of a large group that are compared with as many others in one step.
BLOCK = 1000
#: Counters in a text's profile of shingle counts.
PROFILE = 256

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches of a text's labelled shingles, as signed 64-bit values."""
    picks = min(PICKS, len(labelled))
    at_once = max(1, 1_000_000 // len(labelled))
    chosen = []
    for i in range(0, SKETCHES, at_once):
        scrambled = (labelled ^ _SEEDS[i : i + at_once, None]) * np.uint64(0xD6E8FEB86659FD93)
        scrambled ^= scrambled >> np.uint64(32)
        chosen.append(np.sort(np.argpartition(scrambled, picks - 1, axis=1)[:, :picks], axis=1))
    value = _SEEDS
    for at in np.concatenate(chosen).T:
        value = mix(value * np.uint64(3) + labelled[at])
    return value.view(np.int64)


def labelled_shingles(text: str | None) -> np.ndarray:
    """The text's shingles in order, as 32-bit hashes that tell repeats apart."""
    return label_occurrences(shingles(words(text))).astype(np.uint32)


def aligned_similarity(x: np.ndarray, y: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two texts, given as labelled shingles, by banded alignment.

    The band is as wide as an alignment of similarity ``least`` can need: the
    number of shingles that it leaves out.
    """
    if not len(x) or not len(y) or min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    band = (1 - least) * (len(x) + len(y)) + 1
    order = np.argsort(y)
    at = np.searchsorted(y[order], x).clip(0, len(y) - 1)
    place = order[at]
    shared = (y[place] == x) & (abs(place - np.arange(len(x))) <= band)
    chain: list[int] = []
    path = place[shared]
    if (path[1:] > path[:-1]).all():
        length = len(path)
    else:
        for p in path.tolist():  # longest rising run of places
            k = bisect_left(chain, p)
            chain[k : k + 1] = [p]
        length = len(chain)
    return length / (len(x) + len(y) - length)


def _describe(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit name of the text's words, and its sketches; both null for a text without words."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = words(text)
            if len(found):
                sketches = order_sketches(label_occurrences(shingles(found)))
                yield doc_id, blake2b(found.tobytes(), digest_size=16).digest(), sketches.tolist()
            else:
                yield doc_id, None, None

    return map_rows(docs, work, "doc_id long, name binary, sketches array<long>")


def _partners(held: list[tuple], at: int) -> Iterator[tuple]:
    """Pairs of one group's (doc_id, sketches) to align; ``at`` is the group's sketch number.

    A pair that already shares an earlier sketch belongs to that group.
    """
    table = np.array([s for _, s in held])
    for i in range(1, len(held)):
        first = max(0, i - WINDOW)
        same = table[first:i] == table[i]
        new = np.flatnonzero(~same[:, :at].any(1))
        new = new[np.argsort(-same[new].sum(1), kind="stable")]
        if len(held) > SMALL_GROUP:
            new = new[:NEAREST]
        for rank, j in enumerate(new.tolist()):
            yield held[i][0], held[first + j][0], rank == 0


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of class representatives that share a sketch; ``nearest`` marks a text's best partner."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, held = None, []
        for number, value, doc_id, sketches in rows:
            if (number, value) != key or len(held) >= 2 * WINDOW:
                if len(held) > 1:
                    yield from _partners(held, key[0])
                held = held[-1:] if (number, value) == key else []
                key = number, value
            held.append((doc_id, sketches))
        if len(held) > 1:
            yield from _partners(held, key[0])

    filed = classes.select("doc_id", "sketches", F.posexplode("sketches").alias("number", "value"))
    shared = filed.groupBy("number", "value").count().where("count > 1").drop("count")
    groups = filed.join(shared, ["number", "value"]).repartition("number", "value")
    ready = groups.sortWithinPartitions("number", "value", "doc_id").select("number", "value", "doc_id", "sketches")
    return map_rows(ready, work, "a long, b long, nearest boolean")


def _encoded(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and labelled shingles of the texts that take part in ``pairs``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, labelled_shingles(text).tobytes()

    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return checkpointed(map_rows(docs.join(involved, "doc_id", "left_semi"), work, "doc_id long, shingles binary"))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are similar enough."""

    def align(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, one, two in rows:
            if aligned_similarity(np.frombuffer(one, np.uint32), np.frombuffer(two, np.uint32), least) >= least:
                yield a, b

    one, two = (texts.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"in_{k}")) for k in ("a", "b"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "in_a", "in_b")
    return checkpointed(map_rows(both, align, "a long, b long"))


def _split_groups(classes: DataFrame, reached: DataFrame) -> DataFrame:
    """Members of the large groups whose texts are still in several components.

    ``blocks`` lists the blocks that a member's own block is compared with. The
    largest component has blocks of its own, which need no comparing with each other.
    """
    placed = classes.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.posexplode("sketches").alias("number", "value")
    )
    sizes = placed.groupBy("number", "value", "component").agg(F.count("*").alias("n"))
    groups = sizes.groupBy("number", "value").agg(
        F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main")
    )
    groups = groups.where((F.col("size") > SMALL_GROUP) & (F.col("size") > F.col("most")))
    rest, main = (F.ceil(F.col(n) / BLOCK) for n in ("others", "most"))
    is_main = F.col("component") == F.col("main")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    return (
        placed.join(groups.withColumn("others", F.col("size") - F.col("most")), ["number", "value"])
        .withColumn("block", F.when(is_main, rest + place(main)).otherwise(place(rest)))
        .withColumn("blocks", F.sequence(F.lit(0).cast("long"), F.when(is_main, rest - 1).otherwise(rest + main - 1)))
        .select("number", "value", "doc_id", "component", "block", "blocks")
    )


def _profiles(docs: DataFrame) -> DataFrame:
    """doc_id, sketches and the counts of a text's labelled shingles by hash."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            labelled = label_occurrences(shingles(words(text)))
            counts = np.bincount((labelled % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
            yield doc_id, order_sketches(labelled).tolist(), counts.astype(np.int32).tobytes()

    return map_rows(docs, work, "doc_id long, sketches array<long>, profile binary")


def _plausible(held: list[tuple], number: int, least: float, closest: bool) -> Iterator[tuple]:
    """Pairs from two blocks (or within one) that lie in different components and may be similar enough.

    The difference between two profiles is at most the number of shingles that the
    texts don't share, so no pair of similarity ``least`` is passed over.
    """
    ids, parts, blocks = (np.array([h[k] for h in held]) for k in range(3))
    table = np.array([h[3] for h in held])
    counts = np.array([np.frombuffer(h[4], np.int32) for h in held])
    total = counts.sum(1)
    found = {}
    for i in np.flatnonzero(blocks == blocks[0]).tolist():
        apart = parts != parts[i]
        apart[: i + 1] = False
        if blocks[-1] != blocks[0]:
            apart &= blocks != blocks[0]
        j = np.flatnonzero(apart)
        j = j[~(table[j, :number] == table[i, :number]).any(1)]
        allowed = (total[j] + total[i]) * (1 - least) / (1 + least) + 1e-6
        near = abs(total[j] - total[i]) <= allowed
        j, allowed = j[near], allowed[near]
        differ = abs(counts[j] - counts[i]).sum(1)
        for k in np.flatnonzero(differ <= allowed).tolist():
            pair = int(ids[i]), int(ids[j[k]])
            if closest:
                sides = parts[i], parts[j[k]]
                found[sides] = min(found.get(sides, (np.inf,)), (differ[k] / allowed[k], pair))
            else:
                yield pair
    yield from (pair for _, pair in found.values())


def _facing_blocks(classes: DataFrame, reached: DataFrame, docs: DataFrame) -> DataFrame:
    """Members of split groups with their profiles, once for every two blocks (low, high) to compare."""
    members = checkpointed(_split_groups(classes, reached))
    profiles = _profiles(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    dealt = members.withColumn("other", F.explode("blocks")).join(profiles, "doc_id")
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    key = ["number", "value", "low", "high"]
    ready = dealt.repartition(*key).sortWithinPartitions(*key, "block", "doc_id")
    return ready.select(*key, "doc_id", "component", "block", "sketches", "profile")


def _left_apart(facing: DataFrame, least: float, closest: bool) -> DataFrame:
    """Pairs (a, b) that could still join two components; ``closest``: one for each two that meet in a block."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (number, *_), members in groupby(rows, key=lambda r: r[:4]):
            yield from _plausible([m[4:] for m in members], number, least, closest)

    return checkpointed(map_rows(facing, work, "a long, b long").distinct())


def _connected(classes: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Components (node, component) of the similar pairs among class representatives.

    Every text is aligned with its nearest partners first. The other pairs need
    aligning only where that has left their texts apart.
    """
    pairs = checkpointed(_candidates(classes))
    nearest = pairs.where("nearest")
    links = _verified(nearest, _encoded(nearest, docs), least)
    reached = checkpointed(connected_components(links))
    sides = [reached.select(F.col("node").alias(k), F.col("component").alias(f"in_{k}")) for k in ("a", "b")]
    others = pairs.where("not nearest").join(sides[0], "a", "left").join(sides[1], "b", "left")
    apart = F.coalesce("in_a", "a") != F.coalesce("in_b", "b")
    others = others.where(apart).select("a", "b")
    facing = None
    for closest in (True, False):
        facing = facing or _facing_blocks(classes, reached, docs)
        rest = _left_apart(facing, least, closest)
        if closest:
            rest = checkpointed(rest.union(others).distinct())
        if rest.isEmpty():
            break
        found = _verified(rest, _encoded(rest, docs), least)
        if not found.isEmpty():
            facing = None
            placed = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
            reached = checkpointed(connected_components(placed.union(found)))
    return reached


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per doc_id of ``docs`` (doc_id, text): doc_id, class_id, kept.

    ``class_id`` is the smallest doc_id that can be reached through texts of at
    least the given similarity, and ``kept`` marks the document that stands for its
    class. A text without words is in a class of its own. Where a
    doc_id repeats, its smallest text counts; rows without a doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    described = checkpointed(_describe(texts))
    described = described.groupBy("doc_id").agg(F.min(F.struct("name", "sketches")).alias("d")).select("doc_id", "d.*")
    classes = described.where("name is not null").groupBy("name")
    classes = checkpointed(classes.agg(F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches")))
    reached = _connected(classes, texts, similarity)
    found = (
        classes.select("name", F.col("doc_id").alias("first_id"))
        .join(reached.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("name", F.coalesce("component", "first_id").alias("class_id"))
    )
    class_id = F.coalesce("class_id", "doc_id")
    return (
        described.select("doc_id", "name")
        .join(found, "name", "left")
        .select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))
    )
