"""Remove text that repeats across a corpus, by sorting suffixes.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is
removed. Sorting the suffixes at all positions would multiply the corpus, so only
anchors are sorted: in each window of ``LENGTH`` bytes, the leftmost position
with the smallest hash of ``SEED`` bytes. Equal windows have their anchor at the
same place, so they meet in the anchor's group.

There the texts to the right of the anchors are sorted, and so are the texts to
their left, read backwards. The sort is deep-shallow: multikey quicksort on
eight-byte characters to a shallow depth, then blind tries for the groups that
still agree. The lengths of the common prefixes then tell which windows are equal.

An anchor with very many occurrences isn't gathered in one task. Its windows are
compared by their hashes in a distributed aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, rows_of, small_batches
from tillroll.llm.text import mix

LENGTH, SEED = 100, 32
#: Occurrences of an anchor that one task sorts at most.
SORTED_GROUP = 200_000
#: Anchor texts that a task remembers, to settle exact copies without sorting them.
REMEMBERED = 300_000
#: Anchors that a task sorts at a time.
CHUNK = 50_000
#: Eight-byte characters that multikey quicksort looks at before blind tries take over.
SHALLOW = 3

_SPAN = LENGTH - SEED + 1
_PLACES = (1 << 20) - 1
#: Windows of a long text that are looked at together.
_PART = _PLACES + 1 - _SPAN
_BASE = 0x9E3779B97F4A7C15


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED`` bytes from each position, built by doubling."""
    h = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < SEED:
        h = h[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + h[size:]
        size *= 2
    return mix(h)


def _least_places(hashes: np.ndarray) -> np.ndarray:
    """For each run of ``_SPAN`` hashes, the leftmost place of the least one."""
    # Places fill the lower bits, so the least value is the leftmost least hash.
    least = (hashes & ~np.uint64(_PLACES)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < _SPAN:
        step = min(reach, _SPAN - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & np.uint64(_PLACES)).astype(np.int64)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash, position, and the first and last window start that each one serves."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    hashes = _window_hashes(data)
    at = np.concatenate([_least_places(hashes[i : i + _PART + _SPAN - 1]) + i for i in range(0, len(hashes) - _SPAN + 1, _PART)])
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:], [len(at)])) - 1
    where = at[first]
    return hashes[where].view(np.int64), where, first, last


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class _BlindTrie:
    """A trie that stores only where strings part; the strings themselves settle what lies between.

    A node is [depth, {byte: child}]; a leaf is the list of equal strings' numbers.
    """

    def __init__(self, strings: list[bytes], numbers: list[int]) -> None:
        self.strings = strings
        self.top: list = [numbers[0]]
        self.branching = False
        for number in numbers[1:]:
            self.insert(number)

    def insert(self, number: int) -> None:
        text, node = self.strings[number], self.top
        path = []
        while node and isinstance(node[-1], dict):
            path.append(node)
            node = node[1].get(text[node[0]] if node[0] < len(text) else -1) or next(iter(node[1].values()))
        other = self.strings[node[0]]
        depth = _common(text, other)
        if depth == len(text) == len(other):
            node.append(number)
            return
        above = [p for p in path if p[0] < depth]
        spot = next((p for p in path if p[0] == depth), None)
        byte = text[depth] if depth < len(text) else -1
        if spot is not None:
            spot[1][byte] = [number]
            return
        below = path[len(above)] if len(above) < len(path) else node
        new = [depth, {other[depth] if depth < len(other) else -1: below, byte: [number]}]
        if above:
            parent = above[-1]
            parent[1][text[parent[0]] if parent[0] < len(text) else -1] = new
        else:
            self.top = new

    def ordered(self) -> Iterator[tuple[int, int]]:
        """String numbers in sorted order, each with its common prefix with the one before."""
        stack: list[tuple[list, int]] = [(self.top, 0)]
        while stack:
            node, shared = stack.pop()
            if isinstance(node[-1], dict):
                children = [node[1][b] for b in sorted(node[1])]
                stack += [(c, node[0]) for c in reversed(children[1:])] + [(children[0], shared)]
            else:
                yield node[0], shared
                yield from ((n, len(self.strings[n])) for n in node[1:])


def deep_shallow_sort(strings: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's strings: the order, and common prefixes with the string before (-1 for a group's first).

    ``group`` numbers the strings' groups. All groups are partitioned together:
    each has a pivot character, and its strings go below, beside or above it;
    those beside it go on with the next character.
    """
    table = np.frombuffer(b"".join(s.ljust(8 * SHALLOW, b"\0")[: 8 * SHALLOW] for s in strings), ">u8")
    table = table.reshape(-1, SHALLOW).astype(np.uint64)
    order = np.argsort(group, kind="stable")
    label = group[order]
    depth = np.zeros(len(strings), int)
    while True:
        fresh = np.concatenate(([True], label[1:] != label[:-1]))
        starts = np.flatnonzero(fresh)
        sizes = np.diff([*starts, len(label)])
        rank = np.cumsum(fresh) - 1
        busy = (sizes[rank] > 1) & (depth[order] < SHALLOW)
        if not busy.any():
            break
        character = table[order, np.minimum(depth[order], SHALLOW - 1)]
        pivot = character[starts + sizes // 2][rank]
        side = np.where(busy, 1 + (character > pivot).astype(int) - (character < pivot), 1)
        depth[order[busy & (side == 1)]] += 1
        again = np.argsort(3 * rank + side, kind="stable")
        order, label = order[again], (3 * rank + side)[again]
    prefix = np.full(len(strings), -1)
    bounds = [*starts.tolist(), len(label)]
    out = order.copy()
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a > 1:
            for i, (number, shared) in enumerate(_BlindTrie(strings, order[a:b].tolist()).ordered(), a):
                out[i], prefix[i] = number, shared
    heads = np.array(bounds[1:-1], int)
    inside = heads[group[out[heads]] == group[out[heads - 1]]] if len(heads) else heads
    for i in inside.tolist():
        prefix[i] = _common(strings[out[i - 1]], strings[out[i]])
    prefix[np.flatnonzero(np.concatenate(([True], group[out][1:] != group[out][:-1])))] = -1
    return out, prefix


def _classes(order: np.ndarray, prefix: np.ndarray, depth: int) -> np.ndarray:
    """For each string, a number shared by the strings of its group that agree up to ``depth``."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(prefix < depth)
    return out


def repeated_windows(members: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """(doc_id, first, last) runs of window starts that also occur earlier.

    A member is (key, doc_id, place, first, text): an anchor and the text from the
    first window that it serves to the end of the last.
    """
    members.sort(key=lambda m: m[:3])
    key = np.array([m[0] for m in members])
    group = np.cumsum(np.concatenate(([True], key[1:] != key[:-1])))
    before = np.array([m[2] - m[3] for m in members])
    least = before - np.array([len(m[4]) - LENGTH for m in members])
    right = deep_shallow_sort([m[4][m[2] - m[3] :] for m in members], group)
    left = deep_shallow_sort([m[4][: m[2] - m[3]][::-1] for m in members], group)
    repeated = np.zeros((len(members), _SPAN), bool)
    for offset in range(_SPAN):
        on = np.flatnonzero((least <= offset) & (offset <= before))
        if len(on) < 2:
            continue
        equal = _classes(*right, LENGTH - offset)[on] * (len(members) + 1) + _classes(*left, offset)[on]
        _, first = np.unique(equal, return_index=True)
        later = np.ones(len(on), bool)
        later[first] = False
        repeated[on[later], offset] = True
    for i in np.flatnonzero(repeated.any(1)).tolist():
        offsets = np.flatnonzero(repeated[i])
        for run in np.split(offsets, np.flatnonzero(np.diff(offsets) > 1) + 1):
            yield members[i][1], members[i][2] - int(run[-1]), members[i][2] - int(run[0])


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _list_anchors(texts: DataFrame) -> DataFrame:
    """key, doc_id and place of every anchor."""
    small_batches(texts.sparkSession)
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, places = [], [], []
            for doc_id, text in rows_of(batch):
                key, place, _, _ = anchors(np.frombuffer(_bytes(text), np.uint8))
                ids.append(np.full(len(key), doc_id))
                keys.append(key)
                places.append(place.astype(np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, ids, places)], schema=schema)

    return texts.mapInArrow(work, "key long, doc_id long, place int")


def _cut_out(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The shared anchors of documents with their text (key, doc_id, place, first, last, part, hot).

    An anchor whose text this task has met earlier in the corpus needs no
    sorting: it comes without its text, and all its windows repeat.
    """
    met: dict[bytes, tuple] = {}
    for doc_id, text, places, hot in rows:
        settled: list[int] = []
        data = _bytes(text)
        found = anchors(np.frombuffer(data, np.uint8))
        shared, hot = np.isin(found[1], places), set(hot)
        for key, place, first, last in zip(*(a[shared].tolist() for a in found), strict=True):
            part = data[first : last + LENGTH]
            name = blake2b(part, digest_size=16).digest()
            earlier = met.get(name)
            if earlier is not None and earlier < (doc_id, first):
                if settled and settled[1] + 1 == first:
                    settled[1] = last
                    continue
                if settled:
                    yield doc_id, doc_id, 0, *settled, None, False
                settled = [first, last]
                continue
            if len(met) < REMEMBERED:
                met[name] = doc_id, first
            # Hot anchors are spread over the tasks.
            yield doc_id if place in hot else key, doc_id, place, first, last, part, place in hot
        if settled:
            yield doc_id, doc_id, 0, *settled, None, False


def _sort_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Runs of repeated windows (doc_id, first, last), and hot anchors' windows with their hashes."""
    held: list[tuple] = []
    for key, doc_id, place, first, last, part, hot in rows:
        if part is None:
            yield doc_id, first, last, None
        elif hot:
            for start in range(first, last + 1):
                window = part[start - first : start - first + LENGTH]
                yield doc_id, start, start, blake2b(window, digest_size=16).digest()
        else:
            if len(held) >= CHUNK and held[-1][0] != key:
                yield from ((*run, None) for run in repeated_windows(held))
                held = []
            if not held or held[-1][:3] != (key, doc_id, place):
                held.append((key, doc_id, place, first, part))
    if held:
        yield from ((*run, None) for run in repeated_windows(held))


def _repeated_runs(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """doc_id, first and last of the runs of window starts that occur earlier in ``texts`` (doc_id, text).

    ``dealt`` is the same table, partitioned by doc_id.
    """
    # A window function counts a key's anchors in the one shuffle that brings them together.
    listed = _list_anchors(texts).withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    hot = F.when(F.col("n") > SORTED_GROUP, F.col("place"))
    wanted = listed.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list(hot).alias("hot"))
    members = map_rows(
        dealt.join(wanted, "doc_id").select("doc_id", "text", "places", "hot"),
        _cut_out,
        "key long, doc_id long, place int, first int, last int, part binary, hot boolean",
    )
    grouped = members.repartition("key").sortWithinPartitions("key", "doc_id", "place")
    runs = map_rows(grouped, _sort_groups, "doc_id long, first int, last int, window binary")
    # A hot anchor's window repeats unless it is the first of its kind; every other run is one of its own.
    alike = F.coalesce("window", F.concat_ws(":", "doc_id", "first").cast("binary"))
    earliest = F.min(F.struct("doc_id", "first")).over(Window.partitionBy(alike))
    return runs.withColumn("earliest", earliest).where("window is null or struct(doc_id, first) > earliest")


def _keep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut the runs' windows out of each document."""
    for doc_id, text, runs in rows:
        data = _bytes(text)
        spans: list[list[int]] = []
        for run in sorted((r["first"], r["last"]) for r in runs or ()):
            first, end = run[0], min(run[1] + LENGTH, len(data))
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            elif first < end:
                spans.append([first, end])
        edges = [0, *(e for s in spans for e in s), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        yield doc_id, len(data), [{"start": a, "end": b} for a, b in spans], kept


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, spans and kept.

    ``spans`` are the removed (start, end) byte ranges of the text's UTF-8 bytes,
    and ``kept`` is the rest, joined. A string repeats if the same ``LENGTH``
    bytes start earlier: in a document with a smaller doc_id, or earlier in the
    same one. The first occurrence stays. A null text is empty. Rows that share a
    doc_id are versions of one document: what they have at the same place isn't a
    repeat. Rows without a doc_id stay as they are and count for nothing.
    """
    rows = docs.select("doc_id", "text")
    if dict(rows.dtypes) != {"doc_id": "bigint", "text": "string"}:
        rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Both joins read the same shuffle of the texts. Renamed columns would keep Spark from seeing that.
    texts = rows.where("doc_id is not null")
    dealt = texts.repartition("doc_id")
    runs = _repeated_runs(texts, dealt).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    nameless = rows.where("doc_id is null").withColumn("runs", F.lit(None).cast("array<struct<first:int,last:int>>"))
    found = dealt.join(runs, "doc_id", "left").select("doc_id", "text", "runs").union(nameless)
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return map_rows(found, _keep, schema)
