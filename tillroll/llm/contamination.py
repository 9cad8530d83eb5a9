"""Find benchmark items inside documents.

Every document is read in windows as long as the benchmark items, and a window
holds an item if it has enough of the item's weighted five-word shingles. A
shingle that several items share weighs less.

The search is exact. A window that lacks all of an item's heaviest shingles, up
to the weight that may be missing, can't reach the similarity. So each item is
indexed by these shingles alone, and only where one of them stands are windows
compared with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.text import label_occurrences, shingles, words

SIMILARITY = 0.8
#: Items compared with all documents in one pass; a larger benchmark takes several.
ITEMS_PER_PASS = 20_000


class ItemIndex:
    """Benchmark items by the shingles of which a similar window has at least one."""

    def __init__(self, items: list[tuple[int, str]], least: float = SIMILARITY) -> None:
        parts = {i: shingles(words(text)) for i, text in items}
        parts = {i: s for i, s in parts.items() if len(s)}
        every = np.concatenate([np.unique(s) for s in parts.values()] or [np.empty(0, np.uint64)])
        self.least = least
        self.known, seen = np.unique(every, return_counts=True)
        #: A shingle that several items share says less about each of them.
        self.weight = 1 / seen
        self.first = np.zeros(1 << 16, bool)
        self.first[(self.known >> np.uint64(48)).astype(int)] = True
        self.length = {i: len(s) for i, s in parts.items()}
        self.longest = max(self.length.values(), default=0)
        self.members, self.labelled, self.total = {}, {}, {}
        self.owners: dict[int, list[int]] = defaultdict(list)
        for i, s in parts.items():
            at = np.searchsorted(self.known, s)
            w = self.weight[at]
            self.members[i] = np.unique(at)
            self.labelled[i] = dict(zip(label_occurrences(s).tolist(), w.tolist(), strict=True))
            self.total[i] = float(w.sum())
            heaviest = np.argsort(-w, kind="stable")
            enough = np.searchsorted(w[heaviest].cumsum(), (1 - least) * self.total[i] + 1e-6) + 1
            for k in np.unique(at[heaviest[:enough]]).tolist():
                self.owners[k].append(i)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the shingles that some item has, and their numbers in ``known``."""
        maybe = np.flatnonzero(self.first[(hashes >> np.uint64(48)).astype(int)])
        if not len(maybe):
            return maybe, maybe
        at = np.searchsorted(self.known, hashes[maybe]).clip(0, len(self.known) - 1)
        same = self.known[at] == hashes[maybe]
        return maybe[same], at[same]

    def search(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """For each item in the text, the best window: (similarity, first word, number of shingles)."""
        hashes = shingles(words(text))
        best: dict[int, tuple[float, int, int]] = {}
        shared, numbers = self.places(hashes)
        if not len(shared):
            return best
        cuts = np.flatnonzero(np.diff(shared) > self.longest) + 1
        for region, known in zip(np.split(shared, cuts), np.split(numbers, cuts), strict=True):
            for item in {i for k in np.unique(known).tolist() for i in self.owners.get(k, ())}:
                mine = np.isin(known, self.members[item])
                found = self.best_window(item, hashes, region[mine], self.weight[known[mine]])
                if found[0] >= self.least and found[0] > best.get(item, (0.0,))[0]:
                    best[item] = found
        return best

    def best_window(
        self, item: int, hashes: np.ndarray, places: np.ndarray, weights: np.ndarray
    ) -> tuple[float, int, int]:
        """The window most similar to the item, whose shingles stand at ``places``."""
        best = (0.0, 0, 0)
        width = min(self.length[item], len(hashes))
        if weights.sum() < self.least * self.total[item] - 1e-6:
            return best
        low, high = max(0, int(places[0]) - width), min(len(hashes), int(places[-1]) + width + 1)
        sums = np.zeros(high - low + 1)
        sums[places - low + 1] = weights
        sums = sums.cumsum()
        # Repeats count here as often as they stand, so this is the most that a window can reach.
        most = ((sums[width:] - sums[:-width]) / self.total[item]).round(9)
        starts = np.flatnonzero(most >= self.least - 1e-6)
        for at in starts[np.argsort(-most[starts], kind="stable")].tolist():
            if most[at] <= best[0] + 1e-8:
                break
            score = self.similarity(item, hashes[low + at : low + at + width])
            if score > best[0]:
                best = score, low + at, width
        return best

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of the item's shingles that the window has, as a share of the item's weight."""
        mine = self.labelled[item]
        return sum(mine.get(h, 0.0) for h in label_occurrences(window).tolist()) / self.total[item]


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. Returns
    doc_id, item_id, similarity, first_word (from 0) and n_shingles of the best
    window. Texts without words match nothing, and an item of fewer than five
    words matches only a document of the same words. Rows without an id are left
    out; repeated rows are reported once. Other columns are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    columns = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_shingles long"
    found = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        index = ItemIndex(sorted((r.item_id, r.text) for r in block.collect()), similarity)

        def work(rows: Iterator[tuple], index: ItemIndex = index) -> Iterator[tuple]:
            for doc_id, text in rows:
                for item, (score, at, width) in index.search(text).items():
                    yield doc_id, item, min(1.0, score), at, width

        part = map_rows(columns, work, schema)
        found = part if found is None else found.union(part)
    best = F.max(F.struct("similarity", "first_word", "n_shingles")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
