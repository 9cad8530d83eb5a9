"""Near-duplicate vectors by lattice hashing.

Several tables each project the unit vectors at random onto blocks of eight
dimensions and decode every block to the nearest point of the E8 lattice. The
points of a table's blocks together name a cell. A vector is filed under its own
cell and under neighbouring cells, whose lattice points are the next nearest.
Vectors that share a cell are compared by exact cosine.

Equal vectors are compared once. A pair is counted only in the first table and
cell that it shares, so tasks return counts and spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.components import checkpointed, connected_components

COSINE = 0.95
TABLES, BLOCKS, PROBES = 8, 2, 3
#: Lattice units per unit of distance between vectors, after projection.
SCALE = 0.55
#: A cell with more vectors is compared in parts, each pair of parts in a task of its own.
CELL_PART = 16_000
_TILE = 1024
#: Vectors of a small cell, which is looked at as a whole before its links are counted.
_FEW = 64


def _roots() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice."""
    whole = [
        s * np.eye(8)[i] + t * np.eye(8)[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)
    ]
    signs = np.array(np.meshgrid(*[[0.5, -0.5]] * 8)).reshape(8, -1).T
    return np.concatenate([whole, signs[(signs < 0).sum(1) % 2 == 0]])


ROOTS = _roots()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = abs(off[odd]).argmax(1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points to the rows of ``x`` (eight columns)."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def lattice_cells(unit: np.ndarray, seed: int = 11) -> np.ndarray:
    """Cell numbers [vector, table, own cell and probed neighbours] of unit vectors."""
    rng = np.random.default_rng(seed)
    n, dims = unit.shape
    out = np.empty((n, TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        spread = rng.standard_normal((dims, 8 * BLOCKS)) * SCALE
        code = rng.integers(1, 1 << 62, 8 * BLOCKS) * 2 + 1
        projected = unit @ spread
        points, gains, steps = [], [], []
        for b in range(BLOCKS):
            x = projected[:, 8 * b : 8 * b + 8]
            point = nearest_lattice_point(x)
            points.append(point)
            gain = (x - point) @ ROOTS.T
            best = np.argpartition(-gain, PROBES - 1, axis=1)[:, :PROBES]
            gains.append(np.take_along_axis(gain, best, 1))
            steps.append((ROOTS[best] * 2).astype(np.int64) @ code[8 * b : 8 * b + 8])
        own = (np.concatenate(points, 1) * 2).astype(np.int64) @ code + table
        gain, step = np.concatenate(gains, 1), np.concatenate(steps, 1)
        best = np.argsort(-gain, axis=1, kind="stable")[:, :PROBES]
        out[:, table, 0] = own
        out[:, table, 1:] = own[:, None] + np.take_along_axis(step, best, 1)
    return out


def _packed(x: np.ndarray) -> bytes:
    """A vector's components, in single precision where that loses nothing."""
    with np.errstate(over="ignore"):
        short = x.astype(np.float32)
    return short.tobytes() if (short == x).all() else x.tobytes()


def _unpacked(packed: list[bytes], dims: int) -> np.ndarray:
    return np.stack([np.frombuffer(p, np.float32 if len(p) == 4 * dims else np.float64) for p in packed]).astype(float)


def _unit(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` at length 1; dividing by the largest component first avoids overflow."""
    x = x / abs(x).max(1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _shared_before(a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether pairs (rows of ``a`` and ``b``) share a cell that comes before ``cell``."""
    table = np.flatnonzero((a[0] == cell).any(1) & (b[0] == cell).any(1))[0]
    early = np.zeros(len(a), bool)
    for t in range(table + 1):
        for i in range(1 + PROBES):
            same = a[:, t, i, None] == b[:, t]
            if t == table:
                same &= (a[:, t, i] < cell)[:, None]
            early |= same.any(1)
    return early


class _Forest:
    """Union-find over positions."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def _compare(cell: int, dims: int, first: int, second: int, rows: list[tuple], cosine: float) -> Iterator[tuple]:
    """Link counts and spanning links of one cell's rows (part, vec_id, copies, packed vector).

    Compares part ``first`` with part ``second``, or a part with itself.
    """
    rows.sort(key=lambda r: r[:2])
    unit = _unit(_unpacked([r[3] for r in rows], dims))
    if len(rows) <= _FEW and np.count_nonzero(unit @ unit.T >= cosine) == len(rows):
        return  # most cells: every vector is close to itself only
    ids = [r[1] for r in rows]
    copies = np.array([r[2] for r in rows])
    parts = np.array([r[0] for r in rows])
    cells = None  # needed only where vectors are linked
    counts, forest = np.zeros(len(rows), np.int64), _Forest(len(rows))
    left = np.flatnonzero(parts == first)
    right = left if first == second else np.flatnonzero(parts == second)
    for i in range(0, len(left), _TILE):
        for j in range(i if first == second else 0, len(right), _TILE):
            rows_at, columns_at = left[i : i + _TILE], right[j : j + _TILE]
            x, y = np.nonzero(unit[rows_at] @ unit[columns_at].T >= cosine)
            x, y = rows_at[x], columns_at[y]
            if first == second:
                x, y = x[x < y], y[x < y]
            if not len(x):
                continue
            _join(forest, x, y)
            cells = lattice_cells(unit) if cells is None else cells
            new = ~_shared_before(cells[x], cells[y], cell)
            counts += np.bincount(x[new], copies[y[new]], len(rows)).astype(np.int64)
            counts += np.bincount(y[new], copies[x[new]], len(rows)).astype(np.int64)
    for i, vec_id in enumerate(ids):
        root = forest.root(i)
        if counts[i] or root != i:
            yield vec_id, int(counts[i]), ids[root]


def _join(forest: _Forest, x: np.ndarray, y: np.ndarray) -> None:
    """Join all pairs (x, y), each end with its smallest partner first, since that connects most."""
    for a, b in ((x, y), (y, x)):
        lowest = np.full(len(forest.up), len(forest.up))
        np.minimum.at(lowest, a, b)
        for i in np.flatnonzero(lowest < len(lowest)).tolist():
            forest.join(i, int(lowest[i]))
    while True:
        roots = np.array([forest.root(i) for i in range(len(forest.up))])
        apart = np.flatnonzero(roots[x] != roots[y])
        if not len(apart):
            return
        for a, b in np.unique(np.stack([roots[x[apart]], roots[y[apart]]], 1), axis=0).tolist():
            forest.join(a, b)


def find_near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vec_id of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine is at least ``cosine``. ``n_links``
    counts the linked vectors, equal ones included. ``component_id`` is the
    smallest vec_id reachable by links, and ``kept`` marks that vector. A
    vector that is null, empty or zero, or holds a null or non-finite component,
    links with nothing, and so do vectors of different lengths. Where a vec_id
    repeats, the smallest of its vectors counts; rows without a vec_id are left out.
    """
    listed = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    listed = listed.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usable = F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0),
        F.lit(False),
    )
    hashes = [F.when(usable, F.xxhash64(F.lit(i), "embedding")).alias(f"hash{i}") for i in (1, 2)]
    named = listed.select("vec_id", "embedding", *hashes)
    keys = ["hash1", "hash2"]
    groups = named.where("hash1 is not null").groupBy(*keys)
    distinct = checkpointed(
        groups.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )

    def file(rows: Iterator[tuple]) -> Iterator[tuple]:
        waiting: dict[int, list[tuple]] = {}
        for vec_id, copies, embedding in rows:
            x = np.array(embedding, float)
            waiting.setdefault(len(x), []).append((vec_id, copies, x))
            if len(waiting[len(x)]) == 500:
                yield from filed_under(waiting.pop(len(x)))
        for group in waiting.values():
            yield from filed_under(group)

    def filed_under(group: list[tuple]) -> Iterator[tuple]:
        found = lattice_cells(_unit(np.stack([x for *_, x in group])))
        for (vec_id, copies, x), cells in zip(group, found.reshape(len(group), -1).tolist(), strict=True):
            packed = _packed(x)
            for cell in set(cells):
                yield cell, vec_id, copies, len(x), packed

    filed = map_rows(
        distinct.select("first_id", "copies", "embedding"), file, "cell long, vec_id long, copies long, dims int, packed binary"
    )
    sizes = filed.groupBy("cell", "dims").count().where("count > 1")
    parts = sizes.select("cell", "dims", F.ceil(F.col("count") / CELL_PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (
        filed.join(parts, ["cell", "dims"])
        .withColumn("part", own)
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        at, held = None, []
        for *key, part, vec_id, copies, packed in rows:
            if key != at:
                if len(held) > 1:
                    yield from _compare(*at, held, cosine)
                at, held = key, []
            held.append((part, vec_id, copies, packed))
        if len(held) > 1:
            yield from _compare(*at, held, cosine)

    key = ["cell", "dims", "low", "high"]
    ready = dealt.repartition(*key).sortWithinPartitions(*key).select(*key, "part", "vec_id", "copies", "packed")
    found = checkpointed(map_rows(ready, compare, "vec_id long, links long, other long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    together = connected_components(found.where("vec_id <> other").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    per_group = (
        distinct.select(*keys, "first_id", "copies")
        .join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(together.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            *keys,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    rows = named.drop("embedding").join(per_group, keys, "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
