"""Whiten embeddings: project them on the leading components of their covariance, at unit variance.

Entries are first put on a grid of 1/256, so that sums are exact and equal
vectors are recognised. Each distinct grid vector then counts once in the fit,
so that many copies of one text don't turn the components. Means and the centred
covariance are gathered from partial sums of all partitions. Only that matrix,
whose size depends on the dimension alone, reaches Spark's driver, where its
leading eigenvectors are found: Householder reflections make it tridiagonal,
Sturm counts bracket the eigenvalues, and inverse iteration finds the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.components import checkpointed

#: Steps of the grid per unit.
STEPS = 256
#: Components to keep.
COMPONENTS = 4
#: Shares of the variance up to this one can't be told from rounding.
ROUNDING = 1e-10

_LONG = 1 << 63
#: Grid vectors that are centred and multiplied at a time.
_BLOCK = 4096


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections of the tridiagonal form of a symmetric matrix."""
    a = matrix.astype(float).copy()
    size = len(a)
    reflections = []
    for k in range(size - 2):
        v = np.zeros(size)
        v[k + 1 :] = a[k + 1 :, k]
        length = np.linalg.norm(v)
        if length:
            v[k + 1] += np.copysign(length, v[k + 1])
            v /= np.linalg.norm(v)
            p = a @ v
            p -= (v @ p) * v
            a -= 2 * (np.outer(v, p) + np.outer(p, v))
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each limit, by signs of the Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    q = diagonal[0] - limits
    below = (q < 0).astype(int)
    with np.errstate(over="ignore"):  # a huge term has the right sign, and that is all that counts
        for d, e in zip(diagonal[1:], off, strict=True):
            q = np.where(abs(q) < tiny, -tiny, q)
            q = d - limits - e * (e / q)
            below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.concatenate([[0], abs(off)]) + np.concatenate([abs(off), [0]])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    high += np.finfo(float).eps * abs(high)
    rank = len(diagonal) - 1 - np.arange(count)
    rounding = np.finfo(float).eps * np.maximum(abs(low), abs(high))
    while (high - low > rounding).any():
        middle = (low + high) / 2
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row swaps; pivots of zero count as ``least``."""
    n = len(diagonal)
    main, upper, second = diagonal - shift, np.append(off, 0.0), np.zeros(n)
    lower, x = off.copy(), right.copy()
    for i in range(n - 1):
        if abs(lower[i]) > abs(main[i]):
            main[i], lower[i] = lower[i], main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = lower[i] / (main[i] or least)
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        if i + 1 < n:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= second[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > least else least
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other in every step, as inverse iteration alone would return them alike.
    """
    size = len(matrix)
    diagonal, off, reflections = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, size))
    scale = max(abs(diagonal).max(), abs(off).max() if size > 1 else 0.0)
    least = np.finfo(float).eps * scale or 1.0
    rng = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            cluster = k
        x = rng.standard_normal(size)
        for _ in range(5):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), least)
            for other in vectors[cluster:] * 2:
                x -= (x @ other) * other
        vectors.append(x / np.linalg.norm(x))
    out = np.array(vectors)
    for v in reversed(reflections):
        out -= 2 * np.outer(out @ v, v)
    return values, out


def _grid(entries: list) -> np.ndarray | None:
    """The vector on the grid; entries outside the range of 64 bits take its ends. None if unusable."""
    if entries is None or None in entries:
        return None
    x = np.array(entries, float)
    if not np.isfinite(x).all():
        return None
    with np.errstate(over="ignore"):
        x = np.floor(x * STEPS)
    out = np.clip(x, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    out[x >= 2.0**63] = _LONG - 1
    return out


def _pack(x: np.ndarray) -> bytes:
    """The vector's bytes in the smallest integer type that holds all of its entries."""
    low, high = x.min(initial=0), x.max(initial=0)
    kind = next(t for t in ("i1", "i2", "i4", "i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return kind[1:].encode() + x.astype("<" + kind).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<i" + data[:1].decode(), offset=1).astype(np.int64)


def _blocks(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
    """Packed vectors as matrices of at most ``_BLOCK`` rows."""
    while block := [_unpack(packed) for (packed,) in islice(rows, _BLOCK)]:
        yield np.array(block)


@dataclass
class Whitening:
    """A fitted projection: its size is bounded by the vectors' dimension."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Rows of grid vectors, centred and projected, at unit variance."""
        return (_centred(x, self.n, self.sums) @ self.vectors.T) / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row, the exact squared distance from the mean, times n squared."""
        longest = self.n * float(abs(x.astype(float)).max()) + float(max(map(abs, self.sums)))
        if longest**2 * x.shape[1] < 2**62:
            d = self.n * x - np.array(self.sums, np.int64)
            return (d * d).sum(1).tolist()
        return [sum((self.n * c - s) ** 2 for c, s in zip(row, self.sums, strict=True)) for row in x.tolist()]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x`` less the mean; whole parts are subtracted as integers, so large means cost no digits."""
    whole = [s // n for s in sums]
    rest = np.array([(s - w * n) / n for s, w in zip(sums, whole, strict=True)])
    wide = max(map(abs, whole), default=0) >= 1 << 62 or np.abs(x.astype(float)).max(initial=0) >= 2**62
    shifted = x.astype(float) - np.array(whole, float) if wide else (x - np.array(whole, np.int64)).astype(float)
    return shifted - rest


def _fit_list(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Each distinct grid vector once, and the dimension: the most common one, the larger of equals."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (entries,) in rows:
            x = _grid(entries)
            if x is not None and len(x):
                yield len(x), _pack(x)

    packed = map_rows(vectors.select(F.col(column).cast("array<double>")), work, "size int, packed binary")
    # Grouping combines copies before the shuffle, so a vector that is repeated often is no hot key.
    distinct = checkpointed(packed.distinct())
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    return distinct.where(F.col("size") == size).select("packed"), size


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        n, total = 0, [0] * size
        for x in _blocks(rows):
            n += len(x)
            high, low = (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)
            total = [t + (int(h) << 32) + int(w) for t, h, w in zip(total, high, low, strict=True)]
        yield from ((i, n, str(t)) for i, t in enumerate(total))

    parts = map_rows(fit, work, "i int, n long, total string")
    whole = parts.groupBy("i").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("i").collect()
    return whole[0][1], [int(r[2]) for r in whole]


def _covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The centred covariance: each partition adds up its products, and Spark adds the partitions'."""
    size = len(sums)
    above = np.triu_indices(size)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros((size, size))
        for x in _blocks(rows):
            c = _centred(x, n, sums)
            total += c.T @ c
        if total.any():
            yield from enumerate(total[above].tolist())

    cells = map_rows(fit, work, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    out = np.zeros((size, size))
    for cell, total in cells.collect():
        out[above[0][cell], above[1][cell]] = out[above[1][cell], above[0][cell]] = total / n
    return out


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Fit components to the distinct grid vectors of ``column``; None without any usable vector.

    Components without variance beyond rounding are left out, as they can't be
    scaled to unit variance. ``identity_error`` is measured on the fitted vectors.
    """
    fit, size = _fit_list(vectors, column)
    if not size:
        return None
    n, sums = _sums(fit, size)
    covariance = _covariance(fit, n, sums)
    trace = float(np.trace(covariance))
    values, components = leading_eigenvectors(covariance, COMPONENTS)
    kept = values > ROUNDING * trace
    model = Whitening(n, sums, values[kept], components[kept], trace)
    k = len(model.values)
    if k:
        def work(rows: Iterator[tuple]) -> Iterator[tuple]:
            for x in _blocks(rows):
                yield from map(tuple, model.project(x).tolist())

        scores = map_rows(fit, work, ", ".join(f"w{i} double" for i in range(k)))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        found = scores.agg(*(F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs)).first()
        model.identity_error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    return model


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable row of ``vectors`` and component: its whitened value.

    Left out are vectors that are null or empty, hold null or non-finite entries,
    or have another length than most. Null and repeated keys are projected row by
    row, and other columns are ignored. ``deviation`` is exact.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        usable = ((vec_id, _grid(entries)) for vec_id, entries in rows if model is not None)
        usable = ((vec_id, x) for vec_id, x in usable if x is not None and len(x) == len(model.sums))
        while block := list(islice(usable, _BLOCK)):
            x = np.array([v for _, v in block])
            explained = (model.values / model.trace).tolist()
            for (vec_id, _), deviation, scores in zip(block, model.deviations(x), model.project(x).tolist(), strict=True):
                for i, (score, share) in enumerate(zip(scores, explained, strict=True)):
                    yield vec_id, i + 1, model.n, str(deviation), score, share, model.identity_error

    schema = (
        "vec_id long, component int, n long, deviation string, whitened double, explained double, identity_error double"
    )
    columns = vectors.select(F.col(key).cast("long"), F.col(column).cast("array<double>"))
    return map_rows(columns, work, schema).withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))
