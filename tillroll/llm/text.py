"""Words and word shingles as numpy arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), 95, *range(128, 256)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_BASE_INVERSE, 1 << 16)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = 1 << n.bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of slices of ``data`` (bytes); equal slices have equal hashes wherever they lie."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _Powers.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def words(text: str | None) -> np.ndarray:
    """Hashes of the text's lower-cased words (runs of letters, digits and underscores)."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    return slice_hashes(data, edges[::2], edges[1::2])


def shingles(word_hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle of all its words."""
    n = len(word_hashes)
    if not n:
        return np.empty(0, np.uint64)
    width = min(size, n)
    out = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + word_hashes[k : n - width + 1 + k]
    return mix(out + np.uint64(width))


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Tell repeats apart: the k-th occurrence of a value gets a hash of (value, k)."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    repeat = np.concatenate(([False], ranked[1:] == ranked[:-1])) if len(hashes) else np.empty(0, bool)
    if not repeat.any():
        return hashes
    index = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(repeat, 0, index))
    out = hashes.copy()
    count = (index - first).astype(np.uint64)
    later = order[repeat]
    out[later] = mix(hashes[later] + count[repeat] * np.uint64(_BASE))
    return out
