"""Pack tokenized documents into training sequences of several context sizes.

Documents are routed to the shortest context that holds them. Every context
size is packed on its own, gaps in long windows are filled with whole pieces
from shorter ones, and the piece that meets a window's end is cut there, so a
window is always full. What a task has left at its end goes into sequences
whose lengths are powers of two, which need no padding either.

Each task packs the documents it reads. Nothing is shuffled, and sequence
numbers carry the task's partition number, so they never clash.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows

CONTEXTS = (128, 256, 512, 1024)
#: Tokens in a step group: every group holds as many, whatever its context size.
STEP_TOKENS = 8192
#: Tokens a task gathers before it packs them.
BUFFER_TOKENS = 2_000_000
END_OF_DOCUMENT = 0

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context int, step_id long"
)
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from text to token ids for a ``tokenizers`` JSON file.

    A byte-level vocabulary whose ids follow its merge order is run by
    ``tiktoken``, which gives the same ids several times faster. Any other file
    is run by ``tokenizers`` itself, and so are texts that ``tiktoken`` refuses,
    such as those with very long white space.
    """
    from tokenizers import Tokenizer

    @cache
    def tokenizer() -> Tokenizer:
        return Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        return tokenizer().encode(text, add_special_tokens=False).ids

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    vocab, added = model.get("vocab", {}), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    symbols = _byte_symbols()
    ordered = [vocab[a + b] for a, b in merges] if model.get("type") == "BPE" else []
    plain = (
        before.get("type") == "ByteLevel"
        and not before.get("add_prefix_space")
        and before.get("use_regex", True)
        and not spec.get("normalizer")
        and ordered
        and all(x < y for x, y in zip(ordered, ordered[1:], strict=False))
        and all(vocab.get(c, ordered[0]) < ordered[0] for c in symbols)
    )
    if not plain:
        return encode
    import tiktoken

    ranks = {bytes(symbols[c] for c in t): i for t, i in vocab.items() if t not in added}
    encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def fast(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return encode(text)

    return fast


class _Pool:
    """Waiting pieces by length."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[tuple]] = defaultdict(list)
        self.lengths: list[int] = []

    def add(self, piece: tuple) -> None:
        n = len(piece[2])
        if not self.by_length[n]:
            insort(self.lengths, n)
        self.by_length[n].append(piece)

    def take(self, at: int) -> tuple:
        """A piece of the length that stands at index ``at``."""
        n = self.lengths[at]
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths.pop(at)
        return piece

    def fitting(self, room: int) -> int:
        """Index of the longest length within ``room``, or -1."""
        return bisect_right(self.lengths, room) - 1


class Packer:
    """Packs one task's documents; ``add`` and ``finish`` yield pieces with their places.

    A piece is (doc_id, start, ids, doc_tokens).
    """

    def __init__(self, first_id: int, contexts: tuple[int, ...] = CONTEXTS) -> None:
        self.next_id, self.first_id = first_id, first_id
        self.contexts = sorted(contexts)
        self.pool = _Pool()
        self.waiting = 0
        self.filled: dict[int, int] = defaultdict(int)

    def _place(self, pieces: list[tuple], size: int) -> Iterator[tuple]:
        """Write one sequence and give it to the open step group of its context size."""
        group = self.filled[size] // STEP_TOKENS
        self.filled[size] += size
        step = self.first_id + group * 2048 + size.bit_length()
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset, size, step
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        largest, total = self.contexts[-1], len(ids)
        whole = total - total % largest
        for at in range(0, whole, largest):
            yield from self._place([(doc_id, at, ids[at : at + largest], total)], largest)
        if whole < total:
            self.pool.add((doc_id, whole, ids[whole:].copy(), total))
            self.waiting += total - whole
        if self.waiting >= BUFFER_TOKENS:
            yield from self._pack()

    def _pack(self, last: bool = False) -> Iterator[tuple]:
        """Fill windows, longest context first, while the pool can fill one.

        The ``last`` time, shorter pieces also complete each context's open step group.
        """
        for i in reversed(range(len(self.contexts))):
            size, shorter = self.contexts[i], self.contexts[i - 1] if i else 0
            while self.waiting >= size and (
                self.pool.lengths[-1] > shorter or (last and self.filled[size] % STEP_TOKENS)
            ):
                yield from self._fill(size)

    def _fill(self, size: int) -> Iterator[tuple]:
        pieces, room = [], size
        while room:
            at = self.pool.fitting(room)
            doc_id, start, ids, total = self.pool.take(max(at, 0))
            if len(ids) > room:
                self.pool.add((doc_id, start + room, ids[room:], total))
                ids = ids[:room]
            pieces.append((doc_id, start, ids, total))
            room -= len(ids)
        self.waiting -= size
        yield from self._place(pieces, size)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(last=True)
        while self.waiting:
            yield from self._fill(min(1 << (self.waiting.bit_length() - 1), self.contexts[-1]))


def pack_documents(docs: DataFrame, tokenizer_path: str, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of the given context sizes.

    ``contexts`` are powers of two. Every document is its token ids and one end
    token; a null or empty text is the end token alone. Repeated and null
    doc_ids are packed like any other row, and other columns are ignored.

    Returns one row per piece: the document's doc_id and token count, where the
    piece starts in it, its ids (little-endian unsigned 32-bit), its sequence
    and offset there, the sequence's context size, and the step group, whose
    sequences have one context size and ``STEP_TOKENS`` tokens together.
    """
    if any(c & (c - 1) for c in contexts):
        raise ValueError("context sizes must be powers of two")

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = load_encoder(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 36, contexts)
        for doc_id, text in rows:
            ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
            yield from packer.add(doc_id, ids)
        yield from packer.finish()

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), work, PIECES)
