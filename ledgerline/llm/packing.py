"""Pack token sequences under several limits at once.

A sequence holds a bounded number of tokens, of segments (pieces of
documents) and of loss-bearing tokens. Each task packs the documents of its
own partition as it reads them, so nothing is shuffled and only a small pool
of documents is held.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import word_tokenizer

COLUMNS = (
    "doc_id bigint, start bigint, length bigint, ids binary, loss_tokens bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class PackLimits:
    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    #: Documents that a task holds to choose from.
    pool: int = 256


class _Packer:
    def __init__(self, limits: PackLimits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.docs: list[tuple[int | None, bytes, int]] = []  # id, token ids, tokens without loss
        self.start = np.empty(0, np.int64)
        self.left = np.empty(0, np.int64)
        self.loss = np.empty(0, np.int64)

    def add(self, doc_id: int | None, ids: bytes, free: int) -> None:
        n = len(ids) // 4
        self.docs.append((doc_id, ids, free))
        self.start = np.append(self.start, 0)
        self.left = np.append(self.left, n)
        self.loss = np.append(self.loss, n - free)

    def _take(self, k: int, n: int, offset: int) -> tuple:
        """Cut the next ``n`` tokens from document ``k`` of the pool."""
        doc_id, ids, free = self.docs[k]
        start = int(self.start[k])
        loss = max(0, start + n - max(start, free))
        self.start[k] += n
        self.left[k] -= n
        self.loss[k] -= loss
        if not self.left[k]:
            del self.docs[k]
            keep = np.arange(len(self.left)) != k
            self.start, self.left, self.loss = self.start[keep], self.left[keep], self.loss[keep]
        return doc_id, start, n, ids[4 * start : 4 * (start + n)], loss, len(ids) // 4, self.next_id, offset

    def sequence(self, size: int) -> Iterator[tuple]:
        """Fill one sequence of ``size`` tokens. The document whose needs are
        most in line with the room left, by dot product, goes in next; if none
        fits whole, the longest is cut to fill the sequence."""
        room, full = np.array([size, self.limits.segments, self.limits.loss_tokens]), np.array(
            [self.limits.tokens, self.limits.segments, self.limits.loss_tokens]
        )
        while self.docs and room.min() > 0:
            fits = (self.left <= room[0]) & (self.loss <= room[2])
            if fits.any() and room[1] > 1:
                share = room / full**2
                k = int(np.argmax(np.where(fits, self.left * share[0] + share[1] + self.loss * share[2], -1)))
                n = int(self.left[k])
            else:
                k = int(np.argmax(self.left))
                free = max(0, self.docs[k][2] - int(self.start[k]))
                n = int(min(self.left[k], room[0], free + room[2]))
            piece = self._take(k, n, size - int(room[0]))
            room = room - [n, 1, piece[4]]
            yield piece
        self.next_id += 1

    def sequences(self, last: bool) -> Iterator[tuple]:
        """Sequences as long as the pool is full or, at the end, holds anything.
        What is left then goes into sequences of a power of two, which need no
        padding."""
        while self.docs:
            total = int(self.left.sum())
            many = len(self.docs) >= self.limits.pool or total >= self.limits.pool * self.limits.tokens
            if not (last or many):
                return
            yield from self.sequence(min(self.limits.tokens, 1 << (total.bit_length() - 1)))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, limits: PackLimits = PackLimits(), prompt: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id and text; other columns are ignored).

    A document is the ids of its text, then ``end_id``; NULL counts as empty. For
    instruction data ``prompt`` names a column whose ids come first and bear no loss. ``tokenizer`` is the path of
    a tokenizer file that every executor can read. Documents are cut where a
    sequence ends. Returns one row per piece: doc_id, start (its document's
    tokens before it), length, ids (little-endian unsigned 32-bit integers),
    loss_tokens, doc_tokens, sequence_id and offset in the sequence.

    Repeated rows are packed each on its own.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(prompt) if prompt else F.lit(""), F.lit("")).alias("prompt"), F.coalesce("text", F.lit("")).alias("text")
    )
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = word_tokenizer(tokenizer)
        p = _Packer(limits, TaskContext.get().partitionId() << 32)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, before, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                    ids = t.encode(before.as_py())
                    p.add(doc_id.as_py(), ids + t.encode(text.as_py()) + end, len(ids) // 4)
                    yield from p.sequences(last=False)
            yield from p.sequences(last=True)

        held: list[tuple] = []
        for piece in pieces():
            held.append(piece)
            if len(held) == 1000:
                yield _batch(held, names)
                held = []
        if held:
            yield _batch(held, names)

    return rows.mapInArrow(packed, COLUMNS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
