"""Stretches of text that repeat with a period, found while words are appended.

Every completed block of 2^e words at a multiple of 2^e gets a catcher. It waits
for its own words to come again 2 * 2^e - 1 to 4 * 2^e - 2 words later, so each
appended word has its last 2^e words compared with two catchers of each size.
The first half of a square of period p always holds a block for that distance.
From a catch the comparison goes on back and forward, and where it covers a whole
period, the words form a square. Squares of one period that touch are one run.

Comparisons use 64-bit fingerprints of 2^e words, each made of two of the size
below, so a text of n words takes about n log n steps.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: The shortest run reported, and the words that catchers take in at a time.
SHORTEST, PIECE = 12, 200_000


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of pairs of fingerprints."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0x94D049BB133111EB)


class Catchers:
    """Finds all squares in a growing sequence of word numbers.

    :meth:`append` takes any number of words at a time. It returns the runs, as
    rows of start, end (exclusive) and period, that the new words begin or
    lengthen; :meth:`runs` returns all of them so far. Memory is 8 log2(n) bytes
    a word.
    """

    def __init__(self) -> None:
        self._prints = [np.empty(0, np.uint64)]
        # Equal stretches (period, start, end): words start..end-1 equal those a period later.
        self._stretches = np.empty((0, 3), np.int64)

    def append(self, words: np.ndarray) -> np.ndarray:
        before = len(self._prints[0])
        n = before + len(words)
        fresh = _mixed(words.astype(np.uint64), words.astype(np.uint64))
        self._prints[0] = np.concatenate([self._prints[0], fresh])
        caught = []
        level = 0
        while 2 ** (level + 2) - 2 <= n:  # the shortest square that blocks of this size catch
            known = before
            if level:
                below = self._prints[level - 1]
                if level == len(self._prints):
                    self._prints.append(np.empty(0, np.uint64))
                known = len(self._prints[level])
                half = 1 << (level - 1)
                self._prints[level] = np.concatenate(
                    [self._prints[level], _mixed(below[known : len(below) - half], below[known + half :])]
                )
            caught.append(self._caught(level, known))
            level += 1
        period, start, end = self._stretches.T
        open_ = end + period == before
        going_on = self._forward(period[open_], end[open_], level)
        self._stretches[open_, 2] = going_on
        self._stretches = _merged(np.concatenate([self._stretches, *map(self._extended, range(level), caught)]))
        runs = self.runs()
        return runs[runs[:, 1] > before]

    def _caught(self, level: int, first: int) -> np.ndarray:
        """Period, start and end of blocks that recur in windows from ``first``
        on, with blocks of one period that follow each other put together."""
        size, prints = 1 << level, self._prints[level]
        at = np.arange(first, len(prints))
        block = (at - 2 * size + 1) // size
        hits = []
        for b in (block, block - 1):
            start = np.maximum(b, 0) * size
            hit = np.flatnonzero((prints[start] == prints[first:]) & (b >= 0))
            hits.append(np.stack([at[hit] - start[hit], start[hit]], axis=1))
        found = np.concatenate(hits)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        return _merged(np.column_stack([found, found[:, 1] + size]), ordered=True)

    def _extended(self, level: int, found: np.ndarray) -> np.ndarray:
        """Stretches with the equal words before and after them; one made of
        blocks lacks less than a block on either side."""
        period, start, end = found.T
        for lower in range(level - 1, -1, -1):
            prints = self._prints[lower]
            back = start - (1 << lower)
            at = np.maximum(back, 0)
            same = prints[at] == prints[np.minimum(at + period, len(prints) - 1)]
            start = np.where(same & (back >= 0), back, start)
        return np.stack([period, start, self._forward(period, end, level)], axis=1)

    def _forward(self, period: np.ndarray, end: np.ndarray, levels: int) -> np.ndarray:
        """The ends of stretches moved on over the equal words behind them."""
        for lower in range(levels - 1, -1, -1):
            prints = self._prints[lower]
            ahead = end + period
            same = prints[np.minimum(end, len(prints) - 1)] == prints[np.minimum(ahead, len(prints) - 1)]
            end = np.where(same & (ahead < len(prints)), end + (1 << lower), end)
        return end

    def runs(self) -> np.ndarray:
        """Start, end and smallest period of every run so far, by start and period."""
        period, start, end = self._stretches.T
        square = end - start >= period
        found = np.stack([start, end + period, period], axis=1)[square]
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        # The same stretch also recurs at multiples of its period.
        repeated = np.zeros(len(found), bool)
        repeated[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        found = found[~repeated]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def _merged(stretches: np.ndarray, ordered: bool = False) -> np.ndarray:
    """Stretches of equal period that overlap or touch, put together."""
    if len(stretches) < 2:
        return stretches
    if not ordered:
        stretches = stretches[np.lexsort((stretches[:, 1], stretches[:, 0]))]
    period, start, end = stretches.T
    # Ends only grow within a period, once each period is lifted above the last.
    lift = np.cumsum(np.concatenate([[0], period[1:] != period[:-1]])) * (end.max() + 1)
    reach = np.maximum.accumulate(end + lift) - lift
    new = np.ones(len(period), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return np.stack([period[first], start[first], reach[np.append(first[1:], len(period)) - 1]], axis=1)


def runs_of_texts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, found in one pass over all of them. A word of its
    own behind each text keeps runs from crossing the border."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    own = [np.array([-1 - i]) for i in range(len(texts))]
    catchers = Catchers()
    catchers.append(np.concatenate([part for pair in zip(texts, own) for part in pair]))
    found = catchers.runs()
    at = np.searchsorted(starts, found[:, 0], side="right") - 1
    found = found - np.stack([starts[at], starts[at], np.zeros(len(at), np.int64)], axis=1)
    return np.split(found, np.searchsorted(at, np.arange(1, len(texts))))


def dropped(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run behind its first period."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, runs[:, 0] + runs[:, 2], 1)
    np.add.at(step, runs[:, 1], -1)
    return np.cumsum(step)[:n] > 0


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The periodic runs of every document and its text without the repeats.

    A run is a stretch of at least ``shortest`` words and two periods that no
    neighbouring word extends; its period is the smallest one. Returns for each
    row of ``docs`` doc_id, runs (array of start, length and period in words, by
    start, then period) and collapsed: the words joined by single spaces,
    without those behind the first period of a run. A NULL or empty text has no
    runs and an empty collapsed text. Rows may repeat, texts may be of any
    length, other columns are ignored, and an empty table gives an empty result.
    """
    schema = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece, room = [], PIECE
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = WORD.findall(text.as_py() or "")
                if piece and len(words) > room:
                    yield collapsed(piece)
                    piece, room = [], PIECE
                piece.append((doc_id, words))
                room -= len(words)
            if piece:
                yield collapsed(piece)

    def collapsed(piece: list[tuple[int | None, list[str]]]) -> pa.RecordBatch:
        number = defaultdict(count().__next__)
        texts = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for _, words in piece]
        runs, kept = [], []
        for (_, words), all_runs in zip(piece, runs_of_texts(texts)):
            own = all_runs[all_runs[:, 1] - all_runs[:, 0] >= shortest]
            if len(own):
                words = [w for w, gone in zip(words, dropped(own, len(words))) if not gone]
            runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()])
            kept.append(" ".join(words))
        ids = pa.array([doc_id for doc_id, _ in piece], pa.int64())
        return pa.RecordBatch.from_arrays([ids, pa.array(runs, runs_type), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(found, schema)
