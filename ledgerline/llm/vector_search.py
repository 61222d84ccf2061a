"""Exact top-k search by inner product with segment statistics.

A vector is cut into segments. The means and deviations of two vectors'
segments bound their distance from below, and so their inner product from
above. Bounds over a few long segments discard most candidates, bounds over
many short ones more, and only what is left is scored exactly. Queries and
candidates meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segment counts from coarse to fine; vectors per block.
LEVELS, BLOCK = (4, 16), 4096


def _valid(vectors: DataFrame) -> DataFrame:
    """Ids and vectors without NULL, NaN or infinite components, or none at all."""
    v = F.col("vec").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vec")).where(
        F.coalesce(finite & (F.size("vec") > 0), F.lit(False))
    )


def _blocks(vectors: DataFrame, scale: float) -> DataFrame:
    """Vectors with floor(scale * x) as components, packed: one row for each
    block and number of components."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids, vec = part.column(0).to_numpy(zero_copy_only=False), part.column(1)
                flat, ends = vec.flatten().to_numpy(zero_copy_only=False), np.cumsum(vec.value_lengths().to_numpy())
                size = np.diff(ends, prepend=0)
                for d in np.unique(size):
                    own = np.flatnonzero(size == d)
                    x = np.floor(scale * flat[(ends[own] - d)[:, None] + np.arange(d)])
                    columns = [pa.array([int(d)]), pa.array([ids[own].astype("<i8").tobytes()]), pa.array([x.astype("<f8").tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["d", "ids", "x"])

    return vectors.mapInArrow(packed, "d bigint, ids binary, x binary")


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of segments, scaled so that the inner product of
    two rows bounds that of their vectors."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(1), p.std(1)], 1) * p.shape[1] ** 0.5 for p in parts], axis=1)


def top_of_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query ids, candidate ids and scores of each query's k best in a block;
    ties go to the smaller id, and a query's own row takes no part."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    first = np.arange(min(len(ids), 64 * k))
    scores = np.where(ids[first] == q_ids[:, None], -np.inf, q @ x[first].T)
    # The k-th best of the first candidates; no result scores less.
    floor = np.sort(scores, axis=1)[:, -k] if len(first) >= k else np.full(len(q), -np.inf)
    open_ = ids != q_ids[:, None]
    slack = 1e-9 * (np.abs(q).max(initial=1) * np.abs(x).max(initial=1) * x.shape[1]) + 1e-6
    for segments in LEVELS:
        if not open_.any():
            break
        rows = np.flatnonzero(open_.any(axis=0))
        bound = _statistics(q, segments) @ _statistics(x[rows], segments).T
        open_[:, rows] &= bound + slack >= floor[:, None]
    out = []
    for i in range(len(q)):
        at = np.flatnonzero(open_[i])
        s = x[at] @ q[i]
        best = np.argsort(-s, kind="stable")[:k]
        out.append((np.full(len(best), q_ids[i]), ids[at[best]], s[best].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each
    row of ``queries`` (both vec_id and vec).

    Components are floor(``scale`` * x), so scores are exact integers (below
    2^53). Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id, rows with a query's own id are no candidates for it, and
    fewer than ``k`` candidates are all returned. Vectors that are NULL, empty
    or hold NULL, NaN or infinite components take no part; those of another
    length are not compared.
    """
    rows = _blocks(_valid(vectors), scale)
    wanted = _valid(queries)
    groups = max(1, -(-wanted.count() // 1024))
    asked = _blocks(wanted.repartition(groups, F.xxhash64("vec_id")), scale)
    asked = asked.select("d", F.col("ids").alias("q_ids"), F.col("x").alias("q"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                d, ids, x, q_ids, q = (batch.column(c)[row].as_py() for c in ("d", "ids", "x", "q_ids", "q"))
                as_rows = lambda b: np.frombuffer(b, "<f8").reshape(-1, d)
                found = top_of_block(np.frombuffer(q_ids, "<i8"), as_rows(q), np.frombuffer(ids, "<i8"), as_rows(x), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    # Blocks are dealt over tasks by number, and each task gets all queries.
    tasks = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(tasks))).repartition(tasks, "d", "part")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long")))
    spread = asked.withColumn("part", parts).repartition(tasks, "d", "part")
    pairs = dealt.join(spread, ["d", "part"]).select("d", "ids", "x", "q_ids", "q")
    best = pairs.mapInArrow(scored, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
