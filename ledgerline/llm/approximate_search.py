"""Approximate nearest neighbours by inner product with cross-polytope hashing.

Vectors are lengthened to one common length by a further component, which keeps
the order of their inner products with a query. A pseudo-rotation, made of
random signs and fast Hadamard transforms, turns them, and the axis to which a
vector then lies nearest, with its sign, is its bucket. Each table has a
rotation of its own. A query probes the buckets that promise most of its
neighbours in every table; all it collects there is scored exactly.

The index is dealt by hash, not by bucket, so that a bucket with a large share of
all vectors is spread like any other. Queries and candidates meet in the cells of
a grid, each with a bounded part of both.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hash tables, and the share of a query's neighbours that its probes of one
#: table are to reach. On random vectors two tables together reach about 97%.
TABLES, SHARE = 2, 0.85

#: Candidates and queries that are scored at a time, and that a cell holds at most.
CANDIDATES, QUERIES = 8192, 1024
CELL = 32_768


def _usable(rows: DataFrame) -> DataFrame:
    """vec_id, vec and a 96-bit hash of vec (h1, h2) of the rows that have an id
    and a vector other than zero with finite components only."""
    v = F.col("vec").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = finite & F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vec")).where(F.coalesce(valid, F.lit(False)))
    return rows.withColumns({"h1": F.xxhash64("vec"), "h2": F.hash("vec")})


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """The rows of ``x``, filled up with zeros to a power of two, after three
    rounds of random signs and a Hadamard transform; lengths stay the same."""
    signs = np.random.default_rng(seed)
    width = 1 << (x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), width))
    out[:, : x.shape[1]] = x
    for _ in range(3):
        out = out * signs.choice([-1.0, 1.0], width) / math.sqrt(width)
        half = 1
        while half < width:
            pair = out.reshape(len(x), -1, 2, half)
            out = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
    return out


def _upper_tail(z: np.ndarray) -> np.ndarray:
    """How often a normal variable exceeds ``z``, to within a few percent."""
    tail = 0.5 * np.exp(-0.717 * np.abs(z) - 0.416 * z * z)
    return np.where(z > 0, tail, 1 - tail)


def _cut(share: float) -> float:
    """The number of deviations that a share of normal variables exceeds."""
    low, high = -9.0, 40.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if _upper_tail(np.array(mid)) > share else (low, mid)
    return low


def probes(turned: np.ndarray, sizes: np.ndarray, peak: float, d: int, cut: float, k: int, share: float) -> np.ndarray:
    """Which buckets each query visits, best first, until it has met ``share``
    of the neighbours to expect and at least ``k`` candidates.

    ``turned`` holds rotated unit queries, ``sizes`` the candidates in each
    bucket and ``peak`` their mean component along the bucket's axis. What
    lies in a bucket scores about normally around the query's own component.
    """
    stretch = turned.shape[1] / d
    mean = np.concatenate([turned, -turned], axis=1) * peak * stretch
    spread = math.sqrt(max(1 - peak * peak * stretch, 1e-6) / d)
    chance = _upper_tail((cut / math.sqrt(d) - mean) / spread)
    order = np.argsort(-chance, axis=1, kind="stable")
    found = np.take_along_axis(chance * sizes, order, 1)
    before = np.cumsum(found, axis=1) - found
    met = np.cumsum(sizes[order], axis=1) - sizes[order]
    visit = np.zeros(chance.shape, bool)
    np.put_along_axis(visit, order, (before < share * found.sum(1, keepdims=True)) | (met < k), 1)
    return visit


def nearest_in_block(q: np.ndarray, ids: np.ndarray, x: np.ndarray, longest: float, cut: float, k: int, tables: int, share: float):
    """Query numbers, candidate ids and scores of the ``k`` best candidates that
    each query finds in a block; ties go to the smaller id."""
    d = x.shape[1]
    rest = np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))
    unit = np.concatenate([x, rest[:, None]], axis=1) / longest
    asked = np.concatenate([q / np.sqrt((q * q).sum(1))[:, None], np.zeros((len(q), 1))], axis=1)
    scores = np.full((len(q), len(x)), -np.inf)
    for table in range(tables):
        turned = rotated(unit, table)
        axis = np.abs(turned).argmax(1)
        top = turned[np.arange(len(x)), axis]
        bucket = axis + turned.shape[1] * (top < 0)
        sizes = np.bincount(bucket, minlength=2 * turned.shape[1])
        visit = probes(rotated(asked, table), sizes, float(np.abs(top).mean()), d, cut, k, share)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(sizes)[:-1])
        for b in np.flatnonzero(sizes):
            who = np.flatnonzero(visit[:, b])
            if len(who):
                scores[np.ix_(who, members[b])] = q[who] @ x[members[b]].T
    queries, found, exact = [], [], []
    kth = np.partition(scores, -k, axis=1)[:, -k] if len(x) > k else np.full(len(q), -np.inf)
    slack = 1e-12 * np.abs(q).sum(1) * np.abs(x).max()
    for i in range(len(q)):
        at = np.flatnonzero((scores[i] >= kth[i] - slack[i]) & (scores[i] > -np.inf))
        s = (x[at] * q[i]).sum(1)
        best = np.lexsort((ids[at], -s))[:k]
        queries.append(np.full(len(best), i))
        found.append(ids[at[best]])
        exact.append(s[best])
    return np.concatenate(queries), np.concatenate(found), np.concatenate(exact)


def _by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors for each number of components."""
    rows = rows.combine_chunks()
    ids, vec = rows["vec_id"].to_numpy(), pc.list_value_length(rows["vec"]).to_numpy()
    flat, start = pc.list_flatten(rows["vec"]).to_numpy(), np.cumsum(vec) - vec
    own = {int(d): np.flatnonzero(vec == d) for d in np.unique(vec)}
    return {d: (ids[at], flat[start[at][:, None] + np.arange(d)]) for d, at in own.items()}


def nearest_found(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, share: float = SHARE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product that the
    tables find for each row of ``queries`` (both vec_id and vec).

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. Rows with a query's own id
    are no candidates for it, and where no more than ``k`` are left, all are
    returned. Rows without an id and vectors that are NULL, empty, zero or hold
    NULL, NaN or infinite components take no part; those of another length
    are not compared. Repeated rows count once. Other columns are ignored, and
    an empty table gives an empty result.

    Of equal vectors only the k + 1 with the smallest ids can be in a result, so
    only those are kept, and equal queries are answered once.
    """
    rows, wanted = _usable(vectors), _usable(queries)
    same = Window.partitionBy("h1", "h2").orderBy("vec_id")
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, b: a + b * b))
    n, longest = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    first = rows.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    index = first.dropDuplicates(["h1", "h2", "vec_id"])
    distinct = wanted.withColumn("copy", F.row_number().over(same)).where("copy = 1")
    asked = wanted.count()

    # The grid has cells for all cores and for all rows; the longer side gets more parts.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    high = max(-(-n // CELL), round(math.sqrt(2 * cores * n / max(asked, 1))), 1)
    wide = max(-(-asked // CELL), -(-2 * cores // high))
    cut = _cut(min(1.0, (k + 1) / max(n, 1)))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.select("vec_id", "vec", part.alias(own), every.alias(other)).repartition(high * wide, "row", "column")

    def scored(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        index = _by_length(candidates)
        for d, (q_ids, q) in _by_length(asking).items():
            ids, x = index.get(d, (q_ids[:0], q[:0]))
            for c in range(0, len(ids), CANDIDATES):
                block, block_ids = x[c : c + CANDIDATES], ids[c : c + CANDIDATES]
                for r in range(0, len(q), QUERIES):
                    i, found, score = nearest_in_block(q[r : r + QUERIES], block_ids, block, longest, cut, k + 1, tables, share)
                    out.append((q_ids[r + i], found, score))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["asked", "vec_id", "score"])

    left = dealt(index, "row", high, "column", wide).groupBy("row", "column")
    right = dealt(distinct, "column", wide, "row", high).groupBy("row", "column")
    best = left.cogroup(right).applyInArrow(scored, "asked bigint, vec_id bigint, score double")

    order = Window.partitionBy("asked").orderBy(F.col("score").desc(), "vec_id")
    top = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = top.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    keys = distinct.select("h1", "h2", F.col("vec_id").alias("asked"))
    members = wanted.select("h1", "h2", F.col("vec_id").alias("query_id")).distinct()
    answers = members.join(keys.join(lists, "asked"), ["h1", "h2"])
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", "f.score"
    )
