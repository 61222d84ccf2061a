"""Mix sources to target weights without sorting documents.

Every document has a fixed hash. A source's share of its words is taken by
keeping the documents whose hash lies below a threshold. The threshold comes
from a histogram of words by hash bucket: the bucket in which the budget runs
out is the only one that is split further, until it holds one hash value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import words
from ledgerline.plans.workspace import materialize

#: Hashes have 63 bits; each histogram splits a bucket by this many of them.
STEP, BITS = 9, 63


def in_order(sources: DataFrame) -> DataFrame:
    """Adds ``place``, the position of each source by code point, NULL last.

    The sources are range-partitioned and numbered in each partition; only
    the partitions' row counts are summed in one place.
    """
    placed = materialize(
        sources.orderBy(F.col("source").asc_nulls_last()).withColumn("_id", F.monotonically_increasing_id()),
        "sources",
    )
    part = F.shiftright("_id", 33)
    counts = placed.groupBy(part.alias("_part")).count()
    before = counts.select(
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before")
    )
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return (
        placed.withColumn("_part", part)
        .join(before, "_part")
        .withColumn("place", F.col("_before") + local)
        .drop("_part", "_id", "_before")
    )


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target: ``share`` of all words divided by weight, none
    above ``most`` times its own words; what is cut off is shared again by
    weight among the others. ``sources`` has source and source_size."""
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    s = materialize(in_order(sources).withColumn("weight", weight).drop("place"), "weights")
    budget = share * (s.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = cap <= F.col("weight") * level
        fixed, free, n = s.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))
        ).first()
        if n == full or not free:
            return s.withColumn("target", F.least(cap, F.col("weight") * level) if free else cap)
        level, full = (budget - (fixed or 0.0)) / free, n


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source of ``wanted`` (source, rest), the hash below which its
    documents have about ``rest`` words; ``sized`` has source, size, hash."""
    open_ = wanted.select(
        F.col("source").alias("s"), F.col("rest").cast("double").alias("rest"), F.lit(0).cast("long").alias("prefix")
    )
    done = None
    for left in range(BITS - STEP, -1, -STEP):
        inside = sized.join(
            open_,
            F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("hash", left + STEP) == F.col("prefix")),
        )
        buckets = inside.groupBy("s", "rest", F.shiftright("hash", left).alias("bucket")).agg(
            F.sum("size").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        upto = F.sum("n").over(Window.partitionBy("s").orderBy("bucket"))
        edge = materialize(
            buckets.withColumn("before", upto - F.col("n")).where(
                (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("n"))
            ),
            "edges",
        )
        over = F.col("rest") - F.col("before")
        single = F.col("low") == F.col("high")
        # The last hash value goes whole to the nearer side of the target.
        found = edge.where(single).select(
            "s", (F.col("low") + F.when(2 * over >= F.col("n"), 1).otherwise(0)).alias("below")
        )
        done = found if done is None else done.unionByName(found)
        open_ = edge.where(~single).select("s", over.alias("rest"), F.col("bucket").alias("prefix"))
        if open_.isEmpty():
            break
    return done


def _hash() -> Column:
    """Decides, with its source's threshold, whether a document is taken."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def _plan(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """For each source (``s``): source_size, target, how often all of it is
    taken (``whole``), and the hash ``below`` which documents are taken once
    more."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = materialize(
        targets(sources, weights, share, most)
        .withColumn("whole", whole.cast("long"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "targets",
    )
    cuts = thresholds(sized.where("size > 0"), goals.where("rest > 0"))
    return goals.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "source_size", "target", "whole", F.coalesce("below", F.lit(0)).alias("below")
    )


def _sized(docs: DataFrame) -> DataFrame:
    size = F.size(words(F.col("text"))).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size"), _hash().alias("hash")), "sizes")


def mix(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    One row per input row: doc_id, source, size (words; 0 for a NULL text),
    source_size, target, copies, taken = copies * size. Sources in order of
    code point (NULL last) get ``weights`` in turn. Whole documents are
    taken, so a source misses its target by half a document at most. Rows
    equal in id and text share a hash and are taken or left together. The
    result depends on the rows alone, so reruns agree.
    """
    sized = _sized(docs)
    plan = _plan(sized, weights, share, most)
    copies = F.col("whole") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def mixed(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The documents of the mix with all their columns, each as many times as
    :func:`mix` takes it."""
    plan = _plan(_sized(docs), weights, share, most)
    rows = docs.select(F.struct("*").alias("_row"), _hash().alias("_hash"))
    joined = rows.join(plan, F.col("_row.source").eqNullSafe(F.col("s")))
    copies = F.col("whole") + F.when(F.col("_hash") < F.col("below"), 1).otherwise(0)
    return joined.select("_row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("_row.*")
