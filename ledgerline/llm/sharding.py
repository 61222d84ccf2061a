"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. All
documents start in one shard; a shard over the byte limit splits on its next
bit, and only that one, until each fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.workspace import discard, materialize

#: Hashes have 60 bits; one pass over the documents counts this many of them.
STEP, BITS = 12, 60
#: Begins the names of shards' folders, so that readers take them for text.
FOLDER = "bits-"


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS).alias("hash")


def _splits(counted: DataFrame, max_bytes: int) -> DataFrame:
    """The shallowest fitting ancestor of each counted bucket.

    ``counted`` has bucket, the hash's bits so far, and bytes. Sums only
    shrink with depth, so the shallowest ancestor that fits is the shard at
    which splitting stops. ``depth`` is NULL where even the bucket is too
    large."""
    levels = counted.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(STEP)))).withColumn(
        "shard", F.expr(f"shiftright(bucket, {STEP} - depth)")
    )
    base = F.shiftright("bucket", STEP)
    total = F.sum("bytes").over(Window.partitionBy(base, "depth", "shard"))
    fits = levels.withColumn("shard_bytes", total).withColumn("fits", F.col("shard_bytes") <= max_bytes)
    first = F.min(F.when(F.col("fits"), F.struct("depth", "shard", "shard_bytes")))
    return fits.groupBy("bucket").agg(first.alias("leaf"), F.max("bytes").alias("bucket_bytes"))


def _directories(sized: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directories from hash prefixes to shards: the hash's bits left after the
    prefix, and a table of bucket (the prefix), bits (the shard's) and shard_bytes.

    ``bits`` is NULL where a bucket is too large; the next directory splits it."""
    found, rest = [], sized
    for left in range(BITS - STEP, -1, -STEP):
        bucket = F.shiftright("hash", left)
        counted = rest.groupBy(bucket.alias("bucket")).agg(F.sum("bytes").alias("bytes"))
        leaf = F.col("leaf")
        if left == 0:
            whole = F.struct(F.lit(STEP).alias("depth"), F.col("bucket").alias("shard"), F.col("bucket_bytes").alias("shard_bytes"))
            leaf = F.coalesce(leaf, whole)
        splits = _splits(counted, max_bytes).select("bucket", leaf.alias("leaf"))
        bits = F.expr(f"right(lpad(bin(leaf.shard), {BITS}, '0'), {BITS - STEP - left} + leaf.depth)")
        directory = materialize(splits.select("bucket", bits.alias("bits"), "leaf.shard_bytes"), "directory")
        found.append((left, directory))
        large = directory.where("bits is null").select("bucket")
        if large.isEmpty():
            break
        rest = rest.join(large, bucket == F.col("bucket"), "left_semi")
    return found


def _placed(rows: DataFrame, directories: list[tuple[int, DataFrame]]) -> DataFrame:
    """``rows`` (hash and others) with the bits and shard_bytes of their shards."""
    out, rest = None, rows
    for left, directory in directories:
        # The first directory has at most 4096 rows, one for each prefix of STEP bits.
        table = F.broadcast(directory) if out is None else directory
        joined = rest.join(table, F.shiftright("hash", left) == F.col("bucket")).drop("bucket")
        found = joined.where("bits is not null")
        out = found if out is None else out.unionByName(found)
        rest = joined.where("bits is null").drop("bits", "shard_bytes")
    return out


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text): doc_id, bytes (of
    the text, 0 if NULL), shard (its hash prefix as a string of bits, empty
    for a single shard) and shard_bytes.

    A shard exceeds the limit only where its rows cannot be told apart by
    hash: one text larger than the limit, or rows equal in id and text. An
    empty table has no shards; columns other than doc_id and text have no effect.
    """
    sized = materialize(docs.select("doc_id", _bytes(), _hash()), "sizes")
    return _placed(sized, _directories(sized, max_bytes)).select("doc_id", "bytes", F.col("bits").alias("shard"), "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Write ``docs`` to ``path`` with one folder for each shard, and return the
    columns of :func:`assign_shards` as read back from there.

    Every row is written once with all its columns, also if its id is NULL or
    repeated. The folders are named by the column ``shard``, or ``shard_`` where
    ``docs`` has a column of that name. Texts are shuffled once, to their shards.
    """
    spark, name = docs.sparkSession, "shard"
    while name in [c.lower() for c in docs.columns]:
        name += "_"
    sized = materialize(docs.select(_bytes(), _hash()), "sizes")
    placed = _placed(docs.select(F.struct("*").alias("row"), _hash()), _directories(sized, max_bytes))
    discard(sized)
    rows = placed.select("row.*", F.concat(F.lit(FOLDER), "bits").alias(name))
    rows.repartition(name).write.partitionBy(name).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    shard = F.substring(name, len(FOLDER) + 1, BITS).alias("shard")
    return written.select("doc_id", _bytes(), shard).withColumn("shard_bytes", F.sum("bytes").over(Window.partitionBy("shard")))
