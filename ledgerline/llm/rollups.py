"""Token totals kept up to date by signed changes.

Each batch of changes is summed on its own and written under its batch id.
Totals are the sum of all batches, so inserts, deletes and revised counts only
add numbers, and a batch that is applied again replaces itself. Old batches are
merged into one from time to time, so that reading stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import word_tokenizer
from ledgerline.sources.partitions import finish_replacement, partitions_of, read_if_there, replace_partitions

KEYS = ("source", "lang", "tokenizer")
#: ``merged`` is the highest of the batches that a row sums up, NULL for a row of one batch.
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, merged bigint, batch bigint"
BATCH = ("batch",)


def count_tokens(docs: DataFrame, path: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (``version``) and tokens of every row of
    ``docs``, with the tokenizer file at ``path``. A NULL text has none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = word_tokenizer(path)
        for batch in batches:
            n = [len(t.encode(x.as_py() or "")) // 4 for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
    counts = rows.mapInArrow(counted, "doc_id bigint, source string, lang string, tokens bigint")
    return counts.withColumn("tokenizer", F.lit(version))


def apply_batch(changes: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch of changes to the totals at ``path``.

    ``changes`` has ``before`` and ``after``, structs of source, lang,
    tokenizer and tokens: an insert has no before, a delete no after, and a
    revision has both, also where the source or tokenizer changes. Applying a
    ``batch_id`` again replaces what it added, so retries never count twice; once
    merged, it is final and applying it changes nothing. What is replaced stays
    until the new sums are complete.
    """
    spark = changes.sparkSession
    finish_replacement(spark, path, BATCH)
    if read_if_there(spark, path) is not None and not _batches(spark, path).where(F.col("merged") >= batch_id).isEmpty():
        return
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("after").alias("x")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("x")))
    signed = changes.select(F.inline(sides)).where("x is not null")
    sums = signed.groupBy(*[F.col(f"x.{k}").alias(k) for k in KEYS]).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("x.tokens")).alias("tokens")
    )
    own = sums.withColumns({"merged": F.lit(None).cast("long"), "batch": F.lit(batch_id).cast("long")})
    replace_partitions(own, path, BATCH, [Row(batch=batch_id)])


def merge_batches(spark: SparkSession, path: str, last: int) -> None:
    """Sum the batches up to ``last`` into one. Totals stay the same."""
    finish_replacement(spark, path, BATCH)
    old = _batches(spark, path).where(F.col("batch") <= last)
    sums = old.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    one = sums.withColumns({"merged": F.lit(last).cast("long"), "batch": F.lit(last).cast("long")})
    replace_partitions(one, path, BATCH, partitions_of(old, BATCH))


def _batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; groups
    whose documents are all deleted are left out."""
    sums = _batches(spark, path).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
