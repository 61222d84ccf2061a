"""Select training documents by importance resampling.

Hashed words and word pairs are counted in good documents and in all
documents. A document's weight is the log-ratio of its probability under the
two models; Gumbel noise on the weights makes the highest ``k`` a sample
without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.mixing import thresholds
from ledgerline.llm.words import lower_ascii, words
from ledgerline.plans.workspace import materialize

#: Buckets that words and pairs are hashed to; the size of each model.
BUCKETS = 1 << 17


def _features(text: Column) -> Column:
    """Buckets of the words of a text and of each word with the next one."""
    return F.transform(words(lower_ascii(text)), lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)).cast("int"))


def _grams(w: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and pairs of a batch, and the row of each."""
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    same = row[1:] == row[:-1]
    pairs = ((w[:-1].astype(np.int64) * 1_000_003 + w[1:]) % BUCKETS)[same]
    return np.concatenate([w, pairs]).astype(np.int64), np.concatenate([row, row[1:][same]])


def _read(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(name)
    return _grams(column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy()))


def count_grams(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``. Tasks count
    their own documents, Spark adds the counts, and the driver gets one number
    for each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_read(batch, "w")[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    sums = docs.select(_features(F.col("text")).alias("w")).mapInArrow(counted, "bucket bigint, n bigint")
    table = sums.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[table["bucket"].to_numpy(np.int64)] = table["n"]
    return counts


def fit(docs: DataFrame, good: DataFrame, most_labels: int = 20_000) -> np.ndarray:
    """Log-ratio of each bucket's probability in good documents to that in
    all. The raw model counts every document; the target model at most
    ``most_labels`` of those in ``good`` (doc_id), the smallest hashes."""
    ids = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    target = count_grams(docs.join(F.broadcast(ids), "doc_id", "left_semi"))
    raw = count_grams(docs)
    # Buckets rare in the target lean on the raw model.
    chance = raw / max(raw.sum(), 1)
    smoothed = (target + 1000 * chance + 1e-3) / (target.sum() + 1000 + 1e-3 * BUCKETS)
    return np.log(smoothed) - np.log((raw + 1e-3) / (raw.sum() + 1e-3 * BUCKETS))


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, n_grams and log_weight of every row; 0 for texts without words."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, row = _read(batch, "w")
            n = len(batch)
            columns = [pa.array(np.bincount(row, minlength=n)), pa.array(np.bincount(row, ratios[grams], minlength=n))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_grams", "log_weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _features(F.col("text")).alias("w"))
    return rows.mapInArrow(weighed, "doc_id bigint, n_grams bigint, log_weight double")


def resample(docs: DataFrame, good: DataFrame, share: float = 0.8, seed: int = 7) -> DataFrame:
    """A sample of ``share`` of the rows of ``docs`` (doc_id, text) that
    resembles the documents listed in ``good`` (doc_id).

    Returns doc_id, n_grams, log_weight and key (weight plus noise) of the
    sampled rows. Texts without words are never sampled. The noise depends on
    ``seed`` and doc_id only, so reruns agree; rows equal in id and text are
    sampled together.
    """
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    noisy = weigh(docs, fit(docs, good)).withColumn("key", F.col("log_weight") - F.log(-F.log(even)))
    # The highest keys have the lowest ranks; 2^20 steps to each unit.
    rank = ((F.lit(float(1 << 40)) - F.col("key")) * (1 << 20)).cast("long")
    all_rows = materialize(noisy.where("n_grams > 0").withColumn("hash", rank), "weights")
    spark = docs.sparkSession
    wanted = spark.createDataFrame([("", float(round(share * all_rows.count())))], "source string, rest double")
    cut = thresholds(all_rows.select(F.lit("").alias("source"), F.lit(1).cast("long").alias("size"), "hash"), wanted).first()
    return (all_rows.where(F.col("hash") < cut["below"]) if cut else all_rows).drop("hash")
