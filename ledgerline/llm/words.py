"""Column expressions that several text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab and line controls.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """All words of a text in order; an empty array for a NULL text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def positions(first: int, last: Column) -> Column:
    """The integers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def keep_versions(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are in ``kept`` (doc_id and
    version, the hash of the text), with all their columns."""
    wanted = kept.select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_hash"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_version"))
    return rows.join(wanted, same, "left_semi").select("_row.*")
