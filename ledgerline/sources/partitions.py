"""Replacing whole partitions of a Parquet zone so that a crash loses nothing.

New contents are first written beside the zone, then a list of the partitions
they replace, and only then does the zone change. If that is cut short,
:func:`finish_replacement` repeats it from what lies beside; every replacement
starts with it, so running a job again mends its zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerline.plans.workspace import setting
from ledgerline.sources.zones import SORTED_AT_ONCE

_NULL = "__HIVE_DEFAULT_PARTITION__"


def read_if_there(spark: SparkSession, path: str, keys: T.StructType | None = None) -> DataFrame | None:
    """A Parquet table, or None where nothing was written yet. ``keys`` are its
    partition columns: folder names don't tell their types if all are NULL."""
    try:
        if keys is None:
            return spark.read.parquet(path)
        stored = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
        return spark.read.schema(T.StructType([*stored, *keys])).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def partitions_of(rows: DataFrame, by: Sequence[str]) -> list[Row]:
    """The partitions that ``rows`` fall in: at most as many as the zone has."""
    return rows.select(*by).distinct().collect()


def within(partitions: list[Row], by: Sequence[str]) -> Column:
    """True for rows of the given partitions; prunes the scan to their folders."""
    same = [reduce(Column.__and__, [F.col(k).eqNullSafe(F.lit(p[k])) for k in by]) for p in partitions]
    return reduce(Column.__or__, same, F.lit(False))


def replace_partitions(rows: DataFrame, path: str, by: Sequence[str], partitions: list[Row], move: bool = True) -> None:
    """Make ``rows`` the whole content of ``partitions`` of the zone at ``path``;
    those without rows become empty and all others stay as they are. A zone that
    isn't there yet has nothing to lose and is written at once. Rows from files that
    hold few partitions each need no ``move``: every task writes what it reads."""
    if not partitions:
        return
    spark, keys = rows.sparkSession, rows.select(*by).schema
    rows = rows.hint("rebalance", *by) if move else rows
    first = read_if_there(spark, path, keys) is None
    with setting(spark, "spark.sql.files.maxPartitionBytes", SORTED_AT_ONCE):
        if first:
            rows.write.mode("overwrite").partitionBy(*by).parquet(path)
            return
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*by).parquet(f"{path}.new/rows")
    listed = spark.createDataFrame(partitions, keys)
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path}.new/partitions")
    finish_replacement(spark, path, by)


def finish_replacement(spark: SparkSession, path: str, by: Sequence[str]) -> None:
    """Carry out a replacement that is complete beside the zone, if there is one."""
    listed = read_if_there(spark, f"{path}.new/partitions")
    partitions = listed.collect() if listed is not None else []
    if not partitions:
        return
    rows = read_if_there(spark, f"{path}.new/rows", listed.schema)
    filled = set()
    if rows is not None:
        filled = set(map(tuple, partitions_of(rows, by)))
        with setting(spark, "spark.sql.files.maxPartitionBytes", SORTED_AT_ONCE):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    empty = spark.read.option("recursiveFileLookup", "true").parquet(path).limit(0)
    for p in partitions:
        if tuple(p) not in filled:
            folder = "/".join(f"{k}={_NULL if p[k] is None else p[k]}" for k in by)
            empty.write.mode("overwrite").parquet(f"{path}/{folder}")
    listed.limit(0).write.mode("overwrite").parquet(f"{path}.new/partitions")
