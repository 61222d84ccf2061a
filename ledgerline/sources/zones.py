"""The storage zones of the pipeline and how each is written and read.

A zone is a folder under one root: verdicts, raw, processed, report,
quarantine, curated and summary. Writes replace the zone (Spark overwrite
mode) so a re-run converges to the same files; data zones are Snappy
Parquet, the curated zone is partitioned by year and month.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.workspace import setting
from ledgerline.schema import CURATED, REPORT_COUNTERS, SUMMARY

#: The most that one task reads while it sorts rows into partition folders.
SORTED_AT_ONCE = "32m"


@dataclass(frozen=True)
class Zones:
    """Folder layout of one pipeline deployment."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def landing(self) -> str:
        return self._p("landing")

    @property
    def verdicts(self) -> str:
        return self._p("verdicts")

    @property
    def raw(self) -> str:
        return self._p("raw")

    @property
    def processed(self) -> str:
        return self._p("processed")

    @property
    def report(self) -> str:
        return self._p("reports/data_quality_report")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def curated(self) -> str:
        return self._p("curated")

    @property
    def summary(self) -> str:
        return self._p("aggregated")

    @property
    def bookmark(self) -> str:
        return self._p("bookmarks")


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row count attached: the count is gathered by whatever
    action runs ``df`` (a write, say), so counting costs no extra pass."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace a zone with Snappy Parquet; returns the number of rows written."""
    df, obs = counted(df, "written")
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return int(obs.get["rows"])


def write_partitioned(
    df: DataFrame,
    path: str,
    by: tuple[str, ...] = ("year", "month"),
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    move: bool = True,
) -> int:
    """Replace a zone with Parquet partitioned by ``by``.

    Rows are rebalanced on the partition columns first, so each partition is
    written by a few tasks rather than every task, and AQE splits a large
    partition (such as the one of unparsed dates) across several files.
    ``derive`` adds columns to the rows after they were moved. Rows from files that
    hold few partitions each need no ``move``: every task writes what it reads.
    """
    df, obs = counted(derive(rebalanced(df, *by) if move else df), "written")
    with setting(df.sparkSession, "spark.sql.files.maxPartitionBytes", SORTED_AT_ONCE):
        (
            df.write.mode("overwrite")
            .option("compression", "snappy")
            .partitionBy(*by)
            .parquet(path)
        )
    return int(obs.get["rows"])


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """A REBALANCE hint: AQE-sized output partitions clustered by ``cols``."""
    return df.hint("rebalance", *cols)


def report_json(report: DataFrame) -> DataFrame:
    """The one-row report as one JSON document with the labelled counters in order."""
    return report.select(
        F.to_json(F.struct(*[F.col(c).alias(label) for c, label in REPORT_COUNTERS])).alias("value")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Replace the quality report with a single JSON text file."""
    report_json(report).coalesce(1).write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as one row of counters."""
    schema = ", ".join(f"`{label}` BIGINT" for _, label in REPORT_COUNTERS)
    raw = spark.read.text(path)
    parsed = raw.select(F.from_json("value", schema).alias("r"))
    return parsed.select(*[F.col(f"r.`{label}`").alias(c) for c, label in REPORT_COUNTERS])


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated zone with its declared schema; year and month come back
    from the partition folders (NULL for the unparsed-date partition)."""
    return spark.read.schema(CURATED).parquet(path).select(*CURATED.fieldNames())


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a partitioned Parquet zone as a catalog table and make every
    partition on storage visible to queries."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED.fields)
    location = path.replace("'", "\\'")
    # Dropping an external table removes only its catalog entry, never files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY (year, month) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_table(table: DataFrame, name: str, folder: str) -> DataFrame:
    """Make ``table`` the whole content of the catalog table ``name``.

    The rows are written to a new folder below ``folder`` and the table then
    turns to it in one step, so readers see the old content or the new one.
    """
    spark = table.sparkSession
    location = f"{folder.rstrip('/')}/version={uuid.uuid4().hex}"
    table.write.option("compression", "snappy").parquet(location)
    quoted = location.replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{quoted}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
