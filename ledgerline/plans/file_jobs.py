"""The batch from uploaded CSV files: verdicts, clean rows, curated zone, summary.

``files`` are rows as :mod:`ledgerline.sources.csv_files` lists or lands them,
and ``folder`` is where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import rounded_sum
from ledgerline.operators.cleaning import FIELDS, clean_rows, first_failure
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import accepted, verdicts
from ledgerline.plans import jobs
from ledgerline.plans.workspace import materialize
from ledgerline.sources.csv_files import read_heads, read_rows
from ledgerline.sources.zones import Zones, write_parquet, write_partitioned


def validate_files_job(files: DataFrame, folder: str, zones: Zones) -> tuple[DataFrame, DataFrame]:
    """Write one verdict per file, judged from its bytes alone; returns the
    written table and the accepted files with their headers."""
    known = materialize(read_heads(files, folder), "file-heads")
    write_parquet(verdicts(known), zones.verdicts)
    judged = files.sparkSession.read.parquet(zones.verdicts)
    return judged, known.join(accepted(judged).select("object_id"), "object_id", "left_semi")


def clean_files_job(files: DataFrame, folder: str, zones: Zones) -> jobs.CleanResult:
    """Verdicts, then the clean rows of all accepted files and their report."""
    _, good = validate_files_job(files, folder, zones)
    return jobs.clean_job(read_rows(good, folder).select(*FIELDS, "object_id"), zones, keep_quarantine=False)


def run_files_pipeline(files: DataFrame, folder: str, zones: Zones) -> DataFrame:
    """Uploaded files to the written monthly summary, zone by zone."""
    clean_files_job(files, folder, zones)
    jobs.enrich_job(files.sparkSession, zones)
    return jobs.summary_job(files.sparkSession, zones)


def extra_columns_job(files: DataFrame, folder: str, zones: Zones) -> DataFrame:
    """Carry what exporters add beyond the order fields into the processed and
    curated zones, as ``extra`` (names and values), and total it there.

    Extra columns don't tell rows apart: of equal rows, the earliest line of the
    file with the smallest object_id gives the extra values. Returns
    column_name, value, the number of lines with it and their net_sales.
    """
    spark = files.sparkSession
    _, good = validate_files_job(files, folder, zones)
    first = F.min(F.struct("object_id", "line", "extra"))
    rows = read_rows(good, folder).groupBy(*FIELDS).agg(first.alias("first")).withColumn("failure", first_failure())
    write_parquet(clean_rows(rows.withColumn("extra", F.col("first.extra")), ("extra",)), zones.processed)
    write_partitioned(enrich(spark.read.parquet(zones.processed), carry=("extra",)), zones.curated)
    values = spark.read.parquet(zones.curated).select("net_amount", F.explode("extra").alias("e"))
    totals = values.groupBy(F.col("e.name").alias("column_name"), F.col("e.value").alias("value"))
    return totals.agg(F.count(F.lit(1)).alias("lines"), rounded_sum(F.col("net_amount")).alias("net_sales"))
