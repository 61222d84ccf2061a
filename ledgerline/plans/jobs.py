"""The pipeline's stages as jobs that write zones.

Each stage reads the zone the previous one wrote, so stages can run as
separate applications or one after another in a single session
(:func:`run_pipeline`); a stage starts only after the previous stage's write
has committed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.operators.cleaning import (
    FIELDS,
    clean_rows,
    quality_report,
    quarantine,
    report_counters,
    rows_not_in,
    tag_rows,
)
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import admit_rows, validate_objects
from ledgerline.operators.summary import monthly_summary, sort_summary
from ledgerline.plans.workspace import materialize
from ledgerline.schema import ORDER_FIELDS, REPORT_COUNTERS
from ledgerline.sources.zones import (
    Zones,
    read_curated,
    read_report,
    read_summary,
    register_table,
    write_parquet,
    write_partitioned,
    write_report,
)

CURATED_TABLE = "curated_orders"
SUMMARY_TABLE = "sales_summary"


def validate_job(
    objects: DataFrame, rows: DataFrame, zones: Zones, counts: dict[str, int] | None = None
) -> DataFrame:
    """Write the verdict of every landing object; returns the written table."""
    spark = objects.sparkSession
    n = write_parquet(validate_objects(objects, rows), zones.verdicts)
    if counts is not None:
        counts["verdicts"] = n
    return spark.read.parquet(zones.verdicts)


def admit_job(
    rows: DataFrame, verdicts: DataFrame, zones: Zones, counts: dict[str, int] | None = None
) -> DataFrame:
    """Write the rows of accepted objects to the raw zone with their object
    id and raw-zone name as lineage; returns the written zone."""
    spark = rows.sparkSession
    n = write_parquet(admit_rows(rows, verdicts), zones.raw)
    if counts is not None:
        counts["raw"] = n
    return spark.read.parquet(zones.raw)


@dataclass(frozen=True)
class CleanResult:
    processed: DataFrame
    report: DataFrame
    rows_written: int


def clean_job(raw: DataFrame, zones: Zones, keep_quarantine: bool = True) -> CleanResult:
    """Deduplicate and filter raw rows into the processed zone, keep removed
    rows in the quarantine, and write the quality report last.

    With the quarantine, the distinct-row table is computed once (one
    shuffle of the raw rows) and checkpointed; processed rows, quarantine
    and report all read it. Without it, the report's counters are observed
    while the processed rows are written, so the data is passed once.
    """
    spark = raw.sparkSession
    if keep_quarantine:
        tagged = materialize(tag_rows(raw))
        written = write_parquet(clean_rows(tagged), zones.processed)
        write_parquet(quarantine(tagged), zones.quarantine)
        report = quality_report(tagged)
    else:
        # One pass: the counters are observed on the distinct rows as they
        # flow into the processed write, before the clean-row filter.
        obs = Observation("quality")
        observed = tag_rows(raw).observe(obs, *report_counters())
        written = write_parquet(clean_rows(observed), zones.processed)
        values = obs.get
        report = spark.createDataFrame(
            [tuple(int(values[name]) for name, _ in REPORT_COUNTERS)],
            ", ".join(f"{name} bigint" for name, _ in REPORT_COUNTERS),
        )
    write_report(report, zones.report)
    return CleanResult(
        spark.read.schema(ORDER_FIELDS).parquet(zones.processed), read_report(spark, zones.report), written
    )


def enrich_job(spark: SparkSession, zones: Zones, counts: dict[str, int] | None = None, move: bool = False) -> DataFrame:
    """Derive the curated columns for every processed row and replace the
    curated zone, partitioned by year and month. Cleaning leaves a month's rows in
    few files; a processed zone in another order needs ``move``."""
    processed = spark.read.schema(ORDER_FIELDS).parquet(zones.processed)
    day = parse_order_date(F.col("order_date"))
    dated = processed.withColumns({"year": F.year(day), "month": F.month(day)})
    n = write_partitioned(dated, zones.curated, derive=enrich, move=move)
    if counts is not None:
        counts["curated"] = n
    return read_curated(spark, zones.curated)


def register_job(spark: SparkSession, zones: Zones, name: str = CURATED_TABLE) -> DataFrame:
    """Register the curated zone as a catalog table with all its partitions."""
    return register_table(spark, name, zones.curated)


def summary_job(spark: SparkSession, zones: Zones, counts: dict[str, int] | None = None) -> DataFrame:
    """Summarise the curated zone and replace the summary zone, sorted in
    published order."""
    summary = sort_summary(monthly_summary(read_curated(spark, zones.curated)))
    n = write_parquet(summary, zones.summary)
    if counts is not None:
        counts["summary"] = n
    return read_summary(spark, zones.summary)


def run_pipeline(
    objects: DataFrame,
    rows: DataFrame,
    zones: Zones,
    table: str = CURATED_TABLE,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Landing objects to the monthly summary: verdicts, raw zone, processed
    zone and report, curated zone, catalog table, summary zone, in order.

    When ``counts`` is given it receives the rows each stage wrote
    (verdicts, raw, processed, curated, summary), gathered by the writes.
    """
    spark = objects.sparkSession
    verdicts = validate_job(objects, rows, zones, counts)
    raw = admit_job(rows, verdicts, zones, counts)
    cleaned = clean_job(raw.select(*FIELDS, "object_id"), zones)
    if counts is not None:
        counts["processed"] = cleaned.rows_written
    enrich_job(spark, zones, counts)
    register_job(spark, zones, table)
    return summary_job(spark, zones, counts)


# ---------------------------------------------------------------- bookmarks


def _bookmark_path(zones: Zones, job: str) -> str:
    return f"{zones.bookmark}/{job}"


def read_bookmark(spark: SparkSession, zones: Zones, job: str) -> datetime | None:
    """The stored upload-time bookmark of ``job``, or None before its first run."""
    path = _bookmark_path(zones, job)
    try:
        row = spark.read.text(path).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return datetime.fromisoformat(json.loads(row[0])["bookmark"]) if row else None


def write_bookmark(spark: SparkSession, zones: Zones, job: str, bookmark: datetime) -> None:
    doc = json.dumps({"bookmark": bookmark.astimezone(timezone.utc).isoformat()})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
        _bookmark_path(zones, job)
    )


def incremental_clean(
    objects: DataFrame,
    rows: DataFrame,
    zones: Zones,
    until: datetime | None = None,
    job: str = "clean",
) -> DataFrame:
    """Clean only accepted objects uploaded at or after the stored bookmark
    (and before ``until`` when given, which then becomes the bookmark) and merge their clean rows into the
    processed zone, each distinct row once.

    New clean rows already in the zone (all twelve fields equal, NULL-safe)
    are dropped before the rest is appended, so a row present on both sides
    of the bookmark, or a run repeated after a failure, adds nothing. The quality report of the new
    objects goes to its own folder per run. The bookmark then moves to just
    after the newest upload processed.
    """
    spark = objects.sparkSession
    since = read_bookmark(spark, zones, job)
    window = objects
    if since is not None:
        window = window.where(F.col("uploaded_at") >= F.lit(since))
    if until is not None:
        window = window.where(F.col("uploaded_at") < F.lit(until))
    window = materialize(window)
    verdicts = validate_objects(window, rows.join(window.select("object_id"), "object_id", "left_semi"))
    raw = admit_rows(rows, verdicts)
    tagged = materialize(tag_rows(raw))
    new_clean = clean_rows(tagged)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    if since is None:
        write_parquet(new_clean, zones.processed)
    else:
        existing = spark.read.schema(ORDER_FIELDS).parquet(zones.processed)
        fresh = materialize(rows_not_in(materialize(new_clean), existing))
        fresh.write.mode("append").option("compression", "snappy").parquet(zones.processed)
    write_report(quality_report(tagged), f"{zones.report}/run={stamp}")
    if until is not None:
        write_bookmark(spark, zones, job, until)
    else:
        newest = window.agg(F.max("uploaded_at")).first()[0]
        if newest is not None:
            write_bookmark(spark, zones, job, newest + timedelta(microseconds=1))
    return spark.read.schema(ORDER_FIELDS).parquet(zones.processed)
