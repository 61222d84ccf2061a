"""Named streaming queries: each starts its stream over the notifications in
a folder, runs it until the available input is consumed, and returns the
stream's final output. Checkpoints and sinks live in a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.workspace import new_run_folder
from ledgerline.sources.tables import read_landing_objects, read_order_rows
from ledgerline.streaming import ingest


def streaming_notification_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each notification passed on once, with the first delivery the stream saw."""
    run = new_run_folder(spark, "notification-dedup")
    q = ingest.start_notification_dedup(spark, folder, f"{run}/sink", f"{run}/checkpoint")
    q.awaitTermination()
    return ingest.read_sink(spark, f"{run}/sink").select(*ingest.NOTIFICATION_COLUMNS)


def streaming_hourly_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Creations per hour of event time: windows the stream emitted as final,
    plus those still open when the input ran out."""
    run = new_run_folder(spark, "hourly-uploads")
    q = ingest.start_hourly_uploads(spark, folder, f"{run}/sink", f"{run}/checkpoint")
    q.awaitTermination()
    emitted = spark.read.parquet(f"{run}/sink").select("window_start", "uploads", "bytes")
    pending = ingest.pending_hourly_windows(spark, f"{run}/checkpoint")
    return emitted.unionByName(pending)


def _ingest(spark: SparkSession, folder: str) -> ingest.IngestSinks:
    run = new_run_folder(spark, "object-ingest")
    sinks = ingest.IngestSinks(f"{run}/zones")
    q = ingest.start_object_ingest(
        spark,
        folder,
        lambda: read_landing_objects(spark, folder),
        lambda: read_order_rows(spark, folder),
        sinks,
        f"{run}/checkpoint",
    )
    q.awaitTermination()
    return sinks


def streaming_object_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per announced accepted object, its quality counters, each object once."""
    return ingest.read_object_quality(spark, _ingest(spark, folder))


def streaming_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary the ingest stream keeps current."""
    return ingest.read_streamed_summary(spark, _ingest(spark, folder))
