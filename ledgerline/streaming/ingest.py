"""Structured Streaming jobs driven by upload notifications.

Notifications arrive as Parquet files in a folder and are read with the file
stream source. Micro-batches are handled with ``foreachBatch``; every sink
write goes to a folder named for the batch id and replaces it, so a batch
replayed after a failure or restart rewrites the same files instead of
adding them twice. Progress lives in the stream's checkpoint; "already seen"
facts (notification ids, handled objects, clean rows) are read back from the
sinks of earlier batches only (``batch_id < current``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerline.functions.dates import parse_order_date
from ledgerline.operators.cleaning import clean_rows, quality_report, rows_not_in, tag_rows
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import ACCEPTED, admit_rows, rows_of, validate_objects
from ledgerline.operators.notifications import CREATED
from ledgerline.operators.summary import monthly_summary
from ledgerline.plans.workspace import materialize
from ledgerline.schema import CURATED, REPORT_COUNTERS, SUMMARY
from ledgerline.sources.tables import stream_upload_events

c = F.col

CURATED_WITH_BATCH = T.StructType([*CURATED.fields, T.StructField("batch_id", T.LongType())])

NOTIFICATION_COLUMNS = ("notification_id", "event_name", "event_time", "bucket", "key", "delivered_at")


def read_earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows a sink received from batches before ``batch_id``; None while the
    sink has no files yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df.where(c("batch_id") < batch_id).drop("batch_id")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of one batch in a sink (replay-safe append)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(f"{path}/batch_id={batch_id}")


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Everything a sink has received, without its batch column."""
    return spark.read.parquet(path).drop("batch_id")


def first_seen(batch: DataFrame) -> DataFrame:
    """One row per notification id within a micro-batch: the earliest in
    stream order (file arrival time, file, row position)."""
    cols = [
        "notification_id",
        "event_name",
        "event_time",
        "bucket",
        c("object.key").alias("key"),
        c("object.size").alias("size"),
        "delivered_at",
    ]
    order = F.struct("_file_time", "_file_path", "_row_index")
    return (
        batch.select(*cols, order.alias("_pos"))
        .groupBy("notification_id")
        .agg(F.min_by(F.struct("event_name", "event_time", "bucket", "key", "size", "delivered_at"), c("_pos")).alias("r"))
        .select("notification_id", "r.*")
    )


# ---------------------------------------------------------------- notification dedup


def dedup_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Pass on each notification id the first time the stream sees it."""
    spark = batch.sparkSession
    fresh = first_seen(batch)
    earlier = read_earlier(spark, sink, batch_id)
    if earlier is not None:
        fresh = fresh.join(earlier.select("notification_id"), "notification_id", "left_anti")
    write_batch(fresh.select(*NOTIFICATION_COLUMNS), sink, batch_id)


def start_notification_dedup(
    spark: SparkSession,
    events_folder: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream notifications into ``sink`` with each id exactly once, however
    late a repeat arrives; restarts resume from ``checkpoint``."""
    stream = stream_upload_events(spark, events_folder, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: dedup_batch(df, bid, sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- hourly uploads


def hourly_uploads_stream(events: DataFrame, max_delay: str = "24 hours", lateness: str = "48 hours") -> DataFrame:
    """Creation notifications first delivered within ``max_delay`` of their
    event, counted per UTC hour of event time by distinct id.

    A notification delivered later than ``max_delay`` is excluded; repeats
    are later still, so filtering every copy on its own delay and then
    dropping duplicates keeps exactly the notifications whose first delivery
    was on time. The watermark (``lateness`` behind the newest event time)
    bounds the deduplication and window state; a window is emitted once,
    when the watermark passes its end.
    """
    on_time = events.where(
        (c("event_name") == CREATED) & (c("delivered_at") <= c("event_time") + F.expr(f"INTERVAL {max_delay}"))
    )
    # Each notification goes on twice: with its hour, to count its id once there,
    # and with its exact time, to add its bytes once.
    upload = F.struct(F.lit(True).alias("upload"), F.date_trunc("hour", "event_time").alias("at"))
    content = F.struct(F.lit(False).alias("upload"), c("event_time").alias("at"))
    parts = on_time.select("notification_id", c("object.size").alias("size"), F.inline(F.array(upload, content)))
    deduped = parts.withWatermark("at", lateness).dropDuplicates(["notification_id", "upload", "at"])
    return (
        deduped.groupBy(F.window("at", "1 hour").alias("w"))
        .agg(F.count(F.when(c("upload"), 1)).alias("uploads"), F.sum(F.when(~c("upload"), c("size"))).alias("bytes"))
        .select(c("w.start").alias("window_start"), "uploads", "bytes")
    )


def start_hourly_uploads(
    spark: SparkSession,
    events_folder: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str = "48 hours",
) -> StreamingQuery:
    """Append each final hourly window to a Parquet sink."""
    counts = hourly_uploads_stream(stream_upload_events(spark, events_folder), lateness=lateness)
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def pending_hourly_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in the aggregation state of a stopped stream, read
    with the state data source, for a final answer once input has ended.

    The window aggregation is the operator that saves state
    (``stateStoreSave``); its value holds the count and the byte sum.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = meta.where(c("operatorName") == "stateStoreSave").select("operatorId").first()
    if op is None:
        return spark.createDataFrame([], "window_start timestamp, uploads bigint, bytes bigint")
    state = spark.read.format("statestore").option("operatorId", op[0]).load(checkpoint)
    count_field, sum_field = state.schema["value"].dataType.fieldNames()[:2]
    return state.select(
        c("key.window.start").alias("window_start"),
        c(f"value.`{count_field}`").cast("long").alias("uploads"),
        c(f"value.`{sum_field}`").cast("long").alias("bytes"),
    )


# ---------------------------------------------------------------- object ingest


@dataclass(frozen=True)
class IngestSinks:
    """Folders written by the object-ingest stream."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def verdicts(self) -> str:
        return self._p("verdicts")

    @property
    def waiting(self) -> str:
        """Creation notifications whose object has not been listed so far."""
        return self._p("waiting")

    @property
    def raw(self) -> str:
        return self._p("raw")

    @property
    def object_quality(self) -> str:
        return self._p("object_quality")

    @property
    def processed(self) -> str:
        return self._p("processed")

    @property
    def curated(self) -> str:
        return self._p("curated")

    @property
    def summary(self) -> str:
        return self._p("summary")


def ingest_batch(
    batch: DataFrame, batch_id: int, objects: DataFrame, rows: DataFrame, sinks: IngestSinks
) -> None:
    """Validate, admit and clean the objects first announced in this batch,
    then refresh the curated zone and the summary for the months they touch.

    * notifications whose object is not listed yet wait for the next batch.
    * announced objects: equal bucket and key, upload time equal to the
      event time; objects handled by an earlier batch are skipped.
    * per-object quality counters come from deduplication within the object.
    * processed rows are deduplicated across all objects: new clean rows are
      anti-joined against the processed rows of earlier batches.
    * the summary is recomputed only for the (year, month) partitions that
      received rows, by dynamic partition overwrite.
    """
    spark = batch.sparkSession
    notes = (
        batch.where(c("event_name") == CREATED)
        .select("bucket", c("object.key").alias("key"), "event_time")
        .distinct()
    )
    if batch_id > 0:
        waiting = spark.read.schema(notes.schema).parquet(f"{sinks.waiting}/batch_id={batch_id - 1}")
        notes = notes.unionByName(waiting).distinct()
    cond = (
        (objects["bucket"] == notes["bucket"])
        & (objects["object_key"] == notes["key"])
        & (objects["uploaded_at"] == notes["event_time"])
    )
    announced = objects.join(notes, cond, "left_semi")
    write_batch(notes.join(objects, cond, "left_anti"), sinks.waiting, batch_id)
    handled = read_earlier(spark, sinks.verdicts, batch_id)
    if handled is not None:
        announced = announced.join(handled.select("object_id"), "object_id", "left_anti")
    announced = materialize(announced, "announced")
    object_rows = rows_of(announced, rows)

    verdicts = validate_objects(announced, object_rows)
    write_batch(verdicts, sinks.verdicts, batch_id)
    verdicts = spark.read.parquet(f"{sinks.verdicts}/batch_id={batch_id}")

    raw = admit_rows(object_rows, verdicts)
    write_batch(raw, sinks.raw, batch_id)
    raw = spark.read.parquet(f"{sinks.raw}/batch_id={batch_id}")

    counters = [name for name, _ in REPORT_COUNTERS]
    per_object = quality_report(tag_rows(raw, by=("object_id",)), by=("object_id",))
    quality = (
        verdicts.where(c("reason") == ACCEPTED)
        .select("object_id")
        .join(per_object, "object_id", "left")
        .select("object_id", *[F.coalesce(c(n), F.lit(0)).cast("long").alias(n) for n in counters])
    )
    write_batch(quality, sinks.object_quality, batch_id)

    fresh = clean_rows(tag_rows(raw))
    earlier = read_earlier(spark, sinks.processed, batch_id)
    if earlier is not None:
        fresh = rows_not_in(materialize(fresh), earlier)
    write_batch(fresh.orderBy("order_id"), sinks.processed, batch_id)  # so that later look-ups read few row groups
    fresh = spark.read.parquet(f"{sinks.processed}/batch_id={batch_id}").drop("batch_id")

    curated = enrich(fresh).withColumn("batch_id", F.lit(batch_id))
    (
        curated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("year", "month", "batch_id")
        .parquet(sinks.curated)
    )
    # The months this batch touched: at most a few hundred (year, month)
    # pairs, turned into a partition filter so only those folders are read.
    touched = fresh.select(F.year(parse_order_date(c("order_date"))).alias("y"),
                           F.month(parse_order_date(c("order_date"))).alias("m")).distinct().collect()
    if not touched:
        return
    month_filter = None
    for y, m in touched:
        term = c("year").eqNullSafe(F.lit(y).cast("int")) & c("month").eqNullSafe(F.lit(m).cast("int"))
        month_filter = term if month_filter is None else month_filter | term
    months = spark.read.schema(CURATED_WITH_BATCH).parquet(sinks.curated).where(month_filter)
    refreshed = monthly_summary(months.drop("batch_id"))
    (
        refreshed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("year", "month")
        .parquet(sinks.summary)
    )


def start_object_ingest(
    spark: SparkSession,
    events_folder: str,
    objects: Callable[[], DataFrame],
    rows: Callable[[], DataFrame],
    sinks: IngestSinks,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Handle each announced landing object exactly once as notifications
    stream in; restarts resume from ``checkpoint``.

    ``objects`` and ``rows`` open the tables anew for each batch, so objects
    uploaded after the start are found."""
    stream = stream_upload_events(spark, events_folder, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, objects(), rows(), sinks)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_object_quality(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    return read_sink(spark, sinks.object_quality)


def read_streamed_summary(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The summary the stream keeps current, with the published columns."""
    return spark.read.schema(SUMMARY).parquet(sinks.summary).select(*SUMMARY.fieldNames())
