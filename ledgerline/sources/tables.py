"""Declared-schema reads of the landing listing, order rows and notifications.

Columns are bound by name against the schemas in :mod:`ledgerline.schema`, so
no job pays for type inference and a column added upstream does not leak in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import LANDING_FILES, LANDING_OBJECTS, ORDER_ROWS, UPLOAD_EVENTS


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded object version: key, size, time, etag, header bytes."""
    return spark.read.schema(LANDING_OBJECTS).parquet(_path(folder, "landing_objects"))


def read_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a CSV reader returned for each landing object, bound by name."""
    return spark.read.schema(ORDER_ROWS).parquet(_path(folder, "order_rows"))


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files: object id, key and bytes."""
    return spark.read.schema(LANDING_FILES).parquet(_path(folder, "landing_files"))


def read_upload_events(spark: SparkSession, folder: str) -> DataFrame:
    """Object-change notifications as delivered (repeats included)."""
    return spark.read.schema(UPLOAD_EVENTS).parquet(_path(folder, "upload_events"))


def stream_upload_events(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notifications as a file stream: every file added as
    ``upload_events*.parquet`` in ``folder``, or to a table folder of such a
    name, is read once, in arrival order, with its file path and row position
    so that ties inside a micro-batch resolve in file order."""
    reader = spark.readStream.schema(UPLOAD_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(_path(folder, "upload_events*"))
    return df.select(
        "*",
        df["_metadata.file_path"].alias("_file_path"),
        df["_metadata.file_modification_time"].alias("_file_time"),
        df["_metadata.row_index"].alias("_row_index"),
    )
