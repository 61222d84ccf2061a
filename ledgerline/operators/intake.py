"""Intake: give every landing object a verdict and admit accepted rows.

The checks run as one Spark job over the whole listing instead of one call
per file: the only data rows read are the unreadable lines (``bad_line`` not
NULL), aggregated to one flag per object before they meet the listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import csv_fields, is_utf8, strip_bom_and_cr
from ledgerline.schema import LANDING_PREFIX, ORDER_FIELDS, RAW_PREFIX, REQUIRED_COLUMNS

ACCEPTED = "accepted"
IGNORED = "ignored"
WRONG_TYPE = "wrong_type"
EMPTY = "empty"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"

VERDICT_COLUMNS = ("object_id", "object_key", "status", "reason", "missing_columns", "raw_key")


def unreadable_lines(rows: DataFrame) -> DataFrame:
    """Per object that has unsplittable lines: whether any is invalid UTF-8.

    Only ``object_id`` and ``bad_line`` are read, and the NULL filter reaches
    the Parquet scan; the result has one row per affected object.
    """
    return (
        rows.where(F.col("bad_line").isNotNull())
        .groupBy("object_id")
        .agg(F.bool_or(~is_utf8(F.col("bad_line"))).alias("bad_line_invalid_utf8"))
    )


def header_names(header: F.Column) -> F.Column:
    """Field names of a header line given as bytes: one leading byte-order mark
    and a trailing carriage return removed, then split as a CSV record."""
    text = strip_bom_and_cr(F.coalesce(header.cast("string"), F.lit("")))
    return csv_fields(text)


def missing_required(names: F.Column, required: Sequence[str] = REQUIRED_COLUMNS) -> F.Column:
    """Required names absent from ``names``, in required order (exact match)."""
    return F.array_except(F.array(*[F.lit(c) for c in required]), names)


def validate_objects(
    objects: DataFrame,
    rows: DataFrame,
    prefix: str = LANDING_PREFIX,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One verdict per landing object, from the listing and the lines of
    ``rows`` that could not be split."""
    bad = unreadable_lines(rows)
    o = objects.select("object_id", "object_key", "size_bytes", "header").join(bad, "object_id", "left")
    return verdicts(o.withColumn("unreadable", F.coalesce("bad_line_invalid_utf8", F.lit(False))), prefix, required)


def verdicts(
    objects: DataFrame, prefix: str = LANDING_PREFIX, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """One verdict per row of ``objects`` (object_id, object_key, size_bytes,
    header, unreadable); the first failing check decides.

    1. key outside ``prefix`` (case-sensitive): 200 ignored
    2. key not ending in ``.csv`` in any case: 400 wrong_type
    3. zero bytes: 400 empty
    4. header or any line not valid UTF-8: 500 unreadable
    5. header lacks a required name: 400 missing_columns
    6. otherwise 200 accepted, with raw key ``raw/<base name>``
    """
    key = F.col("object_key")
    missing = missing_required(header_names(F.col("header")), required)
    unreadable = ~F.coalesce(is_utf8(F.col("header")), F.lit(True)) | F.col("unreadable")
    reason = (
        F.when(~key.startswith(prefix), F.lit(IGNORED))
        .when(~F.lower(key).endswith(".csv"), F.lit(WRONG_TYPE))
        .when(F.col("size_bytes") == 0, F.lit(EMPTY))
        .when(unreadable, F.lit(UNREADABLE))
        .when(F.size(missing) > 0, F.lit(MISSING_COLUMNS))
        .otherwise(F.lit(ACCEPTED))
    )
    v = objects.withColumn("reason", reason)
    status = (
        F.when(F.col("reason").isin(IGNORED, ACCEPTED), F.lit(200))
        .when(F.col("reason") == UNREADABLE, F.lit(500))
        .otherwise(F.lit(400))
    )
    empty = F.array().cast("array<string>")
    return v.select(
        "object_id",
        "object_key",
        status.cast("int").alias("status"),
        "reason",
        F.when(F.col("reason") == MISSING_COLUMNS, missing).otherwise(empty).alias("missing_columns"),
        F.when(
            F.col("reason") == ACCEPTED, F.concat(F.lit(RAW_PREFIX), F.substring_index(key, "/", -1))
        ).alias("raw_key"),
    )


def rows_of(objects: DataFrame, rows: DataFrame) -> DataFrame:
    """The order rows of ``objects``. Their range of ids is read first and prunes
    the scan; ids grow with upload time, so few other rows are read."""
    low, high = objects.agg(F.min("object_id"), F.max("object_id")).first()
    near = rows.where(F.col("object_id").between(F.lit(low), F.lit(high)))
    return near.join(objects.select("object_id"), "object_id", "left_semi")


def accepted(judged: DataFrame) -> DataFrame:
    """Accepted verdicts only: ``object_id`` and ``raw_key``."""
    return judged.where(F.col("reason") == ACCEPTED).select("object_id", "raw_key")


def admit_rows(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Order rows of accepted objects, unchanged, with their raw-zone name.

    An inner equi-join on ``object_id``: the accepted listing is about a
    thousandth of the rows, so adaptive execution broadcasts it while it is
    small and falls back to a sort-merge join (splitting a hot object's
    partition) when it is not.
    """
    cols = [*ORDER_FIELDS.fieldNames(), "object_id", "bad_line"]
    return rows.select(*cols).join(accepted(judged), "object_id").select(*cols, "raw_key")
