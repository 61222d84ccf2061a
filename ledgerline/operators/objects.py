"""Per-object views of the landing area: versions, copies, name collisions,
intake digests and per-file quality figures.

Per-object figures are aggregations of order rows keyed by ``object_id``
(pre-aggregated map-side, so one huge object is combined inside each task)
joined afterwards to the listing, which has one row per object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date, utc_day
from ledgerline.functions.text import is_utf8
from ledgerline.operators.cleaning import FIELDS, clean_rows, first_failure, quality_report, tag_rows
from ledgerline.operators.intake import ACCEPTED, MISSING_COLUMNS
from ledgerline.schema import DOUBLE_FIELDS, REPORT_COUNTERS

c = F.col


def latest_object_versions(objects: DataFrame) -> DataFrame:
    """Per (bucket, key): the newest version (latest upload, ties by larger
    object id), the number of versions and of distinct contents."""
    newest = F.max_by(
        F.struct("object_id", "etag", "uploaded_at"), F.struct("uploaded_at", "object_id")
    )
    return (
        objects.groupBy("bucket", "object_key")
        .agg(
            newest.alias("_v"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("etag").alias("distinct_contents"),
        )
        .select(
            "bucket",
            "object_key",
            c("_v.object_id").alias("object_id"),
            c("_v.etag").alias("etag"),
            c("_v.uploaded_at").alias("uploaded_at"),
            "versions",
            "distinct_contents",
        )
    )


def duplicate_content_objects(objects: DataFrame) -> DataFrame:
    """Etags carried by two or more objects: identical content uploaded again."""
    return (
        objects.groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_distinct("object_key").alias("keys"),
            F.min_by("object_id", F.struct("uploaded_at", "object_id")).alias("first_object_id"),
            F.max("uploaded_at").alias("last_uploaded_at"),
            F.max("size_bytes").alias("size_bytes"),
        )
        .where(c("objects") >= 2)
    )


def raw_name_collisions(verdicts: DataFrame, objects: DataFrame) -> DataFrame:
    """Raw-zone names given to two or more accepted objects, the objects
    involved, which one a last-write-wins copy would keep, and how many
    distinct contents collide."""
    acc = verdicts.where(c("reason") == ACCEPTED).select("object_id", "raw_key")
    joined = acc.join(objects.select("object_id", "uploaded_at", "etag"), "object_id")
    return (
        joined.groupBy("raw_key")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sort_array(F.collect_list("object_id")).alias("object_ids"),
            F.max_by("object_id", F.struct("uploaded_at", "object_id")).alias("survivor_id"),
            F.count_distinct("etag").alias("distinct_contents"),
        )
        .where(c("objects") >= 2)
    )


def validation_outcomes_daily(verdicts: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects and bytes per (UTC upload day, status, reason), with the
    smallest key as an example: the daily digest of intake outcomes."""
    joined = verdicts.select("object_id", "status", "reason").join(
        objects.select("object_id", "object_key", "size_bytes", "uploaded_at"), "object_id"
    )
    return joined.groupBy(utc_day(c("uploaded_at")).alias("day"), "status", "reason").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.min("object_key").alias("sample_key"),
    )


def missing_columns_by_object(verdicts: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects rejected for their header, the required names they lack and
    the header text (without a leading byte-order mark)."""
    rejected = verdicts.where(c("reason") == MISSING_COLUMNS).select("object_id", "object_key", "missing_columns")
    joined = rejected.join(objects.select("object_id", "header"), "object_id")
    return joined.select(
        "object_id",
        "object_key",
        F.array_join("missing_columns", ",").alias("missing"),
        F.size("missing_columns").cast("int").alias("n_missing"),
        F.regexp_replace(c("header").cast("string"), r"^\x{FEFF}", "").alias("header_text"),
    )


def malformed_lines_by_object(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per object with unsplittable lines: how many, how many are invalid
    UTF-8, the longest in bytes, and the object's intake verdict."""
    bad = (
        rows.where(c("bad_line").isNotNull())
        .groupBy("object_id")
        .agg(
            F.count(F.lit(1)).alias("bad_lines"),
            F.count_if(~is_utf8(c("bad_line"))).alias("invalid_utf8"),
            F.max(F.octet_length("bad_line")).cast("int").alias("max_bytes"),
        )
    )
    return bad.join(verdicts.select("object_id", "object_key", c("reason").alias("verdict")), "object_id").select(
        "object_id", "object_key", "bad_lines", "invalid_utf8", "max_bytes", "verdict"
    )


def late_rows_by_object(raw: DataFrame, objects: DataFrame, late_days: int = 30) -> DataFrame:
    """Per accepted object: rows passing the value rules with a parsed date,
    how many are dated more than ``late_days`` before the upload day or after
    it, how many month partitions they touch and the oldest date."""
    dated = (
        raw.where(first_failure().isNull())
        .select("object_id", parse_order_date(c("order_date")).alias("d"))
        .where(c("d").isNotNull())
    )
    joined = dated.join(objects.select("object_id", utc_day(c("uploaded_at")).alias("_day")), "object_id")
    return joined.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff(c("_day"), c("d")) > late_days).alias("late_rows"),
        F.count_if(c("d") > c("_day")).alias("future_rows"),
        F.count_distinct(F.trunc(c("d"), "month")).alias("partitions"),
        F.min("d").alias("oldest_date"),
    )


def quality_report_by_object(raw: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The quality counters of each accepted object on its own (duplicates
    counted within the object); header-only objects get zeros."""
    report = quality_report(tag_rows(raw, by=("object_id",)), by=("object_id",))
    acc = verdicts.where(c("reason") == ACCEPTED).select("object_id", "object_key")
    counters = [name for name, _ in REPORT_COUNTERS]
    return acc.join(report, "object_id", "left").select(
        "object_id", "object_key", *[F.coalesce(c(n), F.lit(0)).cast("long").alias(n) for n in counters]
    )


def quality_report_by_source_system(raw: DataFrame, verdicts: DataFrame, objects: DataFrame) -> DataFrame:
    """The per-object quality counters summed per exporter (``source_system``,
    NULL when unknown), with the number of accepted objects, so exporters
    that send duplicate or broken rows stand out."""
    per_object = quality_report_by_object(raw, verdicts)
    counters = [name for name, _ in REPORT_COUNTERS]
    return (
        per_object.join(objects.select("object_id", "source_system"), "object_id")
        .groupBy("source_system")
        .agg(F.count(F.lit(1)).alias("objects"), *[F.sum(n).cast("long").alias(n) for n in counters])
    )


def unparsed_dates_by_object(raw: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per accepted object: clean rows (deduplicated within the object) and
    how many of them have an order date that does not parse."""
    clean = clean_rows(tag_rows(raw, by=("object_id",)), by=("object_id",))
    per = clean.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_order_date(c("order_date")).isNull()).alias("unparsed"),
    )
    return per.join(verdicts.select("object_id", "object_key"), "object_id").select(
        "object_id", "object_key", "rows", "unparsed", (c("unparsed") / c("rows")).alias("share")
    )


def _unpivot(wide: DataFrame, figures: tuple[str, ...]) -> DataFrame:
    """One row per order field from a one-row frame of ``<field>__<figure>``
    columns."""
    entries = ", ".join(f"'{n}', " + ", ".join(f"`{n}__{f}`" for f in figures) for n in FIELDS)
    return wide.select(F.expr(f"stack({len(FIELDS)}, {entries}) AS (field, {', '.join(figures)})"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, NaNs, distinct values, minimum and maximum of each order field.

    Two aggregations over the typed columns: one of counts and extremes (a
    plain partial/final aggregate), one of the twelve exact distinct counts
    (one Expand with map-side partial aggregation of (field, value) pairs).
    Each result row is unpivoted to one row per field and the two are
    joined on the field name. Numbers are compared as numbers and text by
    code point; NaN is neither a value nor a null.
    """
    simple = []
    distinct = []
    for name in FIELDS:
        col = c(name)
        is_double = name in DOUBLE_FIELDS
        value = F.when(~F.isnan(col), col) if is_double else col
        nans = F.count_if(F.isnan(col)) if is_double else F.lit(0).cast("long")
        simple += [
            F.count_if(col.isNull()).alias(f"{name}__nulls"),
            nans.alias(f"{name}__nans"),
            F.min(value).cast("string").alias(f"{name}__min_value"),
            F.max(value).cast("string").alias(f"{name}__max_value"),
        ]
        distinct.append(F.count_distinct(col).alias(f"{name}__distinct"))
    figures = _unpivot(
        raw.agg(F.count(F.lit(1)).alias("rows"), *simple).withColumns(
            {f"{n}__rows": c("rows") for n in FIELDS}
        ),
        ("rows", "nulls", "nans", "min_value", "max_value"),
    )
    counts = _unpivot(raw.agg(*distinct), ("distinct",))
    # Grouping treats every NaN as one value: take it off the distinct count.
    return figures.join(counts, "field").select(
        "field",
        "rows",
        "nulls",
        "nans",
        (c("distinct") - F.when(c("nans") > 0, 1).otherwise(0)).alias("distinct_values"),
        "min_value",
        "max_value",
    )
