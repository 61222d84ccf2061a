"""Cleaning with a complete account of every removed row.

Rows are first collapsed to distinct rows over the twelve order fields with a
copy count, in one aggregation. Each distinct row is then tagged with the
first rule it breaks. Clean rows, the quality report, the quarantine and the
rule counts all derive from that tagged table, so the raw rows are shuffled
once however many figures are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.schema import DOUBLE_FIELDS, ORDER_FIELDS, REPORT_COUNTERS

FIELDS: tuple[str, ...] = tuple(ORDER_FIELDS.fieldNames())

# A month's rows are compared in this many parts.
MONTH_PARTS = 32

# Cleaning steps after deduplication, in the order rows are charged to them.
RULES: tuple[str, ...] = ("null", "quantity", "revenue", "unit_price", "rating")


def any_missing(fields: Sequence[str] = FIELDS) -> Column:
    """True when any field is NULL or (for doubles) NaN."""
    checks = [F.col(c).isNull() for c in fields] + [F.isnan(F.col(c)) for c in fields if c in DOUBLE_FIELDS]
    return reduce(lambda a, b: a | b, checks)


def first_failure(min_quantity: int = 1) -> Column:
    """Name of the first cleaning rule a row breaks, NULL if it passes all."""
    rating = F.col("customer_rating")
    return (
        F.when(any_missing(), F.lit("null"))
        .when(F.col("quantity") < min_quantity, F.lit("quantity"))
        .when(F.col("revenue") < 0, F.lit("revenue"))
        .when(F.col("unit_price") <= 0, F.lit("unit_price"))
        .when((rating < 0) | (rating > 5), F.lit("rating"))
    )


def tag_rows(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over ``by`` plus the twelve fields (NULLs equal), each with
    its number of copies, the smallest object it came from, and the first
    rule it breaks (``failure``, NULL for a clean row).

    Rows are moved before they are compared, so no task holds the distinct rows
    of a whole input split. They are moved by month and a hash of their fields:
    that spreads a hot customer or object, and leaves a month's rows in few
    tasks, so partitions by month can be written later without another shuffle.
    """
    keys = [*by, *FIELDS]
    exact = [f for f in FIELDS if f not in DOUBLE_FIELDS]
    part = F.pmod(F.xxhash64(*exact), F.lit(MONTH_PARTS))
    place = {"_month": F.trunc(parse_order_date(F.col("order_date")), "month"), "_part": part}
    aggs = [F.count(F.lit(1)).alias("copies")]
    if "object_id" in raw.columns and "object_id" not in by:
        aggs.append(F.min("object_id").alias("first_object_id"))
    tagged = raw.withColumns(place).repartition(*place).groupBy(*place, *keys).agg(*aggs)
    return tagged.drop(*place).withColumn("failure", first_failure())


def clean_rows(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows that break no rule: the processed zone."""
    return tagged.where(F.col("failure").isNull()).select(*by, *FIELDS)


def quality_report(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eight quality counters, over all rows or per ``by`` group.

    rows_read is the sum of copies; duplicates are copies beyond the first;
    each distinct row is charged to its first failing rule; the rest are
    written. rows_read always equals the sum of the other seven.
    """
    grouped = tagged.groupBy(*by) if by else tagged.groupBy()
    return grouped.agg(*report_counters()).select(*by, *[c for c, _ in REPORT_COUNTERS])


def report_counters() -> list[Column]:
    """The eight counters as aggregate expressions over tagged rows, usable
    in an aggregation or as metrics observed while the rows are written."""
    copies = F.coalesce(F.sum("copies"), F.lit(0)).cast("long")
    failure = F.col("failure")
    return [
        copies.alias("rows_read"),
        (copies - F.count(F.lit(1))).alias("duplicate_rows_removed"),
        *[F.count_if(failure == rule).alias(name) for rule, (name, _) in zip(RULES, REPORT_COUNTERS[2:7])],
        F.count_if(failure.isNull()).alias("rows_written"),
    ]


def rows_not_in(new: DataFrame, zone: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Rows of ``new`` that are not already in ``zone`` (all ``fields`` equal,
    NULLs equal).

    Equal rows share an order id, so only the zone's rows in the new rows'
    range of order ids are read. ``new`` should be materialized: it is read
    once for that range and once for the join.
    """
    low, high = new.agg(F.min("order_id"), F.max("order_id")).first()
    near = F.col("order_id").isNull()
    if low is not None:
        near = near | F.col("order_id").between(low, high)
    present = zone.where(near).select(*fields)
    same = reduce(lambda a, b: a & b, [new[f].eqNullSafe(present[f]) for f in fields])
    return new.join(present, same, "left_anti")


def quarantine(tagged: DataFrame) -> DataFrame:
    """Every removed row with its reason: extra copies as ``duplicate`` and
    each failing distinct row under its first failing rule."""
    dups = tagged.where(F.col("copies") > 1).select(
        *FIELDS,
        F.col("first_object_id").alias("object_id"),
        F.lit("duplicate").alias("reason"),
        (F.col("copies") - 1).alias("copies"),
    )
    failed = tagged.where(F.col("failure").isNotNull()).select(
        *FIELDS,
        F.col("first_object_id").alias("object_id"),
        F.col("failure").alias("reason"),
        F.lit(1).cast("long").alias("copies"),
    )
    return dups.unionByName(failed)


def rule_violation_counts(tagged: DataFrame) -> DataFrame:
    """Distinct rows breaking each value rule, counted independently; NULL and
    NaN values break only the ``null`` rule."""

    def num(c: str) -> Column:
        col = F.col(c)
        return col.isNotNull() & ~F.isnan(col) if c in DOUBLE_FIELDS else col.isNotNull()

    rules = [
        ("null", any_missing()),
        ("quantity", num("quantity") & (F.col("quantity") <= 0)),
        ("revenue", num("revenue") & (F.col("revenue") < 0)),
        ("unit_price", num("unit_price") & (F.col("unit_price") <= 0)),
        ("rating", num("customer_rating") & ((F.col("customer_rating") < 0) | (F.col("customer_rating") > 5))),
        ("discount", num("discount") & ((F.col("discount") < 0) | (F.col("discount") > 1))),
        ("delivery_days", num("delivery_days") & (F.col("delivery_days") < 0)),
    ]
    counts = tagged.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)")).select(
        "rule", F.col("violations").cast("long")
    )
