"""The monthly sales summary: eleven measures per region, category and month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import rounded_mean, rounded_sum
from ledgerline.schema import SUMMARY, SUMMARY_KEYS

# Published order of summary rows; ascending puts NULL months first.
SUMMARY_ORDER: tuple[str, ...] = ("year", "month", "region", "product_category")


def monthly_summary(curated: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """One row per (region, product_category, year, month); NULL keys group.

    Orders are counted apart from the measures. In one aggregation with them,
    every order's partial sums would be shuffled; so it is the order ids alone,
    while the measures are combined map-side to one row per group.
    """
    c = F.col
    orders = curated.select(*[c(k).alias(f"_{k}") for k in keys], "order_id").distinct()
    orders = orders.groupBy(*[f"_{k}" for k in keys]).agg(F.count("order_id").alias("total_orders"))
    sums = curated.groupBy(*keys).agg(
        F.sum(c("quantity")).cast("long").alias("total_quantity_sold"),
        rounded_sum(c("revenue")).alias("total_revenue"),
        rounded_mean(c("customer_rating")).alias("average_customer_rating"),
        rounded_mean(c("delivery_days")).alias("average_delivery_days"),
        rounded_sum(c("gross_amount")).alias("gross_sales"),
        rounded_sum(c("discount_amount")).alias("total_discount"),
        rounded_sum(c("net_amount")).alias("net_sales"),
        rounded_sum(c("gst")).alias("total_gst"),
        rounded_sum(c("final_amount")).alias("final_sales"),
        rounded_mean(c("profit_margin")).alias("average_profit_margin"),
    )
    out = sums.join(orders, reduce(Column.__and__, [c(k).eqNullSafe(c(f"_{k}")) for k in keys]))
    return out.select(*keys, *[f for f in SUMMARY.fieldNames() if f not in SUMMARY_KEYS])


def sort_summary(summary: DataFrame) -> DataFrame:
    """Ascending by year, month, region, category with NULLs first."""
    return summary.orderBy(*[F.col(k).asc_nulls_first() for k in SUMMARY_ORDER])


def top_summary(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` summary rows in published order, numbered from 1.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best
    ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    order = [F.col(k).asc_nulls_first() for k in SUMMARY_ORDER]
    top = summary.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *summary.columns)


def preview(df: DataFrame, n: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, optionally of chosen columns, for a quick look; the
    scan stops once it has them."""
    return (df.select(*columns) if columns else df).limit(n)
