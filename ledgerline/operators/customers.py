"""Customer and order roll-ups of curated rows.

One customer may hold a large share of all rows. Every roll-up here is a
hash aggregation whose partial step combines that customer's rows inside
each map task, and distinct counts first shuffle on (customer, order), so
the hot customer's rows are spread over many tasks before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, rounded_mean, rounded_sum
from ledgerline.operators.ranks import group_score
from ledgerline.plans.workspace import materialize

c = F.col


def customer_totals_exact(curated: DataFrame) -> DataFrame:
    """Per customer: orders, lines, units, exact final sales (decimal, as
    ``_final``) and first and last non-NULL order dates."""
    return curated.groupBy("customer_id").agg(
        F.count_distinct(c("order_id")).alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(c("quantity")).cast("long").alias("units"),
        exact_sum(c("final_amount")).alias("_final"),
        F.min(c("order_date")).alias("first_order_date"),
        F.max(c("order_date")).alias("last_order_date"),
    )


def customer_sales_totals(curated: DataFrame) -> DataFrame:
    """Lifetime totals per customer with final sales rounded to cents."""
    return customer_totals_exact(curated).select(
        "customer_id",
        "orders",
        "lines",
        "units",
        F.round(c("_final"), 2).cast("double").alias("final_sales"),
        "first_order_date",
        "last_order_date",
    )


def top_customers_by_sales(curated: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest exact final sales (ties by the
    smaller customer id), ranked from 1. A top-k: each task keeps ``n`` rows."""
    order = [c("_final").desc(), c("customer_id").asc()]
    top = customer_totals_exact(curated).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "orders",
        F.round(c("_final"), 2).cast("double").alias("final_sales"),
    )


def customer_first_order_cohorts(curated: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order: how many,
    how many ordered again in a later month, and their total final sales."""
    month_idx = c("year") * 12 + (c("month") - 1)
    per_customer = (
        curated.where(c("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(c("order_date")).alias("_first"),
            F.max(month_idx).alias("_last_idx"),
            exact_sum(c("final_amount")).alias("_final"),
        )
        .withColumns({"year": F.year("_first"), "month": F.month("_first")})
    )
    first_idx = c("year") * 12 + (c("month") - 1)
    return per_customer.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count_if(c("_last_idx") > first_idx).alias("returning"),
        F.round(F.sum("_final"), 2).cast("double").alias("final_sales"),
    )


def order_totals(curated: DataFrame) -> DataFrame:
    """One row per order: lines, units, amounts rounded from exact sums,
    distinct customers and the earliest dated line."""
    return curated.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(c("quantity")).cast("long").alias("units"),
        rounded_sum(c("gross_amount")).alias("gross_amount"),
        rounded_sum(c("net_amount")).alias("net_amount"),
        rounded_sum(c("gst")).alias("gst"),
        rounded_sum(c("final_amount")).alias("final_amount"),
        F.count_distinct(c("customer_id")).alias("customers"),
        F.min(c("order_date")).alias("order_date"),
    )


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Orders, mean order value and mean lines per order per month of the
    order's date (undated orders form the NULL month)."""
    return (
        orders.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean(c("final_amount")).alias("average_order_value"),
            rounded_mean(c("lines")).alias("average_lines"),
        )
    )


def customer_rfm_scores(curated: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each
    customer bought; 5 is best and equal figures score the same.

    recency_days counts from the customer's latest order date to the latest of
    all; customers without a dated order have none and rank last.
    """
    last = curated.agg(F.max("order_date")).first()[0]
    customers = materialize(
        curated.groupBy("customer_id").agg(
            F.date_diff(F.lit(last).cast("date"), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            exact_sum(F.col("final_amount")).cast("decimal(38,6)").alias("sales"),
        ).withColumn("recency", F.coalesce(-F.col("recency_days"), F.lit(-(2**31 - 1)))).withColumn("sales", F.round("sales", 2)),
        "customers",
    )
    total = customers.count()
    return customers.select(
        "customer_id",
        "recency_days",
        "orders",
        F.col("sales").cast("double").alias("final_sales"),
        group_score(customers, "recency", total).alias("recency_score"),
        group_score(customers, "orders", total).alias("frequency_score"),
        group_score(customers, "sales", total).alias("monetary_score"),
    )
