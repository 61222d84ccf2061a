"""Sales reports over curated rows.

Every report is one or two hash aggregations of the curated rows. Totals are
exact decimal sums rounded once; shares and ranks are computed on the
aggregated rows (a handful per region, band or category), never on the
order rows themselves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, rounded_mean, rounded_ratio, rounded_sum, to_exact

c = F.col


def _rounded(total: Column) -> Column:
    """Round an exact decimal total half up to 2 places, as a double."""
    return F.round(total, 2).cast("double")


def _ratio(part: Column, whole: Column) -> Column:
    """Unrounded share of two exact totals as a double; NULL when ``whole`` is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def revenue_by_region(curated: DataFrame) -> DataFrame:
    """Total revenue per region text (case and spaces significant)."""
    return curated.groupBy("region").agg(rounded_sum(c("revenue")).alias("total_revenue"))


def revenue_by_category(curated: DataFrame) -> DataFrame:
    """Total revenue per product category text."""
    return curated.groupBy("product_category").agg(rounded_sum(c("revenue")).alias("total_revenue"))


def monthly_revenue(curated: DataFrame) -> DataFrame:
    """Total revenue per (year, month); unparsed dates form the NULL row."""
    return curated.groupBy("year", "month").agg(rounded_sum(c("revenue")).alias("total_revenue"))


def overall_kpis(curated: DataFrame) -> DataFrame:
    """One row of headline figures; with no rows counts are 0, the rest NULL."""
    return curated.agg(
        rounded_sum(c("revenue")).alias("total_revenue"),
        F.count_distinct(c("order_id")).alias("total_orders"),
        F.coalesce(F.sum(c("quantity")), F.lit(0)).cast("long").alias("total_quantity_sold"),
        rounded_mean(c("customer_rating")).alias("average_customer_rating"),
        rounded_mean(c("delivery_days")).alias("average_delivery_days"),
    )


def delivery_performance(curated: DataFrame) -> DataFrame:
    """Orders, lines and mean delivery days per delivery band; an order whose
    lines fall in two bands counts in both."""
    return curated.groupBy("delivery_category").agg(
        F.count_distinct(c("order_id")).alias("total_orders"),
        F.count(F.lit(1)).alias("lines"),
        rounded_mean(c("delivery_days")).alias("average_delivery_days"),
    )


def gst_by_month(curated: DataFrame) -> DataFrame:
    """Net sales, tax and final sales per month from the per-row rounded tax."""
    return curated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        rounded_sum(c("net_amount")).alias("net_sales"),
        rounded_sum(c("gst")).alias("total_gst"),
        rounded_sum(c("final_amount")).alias("final_sales"),
    )


def payment_method_mix(curated: DataFrame) -> DataFrame:
    """Orders, final sales and share of all final sales per payment method.

    The grand total comes from a window over the aggregated rows (one per
    payment method), not from a second pass over the order rows.
    """
    per = curated.groupBy("payment_method").agg(
        F.count_distinct(c("order_id")).alias("total_orders"),
        exact_sum(c("final_amount")).alias("_sum"),
    )
    total = F.sum("_sum").over(Window.partitionBy())
    return per.select(
        "payment_method",
        "total_orders",
        _rounded(c("_sum")).alias("final_sales"),
        _ratio(c("_sum"), total).alias("share"),
    )


def region_category_rollup(curated: DataFrame) -> DataFrame:
    """Net sales and distinct orders per (region, category), per region and
    overall, in one ROLLUP aggregation; ``level`` is 0, 1 or 2."""
    out = curated.rollup("region", "product_category").agg(
        (F.grouping("region") + F.grouping("product_category")).cast("int").alias("level"),
        F.count_distinct(c("order_id")).alias("total_orders"),
        rounded_sum(c("net_amount")).alias("net_sales"),
    )
    return out.select("level", "region", "product_category", "total_orders", "net_sales")


# Discount bands: (upper bound inclusive, label) above zero, compared on the
# exact decimal value of the discount.
DISCOUNT_BANDS: tuple[tuple[str, str], ...] = (
    ("0.10", "0-10%"),
    ("0.20", "10-20%"),
    ("0.30", "20-30%"),
    ("0.50", "30-50%"),
)


def discount_band(discount: Column) -> Column:
    d = to_exact(discount)
    band = F.when(d < 0, F.lit("negative")).when(d == 0, F.lit("none"))
    for upper, label in DISCOUNT_BANDS:
        band = band.when(d <= F.lit(Decimal(upper)), F.lit(label))
    return band.otherwise(F.lit("over 50%"))


def discount_band_summary(curated: DataFrame) -> DataFrame:
    """Sales and mean margin per discount band."""
    return (
        curated.withColumn("band", discount_band(c("discount")))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            rounded_sum(c("gross_amount")).alias("gross_sales"),
            rounded_sum(c("discount_amount")).alias("total_discount"),
            rounded_sum(c("net_amount")).alias("net_sales"),
            rounded_mean(c("profit_margin")).alias("average_profit_margin"),
        )
    )


def rating_histogram(curated: DataFrame) -> DataFrame:
    """Rows per whole-star rating bucket within each category, with the share
    of the category's rows."""
    per = curated.groupBy("product_category", F.floor(c("customer_rating")).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    cat_rows = F.sum("lines").over(Window.partitionBy("product_category"))
    return per.select("product_category", "bucket", "lines", (c("lines") / cat_rows).alias("share"))


def delivery_band_by_region(curated: DataFrame) -> DataFrame:
    """Lines, orders, mean days and share of the region's lines per
    (region, delivery band)."""
    per = curated.groupBy("region", "delivery_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(c("order_id")).alias("total_orders"),
        rounded_mean(c("delivery_days")).alias("average_delivery_days"),
    )
    region_rows = F.sum("lines").over(Window.partitionBy("region"))
    return per.select(
        "region",
        "delivery_category",
        "lines",
        "total_orders",
        "average_delivery_days",
        (c("lines") / region_rows).alias("share"),
    )


def category_rank_by_region(curated: DataFrame) -> DataFrame:
    """Categories ranked by exact net sales within each region (ties share a
    rank), with each category's share of the region's net sales."""
    per = curated.groupBy("region", "product_category").agg(exact_sum(c("net_amount")).alias("_net"))
    region = Window.partitionBy("region")
    return per.select(
        "region",
        "product_category",
        _rounded(c("_net")).alias("net_sales"),
        F.rank().over(region.orderBy(c("_net").desc())).cast("int").alias("rank"),
        _ratio(c("_net"), F.sum("_net").over(region)).alias("share"),
    )


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


def month_over_month_growth(curated: DataFrame) -> DataFrame:
    """Net sales per region and month with the change from the calendar month
    before, matched by an equi-join on a month index over the aggregated rows."""
    per = (
        curated.where(c("year").isNotNull() & c("month").isNotNull())
        .groupBy("region", "year", "month")
        .agg(F.round(exact_sum(c("net_amount")), 2).cast("decimal(28,2)").alias("_net"))
        .withColumn("_idx", _month_index(c("year"), c("month")))
    )
    prev = per.select(
        c("region").alias("_p_region"), (c("_idx") + 1).alias("_p_idx"), c("_net").alias("_prev")
    )
    joined = per.join(
        prev, (per["region"].eqNullSafe(prev["_p_region"])) & (per["_idx"] == prev["_p_idx"]), "left"
    )
    growth = F.when(
        c("_prev").isNotNull() & (c("_prev") != 0),
        rounded_ratio((c("_net") - c("_prev")) * 1_000_000, c("_prev") * 100) / F.lit(100.0),
    )
    return joined.select(
        "region",
        "year",
        "month",
        c("_net").cast("double").alias("net_sales"),
        c("_prev").cast("double").alias("previous_net_sales"),
        growth.alias("growth_pct"),
    )


def distinct_customers_by_month(curated: DataFrame) -> DataFrame:
    """Exact distinct customers and orders per (year, month)."""
    return curated.groupBy("year", "month").agg(
        F.count_distinct(c("customer_id")).alias("customers"),
        F.count_distinct(c("order_id")).alias("orders"),
    )


def approx_distinct_customers_by_month(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per (year, month, region):
    fixed-size sketches merged map-side, so cost does not grow with the
    number of distinct customers."""
    return curated.groupBy("year", "month", "region").agg(
        F.approx_count_distinct(c("customer_id"), rsd).cast("long").alias("customers_approx")
    )


def approx_final_amount_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of line final amount per region from a bounded
    quantile sketch (rank error about 1/accuracy), with the exact line count."""
    q = F.percentile_approx(c("final_amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        curated.groupBy("region")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("region", "lines", c("_q")[0].alias("p50"), c("_q")[1].alias("p90"), c("_q")[2].alias("p99"))
    )


def revenue_mismatch_rows(curated: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Rows whose reported revenue differs from the computed net amount by more
    than ``tolerance``, compared on exact decimals."""
    diff = to_exact(c("revenue")) - to_exact(c("net_amount"))
    return curated.where(F.abs(diff) > F.lit(Decimal(tolerance))).select(
        "order_id", "customer_id", "revenue", "net_amount", F.round(diff, 2).cast("double").alias("difference")
    )


ORDER_LEVEL_FIELDS: tuple[tuple[str, str], ...] = (
    ("customer_id", "customers"),
    ("order_date", "dates"),
    ("region", "regions"),
    ("payment_method", "payment_methods"),
)


def conflicting_order_lines(clean: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer, date, region or payment
    method, with the number of distinct values of each.

    A plain min/max aggregation finds the orders in conflict (a field has
    more than one value exactly when its minimum and maximum differ); the
    exact distinct counts are then taken over those orders' lines only,
    instead of expanding every line once per field.
    """
    per = clean.groupBy("order_id").agg(
        *[F.min(f).alias(f"_min_{f}") for f, _ in ORDER_LEVEL_FIELDS],
        *[F.max(f).alias(f"_max_{f}") for f, _ in ORDER_LEVEL_FIELDS],
    )
    differs = [c(f"_min_{f}") != c(f"_max_{f}") for f, _ in ORDER_LEVEL_FIELDS]
    conflicted = per.where(differs[0] | differs[1] | differs[2] | differs[3]).select("order_id")
    lines = clean.join(conflicted, "order_id", "left_semi")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_distinct(c(f)).alias(name) for f, name in ORDER_LEVEL_FIELDS],
    )


def nearest_rank_percentile(df: DataFrame, group: str, value: str, pct: int) -> DataFrame:
    """Exact nearest-rank ``pct``-th percentile of ``value`` per ``group``: the
    smallest v with at least pct% of the group's rows at or below v.

    Rows are first collapsed to (group, value, count); a running count over
    the distinct values of each group finds the rank. The window sees one row
    per distinct value, never the rows themselves.
    """
    counts = df.where(c(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group)
    ranked = counts.select(
        group,
        value,
        F.sum("_n").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(w).alias("_total"),
    )
    # ceil(pct * total / 100), in exact integer arithmetic
    needed = F.expr(f"(_total * {int(pct)} + 99) div 100")
    return (
        ranked.where(c("_cum") >= needed)
        .groupBy(group)
        .agg(F.min(value).alias(f"p{pct}"))
    )


def price_outlier_lines(curated: DataFrame, factor: float = 10.0) -> DataFrame:
    """Lines priced above ``factor`` times the nearest-rank p99 unit price of
    their category. The per-category p99 table has one row per category."""
    p99 = nearest_rank_percentile(curated, "product_category", "unit_price", 99).withColumnRenamed(
        "p99", "category_p99"
    )
    joined = curated.select("order_id", "customer_id", "product_category", "unit_price").join(
        p99, "product_category"
    )
    return joined.where(c("unit_price") > F.lit(factor) * c("category_p99")).select(
        "order_id",
        "customer_id",
        "product_category",
        "unit_price",
        "category_p99",
        (c("unit_price") / c("category_p99")).alias("ratio"),
    )
