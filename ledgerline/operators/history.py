"""What was known when, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_day
from ledgerline.functions.money import exact_sum
from ledgerline.operators.cleaning import FIELDS, first_failure
from ledgerline.operators.enrichment import enrich

c = F.col


def restatement_by_upload_month(raw: DataFrame, objects: DataFrame) -> DataFrame:
    """How each order month's net sales grew as uploads arrived.

    A distinct clean row becomes known with the earliest upload that holds it.
    One row per order month and upload month with new rows: their number, their
    net sales, and the order month's net sales known by then. Sums are exact and
    rounded once.
    """
    uploads = objects.select("object_id", "uploaded_at")
    known = raw.join(uploads, "object_id").groupBy(*FIELDS).agg(F.min("uploaded_at").alias("known_at"))
    dated = enrich(known.where(first_failure().isNull()), carry=("known_at",)).where(c("order_date").isNotNull())
    month = F.trunc(utc_day(c("known_at")), "month").alias("upload_month")
    added = dated.groupBy("year", "month", month).agg(F.count(F.lit(1)).alias("lines_added"), exact_sum(c("net_amount")).alias("net"))
    so_far = Window.partitionBy("year", "month").orderBy("upload_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "year",
        "month",
        "upload_month",
        "lines_added",
        F.round("net", 2).cast("double").alias("net_sales_added"),
        F.round(F.sum("net").over(so_far), 2).cast("double").alias("net_sales_to_date"),
    )


def categories_bought_together(curated: DataFrame) -> DataFrame:
    """Pairs of product categories in the same order, with the share of either
    category's orders that hold both, and the lift over chance.

    Each order is first reduced to its set of categories; pairs are made within
    the set, so lines never meet lines.
    """
    orders = curated.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category")).alias("held"))
    # A category paired with itself counts its orders, and NULLs count all orders.
    partners = lambda a, i: F.transform(F.slice("held", i + 1, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = F.flatten(F.transform("held", partners))
    everything = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counted = orders.select(F.explode(F.concat(pairs, everything)).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    one = counted.where("a = b")
    total = counted.where("a is null").select(c("n").alias("all_orders"))
    both = counted.where("a < b").join(one.select("a", c("n").alias("n_a")), "a").join(one.select("b", c("n").alias("n_b")), "b")
    return both.join(F.broadcast(total)).select(
        c("a").alias("category_a"),
        c("b").alias("category_b"),
        c("n").alias("orders_together"),
        (c("n") / c("n_a")).alias("share_of_a"),
        (c("n") / c("n_b")).alias("share_of_b"),
        (c("n") * c("all_orders") / (c("n_a").cast("double") * c("n_b"))).alias("lift"),
    )
