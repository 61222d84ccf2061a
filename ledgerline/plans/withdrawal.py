"""Taking uploads out of every zone again, once they are removed from the landing area.

All zones are partitioned by the month of the order date here. Rows that are equal
in all order fields share it, so the months that an upload's rows fall in can be
built anew from the other uploads' raw rows, without a look at the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.money import rounded_sum
from ledgerline.operators.cleaning import FIELDS, clean_rows, quarantine, tag_rows
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.summary import monthly_summary
from ledgerline.plans.workspace import materialize
from ledgerline.plans.zone_changes import MONTHS, report_of_zones
from ledgerline.sources.partitions import finish_replacement, partitions_of, read_if_there, replace_partitions, within
from ledgerline.sources.zones import Zones, read_curated, write_partitioned, write_report


_KEYS = T.StructType([T.StructField(k, T.IntegerType()) for k in MONTHS])


def _by_month(rows: DataFrame) -> DataFrame:
    day = parse_order_date(F.col("order_date"))
    return rows.withColumns({"year": F.year(day), "month": F.month(day)})


def write_zones_by_month(raw: DataFrame, zones: Zones) -> None:
    """Write ``raw`` (order rows with their object_id) and all later zones."""
    write_partitioned(_by_month(raw), zones.raw, MONTHS)
    raw = read_if_there(raw.sparkSession, zones.raw, _KEYS)
    _build_months(raw, zones, partitions_of(raw, MONTHS))


def _build_months(raw: DataFrame, zones: Zones, months: list[Row]) -> None:
    """Make the later zones hold, in ``months``, what cleaning ``raw`` gives, and
    count the quality report anew. Cleaning leaves a month's rows together, so that
    they are written where they are."""
    spark = raw.sparkSession
    tagged = materialize(tag_rows(raw.select(*FIELDS, "object_id")), "distinct-rows")
    clean = clean_rows(tagged)
    replace_partitions(_by_month(quarantine(tagged)), zones.quarantine, MONTHS, months, False)
    replace_partitions(_by_month(clean), zones.processed, MONTHS, months, False)
    replace_partitions(enrich(clean), zones.curated, MONTHS, months, False)
    summary = monthly_summary(read_curated(spark, zones.curated).where(within(months, MONTHS)))
    replace_partitions(summary, zones.summary, MONTHS, months)
    write_report(report_of_zones(spark, zones), zones.report)


def withdraw_objects(spark: SparkSession, zones: Zones, gone: DataFrame) -> DataFrame:
    """Take the rows of the objects ``gone`` (object_id) out of all zones, which
    then equal a full run over the other objects.

    Returns for each object its distinct clean rows that left the processed zone,
    those that stay because another object holds them too, and the net sales
    removed. The raw zone changes last: a run that was cut short is done again by
    the next one, and after a complete one there is nothing left to withdraw.
    """
    for path in (zones.raw, zones.quarantine, zones.processed, zones.curated, zones.summary):
        finish_replacement(spark, path, MONTHS)
    gone = materialize(gone.select("object_id").distinct(), "withdrawn")
    raw = read_if_there(spark, zones.raw, _KEYS)
    theirs = raw.join(gone, "object_id", "left_semi")
    months = partitions_of(theirs, MONTHS)
    others = raw.where(within(months, MONTHS)).join(gone, "object_id", "left_anti")

    # Clean rows have no NULL field, so a plain join finds equal ones.
    left = clean_rows(tag_rows(others.select(*FIELDS))).withColumn("kept", F.lit(True))
    held = clean_rows(tag_rows(theirs.select("object_id", *FIELDS), ("object_id",)), ("object_id",)).join(left, list(FIELDS), "left")
    lines = enrich(held, carry=("object_id", "kept"))
    removed = F.col("kept").isNull()
    sums = lines.groupBy("object_id").agg(
        F.count_if(removed).alias("rows_removed"),
        F.count_if(~removed).alias("rows_kept"),
        rounded_sum(F.when(removed, F.col("net_amount"))).alias("net_sales_removed"),
    )
    account = materialize(gone.join(sums, "object_id", "left").fillna(0), "account")

    if months:
        _build_months(others, zones, months)
        replace_partitions(others, zones.raw, MONTHS, months, False)
    return account
