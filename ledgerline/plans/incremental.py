"""Taking new uploads through every zone, and what that changes in the summary.

Each run's rows lie in partitions of their own (``batch``), in all zones, so a
run that is repeated after a crash replaces just what it wrote itself. The summary
is computed anew for the months that received rows and for no others.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.operators.cleaning import clean_rows, quality_report, rows_not_in, tag_rows
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import admit_rows, rows_of, validate_objects
from ledgerline.operators.summary import monthly_summary
from ledgerline.plans.workspace import materialize, setting
from ledgerline.schema import ORDER_FIELDS, SUMMARY, SUMMARY_KEYS
from ledgerline.sources.partitions import finish_replacement, partitions_of, read_if_there, replace_partitions, within
from ledgerline.sources.zones import SORTED_AT_ONCE, Zones, read_curated, write_parquet, write_report

MONTHS = ("year", "month")


def take_in_uploads(
    objects: DataFrame, rows: DataFrame, zones: Zones, batch: str, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Take the objects uploaded from ``since`` on and before ``until`` through
    all zones and return the summary rows that they add or change.

    ``batch`` names the run; a repeated run needs the same name. Rows equal in all
    order fields to one that another batch holds add nothing. Returned rows carry
    ``change``: 'new' for a group the summary lacked, 'changed' for one with
    another value in any measure.
    """
    spark = objects.sparkSession
    window = objects
    if since is not None:
        window = window.where(F.col("uploaded_at") >= F.lit(since))
    if until is not None:
        window = window.where(F.col("uploaded_at") < F.lit(until))
    window = materialize(window, "uploads")
    own = f"batch={batch}"
    uploaded = rows_of(window, rows)
    write_parquet(validate_objects(window, uploaded), f"{zones.verdicts}/{own}")
    write_parquet(admit_rows(uploaded, spark.read.parquet(f"{zones.verdicts}/{own}")), f"{zones.raw}/{own}")
    tagged = materialize(tag_rows(spark.read.parquet(f"{zones.raw}/{own}")), "distinct-rows")
    write_report(quality_report(tagged), f"{zones.report}/{own}")

    # Ordered by id within files, so that looking up a later batch reads few pages.
    held, new = read_if_there(spark, zones.processed), clean_rows(tagged)
    fresh = new if held is None else rows_not_in(new, held.where(F.col("batch") != batch))
    write_parquet(fresh.sortWithinPartitions("order_id"), f"{zones.processed}/{own}")
    added, day = spark.read.schema(ORDER_FIELDS).parquet(f"{zones.processed}/{own}"), parse_order_date(F.col("order_date"))
    added = added.withColumns({"year": F.year(day), "month": F.month(day)})
    # Cleaning leaves a month's rows together, the comparison with other batches doesn't.
    placed = enrich(added if held is None else added.hint("rebalance", *MONTHS)).withColumn("batch", F.lit(batch))
    with setting(spark, "spark.sql.files.maxPartitionBytes", SORTED_AT_ONCE):
        writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*MONTHS, "batch").parquet(zones.curated)

    finish_replacement(spark, zones.summary, MONTHS)
    months = partitions_of(added, MONTHS)
    summary = materialize(monthly_summary(read_curated(spark, zones.curated).where(within(months, MONTHS))), "new-summary")
    before = read_if_there(spark, zones.summary, summary.select(*MONTHS).schema)
    changes = materialize(summary_changes(summary, before), "summary-changes")
    replace_partitions(summary, zones.summary, MONTHS, months)
    return changes


def summary_changes(summary: DataFrame, before: DataFrame | None) -> DataFrame:
    """Rows of ``summary`` that ``before`` lacks or holds with other measures."""
    measures = [f for f in SUMMARY.fieldNames() if f not in SUMMARY_KEYS]
    if before is None:
        before = summary.limit(0)
    old = before.select(F.struct(*SUMMARY_KEYS).alias("k"), F.struct(*measures).alias("m"))
    same_group = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"k.{k}")) for k in SUMMARY_KEYS])
    change = F.when(F.col("k").isNull(), "new").when(~F.struct(*measures).eqNullSafe(F.col("m")), "changed")
    found = summary.join(old, same_group, "left").withColumn("change", change).where("change is not null")
    return found.select(*SUMMARY_KEYS, "change", *measures)
