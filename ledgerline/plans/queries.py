"""Named queries over a folder holding the input tables.

Each function takes a session and the folder with ``landing_objects``,
``order_rows`` and ``upload_events`` and returns a DataFrame. Reports over
curated rows build the pipeline lazily, so one Spark plan runs from the
Parquet scans to the result. Queries whose job writes zones run the jobs in
a fresh run folder under the session's checkpoint folder and return what was
written.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, customers, history, notifications, objects, reports
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import admit_rows
from ledgerline.operators.summary import monthly_summary, preview, top_summary
from ledgerline.plans import file_jobs, incremental, jobs, upsert, withdrawal
from ledgerline.plans.pipeline import from_tables
from ledgerline.plans.workspace import materialize, new_run_folder
from ledgerline.schema import SUMMARY_KEYS
from ledgerline.sources.csv_files import land_files
from ledgerline.sources.tables import read_landing_files, read_landing_objects, read_order_rows, read_upload_events
from ledgerline.sources.zones import Zones, publish_table, write_parquet, write_partitioned, write_report

#: Uploads from this time on count as new where a query takes in two batches.
BOOKMARK = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _own_table(name: str) -> str:
    """A catalog name for one run, so that runs don't replace each other's tables."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- intake


def validate_landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the intake verdict of every landing object."""
    zones = Zones(new_run_folder(spark, "validate"))
    return jobs.validate_job(read_landing_objects(spark, folder), read_order_rows(spark, folder), zones)


def admit_accepted_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the raw zone: rows of accepted objects with lineage."""
    zones = Zones(new_run_folder(spark, "admit"))
    rows = read_order_rows(spark, folder)
    verdicts = jobs.validate_job(read_landing_objects(spark, folder), rows, zones)
    return jobs.admit_job(rows, verdicts, zones)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job (processed zone, then the report) and return the
    processed rows."""
    p = from_tables(spark, folder)
    return jobs.clean_job(p.raw, Zones(new_run_folder(spark, "clean")), keep_quarantine=False).processed


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return the report it wrote, read back."""
    p = from_tables(spark, folder)
    return jobs.clean_job(p.raw, Zones(new_run_folder(spark, "report")), keep_quarantine=False).report


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, then write the curated zone by year and month; return it."""
    p = from_tables(spark, folder)
    zones = Zones(new_run_folder(spark, "enrich"))
    jobs.clean_job(p.raw, zones, keep_quarantine=False)
    return jobs.enrich_job(spark, zones)


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, enrich into the partitioned curated zone, then summarise that
    zone (read with its declared schema and partitions) into the sorted
    summary zone; return the written summary."""
    p = from_tables(spark, folder)
    zones = Zones(new_run_folder(spark, "summary"))
    jobs.clean_job(p.raw, zones, keep_quarantine=False)
    jobs.enrich_job(spark, zones)
    return jobs.summary_job(spark, zones)


def landing_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage from landing objects to the written summary zone."""
    zones = Zones(new_run_folder(spark, "pipeline"))
    return jobs.run_pipeline(read_landing_objects(spark, folder), read_order_rows(spark, folder), zones, _own_table(jobs.CURATED_TABLE))


def register_curated_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated zone, register it as a table and list its partitions
    with their row counts."""
    p = from_tables(spark, folder)
    zones = Zones(new_run_folder(spark, "register"))
    jobs.clean_job(p.raw, zones, keep_quarantine=False)
    jobs.enrich_job(spark, zones)
    table = jobs.register_job(spark, zones, _own_table(jobs.CURATED_TABLE))
    return table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def summary_for_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """The monthly summary of one year, read from that year's partitions of
    the registered curated table (partition pruning on ``year``)."""
    p = from_tables(spark, folder)
    zones = Zones(new_run_folder(spark, "year"))
    jobs.clean_job(p.raw, zones, keep_quarantine=False)
    jobs.enrich_job(spark, zones)
    table = jobs.register_job(spark, zones, _own_table(jobs.CURATED_TABLE))
    return monthly_summary(table.where(F.col("year") == F.lit(year)))


def adhoc_sql_over_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline, register the curated and summary tables and answer
    an analyst's SQL question over them: each region's share of final sales
    per year, from the summary table, with the curated table's line count."""
    zones = Zones(new_run_folder(spark, "sql"))
    lines, sales = _own_table(jobs.CURATED_TABLE), _own_table(jobs.SUMMARY_TABLE)
    summary = jobs.run_pipeline(read_landing_objects(spark, folder), read_order_rows(spark, folder), zones, lines)
    publish_table(summary, sales, f"{zones.root}/tables")
    return spark.sql(
        f"""
        SELECT s.year, s.region, s.final_sales, s.final_sales / t.total AS share, c.lines
        FROM (SELECT year, region, round(sum(final_sales), 2) AS final_sales
              FROM {sales} GROUP BY year, region) s
        JOIN (SELECT year, sum(final_sales) AS total FROM {sales} GROUP BY year) t
          ON s.year <=> t.year
        JOIN (SELECT year, count(*) AS lines FROM {lines} GROUP BY year) c
          ON s.year <=> c.year
        """
    )


def register_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly summary as a catalog table and total it per year."""
    table = _own_table(jobs.SUMMARY_TABLE)
    publish_table(monthly_sales_summary(spark, folder), table, f"{new_run_folder(spark, 'tables')}/{table}")
    total = "CAST(round(sum(CAST({0} AS DECIMAL(26, 6))), 2) AS DOUBLE) AS {0}".format
    return spark.sql(
        f"SELECT year, count(*) AS summary_rows, {total('total_revenue')}, {total('final_sales')} FROM {table} GROUP BY year"
    )


def incremental_clean_since_bookmark(spark: SparkSession, folder: str) -> DataFrame:
    """Clean objects uploaded before the bookmark, then merge in those
    uploaded since; the processed zone ends equal to a full rebuild."""
    zones = Zones(new_run_folder(spark, "incremental"))
    lo, rows = read_landing_objects(spark, folder), read_order_rows(spark, folder)
    jobs.incremental_clean(lo, rows, zones, until=BOOKMARK)
    return jobs.incremental_clean(lo, rows, zones)


def curated_upsert_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all uploads into a key-versioned curated table and return its
    current rows: those of each key's newest version, if accepted."""
    table = f"{new_run_folder(spark, 'upsert')}/curated_versions"
    upsert.merge_uploads(read_landing_objects(spark, folder), read_order_rows(spark, folder), table)
    return upsert.read_upserted(spark, table)


def incremental_summary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Take in uploads before the bookmark, then those since; return the
    summary rows that the second run added or changed."""
    zones = Zones(new_run_folder(spark, "summary-changes"))
    lo, rows = read_landing_objects(spark, folder), read_order_rows(spark, folder)
    incremental.take_in_uploads(lo, rows, zones, "first", until=BOOKMARK)
    return incremental.take_in_uploads(lo, rows, zones, "second", since=BOOKMARK)


# ---------------------------------------------------------------- changing zones


def withdraw_removed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Write all zones, take the uploads that were removed later out of them and
    account for each."""
    zones = Zones(new_run_folder(spark, "withdraw"))
    lo, rows = read_landing_objects(spark, folder), read_order_rows(spark, folder)
    verdicts = jobs.validate_job(lo, rows, zones)
    withdrawal.write_zones_by_month(admit_rows(rows, verdicts), zones)
    accepted = lo.join(verdicts.where("reason = 'accepted'"), "object_id", "left_semi")
    return withdrawal.withdraw_objects(spark, zones, notifications.removed_objects(read_upload_events(spark, folder), accepted))


# ---------------------------------------------------------------- uploaded files


def _landed(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, str, Zones]:
    """The uploaded files written as files, their folder, and the run's zones."""
    zones = Zones(new_run_folder(spark, name))
    return land_files(read_landing_files(spark, folder), zones.landing), zones.landing, zones


def validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the verdict of every uploaded file, from its bytes."""
    return file_jobs.validate_files_job(*_landed(spark, folder, "validate-files"))[0]


def csv_landing_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows read from the uploaded files, each bound by its own header."""
    return file_jobs.clean_files_job(*_landed(spark, folder, "file-intake")).processed


def csv_landing_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage from the uploaded files to the written summary zone."""
    return file_jobs.run_files_pipeline(*_landed(spark, folder, "files-to-summary"))


def csv_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net sales for each value of the columns that exporters add."""
    return file_jobs.extra_columns_job(*_landed(spark, folder, "extra-columns"))


# ---------------------------------------------------------------- cleaning figures


def rejected_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every removed row with its reason and copy count."""
    p = from_tables(spark, folder)
    zones = Zones(new_run_folder(spark, "quarantine"))
    write_parquet(cleaning.quarantine(p.tagged), zones.quarantine)
    return spark.read.parquet(zones.quarantine)


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw rows breaking each value rule, counted independently."""
    return cleaning.rule_violation_counts(from_tables(spark, folder).tagged)


def quality_report_by_object(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.quality_report_by_object(p.raw, p.verdicts)


def quality_report_by_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counters per exporter, over accepted objects."""
    p = from_tables(spark, folder)
    return objects.quality_report_by_source_system(p.raw, p.verdicts, p.objects)


def unparsed_dates_by_object(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.unparsed_dates_by_object(p.raw, p.verdicts)


def late_rows_by_object(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.late_rows_by_object(p.raw, p.objects)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return objects.column_profile(from_tables(spark, folder).raw)


def conflicting_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conflicting_order_lines(from_tables(spark, folder).clean)


def overall_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counters without writing any zone."""
    return cleaning.quality_report(from_tables(spark, folder).tagged)


# ---------------------------------------------------------------- landing listing


def latest_object_versions(spark: SparkSession, folder: str) -> DataFrame:
    return objects.latest_object_versions(read_landing_objects(spark, folder))


def duplicate_content_objects(spark: SparkSession, folder: str) -> DataFrame:
    return objects.duplicate_content_objects(read_landing_objects(spark, folder))


def raw_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.raw_name_collisions(p.verdicts, p.objects)


def validation_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.validation_outcomes_daily(p.verdicts, p.objects)


def missing_columns_by_object(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.missing_columns_by_object(p.verdicts, p.objects)


def malformed_lines_by_object(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return objects.malformed_lines_by_object(p.rows, p.verdicts)


# ---------------------------------------------------------------- notifications


def distinct_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.distinct_notifications(read_upload_events(spark, folder))


def notification_object_match(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.notification_object_match(
        read_upload_events(spark, folder), read_landing_objects(spark, folder)
    )


def notification_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.notification_delivery_lag(read_upload_events(spark, folder))


# ---------------------------------------------------------------- reports over curated rows


def _curated(spark: SparkSession, folder: str) -> DataFrame:
    return from_tables(spark, folder).curated


def summary_by_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary per exporter; a row belongs to the exporter of the
    first object that holds it."""
    p = from_tables(spark, folder)
    rows = enrich(cleaning.clean_rows(p.tagged, ("first_object_id",)), carry=("first_object_id",))
    exporters = p.objects.select(F.col("object_id").alias("first_object_id"), "source_system")
    return monthly_summary(rows.join(exporters, "first_object_id"), ("source_system", *SUMMARY_KEYS))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(materialize(_curated(spark, folder), "curated"))


def sales_restatement_by_upload_month(spark: SparkSession, folder: str) -> DataFrame:
    p = from_tables(spark, folder)
    return history.restatement_by_upload_month(p.raw, p.objects)


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return history.categories_bought_together(_curated(spark, folder))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_region(_curated(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_curated(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_curated(spark, folder))


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_kpis(_curated(spark, folder))


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_performance(_curated(spark, folder))


def gst_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gst_by_month(_curated(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_method_mix(_curated(spark, folder))


def region_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_category_rollup(_curated(spark, folder))


def discount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_band_summary(_curated(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_histogram(_curated(spark, folder))


def delivery_band_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_band_by_region(_curated(spark, folder))


def category_rank_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_rank_by_region(_curated(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month_growth(_curated(spark, folder))


def distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_customers_by_month(_curated(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(_curated(spark, folder))


def approx_final_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_final_amount_quantiles(_curated(spark, folder))


def revenue_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_mismatch_rows(_curated(spark, folder))


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_outlier_lines(_curated(spark, folder))


def customer_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_sales_totals(_curated(spark, folder))


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_sales(_curated(spark, folder))


def customer_first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_first_order_cohorts(_curated(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_totals(_curated(spark, folder))


def average_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.average_order_value_by_month(customers.order_totals(_curated(spark, folder)))


def top_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return top_summary(monthly_summary(_curated(spark, folder)), 20)


def curated_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated zone and show ten of its rows, any ten."""
    return preview(enrich_orders(spark, folder), 10)
