"""Physical plans: pruning, pushdown and staying inside the JVM."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.operators.cleaning import tag_rows
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.reports import revenue_by_region
from ledgerline.operators.summary import monthly_summary
from ledgerline.plans import jobs
from ledgerline.plans.pipeline import from_tables
from ledgerline.plans.workspace import FREE_SHUFFLES, materialize
from ledgerline.sources.tables import read_landing_objects, read_order_rows
from ledgerline.sources.zones import Zones, read_curated
from tests.helpers import order, order_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_pipeline_plans(spark, sf0001):
    p = from_tables(spark, sf0001)
    text = plan(monthly_summary(p.curated))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_bad_line_filter_reaches_scan_and_data_scan_skips_it(spark, sf0001):
    text = plan(revenue_by_region(from_tables(spark, sf0001).curated))
    assert "PushedFilters: [IsNotNull(bad_line)" in text
    scans = [line for line in text.splitlines() if "order_rows" in line and "ReadSchema" in line]
    assert any("bad_line" not in s.split("ReadSchema")[1] for s in scans)


def test_summary_reads_only_needed_curated_columns(spark, sf0001):
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    jobs.run_pipeline(read_landing_objects(spark, sf0001), read_order_rows(spark, sf0001), zones)
    text = plan(monthly_summary(read_curated(spark, zones.curated)))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("payment_method", "unit_price", "discount", "delivery_category", "order_date"):
        assert unused not in read_schema


def test_year_filter_prunes_partitions(spark, sf0001):
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    jobs.run_pipeline(read_landing_objects(spark, sf0001), read_order_rows(spark, sf0001), zones)
    table = jobs.register_job(spark, zones)
    text = plan(monthly_summary(table.where(F.col("year") == 2024)))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


def test_materialize_frees_what_was_shuffled(spark):
    def shuffle_files():
        root = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for d in root.localDirsString() for f in Path(d).rglob("shuffle_*.data")}

    before, setting = shuffle_files(), spark.conf.get(FREE_SHUFFLES)
    table = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert table.count() == 7 and spark.conf.get(FREE_SHUFFLES) == setting
    assert not {f for f in shuffle_files() - before if f.stat().st_size > 200}


def test_summary_shuffles_no_sums_for_each_order(spark, sf0001):
    lines = plan(monthly_summary(from_tables(spark, sf0001).clean.transform(enrich))).splitlines()
    by_order = [x for x in lines if "Aggregate(keys=" in x and "order_id#" in x.split("functions=")[0] and "order_date#" not in x]
    assert by_order and all("functions=[]" in x for x in by_order)


def test_no_task_collects_distinct_rows_before_they_are_moved(spark):
    text = plan(tag_rows(order_df(spark, [order(), order()])))
    assert text.count("Exchange ") == 1 and text.rindex("Aggregate(") < text.index("Exchange ")


def shuffle_files(spark):
    root = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for d in root.localDirsString() for f in Path(d).rglob("shuffle_*.data")}


def test_curated_zone_is_written_without_a_shuffle(spark, tmp_path):
    zones = Zones(str(tmp_path))
    jobs.clean_job(order_df(spark, [order(order_id=i, order_date=f"{i}/1/2022") for i in (1, 2, 3)]), zones)
    before = shuffle_files(spark)
    assert jobs.enrich_job(spark, zones).count() == 3
    assert not {f for f in shuffle_files(spark) - before if f.stat().st_size > 200}
