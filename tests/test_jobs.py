"""Zone-writing jobs: what lands on storage and that re-runs converge."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from ledgerline.plans import jobs
from ledgerline.plans.pipeline import from_tables
from ledgerline.operators.summary import monthly_summary
from ledgerline.schema import REPORT_COUNTERS
from ledgerline.sources.tables import read_landing_objects, read_order_rows
from ledgerline.sources.zones import Zones
from tests.conftest import assert_same_rows


def test_pipeline_writes_every_zone(spark, sf0001):
    root = tempfile.mkdtemp(prefix="zones-")
    zones = Zones(root)
    lo, rows = read_landing_objects(spark, sf0001), read_order_rows(spark, sf0001)
    counts: dict[str, int] = {}
    summary = jobs.run_pipeline(lo, rows, zones, counts=counts)
    first = summary.collect()
    assert counts["summary"] == len(first)
    assert counts["processed"] == counts["curated"] == from_tables(spark, sf0001).clean.count()
    assert counts["verdicts"] == lo.count()

    for zone in (zones.verdicts, zones.raw, zones.processed, zones.quarantine, zones.curated, zones.summary):
        assert glob.glob(f"{zone}/**/*.snappy.parquet", recursive=True), zone
    report_files = glob.glob(f"{zones.report}/part-*")
    assert len(report_files) == 1
    doc = json.loads(open(report_files[0]).read())
    assert list(doc) == [label for _, label in REPORT_COUNTERS]
    assert doc["Rows Read"] == sum(list(doc.values())[1:])
    assert os.path.isdir(f"{zones.curated}/year=__HIVE_DEFAULT_PARTITION__")

    expected = monthly_summary(from_tables(spark, sf0001).curated)
    assert_same_rows(first, expected.select(*summary.columns).collect())
    assert spark.table(jobs.CURATED_TABLE).count() == from_tables(spark, sf0001).curated.count()

    again = jobs.run_pipeline(lo, rows, zones)
    assert_same_rows(again.collect(), first)


def test_summary_zone_is_sorted(spark, sf0001):
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    lo, rows = read_landing_objects(spark, sf0001), read_order_rows(spark, sf0001)
    jobs.run_pipeline(lo, rows, zones)
    keys = [(r.year, r.month, r.region, r.product_category) for r in spark.read.parquet(zones.summary).collect()]

    def k(t):
        return tuple((v is not None, v) for v in t)

    assert keys == sorted(keys, key=k)


def test_incremental_equals_full_rebuild_and_rerun_is_noop(spark, sf0001):
    from datetime import datetime, timezone

    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    lo, rows = read_landing_objects(spark, sf0001), read_order_rows(spark, sf0001)
    jobs.incremental_clean(lo, rows, zones, until=datetime(2024, 1, 1, tzinfo=timezone.utc))
    after_two = jobs.incremental_clean(lo, rows, zones).collect()
    full = from_tables(spark, sf0001).clean.collect()
    assert_same_rows(after_two, full)
    after_three = jobs.incremental_clean(lo, rows, zones).collect()
    assert_same_rows(after_three, full)
    assert jobs.read_bookmark(spark, zones, "clean") is not None


def test_upsert_in_time_order_equals_one_merge(spark, sf0001):
    from pyspark.sql import functions as F

    from ledgerline.plans import upsert

    lo, rows = read_landing_objects(spark, sf0001), read_order_rows(spark, sf0001)
    one = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert.merge_uploads(lo, rows, one)
    stepwise = tempfile.mkdtemp(prefix="upsert-") + "/t"
    for year in (2022, 2023, 2024, 2025):
        batch = lo.where(F.year("uploaded_at") == year)
        upsert.merge_uploads(batch, rows, stepwise)
    upsert.merge_uploads(lo.where(F.year("uploaded_at") == 2023), rows, stepwise)
    a = upsert.read_upserted(spark, one).collect()
    b = upsert.read_upserted(spark, stepwise).collect()
    assert len(a) > 0
    assert_same_rows(a, b)
