"""Jobs that change written zones: what they change, and that a second run or a
run after a crash leaves the zones right."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators.cleaning import clean_rows, quality_report, quarantine
from ledgerline.operators.history import categories_bought_together, restatement_by_upload_month
from ledgerline.operators.notifications import removed_objects
from ledgerline.operators.summary import monthly_summary
from ledgerline.plans import incremental, withdrawal
from ledgerline.schema import SUMMARY
from ledgerline.sources import partitions
from ledgerline.sources.zones import Zones, publish_table, read_curated
from tests.conftest import assert_same_rows
from tests.helpers import fields_df, landing, landing_df, order, order_df

PART = ("part",)


@pytest.fixture
def zones(tmp_path):
    return Zones(str(tmp_path / "zones"))


def rows_at(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("part", "x").collect())


def test_replaced_partitions_survive_a_crash(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "zone")
    rows = lambda *pairs: spark.createDataFrame(pairs, "part int, x int")
    rows((1, 1), (2, 2), (None, 3), (4, 4)).write.partitionBy("part").parquet(path)
    new, touched = rows((2, 20), (5, 50)), rows((1, 0), (2, 0), (5, 0), (None, 0)).select("part").collect()
    after = [(2, 20), (4, 4), (5, 50)]

    # The run ends once everything lies beside the zone: nothing has changed yet.
    with monkeypatch.context() as m:
        m.setattr(partitions, "finish_replacement", lambda *a: None)
        partitions.replace_partitions(new, path, PART, touched)
    assert spark.read.parquet(path).count() == 4
    # Partition 2 was already replaced when the run ended.
    new.where("part = 2").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    for _ in range(2):
        partitions.finish_replacement(spark, path, PART)
        assert rows_at(spark, path) == after
    partitions.replace_partitions(new.limit(0), path, PART, touched[:1])
    assert len(rows_at(spark, path)) in (2, 3)


def test_withdrawn_objects_leave_every_zone(spark, tmp_path, monkeypatch):
    line = lambda oid, i, **more: order(object_id=oid, order_id=i, **more)
    raw = order_df(spark, [
        line(1, 1), line(1, 2), line(1, 3, order_date="x"), line(1, 4, quantity=0), line(1, 4, quantity=0),
        line(2, 1), line(2, 2), line(2, 5, order_date="3/1/2022"),  # order 1 stays with object 3
        line(3, 1), line(3, 4, quantity=0), line(3, 6, order_date="4/1/2022"), line(3, None),
        line(4, 7, region=None),
    ])
    gone = spark.createDataFrame([(1,), (2,), (4,), (9,)], "object_id long")
    zones, full = Zones(str(tmp_path / "zones")), Zones(str(tmp_path / "full"))
    withdrawal.write_zones_by_month(raw.where("object_id = 3"), full)
    withdrawal.write_zones_by_month(raw, zones)

    def rows(path, text=False):
        table = spark.read.text(path) if text else spark.read.parquet(path)
        return table.select(*sorted(table.columns)).collect()

    # The first run ends before the raw zone changes; the next one starts over.
    expected = [(1, 2, 1, 360.0), (2, 2, 1, 360.0), (4, 0, 0, 0.0), (9, 0, 0, 0.0)]
    replace = withdrawal.replace_partitions
    with monkeypatch.context() as m:
        m.setattr(withdrawal, "replace_partitions", lambda new, path, *more: path == zones.raw or replace(new, path, *more))
        withdrawal.withdraw_objects(spark, zones, gone)
    assert sorted(map(tuple, withdrawal.withdraw_objects(spark, zones, gone).collect())) == expected
    for _ in range(2):
        for name in ("raw", "quarantine", "processed", "curated", "summary", "report"):
            assert_same_rows(rows(getattr(zones, name), name == "report"), rows(getattr(full, name), name == "report"))
        again = withdrawal.withdraw_objects(spark, zones, gone).collect()
        assert sorted(map(tuple, again)) == [(i, 0, 0, 0.0) for i in (1, 2, 4, 9)]


def test_an_object_is_removed_only_by_a_later_removal_of_its_key(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    objects = landing_df(spark, [landing(i, key, uploaded_at=day(d)) for i, key, d in ((1, "a", 1), (2, "a", 3), (3, "b", 1), (4, "A", 1))])
    events = [("object_removed", day(2), "a"), ("object_removed", day(2), "a"), ("object_created", day(5), "a"), ("object_removed", day(1), "b")]
    named = spark.createDataFrame([(n, t, "orders-inbox", (k,)) for n, t, k in events], "event_name string, event_time timestamp, bucket string, object struct<key: string>")
    assert sorted(r.object_id for r in removed_objects(named, objects).collect()) == [1, 3]


def test_new_uploads_change_only_their_months(spark, zones):
    objects = landing_df(spark, [landing(i, f"landing/{i}.csv", uploaded_at=dt.datetime(2024, i, 1)) for i in (1, 2, 3)])
    line = lambda oid, i, **more: order(object_id=oid, order_id=i, **more)
    rows = order_df(spark, [
        line(1, 1), line(1, 2, order_date="3/1/2022"), line(1, 3, order_date="x"),
        line(2, 1), line(2, 4), line(2, 5, order_date="4/1/2022"),  # order 1 is held already
        line(3, 2, order_date="3/1/2022"),
    ])
    march = dt.datetime(2024, 2, 1)
    first = incremental.take_in_uploads(objects, rows, zones, "a", until=march)
    assert {(r.month, r.change) for r in first.collect()} == {(1, "new"), (3, "new"), (None, "new")}
    second = incremental.take_in_uploads(objects, rows, zones, "b", since=march)
    assert {(r.month, r.change, r.total_orders) for r in second.collect()} == {(1, "changed", 2), (4, "new", 1)}
    assert incremental.take_in_uploads(objects, rows, zones, "b", since=march).count() == 0
    summary = spark.read.parquet(zones.summary).select(*SUMMARY.fieldNames())
    assert_same_rows(summary.collect(), monthly_summary(read_curated(spark, zones.curated)).collect())
    assert summary.count() == 4 and read_curated(spark, zones.curated).count() == 5


def test_published_table_is_replaced(spark, tmp_path):
    name = "published_for_a_test"
    for n in (3, 2):
        publish_table(spark.range(n), name, str(tmp_path))
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == n
    spark.sql(f"DROP TABLE {name}")


def test_pairs_of_categories(spark):
    held = {1: "AB", 2: "ABB", 3: "A", 4: "BC", 5: "ABC"}
    lines = [order(order_id=i, product_category=k, region=f"r{n}") for i, ks in held.items() for n, k in enumerate(ks)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in categories_bought_together(fields_df(spark, lines)).collect()}
    assert got == {
        ("A", "B"): (3, 3 / 4, 3 / 4, pytest.approx(3 * 5 / 16)),
        ("A", "C"): (1, 1 / 4, 1 / 2, pytest.approx(5 / 8)),
        ("B", "C"): (2, 2 / 4, 2 / 2, pytest.approx(2 * 5 / 8)),
    }


def test_sales_become_known_with_the_first_upload(spark):
    objects = landing_df(spark, [landing(i, "landing/x.csv", uploaded_at=dt.datetime(2022, m, 28)) for i, m in ((1, 3), (2, 1), (3, 2))])
    lines = [(1, 1), (2, 1), (1, 2), (3, 3), (3, 3)]  # object and order
    raw = order_df(spark, [order(order_id=i, object_id=o) for o, i in lines] + [order(order_id=4, object_id=1, order_date="?")])
    got = sorted(tuple(r) for r in restatement_by_upload_month(raw, objects).collect())
    month = lambda m: dt.date(2022, m, 1)
    assert got == [(2022, 1, month(1), 1, 180.0, 180.0), (2022, 1, month(2), 1, 180.0, 360.0), (2022, 1, month(3), 1, 180.0, 540.0)]


def undated(spark, **fields):
    """Two made-up rows without a readable date, from two objects."""
    return order_df(spark, [order(order_id=i, object_id=i, order_date="soon", customer_id=i, **fields) for i in (1, 2)])


def test_uploads_without_dates_change_the_summary(spark, zones):
    objects = landing_df(spark, [landing(i, f"landing/{i}.csv", uploaded_at=dt.datetime(2024, i, 1)) for i in (1, 2)])
    border = dt.datetime(2024, 1, 15)
    incremental.take_in_uploads(objects, undated(spark), zones, "a", until=border)
    changes = incremental.take_in_uploads(objects, undated(spark), zones, "b", since=border)
    assert [(r.change, r.total_orders) for r in changes.collect()] == [("changed", 2)]


def test_an_object_is_withdrawn_where_no_row_has_a_date(spark, zones):
    withdrawal.write_zones_by_month(undated(spark), zones)
    gone = spark.createDataFrame([(1,)], "object_id bigint")
    assert [r.rows_removed for r in withdrawal.withdraw_objects(spark, zones, gone).collect()] == [1]
    assert [r.order_id for r in read_curated(spark, zones.curated).collect()] == [2]
