"""Streams survive restarts: the final output equals the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.summary import monthly_summary
from ledgerline.plans.pipeline import build
from ledgerline.operators.notifications import announced_objects
from ledgerline.plans import streams
from ledgerline.schema import UPLOAD_EVENTS
from ledgerline.sources.tables import read_landing_objects, read_order_rows, read_upload_events
from ledgerline.streaming import ingest
from tests.conftest import assert_same_rows
from tests.helpers import landing, landing_df, order, order_df


@pytest.fixture(scope="module")
def event_parts(sf001):
    """The notifications table cut into three consecutive files (test input
    built from the real table, rows unchanged)."""
    table = pq.read_table(os.path.join(sf001, "upload_events.parquet"))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    src = tempfile.mkdtemp(prefix="events-")
    paths = []
    for i in range(3):
        path = os.path.join(src, f"upload_events_{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


def feed(paths, upto):
    folder = tempfile.mkdtemp(prefix="landing-events-")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def add(folder, paths, start):
    for p in paths[start:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_notification_dedup_restart(spark, event_parts):
    import pandas as pd

    folder = feed(event_parts, 2)
    run = tempfile.mkdtemp(prefix="dedup-")
    ingest.start_notification_dedup(spark, folder, f"{run}/sink", f"{run}/ck", max_files_per_trigger=1).awaitTermination()
    add(folder, event_parts, 2)
    ingest.start_notification_dedup(spark, folder, f"{run}/sink", f"{run}/ck", max_files_per_trigger=1).awaitTermination()
    out = ingest.read_sink(spark, f"{run}/sink").select("notification_id", "delivered_at").collect()

    frames = [pq.read_table(p).to_pandas() for p in event_parts]
    all_rows = pd.concat(frames, ignore_index=True)
    first = all_rows.drop_duplicates("notification_id", keep="first")
    expected = [(r.notification_id, r.delivered_at.tz_convert("UTC").tz_localize(None).to_pydatetime())
                for r in first.itertuples()]
    assert_same_rows(out, expected)


def test_object_ingest_restart_matches_batch(spark, sf001, event_parts):
    folder = feed(event_parts, 1)
    run = tempfile.mkdtemp(prefix="ingest-")
    sinks = ingest.IngestSinks(f"{run}/zones")
    lo, rows = read_landing_objects(spark, sf001), read_order_rows(spark, sf001)
    ingest.start_object_ingest(spark, folder, lambda: lo, lambda: rows, sinks, f"{run}/ck").awaitTermination()
    add(folder, event_parts, 1)
    ingest.start_object_ingest(spark, folder, lambda: lo, lambda: rows, sinks, f"{run}/ck").awaitTermination()

    announced = announced_objects(read_upload_events(spark, sf001), lo)
    expected = monthly_summary(build(announced, rows).curated)
    got = ingest.read_streamed_summary(spark, sinks)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())
    quality = ingest.read_object_quality(spark, sinks)
    assert quality.count() == quality.select("object_id").distinct().count()


def test_hourly_uploads_restart_matches_brute_force(spark, event_parts):
    import pandas as pd

    folder = feed(event_parts, 2)
    run = tempfile.mkdtemp(prefix="hourly-")
    ingest.start_hourly_uploads(spark, folder, f"{run}/sink", f"{run}/ck").awaitTermination()
    add(folder, event_parts, 2)
    ingest.start_hourly_uploads(spark, folder, f"{run}/sink", f"{run}/ck").awaitTermination()
    emitted = spark.read.parquet(f"{run}/sink").select("window_start", "uploads", "bytes")
    got = emitted.unionByName(ingest.pending_hourly_windows(spark, f"{run}/ck")).collect()
    assert len(got) == len({r.window_start for r in got})

    events = pd.concat([pq.read_table(p).to_pandas() for p in event_parts], ignore_index=True)
    events = events[events["event_name"] == "object_created"].copy()
    events["size"] = events["object"].map(lambda o: o["size"])
    per = events.groupby(["notification_id", "event_time"], as_index=False).agg(
        first=("delivered_at", "min"), size=("size", "min")
    )
    per = per[per["first"] <= per["event_time"] + pd.Timedelta(hours=24)]
    per["window_start"] = per["event_time"].dt.floor("h").dt.tz_convert("UTC").dt.tz_localize(None)
    expected = per.groupby("window_start").agg(uploads=("notification_id", "nunique"), bytes=("size", "sum"))
    rows = [(ts.to_pydatetime(), int(r.uploads), int(r.bytes)) for ts, r in expected.iterrows()]
    assert_same_rows(got, rows)


def notice(at, delivered, key="landing/1.csv", nid="n1", size=5):
    """One made-up creation notification."""
    return (nid, "object_created", at, delivered, "orders-inbox", (key, size, "e", "1"))


def test_an_id_counts_once_an_hour_and_its_bytes_once_a_notification(spark, tmp_path):
    t = dt.datetime(2024, 1, 1, 10, 5)
    later = lambda **kw: t + dt.timedelta(**kw)
    rows = [notice(t, later(minutes=1)), notice(t, later(minutes=2)), notice(later(minutes=9), later(minutes=9), size=7)]
    rows += [notice(later(hours=1), later(hours=1), size=None), notice(t, later(hours=25), nid="late")]
    folder = tmp_path / "events"
    folder.mkdir()
    spark.createDataFrame(rows, UPLOAD_EVENTS).coalesce(1).write.parquet(str(tmp_path / "written"))
    for part in (tmp_path / "written").glob("*.parquet"):
        os.link(part, folder / "upload_events_0.parquet")
    ingest.start_hourly_uploads(spark, str(folder), f"{tmp_path}/sink", f"{tmp_path}/ck").awaitTermination()
    got = sorted(tuple(r) for r in ingest.pending_hourly_windows(spark, f"{tmp_path}/ck").collect())
    assert got == [(t.replace(minute=0), 1, 12), (t.replace(hour=11, minute=0), 1, None)]


def test_an_object_listed_after_its_notification_is_taken_in(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 10)
    objects = landing_df(spark, [landing(i, f"landing/{i}.csv", uploaded_at=at) for i in (1, 2)])
    rows = order_df(spark, [order(order_id=i, object_id=i) for i in (1, 2)])
    first = spark.createDataFrame([notice(at, at, f"landing/{i}.csv", f"n{i}") for i in (1, 2)], UPLOAD_EVENTS)
    sinks = ingest.IngestSinks(str(tmp_path / "zones"))
    ingest.ingest_batch(first, 0, objects.where("object_id = 1"), rows, sinks)
    assert [r.object_id for r in ingest.read_object_quality(spark, sinks).collect()] == [1]
    ingest.ingest_batch(first.limit(0), 1, objects, rows, sinks)
    assert sorted(r.object_id for r in ingest.read_object_quality(spark, sinks).collect()) == [1, 2]
    assert ingest.read_streamed_summary(spark, sinks).first().total_orders == 2


@pytest.fixture(scope="module")
def parted_tables(spark):
    """One object, its order row and its notification (all made up), each table
    a folder of part files, with the notification delivered twice."""
    folder, at = tempfile.mkdtemp(prefix="parted-"), dt.datetime(2024, 1, 1, 10)
    landing_df(spark, [landing(1, "landing/1.csv", uploaded_at=at)]).write.parquet(f"{folder}/landing_objects.parquet")
    order_df(spark, [order()]).write.parquet(f"{folder}/order_rows.parquet")
    for _ in range(2):
        spark.createDataFrame([notice(at, at)], UPLOAD_EVENTS).write.mode("append").parquet(f"{folder}/upload_events.parquet")
    return folder


def test_hourly_uploads_read_a_table_of_part_files(spark, parted_tables):
    got = streams.streaming_hourly_uploads(spark, parted_tables).collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2024, 1, 1, 10), 1, 5)]


def test_streamed_summary_reads_a_table_of_part_files(spark, parted_tables):
    got = streams.streaming_monthly_summary(spark, parted_tables).collect()
    assert [(r.year, r.month, r.total_orders) for r in got] == [(2022, 1, 1)]


def test_notification_dedup_reads_a_table_of_part_files(spark, parted_tables):
    got = streams.streaming_notification_dedup(spark, parted_tables).collect()
    assert [(r.notification_id, r.key) for r in got] == [("n1", "landing/1.csv")]


def test_object_ingest_reads_a_table_of_part_files(spark, parted_tables):
    got = streams.streaming_object_ingest(spark, parted_tables).collect()
    assert [(r.object_id, r.rows_written) for r in got] == [(1, 1)]
