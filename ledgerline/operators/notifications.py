"""Upload notifications: at-least-once delivery collapsed, reconciled with the
landing listing, and measured for delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_day

c = F.col

CREATED, REMOVED = "object_created", "object_removed"


_FIELDS = ("event_name", "event_time", "bucket", "object.key", "object.size", "object.etag")


def _first_copy_order() -> F.Column:
    """Order of a notification's copies: first delivered first, then by all of
    its fields, so a reused id resolves the same way every time."""
    return F.struct("delivered_at", *_FIELDS)


def distinct_notifications(events: DataFrame) -> DataFrame:
    """One row per notification id with its first delivery time and the
    number of times it was delivered (verbatim copies included). The
    notification's fields are those of its first-delivered copy."""
    first = F.min_by(
        F.struct(
            "event_name",
            "event_time",
            "bucket",
            c("object.key").alias("key"),
            c("object.size").alias("size"),
            c("object.etag").alias("etag"),
        ),
        _first_copy_order(),
    )
    return events.groupBy("notification_id").agg(
        first.alias("n"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "notification_id",
        "n.event_name",
        "n.event_time",
        "n.bucket",
        "n.key",
        "n.size",
        "n.etag",
        "first_delivered_at",
        "deliveries",
    )


def created_notifications(events: DataFrame) -> DataFrame:
    """Distinct creation notifications: id, bucket, key and event time. An id
    reused for a different object yields one row per object it names."""
    return (
        events.where(c("event_name") == CREATED)
        .select("notification_id", "bucket", c("object.key").alias("key"), "event_time")
        .distinct()
    )


def announced_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Landing objects some creation notification announces: equal bucket and
    key, and upload time equal to the event time. One row per object."""
    notes = created_notifications(events).select("bucket", "key", "event_time").distinct()
    cond = (
        (objects["bucket"] == notes["bucket"])
        & (objects["object_key"] == notes["key"])
        & (objects["uploaded_at"] == notes["event_time"])
    )
    return objects.join(notes, cond, "left_semi")


def removed_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Landing objects whose bucket and key a removal names, at or after their
    upload; a later upload under the same key is not removed."""
    last = events.where(c("event_name") == REMOVED).groupBy("bucket", c("object.key").alias("object_key"))
    last = last.agg(F.max("event_time").alias("removed_at"))
    found = objects.join(last, ["bucket", "object_key"]).where(c("removed_at") >= c("uploaded_at"))
    return found.select(*objects.columns)


def notification_object_match(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Matched (notification, object) pairs, notifications without an object
    and objects never announced, from one full outer equi-join."""
    notes = created_notifications(events)
    objs = objects.select("object_id", c("bucket").alias("_o_bucket"), "object_key", "uploaded_at")
    cond = (
        (notes["bucket"] == objs["_o_bucket"])
        & (notes["key"] == objs["object_key"])
        & (notes["event_time"] == objs["uploaded_at"])
    )
    joined = notes.join(objs, cond, "full_outer")
    status = (
        F.when(c("notification_id").isNotNull() & c("object_id").isNotNull(), F.lit("matched"))
        .when(c("object_id").isNull(), F.lit("orphan_notification"))
        .otherwise(F.lit("unannounced_object"))
    )
    return joined.select("notification_id", "object_id", status.alias("status"))


def notification_delivery_lag(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: notifications, mean and maximum delay of the
    first delivery in seconds, how many were over ``late_seconds`` late and
    how many were delivered more than once."""
    per = events.groupBy("notification_id").agg(
        F.min_by("event_time", _first_copy_order()).alias("event_time"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    lag = (F.unix_micros("first_delivered_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)
    return (
        per.withColumn("lag", lag)
        .groupBy(utc_day(c("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("notifications"),
            F.avg("lag").alias("mean_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(c("lag") > late_seconds).alias("late"),
            F.count_if(c("deliveries") > 1).alias("redelivered"),
        )
    )
