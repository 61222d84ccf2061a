"""Small builders for hand-made order rows and landing objects."""

from __future__ import annotations

import datetime as dt

from ledgerline.schema import LANDING_OBJECTS, ORDER_FIELDS, ORDER_ROWS

STANDARD_HEADER = (
    b"order_id,order_date,customer_id,product_category,region,quantity,unit_price,"
    b"discount,payment_method,delivery_days,customer_rating,revenue"
)


def order(**overrides):
    """One valid order row as a dict of the twelve fields."""
    row = {
        "order_id": 10001,
        "order_date": "1/15/2022",
        "customer_id": 1102,
        "product_category": "Beauty",
        "region": "East",
        "quantity": 2,
        "unit_price": 100.0,
        "discount": 0.1,
        "payment_method": "Card",
        "delivery_days": 3,
        "customer_rating": 4.5,
        "revenue": 180.0,
    }
    row.update(overrides)
    return row


def order_df(spark, rows, object_id=1):
    """Order rows (dicts) as a DataFrame with the reader's columns."""
    data = [
        tuple(r.get(f) for f in ORDER_FIELDS.fieldNames()) + (r.get("object_id", object_id), r.get("bad_line"))
        for r in rows
    ]
    return spark.createDataFrame(data, ORDER_ROWS)


def fields_df(spark, rows):
    data = [tuple(r.get(f) for f in ORDER_FIELDS.fieldNames()) for r in rows]
    return spark.createDataFrame(data, ORDER_FIELDS)


def landing(object_id, key, header=STANDARD_HEADER, size=None, bucket="orders-inbox", uploaded_at=None, etag=None):
    """One landing object row."""
    if size is None:
        size = 0 if header is None else len(header) + 90
    return (
        object_id,
        bucket,
        key,
        size,
        uploaded_at or dt.datetime(2024, 1, 1, 12, 0, 0) + dt.timedelta(minutes=object_id),
        etag or f"etag-{object_id}",
        "test-exporter",
        bytearray(header) if header is not None else None,
    )


def landing_df(spark, objects):
    return spark.createDataFrame(objects, LANDING_OBJECTS)
