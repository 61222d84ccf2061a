"""Schemas, field lists and business constants of the order workload.

Every job binds columns by name against these declared schemas, so files and
tables never have their types re-inferred and a reordered export cannot swap
columns silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields every order export must carry, in the order used for
# reporting missing names.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_date",
    "customer_id",
    "product_category",
    "region",
    "quantity",
    "unit_price",
    "discount",
    "payment_method",
    "delivery_days",
    "customer_rating",
    "revenue",
)

ORDER_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_days", T.IntegerType()),
        T.StructField("customer_rating", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

# Floating point order fields, where NaN counts as a missing value.
DOUBLE_FIELDS: tuple[str, ...] = tuple(
    f.name for f in ORDER_FIELDS.fields if isinstance(f.dataType, T.DoubleType)
)

# Rows as a CSV reader returns them for one landing object.
ORDER_ROWS = T.StructType(
    ORDER_FIELDS.fields
    + [
        T.StructField("object_id", T.LongType(), False),
        T.StructField("bad_line", T.BinaryType()),
    ]
)

# One row per uploaded object version in the landing area.
LANDING_OBJECTS = T.StructType(
    [
        T.StructField("object_id", T.LongType(), False),
        T.StructField("bucket", T.StringType(), False),
        T.StructField("object_key", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("uploaded_at", T.TimestampType(), False),
        T.StructField("etag", T.StringType(), False),
        T.StructField("source_system", T.StringType()),
        T.StructField("header", T.BinaryType()),
    ]
)

# Uploaded files with their bytes.
LANDING_FILES = T.StructType(
    [
        T.StructField("object_id", T.LongType(), False),
        T.StructField("object_key", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

# Object-change notifications, delivered at least once.
UPLOAD_EVENTS = T.StructType(
    [
        T.StructField("notification_id", T.StringType(), False),
        T.StructField("event_name", T.StringType(), False),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
        T.StructField("bucket", T.StringType(), False),
        T.StructField(
            "object",
            T.StructType(
                [
                    T.StructField("key", T.StringType()),
                    T.StructField("size", T.LongType()),
                    T.StructField("etag", T.StringType()),
                    T.StructField("sequencer", T.StringType()),
                ]
            ),
            False,
        ),
    ]
)

DERIVED_FIELDS = T.StructType(
    [
        T.StructField("gross_amount", T.DoubleType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("net_amount", T.DoubleType()),
        T.StructField("gst", T.DoubleType()),
        T.StructField("final_amount", T.DoubleType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("delivery_category", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# The curated zone: order fields with a parsed date, then the derived columns.
CURATED = T.StructType(
    [
        T.StructField(f.name, T.DateType()) if f.name == "order_date" else f
        for f in ORDER_FIELDS.fields
    ]
    + DERIVED_FIELDS.fields
)

SUMMARY_KEYS: tuple[str, ...] = ("region", "product_category", "year", "month")

SUMMARY = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_quantity_sold", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("average_customer_rating", T.DoubleType()),
        T.StructField("average_delivery_days", T.DoubleType()),
        T.StructField("gross_sales", T.DoubleType()),
        T.StructField("total_discount", T.DoubleType()),
        T.StructField("net_sales", T.DoubleType()),
        T.StructField("total_gst", T.DoubleType()),
        T.StructField("final_sales", T.DoubleType()),
        T.StructField("average_profit_margin", T.DoubleType()),
    ]
)

# Quality report counters: DataFrame column name and the label used in the
# JSON report, in report order.
REPORT_COUNTERS: tuple[tuple[str, str], ...] = (
    ("rows_read", "Rows Read"),
    ("duplicate_rows_removed", "Duplicate Rows Removed"),
    ("null_rows_removed", "Null Rows Removed"),
    ("invalid_quantity_removed", "Invalid Quantity Removed"),
    ("invalid_revenue_removed", "Invalid Revenue Removed"),
    ("invalid_unit_price_removed", "Invalid Unit Price Removed"),
    ("invalid_rating_removed", "Invalid Rating Removed"),
    ("rows_written", "Rows Written"),
)

# Sales tax applied to the net amount.
GST_RATE = 0.18

# Delivery bands: up to FAST_DAYS is Fast, up to MEDIUM_DAYS is Medium, else Slow.
FAST_DAYS = 2
MEDIUM_DAYS = 5

# The one order date format the curated zone accepts.
ORDER_DATE_FORMAT = "M/d/yyyy"

# Only keys under this prefix are intake candidates.
LANDING_PREFIX = "landing/"
RAW_PREFIX = "raw/"
