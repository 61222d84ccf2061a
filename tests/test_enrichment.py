"""Derived columns: published golden rows and the edges of each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators.enrichment import enrich
from tests.helpers import fields_df, order

# Ten worked examples: inputs (order id, date text, quantity, price,
# discount, days, revenue) and the expected gross, discount amount, net,
# tax, final amount, margin, band and parsed date.
GOLDEN = [
    (10001, "01-01-2022", 7, 373.65, 0.28, 10, 1883.2, 2615.55, 732.35, 1883.2, 338.98, 2222.18, 72.0, "Slow", None),
    (10003, "01-03-2022", 3, 311.28, 0.31, 6, 644.35, 933.84, 289.49, 644.35, 115.98, 760.33, 69.0, "Slow", None),
    (10006, "01-06-2022", 2, 264.44, 0.2, 3, 423.1, 528.88, 105.78, 423.1, 76.16, 499.26, 80.0, "Medium", None),
    (10008, "01-08-2022", 6, 265.71, 0.13, 2, 1387.01, 1594.26, 207.25, 1387.01, 249.66, 1636.67, 87.0, "Fast", None),
    (10015, "1/15/2022", 4, 493.23, 0.18, 9, 1617.79, 1972.92, 355.13, 1617.79, 291.2, 1908.99, 82.0, "Slow",
     dt.date(2022, 1, 15)),
    (10025, "1/25/2022", 4, 408.95, 0.13, 4, 1423.15, 1635.8, 212.65, 1423.15, 256.17, 1679.32, 87.0, "Medium",
     dt.date(2022, 1, 25)),
    (10027, "1/27/2022", 7, 457.07, 0.2, 1, 2559.59, 3199.49, 639.9, 2559.59, 460.73, 3020.32, 80.0, "Fast",
     dt.date(2022, 1, 27)),
    (10028, "1/28/2022", 7, 170.23, 0.14, 8, 1024.78, 1191.61, 166.83, 1024.78, 184.46, 1209.24, 86.0, "Slow",
     dt.date(2022, 1, 28)),
    (10029, "1/29/2022", 6, 196.36, 0.11, 5, 1048.56, 1178.16, 129.6, 1048.56, 188.74, 1237.3, 89.0, "Medium",
     dt.date(2022, 1, 29)),
    (10031, "1/31/2022", 6, 141.32, 0.2, 1, 678.34, 847.92, 169.58, 678.34, 122.1, 800.44, 80.0, "Fast",
     dt.date(2022, 1, 31)),
]


def test_golden_rows(spark):
    rows = [
        order(order_id=g[0], order_date=g[1], quantity=g[2], unit_price=g[3], discount=g[4], delivery_days=g[5],
              revenue=g[6])
        for g in GOLDEN
    ]
    out = {r.order_id: r for r in enrich(fields_df(spark, rows)).collect()}
    for g in GOLDEN:
        r = out[g[0]]
        assert (r.gross_amount, r.discount_amount, r.net_amount, r.gst, r.final_amount) == g[7:12]
        assert r.profit_margin == g[12]
        assert r.delivery_category == g[13]
        assert r.order_date == g[14]
        assert (r.year, r.month) == ((g[14].year, g[14].month) if g[14] else (None, None))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/15/2022", dt.date(2022, 1, 15)),
        ("01/05/2022", dt.date(2022, 1, 5)),
        ("2/29/2024", dt.date(2024, 2, 29)),
        ("01-02-2022", None),
        ("2/30/2022", None),
        ("2/29/2023", None),
        ("1/5/22", None),
        (" 1/5/2022", None),
        ("1/5/2022 ", None),
        ("1/5/20222", None),
        ("13/1/2022", None),
        ("2022-01-05", None),
        ("N/A", None),
        ("", None),
    ],
)
def test_order_date_parsing(spark, text, expected):
    r = enrich(fields_df(spark, [order(order_date=text)])).first()
    assert r.order_date == expected
    assert r.year == (expected.year if expected else None)


def test_rounding_and_margin_edges(spark):
    rows = [
        order(order_id=1, quantity=1, unit_price=0.004, discount=0.0),
        order(order_id=2, quantity=1, unit_price=1.005, discount=0.0),
        order(order_id=3, quantity=2, unit_price=10.0, discount=1.5, revenue=0.0),
    ]
    out = {r.order_id: r for r in enrich(fields_df(spark, rows)).collect()}
    assert out[1].gross_amount == 0.0 and out[1].profit_margin == 0.0
    assert out[2].gross_amount == 1.01
    assert out[3].net_amount == -10.0 and out[3].final_amount == -11.8


def test_delivery_bands(spark):
    days = [-1, 2, 3, 5, 6, None]
    rows = [order(order_id=i, delivery_days=d) for i, d in enumerate(days)]
    out = {r.order_id: r.delivery_category for r in enrich(fields_df(spark, rows)).collect()}
    assert [out[i] for i in range(len(days))] == ["Fast", "Fast", "Medium", "Medium", "Slow", "Slow"]


def test_enrich_keeps_row_count_and_schema(spark):
    from ledgerline.schema import CURATED

    rows = [order(order_id=i) for i in range(50)]
    out = enrich(fields_df(spark, rows))
    assert out.count() == 50
    assert [f.name for f in out.schema.fields] == CURATED.fieldNames()
