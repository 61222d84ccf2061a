"""Cleaning rules, first-failure accounting and the report's laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_rows, quality_report, quarantine, rule_violation_counts, tag_rows
from ledgerline.schema import REPORT_COUNTERS
from tests.helpers import order, order_df


def report(spark, rows):
    return quality_report(tag_rows(order_df(spark, rows))).first().asDict()


def check_law(r):
    assert r["rows_read"] == sum(r[c] for c, _ in REPORT_COUNTERS[1:])


def test_duplicates_keep_one_copy(spark):
    r = report(spark, [order()] * 3)
    assert (r["rows_read"], r["duplicate_rows_removed"], r["rows_written"]) == (3, 2, 1)
    check_law(r)


def test_duplicate_with_null_counts_once_each(spark):
    r = report(spark, [order(region=None)] * 2)
    assert (r["duplicate_rows_removed"], r["null_rows_removed"], r["rows_written"]) == (1, 1, 0)


def test_same_order_different_lines_both_kept(spark):
    r = report(spark, [order(quantity=1), order(quantity=2)])
    assert r["rows_written"] == 2


def test_nan_counts_as_missing(spark):
    r = report(spark, [order(unit_price=math.nan), order(customer_rating=math.nan, order_id=2)])
    assert r["null_rows_removed"] == 2


def test_thresholds(spark):
    rows = [
        order(order_id=1, quantity=-1),
        order(order_id=2, quantity=0),
        order(order_id=3, quantity=1),
        order(order_id=4, revenue=-0.01),
        order(order_id=5, revenue=0.0),
        order(order_id=6, unit_price=0.0),
        order(order_id=7, unit_price=0.01),
        order(order_id=8, customer_rating=-0.1),
        order(order_id=9, customer_rating=0.0),
        order(order_id=10, customer_rating=5.0),
        order(order_id=11, customer_rating=5.1),
    ]
    kept = {r.order_id for r in clean_rows(tag_rows(order_df(spark, rows))).collect()}
    assert kept == {3, 5, 7, 9, 10}
    r = report(spark, rows)
    assert (r["invalid_quantity_removed"], r["invalid_revenue_removed"], r["invalid_unit_price_removed"],
            r["invalid_rating_removed"]) == (2, 1, 1, 2)
    check_law(r)


def test_first_failure_only(spark):
    r = report(spark, [order(quantity=0, revenue=-1.0)])
    assert (r["invalid_quantity_removed"], r["invalid_revenue_removed"]) == (1, 0)


def test_text_compared_exactly(spark):
    rows = [order(region="South"), order(region="south"), order(region=" South")]
    assert report(spark, rows)["rows_written"] == 3


def test_empty_input_gives_zeros(spark):
    r = quality_report(tag_rows(order_df(spark, []))).first().asDict()
    assert all(v == 0 for v in r.values())


def test_cleaning_is_idempotent(spark, sf0001):
    from ledgerline.plans.pipeline import from_tables

    clean = from_tables(spark, sf0001).clean
    again = clean_rows(tag_rows(clean))
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from ledgerline.plans.pipeline import from_tables

    raw = from_tables(spark, sf0001).raw
    a = quality_report(tag_rows(raw.repartition(1))).first()
    b = quality_report(tag_rows(raw.repartition(13, "object_id"))).first()
    assert a == b
    check_law(a.asDict())


def test_quarantine_copies_match_report(spark):
    rows = [order()] * 3 + [order(order_id=2, quantity=0)] * 2 + [order(order_id=3, region=None)]
    tagged = tag_rows(order_df(spark, rows))
    q = {r.reason: r.n for r in quarantine(tagged).groupBy("reason").agg(F.sum("copies").alias("n")).collect()}
    r = quality_report(tagged).first()
    assert q == {"duplicate": r.duplicate_rows_removed, "quantity": r.invalid_quantity_removed,
                 "null": r.null_rows_removed}


def test_rule_counts_are_independent(spark):
    rows = [order(quantity=0, revenue=-1.0, discount=1.5), order(order_id=2, customer_rating=math.nan)]
    counts = {r.rule: r.violations for r in rule_violation_counts(tag_rows(order_df(spark, rows))).collect()}
    assert counts == {"null": 1, "quantity": 1, "revenue": 1, "unit_price": 0, "rating": 0, "discount": 1,
                      "delivery_days": 0}


def test_zone_lookup_finds_equal_rows(spark):
    from ledgerline.operators import cleaning

    zone_rows = [order(order_id=i) for i in range(20)] + [order(order_id=99, region=None)]
    new_rows = [order(order_id=i) for i in range(15, 30)] + [order(order_id=99, region=None)]
    zone = order_df(spark, zone_rows).select(*cleaning.FIELDS)
    new = order_df(spark, new_rows).select(*cleaning.FIELDS)
    left = sorted(r.order_id for r in cleaning.rows_not_in(new, zone).collect())
    assert left == list(range(20, 30))
