"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.reports import approx_distinct_customers_by_month, approx_final_amount_quantiles
from ledgerline.plans.pipeline import from_tables


def test_distinct_customer_estimates(spark, sf001):
    curated = from_tables(spark, sf001).curated
    keys = ["year", "month", "region"]
    exact = curated.groupBy(*keys).agg(F.count_distinct("customer_id").alias("exact"))
    approx = approx_distinct_customers_by_month(curated)
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys], "full_outer").collect()
    assert all(r.exact is not None and r.customers_approx is not None for r in joined)
    for r in joined:
        if r.exact < 100:
            assert abs(r.customers_approx - r.exact) <= 2
        else:
            assert abs(r.customers_approx - r.exact) <= 0.10 * r.exact


def test_quantiles_within_rank_error(spark, sf001):
    curated = from_tables(spark, sf001).curated
    q = {r.region: r for r in approx_final_amount_quantiles(curated).collect()}
    values = {}
    for r in curated.select("region", "final_amount").collect():
        values.setdefault(r.region, []).append(r.final_amount)
    for region, vs in values.items():
        row = q[region]
        assert row.lines == len(vs)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vs
            frac = sum(1 for x in vs if x <= v) / len(vs)
            # rank error of at most 1% of the rows, or one row in tiny groups
            assert abs(frac - p) <= max(0.01, 1.0 / len(vs)) + 1e-12
