"""Report helpers checked against brute force on small hand-made groups."""

from __future__ import annotations

import math
import random

from ledgerline.operators.reports import nearest_rank_percentile


def brute_nearest_rank(values, pct):
    ordered = sorted(values)
    need = math.ceil(pct * len(ordered) / 100)
    return next(v for v in ordered if sum(1 for x in ordered if x <= v) >= need)


def test_nearest_rank_percentile_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {
        "spread": [float(i) for i in range(1, 101)],
        "single": [7.5],
        "ties": [1.0] * 50 + [2.0] * 49 + [9.0],
        "random": [round(rng.uniform(0, 1000), 2) for _ in range(537)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("spread", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for pct in (50, 90, 99):
        got = {r.g: r[f"p{pct}"] for r in nearest_rank_percentile(df, "g", "v", pct).collect()}
        assert got == {g: brute_nearest_rank(vs, pct) for g, vs in groups.items()}
