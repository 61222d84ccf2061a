"""Scores by rank over tables of any size, without sorting them in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.workspace import materialize


def smaller_values(rows: DataFrame, value: str) -> DataFrame:
    """Each distinct ``value`` with the number of rows that hold a smaller one.

    Distinct values are dealt over tasks by range. A running sum within each range
    is lifted by the total of the ranges below it, a table of one row per task.
    """
    counted = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(value)
    dealt = materialize(counted.withColumn("range", F.spark_partition_id()), "value-counts")
    below = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("total"))
    lifts = ranges.select("range", F.coalesce(F.sum("total").over(below().orderBy("range")), F.lit(0)).alias("lift"))
    inside = F.coalesce(F.sum("n").over(below("range").orderBy(value)), F.lit(0))
    return dealt.withColumn("inside", inside).join(lifts, "range").select(value, (F.col("inside") + F.col("lift")).alias("smaller"))


def group_score(rows: DataFrame, value: str, total: int, groups: int = 5) -> Column:
    """A score from 1 to ``groups``: 1 + floor(groups * smaller / total), where
    ``smaller`` rows hold a smaller ``value``; equal values score the same.

    Found as the lowest value of each score, so rows are scored without a join.
    """
    reached = lambda k: F.col("smaller") * groups >= k * total
    lowest = smaller_values(rows, value).agg(*[F.min(F.when(reached(k), F.col(value))) for k in range(1, groups)]).first()
    steps = [F.when(F.col(value) >= F.lit(low), 1).otherwise(0) for low in lowest if low is not None]
    return reduce(Column.__add__, steps, F.lit(1)).cast("int")
