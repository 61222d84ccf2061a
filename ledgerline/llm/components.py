"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.workspace import discard, materialize


def _hook(links: DataFrame) -> DataFrame:
    """Every node's neighbours, and itself, point to the smallest of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = both.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.where("a > m").select("a", F.col("m").alias("b"))
    return larger.unionByName(own).distinct()


def components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b) with the smallest node reachable from
    each: node, component. Nodes without links are not listed.

    Distributed union-find: each pass hooks every node and its neighbours to
    the smallest of them, which also shortens paths, until every node points
    to its root and no root to another node. Links are written out after
    each pass; the driver sees only counts.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Stars have one link per node, and no root is itself linked further.
        many = now.groupBy("a").count().where("count > 1").limit(1)
        chained = now.join(now.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        if many.isEmpty() and chained.isEmpty():
            break
        after = materialize(_hook(now), "links")
        discard(now)
        now = after
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
