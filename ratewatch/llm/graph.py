"""Connected groups of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.sources.store import shared_root


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder, so that nothing before is computed again."""
    spark: SparkSession = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return rows.checkpoint()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for links between ``a`` and ``b``.

    Every node is tied to the smallest of its neighbours until each group is a star around its
    smallest node.  Rounds grow with the logarithm of a group's size; a round moves one row per
    link.  Roots themselves are not returned.
    """
    edges, before = _directed(links), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = _directed(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(lowest, "a")
        edges = kept(_directed(tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(tied.select("a", "low"))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
