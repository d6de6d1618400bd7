"""Approximate summaries and repeatable samples.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both are mergeable partial aggregates, so the
map side sends one small sketch per group instead of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key


def approx_reporting_codes(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised codes and exact rows per feed and period."""
    return tagged.groupBy("source", "period").agg(
        F.approx_count_distinct(code_key("org_code"), rsd).alias("codes_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(points: DataFrame, value: str, by: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ``value`` per ``by`` group,
    with the exact group size."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return points.groupBy(by).agg(F.count(F.lit(1)).alias("units"), q.alias("_q")).select(
        by, "units", F.col("_q")[0].alias("median_estimate"), F.col("_q")[1].alias("p90_estimate")
    )


def heavy_codes(stacked: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalised codes holding at least ``min_share`` of all rows.

    Counting is a grouped count with map-side partial aggregation, so a code
    holding a third of the rows reaches the shuffle as one row per map task.
    The total comes from the same counts as a scalar subquery.
    """
    counts = stacked.groupBy(code_key("org_code").alias("org_code")).agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    total = counts.agg(F.sum("rows_estimate")).scalar()
    return (
        counts.withColumn("share_estimate", F.col("rows_estimate") / total)
        .where(F.col("share_estimate") >= F.lit(min_share))
        .select("org_code", "rows_estimate", "share_estimate")
    )


def stratified_sample(
    df: DataFrame, strata: list[str], k: int, seed: int, row_key: list[str], salt_buckets: int = 64
) -> DataFrame:
    """min(k, m) rows of every stratum of m rows, uniformly at random without
    replacement and repeatable for a seed.

    Rows are ordered by a seeded hash of their key (a random permutation).
    Selection runs in two steps so that a stratum holding most of the rows
    never lands in one task: the k first rows of each (stratum, hash bucket)
    are kept, then the k first of those per stratum; a row among the k first
    of its stratum is necessarily among the k first of its bucket.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key])
    ranked = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*strata, "_b").orderBy("_h", *row_key)
    stage1 = ranked.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*strata).orderBy("_h", *row_key)
    return stage1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_h", "_b", "_r")
