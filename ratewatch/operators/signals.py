"""Special-cause signals on a chart: limit breaches, shifts, trends and
two-of-three zone rules.

Each rule is a window over one organisation's chart points ordered by period
(a partition holds one identity's history, so it stays small however many
organisations there are).  Runs are found as gaps-and-islands: a running sum
of "the state changed here" flags numbers the runs, and one aggregation
measures them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.operators.limits import phase_of
from ratewatch.spec import IDENTITY, ChartSpec, DEFAULT_SPEC


def _side(value: Column, centre: Column) -> Column:
    return F.when(value > centre, F.lit("above")).when(value < centre, F.lit("below"))


def limit_breaches(chart: DataFrame) -> DataFrame:
    """Chart points outside their limits, by phase limits ('phase') and by
    whole-history limits ('all').  Equality is not a breach; NULLs never breach."""
    bases = F.array(
        F.struct(F.lit("phase").alias("basis"), F.col("ucl").alias("upper"), F.col("lcl").alias("lower")),
        F.struct(F.lit("all").alias("basis"), F.col("ucl_all").alias("upper"), F.col("lcl_all").alias("lower")),
    )
    side = F.when(F.col("rate") > F.col("upper"), F.lit("above")).when(
        F.col("rate") < F.col("lower"), F.lit("below")
    )
    return (
        chart.select(*IDENTITY, "period", "rate", F.inline(bases))
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(*IDENTITY, "period", "basis", "side", "rate", "upper", "lower")
    )


def _runs(df: DataFrame, partition: list[str], state: str) -> DataFrame:
    """Numbers maximal runs of equal non-NULL ``state`` in period order: rows of
    one run share ``_run``.  A NULL state ends any run."""
    w = Window.partitionBy(*partition).orderBy("period")
    prev = F.lag(state).over(w)
    starts = F.when(F.col(state).isNull() | prev.isNull() | (F.col(state) != prev), 1).otherwise(0)
    return df.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def run_rule_signals(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC, min_points: int = 8) -> DataFrame:
    """Shifts: ``min_points`` or more consecutive points on the same side of
    their phase centre line."""
    part = list(IDENTITY) + ["phase"]
    pts = chart.withColumn("phase", phase_of("period", spec.cutoff)).withColumn(
        "side", _side(F.col("rate"), F.col("pbar"))
    )
    return (
        _runs(pts, part, "side")
        .where(F.col("side").isNotNull())
        .groupBy(*part, "_run", "side")
        .agg(
            F.min("period").alias("start_period"),
            F.max("period").alias("end_period"),
            F.count(F.lit(1)).alias("points"),
        )
        .where(F.col("points") >= min_points)
        .select(*IDENTITY, "phase", "side", "start_period", "end_period", "points")
    )


def trend_signals(chart: DataFrame, min_points: int = 6) -> DataFrame:
    """Trends: ``min_points`` or more points each strictly higher ('up') or
    strictly lower ('down') than the one before, over the whole history."""
    w = Window.partitionBy(*IDENTITY).orderBy("period")
    prev_rate = F.lag("rate").over(w)
    step = F.when(F.col("rate") > prev_rate, F.lit("up")).when(F.col("rate") < prev_rate, F.lit("down"))
    pts = chart.select(*IDENTITY, "period", "rate").withColumn("direction", step).withColumn(
        "_prev_period", F.lag("period").over(w)
    )
    return (
        _runs(pts, list(IDENTITY), "direction")
        .where(F.col("direction").isNotNull())
        .groupBy(*IDENTITY, "_run", "direction")
        .agg(
            F.min("_prev_period").alias("start_period"),
            F.max("period").alias("end_period"),
            (F.count(F.lit(1)) + 1).alias("points"),
        )
        .where(F.col("points") >= min_points)
        .select(*IDENTITY, "direction", "start_period", "end_period", "points")
    )


def zone_rule_signals(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC, zone: float = 2.0) -> DataFrame:
    """Two of three consecutive points beyond ``zone`` sigma on the same side
    of the phase centre line; flags the point completing the pattern."""
    sig = (F.col("ucl") - F.col("pbar")) / F.lit(spec.sigmas)
    upper = F.col("pbar") + F.lit(zone) * sig
    lower = F.col("pbar") - F.lit(zone) * sig
    side = F.when(F.col("rate") > upper, F.lit("above")).when(F.col("rate") < lower, F.lit("below"))
    w = (
        Window.partitionBy(*IDENTITY, "phase")
        .orderBy("period")
        .rowsBetween(-2, Window.currentRow)
    )
    pts = (
        chart.withColumn("phase", phase_of("period", spec.cutoff))
        .withColumn("side", side)
        .withColumn("_above", F.sum(F.when(F.col("side") == "above", 1).otherwise(0)).over(w))
        .withColumn("_below", F.sum(F.when(F.col("side") == "below", 1).otherwise(0)).over(w))
    )
    hit = ((F.col("side") == "above") & (F.col("_above") >= 2)) | (
        (F.col("side") == "below") & (F.col("_below") >= 2)
    )
    return pts.where(hit).select(*IDENTITY, "period", "side", "rate", "pbar")


def breach_episodes(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Consecutive points outside their phase limits on the same side, merged
    into episodes: start and end period, number of points, and the worst
    point's distance beyond its limit (in the rate's units)."""
    part = list(IDENTITY) + ["phase"]
    side = F.when(F.col("rate") > F.col("ucl"), F.lit("above")).when(F.col("rate") < F.col("lcl"), F.lit("below"))
    beyond = F.when(F.col("side") == "above", F.col("rate") - F.col("ucl")).otherwise(F.col("lcl") - F.col("rate"))
    pts = chart.withColumn("phase", phase_of("period", spec.cutoff)).withColumn("side", side)
    return (
        _runs(pts, part, "side")
        .where(F.col("side").isNotNull())
        .withColumn("_beyond", beyond)
        .groupBy(*part, "_run", "side")
        .agg(
            F.min("period").alias("start_period"),
            F.max("period").alias("end_period"),
            F.count(F.lit(1)).alias("points"),
            F.max("_beyond").alias("worst_excess"),
        )
        .select(*IDENTITY, "phase", "side", "start_period", "end_period", "points", "worst_excess")
    )
