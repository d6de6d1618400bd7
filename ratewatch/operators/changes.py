"""Changes between an organisation's chart points over time.

All of these are windows over one identity's points ordered by period.  The
twelve-month comparisons gather the points of the preceding 366 days into a
short array inside the window and pick or pool the exact calendar range with
higher-order functions, so no self-join and no pairwise expansion is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import is_month_end, safe_ratio
from ratewatch.spec import IDENTITY


def year_earlier(period: str | Column) -> Column:
    """The same day twelve months earlier; a month end maps to the month end."""
    p = F.col(period) if isinstance(period, str) else period
    back = F.add_months(p, -12)
    return F.when(is_month_end(p), F.last_day(back)).otherwise(back)


def _last_year(chart: DataFrame) -> DataFrame:
    """Adds ``_past``: the identity's points of the preceding 366 days and this one."""
    w = (
        Window.partitionBy(*IDENTITY)
        .orderBy(F.unix_date("period"))
        .rangeBetween(-366, Window.currentRow)
    )
    point = F.struct("period", "numerator", "denominator", "rate")
    return chart.withColumn("_past", F.collect_list(point).over(w)).withColumn(
        "_prior", year_earlier("period")
    )


def month_over_month(chart: DataFrame) -> DataFrame:
    """Each point's change from the identity's previous charted point."""
    w = Window.partitionBy(*IDENTITY).orderBy("period")
    return (
        chart.select(*IDENTITY, "period", "rate")
        .withColumn("previous_period", F.lag("period").over(w))
        .withColumn("previous_rate", F.lag("rate").over(w))
        .withColumn("change", F.col("rate") - F.col("previous_rate"))
    )


def year_over_year(chart: DataFrame) -> DataFrame:
    """Each point's change from the identity's point one year earlier."""
    pts = _last_year(chart.select(*IDENTITY, "period", "numerator", "denominator", "rate"))
    prior = F.filter("_past", lambda x: x["period"] == F.col("_prior"))
    return pts.select(
        *IDENTITY,
        "period",
        "rate",
        F.try_element_at(prior, F.lit(1))["rate"].alias("prior_rate"),
    ).withColumn("change", F.col("rate") - F.col("prior_rate"))


def rolling_12m(chart: DataFrame) -> DataFrame:
    """Pooled rate over the twelve months ending at each point: the points with
    period in (same day a year earlier, period]."""
    pts = _last_year(chart.select(*IDENTITY, "period", "numerator", "denominator", "rate"))
    window = F.filter("_past", lambda x: x["period"] > F.col("_prior"))

    def total(field: str) -> Column:
        vals = F.filter(F.transform(window, lambda x: x[field]), lambda v: v.isNotNull())
        return F.when(
            F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
        )

    return (
        pts.select(
            *IDENTITY,
            "period",
            total("numerator").alias("numerator_12m"),
            total("denominator").alias("denominator_12m"),
            F.size(window).cast("long").alias("points"),
        )
        .withColumn("rate_12m", safe_ratio("numerator_12m", "denominator_12m"))
        .select(*IDENTITY, "period", "numerator_12m", "denominator_12m", "rate_12m", "points")
    )


def denominator_jumps(chart: DataFrame, level: str, threshold: float = 0.2) -> DataFrame:
    """Points of one level whose denominator moves by more than ``threshold``
    (relative) from the identity's previous point."""
    w = Window.partitionBy(*IDENTITY).orderBy("period")
    pts = (
        chart.where(F.col("org_level") == F.lit(level))
        .select(*IDENTITY, "period", "denominator")
        .withColumn("previous_period", F.lag("period").over(w))
        .withColumn("previous_denominator", F.lag("denominator").over(w))
    )
    rel = (F.col("denominator") - F.col("previous_denominator")) / F.col("previous_denominator")
    return (
        pts.where(
            F.col("previous_denominator").isNotNull()
            & (F.col("previous_denominator") > 0)
            & F.col("denominator").isNotNull()
        )
        .withColumn("relative_change", rel)
        .where(F.abs("relative_change") > F.lit(threshold))
    )
