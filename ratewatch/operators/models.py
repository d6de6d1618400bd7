"""Forecasts, anomaly scores and imputation over organisations' rate series.

All three work per organisation identity with window aggregates or grouped
sums, so each identity's series (one point per period) is handled where it
lives after a single shuffle on the identity, in JVM expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key, safe_ratio, sigma
from ratewatch.spec import IDENTITY, ChartSpec, DEFAULT_SPEC


def month_index(period: str | Column) -> Column:
    p = F.col(period) if isinstance(period, str) else period
    return (F.year(p) * 12 + F.month(p)).cast("double")


def trend_forecast(chart: DataFrame, level: str, horizon: int = 6, half_life: float = 12.0, z: float = 1.2816) -> DataFrame:
    """Rate forecast for the next ``horizon`` month ends of each identity of a level.

    A least-squares line of rate against month over the identity's whole
    history, in closed form from grouped sums.  A point's weight halves every
    ``half_life`` months before the last one.  The interval is ±z standard
    errors of a new point, which grow with the distance from the history
    (z = 1.2816 gives an 80% band).  Identities with fewer than three
    usable points get the mean rate and no interval.
    """
    pts = chart.where((F.col("org_level") == F.lit(level)) & F.col("rate").isNotNull()).select(
        *IDENTITY, "period", "rate"
    )
    last = F.max("period").over(Window.partitionBy(*IDENTITY))
    pts = pts.withColumn("_last", last)
    # Months are counted from the last one, which keeps the sums small and exact.
    x, y = month_index("period") - month_index("_last"), F.col("rate")
    w = F.pow(F.lit(0.5), -x / half_life)
    fit = pts.groupBy(*IDENTITY).agg(
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(w).alias("sw"), F.sum(w * w).alias("sww"),
        F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"), F.sum(w * x * y).alias("sxy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * y * y).alias("syy"),
    )
    n, sw, sww, sx, sy, sxy, sxx, syy = (F.col(c) for c in ("n", "sw", "sww", "sx", "sy", "sxy", "sxx", "syy"))
    denom = sw * sxx - sx * sx
    slope = F.when((n >= 3) & (denom > 1e-9), (sw * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / sw
    sse = syy - intercept * sy - slope * sxy
    # Weighted points count as this many equal ones.
    points = sw * sw / sww
    resid = F.when((n >= 3) & (points > 2), F.sqrt(F.greatest(sse, F.lit(0.0)) / sw * points / (points - 2)))
    fitted = fit.select(
        *IDENTITY, "last_period", "n", slope.alias("slope"), intercept.alias("intercept"), resid.alias("resid_sd"),
        points.alias("points"), (sx / sw).alias("centre"), (denom / (sw * sw)).alias("spread"),
    )
    steps = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.last_day(F.add_months(F.col("last_period"), F.col("step")))
    forecast = F.col("intercept") + F.col("slope") * F.col("step")
    distance = F.col("step") - F.col("centre")
    error = F.col("resid_sd") * F.sqrt(1 + (1 + distance * distance / F.col("spread")) / F.col("points"))
    return steps.select(
        *IDENTITY,
        F.col("step").cast("int").alias("step"),
        target.alias("period"),
        forecast.alias("forecast_rate"),
        (forecast - F.lit(z) * error).alias("lower"),
        (forecast + F.lit(z) * error).alias("upper"),
        F.col("n").cast("long").alias("points_used"),
        F.col("slope").alias("monthly_trend"),
    )


def anomaly_scores(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC, threshold: float = 3.5) -> DataFrame:
    """How unusual each chart point is for its organisation.

    z_score: distance from the phase centre line in standard errors of the
    point's own denominator (the p-chart's scale).  robust_score: distance
    from the identity's median rate in units of 1.4826 x median absolute
    deviation, which large denominators cannot shrink and outliers cannot
    inflate.  anomalous when |robust_score| > ``threshold``.
    """
    w = Window.partitionBy(*IDENTITY)
    med = F.percentile("rate", 0.5).over(w)
    pts = chart.withColumn("_med", med).withColumn("_dev", F.abs(F.col("rate") - F.col("_med")))
    pts = pts.withColumn("_mad", F.percentile("_dev", 0.5).over(w))
    robust = safe_ratio(F.col("rate") - F.col("_med"), F.lit(1.4826) * F.col("_mad"))
    z = safe_ratio(F.col("rate") - F.col("pbar"), sigma("pbar", "denominator"))
    return pts.select(
        *IDENTITY, "period", "rate", "pbar",
        z.alias("z_score"),
        F.col("_med").alias("median_rate"),
        robust.alias("robust_score"),
        (F.abs(robust) > F.lit(threshold)).alias("anomalous"),
    )


def impute_pairs(pairs: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Fills missing numerators and denominators of reported keys.

    Spellings of one code are summed first, as in the rate table, so a value reported under one spelling is never filled in again
    under another.  Within each normalised (org_type, code) series, ordered by period:
    a missing denominator takes the nearest earlier reported value, else the
    nearest later one; a missing numerator takes the imputed denominator
    times the series' nearest reported rate (earlier first), or where the
    series has none the pooled rate of its peers: codes of the same type in the
    same period.  What has nothing to borrow from stays NULL.  Adds ``imputed`` = number of filled values.
    """
    pairs = pairs.groupBy("org_type", code_key("org_code", spec.case_sensitive).alias("_key"), "period").agg(
        F.min("org_code").alias("org_code"), F.sum("num").alias("num"), F.sum("den").alias("den")
    )
    both = F.col("num").isNotNull() & F.col("den").isNotNull()
    peers = pairs.where(both).groupBy("org_type", "period").agg(safe_ratio(F.sum("num"), F.sum("den")).alias("_peers"))
    pairs = pairs.join(peers, ["org_type", "period"], "left")
    w = Window.partitionBy("org_type", "_key").orderBy("period")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    rate = safe_ratio("num", "den")
    den_fill = F.coalesce(
        F.col("den"), F.last("den", ignorenulls=True).over(before), F.first("den", ignorenulls=True).over(after)
    )
    pts = pairs.withColumn("_rate", rate).withColumn("_den", den_fill)
    rate_near = F.coalesce(
        F.last("_rate", ignorenulls=True).over(before), F.first("_rate", ignorenulls=True).over(after), F.col("_peers")
    )
    num_fill = F.coalesce(F.col("num"), F.col("_den") * rate_near)
    imputed = (F.col("den").isNull() & F.col("_den").isNotNull()).cast("int") + (
        F.col("num").isNull() & F.col("_num").isNotNull()
    ).cast("int")
    return (
        pts.withColumn("_num", num_fill)
        .withColumn("imputed", imputed)
        .select("org_type", "org_code", "period", F.col("_num").alias("num"), F.col("_den").alias("den"), "imputed")
    )
