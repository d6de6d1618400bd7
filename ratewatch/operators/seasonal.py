"""Forecasts from a trend and a month-of-year pattern, tried on the latest year first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import is_month_end, months_between_whole
from ratewatch.operators.reshape import spread
from ratewatch.spec import IDENTITY

YEAR = 12


def seasonal_forecast(
    rates: DataFrame, level: str, half_life: float = 8.0, shared_years: float = 1.0, trend: float = 1.0, band: float = 0.8,
    length: int = 0,
) -> DataFrame:
    """Twelve months of forecasts after the latest period ('future'), and for the twelve months up to it ('held_out').

    Each identity's pattern is its mean distance from a centred yearly mean, by month; the pattern of
    all identities counts like ``shared_years`` more years of its own.  Through what is left runs a
    line whose points lose half their weight every ``half_life`` months; ``trend`` is the part of its
    slope that is carried on.  The interval held a share ``band`` of the actual rates when the same
    forecast was made a year earlier, relative to each identity's own scatter; without rates that
    far back it is NULL.  Nothing after a forecast's start enters it.

    ``length``, the number of feed rows behind the rates, decides over how many tasks the histories are spread.
    """
    points = rates.where((F.col("org_level") == level) & F.col("entity_code").isNotNull() & F.col("rate").isNotNull())
    points = points.where(is_month_end("period")).select(*IDENTITY, "period", "rate")
    latest = points.agg(F.max("period")).scalar()
    starts = F.array(*(F.lit(-YEAR * k) for k in range(3)))
    rows = (
        spread(points, length, *IDENTITY)
        .select(*IDENTITY, "rate", F.month("period").alias("month"), (-months_between_whole(latest, "period")).alias("at"), F.explode(starts).alias("start"))
        .withColumn("known", F.when(F.col("at") <= F.col("start"), F.col("rate")))
    )

    series = Window.partitionBy(*IDENTITY, "start").orderBy("at")
    left, right = series.rangeBetween(-6, 5), series.rangeBetween(-5, 6)
    yearly = (F.avg("known").over(left) + F.avg("known").over(right)) / 2
    enough = F.count("known").over(series.rangeBetween(-6, 6)) >= YEAR
    rows = rows.withColumn("distance", F.when(enough, F.col("known") - yearly))
    shared = F.broadcast(rows.groupBy("start", "month").agg(F.avg("distance").alias("shared")))  # 36 rows

    month = Window.partitionBy(*IDENTITY, "start", "month")
    pattern = (F.coalesce(F.sum("distance").over(month), F.lit(0.0)) + shared_years * F.coalesce("shared", F.lit(0.0))) / (
        F.count("distance").over(month) + shared_years
    )
    age = F.col("at") - F.col("start")
    rows = rows.join(shared, ["start", "month"], "left").withColumn("pattern", pattern)
    weight = F.when(F.col("known").isNotNull(), F.pow(F.lit(0.5), -age / half_life))
    rows = rows.select("*", weight.alias("w"), age.alias("x"), (F.col("known") - F.col("pattern")).alias("y"))
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    sums = {"sw": w, "sx": w * x, "sy": w * y, "sxx": w * x * x, "sxy": w * x * y, "syy": w * y * y}
    fits = rows.groupBy(*IDENTITY, "start").agg(
        *(F.sum(column).alias(name) for name, column in sums.items()),
        F.map_from_entries(F.collect_set(F.struct("month", "pattern"))).alias("patterns"),
        F.map_from_entries(F.collect_list(F.when((x > 0) & (x <= YEAR), F.struct("x", "rate")))).alias("actuals"),
    )
    sw, sx, sy, sxx, sxy, syy = (F.col(name) for name in sums)
    bend = sw * sxx - sx * sx
    slope = F.when(bend > 1e-6, (sw * sxy - sx * sy) / bend).otherwise(0.0)
    scatter = F.sqrt(F.greatest((syy - sy * sy / sw) / sw, F.lit(0.0)) + 1e-5)
    # The line's height at the weighted middle of the history is its surest point.
    fits = fits.where("sw > 0").select(
        "*", (sy / sw - slope * sx / sw).alias("height"), slope.alias("slope"), scatter.alias("scatter"),
        F.explode(F.sequence(F.lit(1), F.lit(YEAR))).alias("step"),
    )
    period = F.last_day(F.add_months(latest, F.col("start") + F.col("step")))
    made = fits.withColumn("period", period).withColumn("month", F.month("period")).join(shared, ["start", "month"], "left")
    season = F.coalesce(F.col("patterns")[F.col("month")], "shared", F.lit(0.0))
    made = made.select(
        *IDENTITY, "start", "step", "period", "scatter",
        (F.col("height") + trend * F.col("slope") * F.col("step") + season).alias("forecast"),
        F.col("actuals")[F.col("step")].alias("actual"),
    )
    missed = F.abs(F.col("actual") - F.col("forecast")) / F.col("scatter")
    widths = made.where("actual is not null").groupBy((F.col("start") + YEAR).alias("start"), "step").agg(
        F.percentile_approx(missed, F.lit(band)).alias("width")
    )
    width = F.col("width") * F.col("scatter")
    return made.where(F.col("start") >= -YEAR).join(F.broadcast(widths), ["start", "step"], "left").select(  # 24 rows
        *IDENTITY,
        F.when(F.col("start") == 0, "future").otherwise("held_out").alias("kind"),
        "period", "forecast",
        (F.col("forecast") - width).alias("lower"), (F.col("forecast") + width).alias("upper"),
        "actual",
    )
