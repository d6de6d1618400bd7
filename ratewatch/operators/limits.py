"""Centre lines and p-chart control limits.

A centre line is the pooled rate pbar = sum(numerator) / sum(denominator)
over an organisation's baseline rows; the limits of each row are
pbar +/- sigmas * sqrt(pbar (1 - pbar) / n) with the row's own denominator n,
so they widen where the denominator is small.  Limits are never clipped to
[0, 1].

Centre lines are window aggregates over the organisation's identity, so the
baseline is computed and attached to every row in one pass without a
join back.  The whole-history and the per-phase windows are partitioned by
the same identity columns and share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import control_limits_cols, safe_ratio
from ratewatch.spec import CHART_COLUMNS, IDENTITY, ChartSpec, DEFAULT_SPEC

BEFORE, AFTER, ALL = "before", "after", "all"


def phase_of(period: str | Column, cutoff) -> Column:
    """'before' for periods strictly before the cutoff, 'after' strictly after,
    NULL on the cutoff or for a NULL period."""
    p = F.col(period) if isinstance(period, str) else period
    c = F.lit(cutoff).cast("date")
    return F.when(p < c, F.lit(BEFORE)).when(p > c, F.lit(AFTER))


def _sums(df: DataFrame) -> tuple[str, str]:
    """Columns to pool: the exact decimal sums when the rate table carries them."""
    if "_num_x" in df.columns and "_den_x" in df.columns:
        return "_num_x", "_den_x"
    return "numerator", "denominator"


def pooled_over(window: Window, df: DataFrame) -> Column:
    n, d = _sums(df)
    return safe_ratio(
        F.sum(n).over(window).cast("double"), F.sum(d).over(window).cast("double")
    )


def history_limits(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Rate rows with a known code plus the whole-history centre line
    ``pbar_all`` and limits ``ucl_all`` / ``lcl_all``."""
    w = Window.partitionBy(*IDENTITY)
    known = rates.where(F.col("entity_code").isNotNull())
    out = known.withColumn("pbar_all", pooled_over(w, known))
    ucl, lcl = control_limits_cols("pbar_all", "denominator", spec.sigmas)
    return out.withColumn("ucl_all", ucl).withColumn("lcl_all", lcl)


def phased_limits(history: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Drops rows on the cutoff or without a period (they have already counted
    in the whole-history line) and adds the centre line ``pbar`` and limits
    ``ucl`` / ``lcl`` pooled separately before and after the cutoff."""
    kept = history.withColumn("_phase", phase_of("period", spec.cutoff)).where(
        F.col("_phase").isNotNull()
    )
    w = Window.partitionBy(*IDENTITY, "_phase")
    out = kept.withColumn("pbar", pooled_over(w, kept))
    ucl, lcl = control_limits_cols("pbar", "denominator", spec.sigmas)
    return out.withColumn("ucl", ucl).withColumn("lcl", lcl).drop("_phase")


def chart_from_rates(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The published chart table from a rate table (pooling the exact sums when
    the rate table carries them)."""
    return phased_limits(history_limits(rates, spec), spec).select(*CHART_COLUMNS)


def phase_baselines(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Centre line per identity for the whole history ('all') and for each
    side of the cutoff ('before', 'after').  Each row is expanded into the
    phases it belongs to and one aggregation pools them all."""
    phase = phase_of("period", spec.cutoff)
    phases = F.when(phase.isNull(), F.array(F.lit(ALL))).otherwise(F.array(F.lit(ALL), phase))
    n, d = _sums(rates)
    return (
        rates.where(F.col("entity_code").isNotNull())
        .withColumn("phase", F.explode(phases))
        .groupBy(*IDENTITY, "phase")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.sum(n).cast("double").alias("numerator"),
            F.sum(d).cast("double").alias("denominator"),
        )
        .withColumn("pbar", safe_ratio("numerator", "denominator"))
        .select(*IDENTITY, "phase", "periods", "numerator", "denominator", "pbar")
    )


def centre_line(rates: DataFrame, identity=IDENTITY, where: Column | None = None) -> DataFrame:
    """One pooled pbar per identity over all its rows or the rows matching ``where``."""
    if where is not None:
        rates = rates.where(where)
    n, d = _sums(rates)
    return rates.groupBy(*identity).agg(
        safe_ratio(F.sum(n).cast("double"), F.sum(d).cast("double")).alias("pbar")
    )


def code_joined_chart(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The chart with baselines joined back to rate rows on the code alone.

    Baselines are pooled per full identity but attached to every rate row
    sharing the entity code, so identities sharing a code mix their rows.
    Where each code has one identity this equals ``chart_from_rates``; kept
    for reconciliation against outputs produced that way.
    """
    r = rates
    base_all = centre_line(r).withColumnRenamed("pbar", "pbar_all")
    s = (
        base_all.alias("b")
        .join(r.alias("a"), F.col("b.entity_code") == F.col("a.entity_code"), "inner")
        .select(
            *[F.col(f"b.{c}").alias(c) for c in IDENTITY],
            "b.pbar_all",
            "a.period",
            "a.denominator",
            "a.numerator",
            "a.rate",
        )
    )
    ucl_all, lcl_all = control_limits_cols("pbar_all", "denominator", spec.sigmas)
    s = s.withColumn("ucl_all", ucl_all).withColumn("lcl_all", lcl_all).distinct()

    cutoff = F.lit(spec.cutoff).cast("date")
    parts = []
    for side in (F.col("period") < cutoff, F.col("period") > cutoff):
        x = centre_line(r, where=side)
        y = s.where(side)
        joined = x.alias("x").join(y.alias("y"), F.col("x.entity_code") == F.col("y.entity_code"))
        ucl, lcl = control_limits_cols(F.col("x.pbar"), F.col("y.denominator"), spec.sigmas)
        parts.append(
            joined.select(
                F.col("x.org_level").alias("org_level"),
                F.col("x.entity_name").alias("entity_name"),
                F.col("x.entity_code").alias("entity_code"),
                F.col("x.area_name").alias("area_name"),
                F.col("x.region_name").alias("region_name"),
                F.col("x.pbar").alias("pbar"),
                ucl.alias("ucl"),
                lcl.alias("lcl"),
                "y.period",
                "y.denominator",
                "y.numerator",
                "y.rate",
                "y.pbar_all",
                "y.ucl_all",
                "y.lcl_all",
            )
        )
    return parts[0].union(parts[1]).distinct()


REVISED_SCHEMA = (
    "org_level string, entity_code string, entity_name string, area_name string, region_name string, "
    "period date, rate double, pbar_final double, ucl_final double, lcl_final double, "
    "excluded boolean, passes int"
)


def revised_limits(history: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Whole-history centre line recomputed without out-of-control points until
    no further point is excluded (or the next pass would exclude every
    remaining point, in which case that pass is undone).

    The number of passes depends on each organisation's data, so the loop
    runs per identity in ``applyInPandas``: one shuffle groups an identity's
    points (one per period, a bounded group) and numpy iterates over them.
    """
    sigmas = spec.sigmas
    cols = list(IDENTITY) + ["period", "numerator", "denominator", "rate"]

    # Defined here so that it travels to the Python workers by value.
    def _revise_one(pdf, sigmas: float):
        """Iterative exclusion for one identity's points (a pandas frame of at
        most one row per period)."""
        import numpy as np

        num = pdf["numerator"].to_numpy(dtype="float64", na_value=np.nan)
        den = pdf["denominator"].to_numpy(dtype="float64", na_value=np.nan)
        rate = pdf["rate"].to_numpy(dtype="float64", na_value=np.nan)
        included = np.ones(len(pdf), dtype=bool)

        def limits(mask):
            n_ok, d_ok = ~np.isnan(num[mask]), ~np.isnan(den[mask])
            sn = num[mask][n_ok].sum() if n_ok.any() else np.nan
            sd = den[mask][d_ok].sum() if d_ok.any() else np.nan
            p = sn / sd if (not np.isnan(sd) and sd != 0) else np.nan
            var = p * (1.0 - p)
            with np.errstate(invalid="ignore", divide="ignore"):
                ok = (~np.isnan(den)) & (den > 0) & (not np.isnan(p)) & (var >= 0)
                width = np.where(ok, sigmas * np.sqrt(np.where(ok, var / np.where(den > 0, den, 1.0), 0.0)), np.nan)
            return p, p + width, p - width

        passes = 0
        while True:
            passes += 1
            p, ucl, lcl = limits(included)
            with np.errstate(invalid="ignore"):
                outside = included & ~np.isnan(rate) & ~np.isnan(ucl) & ((rate > ucl) | (rate < lcl))
            if not outside.any() or outside.sum() == included.sum():
                break
            included &= ~outside
        out = pdf[["org_level", "entity_code", "entity_name", "area_name", "region_name", "period", "rate"]].copy()
        out["pbar_final"] = p
        out["ucl_final"] = ucl
        out["lcl_final"] = lcl
        out["excluded"] = ~included
        out["passes"] = passes
        return out

    return history.select(*cols).groupBy(*IDENTITY).applyInPandas(
        lambda pdf: _revise_one(pdf, sigmas), schema=REVISED_SCHEMA
    )
