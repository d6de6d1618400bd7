"""Forecasts, anomaly scores and imputation against brute-force versions and
held-out accuracy."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ratewatch.operators import models as M
from ratewatch.plans import core, extras

IDENT = ("org_level", "entity_code", "entity_name", "area_name", "region_name")


def test_forecast_matches_least_squares(spark, sf0001):
    chart = core.chart(spark, sf0001)
    got = defaultdict(dict)
    for r in M.trend_forecast(chart, "Sub ICB").collect():
        got[tuple(r[c] for c in IDENT)][r.step] = r
    series = defaultdict(list)
    for r in chart.where("org_level = 'Sub ICB' AND rate IS NOT NULL").collect():
        series[tuple(r[c] for c in IDENT)].append((r.period, r.rate))
    assert set(got) == set(series)
    for ident, pts in series.items():
        pts.sort()
        last = pts[-1][0]
        x = np.array([(p.year - last.year) * 12 + p.month - last.month for p, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        weight = 0.5 ** (-x / 12)
        if len(x) >= 3 and np.ptp(x) > 0:
            slope, icpt = np.polyfit(x, y, 1, w=np.sqrt(weight))
        else:
            slope, icpt = 0.0, np.average(y, weights=weight)
        for h in range(1, 7):
            f = icpt + slope * h
            assert math.isclose(got[ident][h].forecast_rate, f, rel_tol=1e-6, abs_tol=1e-9)


def test_forecast_held_out_accuracy(spark, sf001):
    """Fit without the last six months of each unit and compare with them: the
    trend forecast must beat 'no change from the last point', and its 80% band
    must hold at least about that share of them."""
    chart = core.chart(spark, sf001).where("org_level = 'Sub ICB' AND rate IS NOT NULL")
    w = F.max("period").over(__import__("pyspark.sql").sql.Window.partitionBy(*IDENT))
    marked = chart.withColumn("_last", w)
    train = marked.where(F.col("period") <= F.add_months("_last", -6)).drop("_last")
    test = marked.where(F.col("period") > F.add_months("_last", -6)).select(*IDENT, "period", "rate")
    fc = M.trend_forecast(train, "Sub ICB").alias("f")
    t = test.alias("t")
    keys = list(IDENT) + ["period"]
    joined = fc.join(t, [F.col(f"f.{c}").eqNullSafe(F.col(f"t.{c}")) for c in keys])
    err = joined.select(F.avg(F.abs(F.col("f.forecast_rate") - F.col("t.rate"))).alias("mae")).first().mae
    last_train = train.groupBy(*IDENT).agg(F.max_by("rate", "period").alias("naive")).alias("n")
    naive = (
        t.join(last_train, [F.col(f"t.{c}").eqNullSafe(F.col(f"n.{c}")) for c in IDENT])
        .select(F.avg(F.abs(F.col("n.naive") - F.col("t.rate"))).alias("mae"))
        .first()
        .mae
    )
    assert err is not None and naive is not None
    assert err < naive
    banded = joined.where("f.lower IS NOT NULL")
    inside = banded.select(F.avg(F.expr("t.rate BETWEEN f.lower AND f.upper").cast("double")).alias("share")).first().share
    assert inside >= 0.75, inside


def test_values_under_one_spelling_are_not_filled_under_another(spark):
    # Counts made up for the test.
    from datetime import date

    rows = [("T", "S1", date(2020, 1, 31), None, 100.0), ("T", "s1 ", date(2020, 1, 31), 10.0, None), ("T", "S2", date(2020, 1, 31), None, 50.0)]
    pairs = spark.createDataFrame(rows, "org_type string, org_code string, period date, num double, den double")
    got = {r.org_code: (r.num, r.den, r.imputed) for r in M.impute_pairs(pairs).collect()}
    assert got == {"S1": (10.0, 100.0, 0), "S2": (5.0, 50.0, 1)}  # S2 has only its peers' rate to go by


def test_anomaly_scores_match_brute_force(spark, sf0001):
    chart = core.chart(spark, sf0001)
    got = {tuple(r[c] for c in IDENT) + (r.period,): r for r in M.anomaly_scores(chart).collect()}
    series = defaultdict(list)
    for r in chart.collect():
        series[tuple(r[c] for c in IDENT)].append(r)
    for ident, rows in series.items():
        rates = np.array([r.rate for r in rows if r.rate is not None])
        med = float(np.median(rates)) if len(rates) else None
        mad = float(np.median(np.abs(rates - med))) if len(rates) else None
        for r in rows:
            g = got[ident + (r.period,)]
            if med is None:
                assert g.median_rate is None
                continue
            assert math.isclose(g.median_rate, med, rel_tol=1e-12, abs_tol=1e-15)
            if r.rate is None or not mad:
                assert g.robust_score is None
            else:
                assert math.isclose(g.robust_score, (r.rate - med) / (1.4826 * mad), rel_tol=1e-9)


def test_imputation_on_made_up_series(spark):
    # Made-up series of one code with gaps in both measures.
    d = [dt.date(2020, m, 28) for m in range(1, 7)]
    rows = [
        ("CCG", "A1", d[0], None, None),
        ("CCG", "A1", d[1], 50.0, 100.0),
        ("CCG", "A1", d[2], None, 110.0),
        ("CCG", "A1", d[3], 60.0, None),
        ("CCG", "A1", d[4], 70.0, 140.0),
        ("CCG", "B1", d[0], None, None),
    ]
    pairs = spark.createDataFrame(rows, "org_type string, org_code string, period date, num double, den double")
    out = {(r.org_code, r.period): r for r in M.impute_pairs(pairs).collect()}
    assert (out[("A1", d[0])].den, out[("A1", d[0])].num, out[("A1", d[0])].imputed) == (100.0, 50.0, 2)
    assert (out[("A1", d[2])].num, out[("A1", d[2])].imputed) == (55.0, 1)
    assert (out[("A1", d[3])].den, out[("A1", d[3])].imputed) == (110.0, 1)
    assert out[("A1", d[4])].imputed == 0
    assert (out[("B1", d[0])].num, out[("B1", d[0])].den, out[("B1", d[0])].imputed) == (None, None, 0)


def test_imputation_keeps_complete_rows(spark, sf0001):
    """Rate rows built only from complete keys are unchanged by imputation."""
    base = core.rate_table(spark, sf0001)
    imp = extras.missing_value_imputation(spark, sf0001)
    same = imp.where("imputed = 0").select(*base.columns)
    joined = same.alias("a").join(
        base.alias("b"),
        [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in list(IDENT) + ["period"]],
    )
    bad = joined.where(~F.col("a.denominator").eqNullSafe(F.col("b.denominator")))
    assert joined.count() > 0 and bad.count() == 0
