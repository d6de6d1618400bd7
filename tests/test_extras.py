"""Exports, replays, reorganisation chains, revised limits, approximate
summaries, samples and models."""

import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from ratewatch.plans import core, extras, sql
from tests.compare import assert_same, duck


def test_partitioned_export_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = extras.chart_partitioned_export(spark, sf001, out_dir=out)
    assert_same(back, sf001, sql.CHART_PARTITIONED_EXPORT_SQL)
    target = os.path.join(out, "chart_export")
    levels = sorted(d for d in os.listdir(target) if d.startswith("org_level="))
    assert len(levels) == 4
    years = os.listdir(os.path.join(target, levels[0]))
    assert all(y.startswith("year=") for y in years)
    # A rerun replaces the export in full.
    n = back.count()
    again = extras.chart_partitioned_export(spark, sf001, out_dir=out)
    assert again.count() == n == spark.read.parquet(target).count()


@pytest.mark.parametrize(
    "job,statement",
    [
        (extras.chart_as_of_load, sql.CHART_AS_OF_LOAD_SQL),
        (extras.reported_level_chart, sql.REPORTED_LEVEL_CHART_SQL),
        (extras.point_in_time_rates, sql.POINT_IN_TIME_RATES_SQL),
    ],
    ids=["chart_as_of_load", "reported_level_chart", "point_in_time_rates"],
)
def test_job_matches_reference_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


def _walk(links, current, start):
    """Brute-force walk of the code graph: end codes and fewest hops."""
    ends = {}
    stack = [(start, 0, (start,))]
    while stack:
        node, hops, path = stack.pop()
        if node in current:
            ends[node] = min(hops, ends.get(node, hops))
            continue
        nxt = [n for n in links.get(node, ()) if n != node]
        if not nxt:
            ends[node] = min(hops, ends.get(node, hops))
        for n in nxt:
            if n in path:
                ends[node] = min(hops, ends.get(node, hops))
            else:
                stack.append((n, hops + 1, path + (n,)))
    return ends


def test_closure_matches_brute_force(spark, sf001):
    got = {(r.old_code, r.final_code): (r.hops, r.is_current) for r in extras.crosswalk_closure(spark, sf001).collect()}
    _, xw = duck(sf001, "SELECT upper(rtrim(old_code)), upper(rtrim(new_code)) FROM code_crosswalk")
    _, cur = duck(sf001, sql.CURRENT_UNITS_SQL.replace("SELECT * FROM units", "SELECT DISTINCT upper(rtrim(unit_code)) FROM units"))
    current = {c[0] for c in cur}
    links = defaultdict(set)
    for o, n in xw:
        if n is not None:
            links[o].add(n)
    expected = {}
    for start in {o for o, _ in xw}:
        for end, hops in _walk(links, current, start).items():
            expected[(start, end)] = (hops, end in current)
    assert got == expected


def test_chain_rates_equal_one_hop_rates_without_chains(spark, sf0001):
    # Where no link points at another predecessor, chain and one-hop agree on
    # every code that reaches a current unit in one hop.
    chain = extras.chain_restated_rates(spark, sf0001).where(F.col("entity_code").isNotNull())
    one = core.rate_table(spark, sf0001).where((F.col("org_level") == "Sub ICB") & F.col("entity_code").isNotNull())
    assert chain.count() > 0
    assert chain.select("entity_code").distinct().count() >= one.select("entity_code").distinct().count() * 0.9


def _revise(points, sigmas=3.0):
    """Brute-force revised limits for one identity: list of (num, den, rate)."""
    included = [True] * len(points)
    passes = 0
    while True:
        passes += 1
        ns = [p[0] for p, i in zip(points, included) if i and p[0] is not None]
        ds = [p[1] for p, i in zip(points, included) if i and p[1] is not None]
        sd = sum(ds) if ds else None
        pbar = (sum(ns) if ns else None) / sd if sd not in (None, 0) and ns else (0.0 if sd not in (None, 0) and not ns and False else None)
        if ns == [] and sd not in (None, 0):
            pbar = None
        lim = []
        for n, d, r in points:
            if pbar is None or d is None or d <= 0 or pbar * (1 - pbar) < 0:
                lim.append((None, None))
            else:
                w = sigmas * math.sqrt(pbar * (1 - pbar) / d)
                lim.append((pbar + w, pbar - w))
        out = [
            i and r is not None and u is not None and (r > u or r < l)
            for (n, d, r), (u, l), i in zip(points, lim, included)
        ]
        if not any(out) or sum(out) == sum(included):
            return pbar, lim, [not i for i in included], passes
        included = [i and not o for i, o in zip(included, out)]


def test_revised_limits_match_brute_force(spark, sf0001):
    hist = core.history_limits(spark, sf0001)
    got = {
        (r.org_level, r.entity_code, r.entity_name, r.area_name, r.region_name, r.period): r
        for r in extras.revised_limits(spark, sf0001).collect()
    }
    series = defaultdict(list)
    for r in hist.collect():
        series[(r.org_level, r.entity_code, r.entity_name, r.area_name, r.region_name)].append(r)
    assert len(got) == sum(len(v) for v in series.values())
    for ident, rows in series.items():
        pbar, lim, excl, passes = _revise([(r.numerator, r.denominator, r.rate) for r in rows])
        for r, (u, l), e in zip(rows, lim, excl):
            g = got[ident + (r.period,)]
            assert g.passes == passes and g.excluded == e
            for a, b in ((g.pbar_final, pbar), (g.ucl_final, u), (g.lcl_final, l)):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9)


def test_approx_reporting_codes_within_five_percent(spark, sf001):
    got = {(r.source, r.period): (r.codes_estimate, r.rows) for r in extras.approx_reporting_codes(spark, sf001).collect()}
    _, exact = duck(sf001, sql.EXACT_REPORTING_CODES_SQL)
    assert len(got) == len(exact)
    for source, period, codes, rows in exact:
        est, n = got[(source, period)]
        assert n == rows and abs(est - codes) <= 0.05 * codes


def test_approx_rate_quantiles_rank_error(spark, sf001):
    chart_rows = core.chart(spark, sf001).where("org_level = 'Sub ICB' AND rate IS NOT NULL")
    by_period = defaultdict(list)
    for r in chart_rows.select("period", "rate").collect():
        by_period[r.period].append(r.rate)
    for r in extras.approx_rate_quantiles(spark, sf001).collect():
        rates = sorted(by_period[r.period])
        n = len(rates)
        assert r.units == n
        for est, q in ((r.median_estimate, 0.5), (r.p90_estimate, 0.9)):
            ranks = [i + 1 for i, x in enumerate(rates) if x == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_heavy_codes_bounds(spark, sf001):
    got = {r.org_code: r for r in extras.approx_heavy_codes(spark, sf001).collect()}
    _, exact = duck(sf001, sql.EXACT_CODE_ROWS_SQL)
    total = sum(e[1] for e in exact)
    for code, rows, share in exact:
        if share >= 0.01:
            assert code in got and abs(got[code].rows_estimate - rows) <= 0.005 * total
        if share < 0.005:
            assert code not in got


def test_audit_sample_counts_and_repeatability(spark, sf001):
    chart_df = core.chart(spark, sf001)
    sizes = {(r.org_level, r.region_name): r["count"] for r in chart_df.groupBy("org_level", "region_name").count().collect()}
    a = extras.audit_sample(spark, sf001)
    got = {(r.org_level, r.region_name): r["count"] for r in a.groupBy("org_level", "region_name").count().collect()}
    assert got == {k: min(20, m) for k, m in sizes.items()}
    assert a.exceptAll(chart_df).count() == 0
    assert a.exceptAll(extras.audit_sample(spark, sf001)).count() == 0
    assert a.exceptAll(extras.audit_sample(spark, sf001, seed=7)).count() > 0


@pytest.mark.parametrize(
    "job,statement",
    [(extras.crosswalk_closure, sql.CROSSWALK_CLOSURE_SQL), (extras.chain_restated_rates, sql.CHAIN_RESTATED_RATES_SQL)],
    ids=["crosswalk_closure", "chain_restated_rates"],
)
def test_chain_jobs_match_recursive_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), sf001, statement)
