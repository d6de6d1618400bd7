"""Reference SQL for the jobs, written for DuckDB over views named after the
input tables (feed_legacy, feed_current, code_crosswalk, org_hierarchy).

Each constant states what a job returns in plain set-based SQL, independently
of the Spark design (centre lines, for example, are aggregated and joined
back rather than computed with windows), and the tests compare each job with
its statement.  Parameters are the defaults of ``ChartSpec``.
"""

# Shared building blocks: the stacked feeds, the numerator/denominator pivot,
# today's units, restated leaf keys and the four-level rate table.
_BASE = """
stacked AS (
  SELECT org_type, org_code, measure, measure_value, period, loaded_at, load_id FROM feed_legacy
  UNION ALL
  SELECT org_type, org_code, measure, measure_value, period, loaded_at, load_id FROM feed_current
),
pairs AS (
  SELECT org_type, org_code, period,
         max(CASE WHEN measure = 'REGISTER_65_PLUS' THEN measure_value END) AS num,
         max(CASE WHEN measure = 'ESTIMATE_65_PLUS' THEN measure_value END) AS den
  FROM stacked GROUP BY org_type, org_code, period
),
units AS (
  SELECT DISTINCT unit_code, unit_name, area_code, area_name, region_code, region_name
  FROM org_hierarchy
  WHERE effective_to IS NULL AND unit_type = 'CLINICAL COMMISSIONING GROUP'
),
leaf AS (
  SELECT p.org_type, p.org_code, p.period, p.num, p.den,
         u.unit_code, u.unit_name, u.area_code, u.area_name, u.region_code, u.region_name
  FROM pairs p
  LEFT JOIN code_crosswalk x ON upper(rtrim(p.org_code)) = upper(rtrim(x.old_code))
  LEFT JOIN units u ON upper(rtrim(x.new_code)) = upper(rtrim(u.unit_code))
  WHERE p.org_type IN ('CCG', 'SUB_ICB_LOC')
),
levels AS (
  SELECT 'Sub ICB' AS org_level, unit_code AS entity_code, unit_name AS entity_name,
         area_name, CAST(NULL AS VARCHAR) AS region_name, period, sum(den) AS d, sum(num) AS n
  FROM leaf GROUP BY unit_code, unit_name, area_name, period
  UNION ALL
  SELECT 'ICB', area_code, area_name, area_name, region_name, period, sum(den), sum(num)
  FROM leaf GROUP BY area_code, area_name, region_name, period
  UNION ALL
  SELECT 'Region', region_code, region_name, CAST(NULL AS VARCHAR), region_name, period, sum(den), sum(num)
  FROM leaf GROUP BY region_code, region_name, period
  UNION ALL
  SELECT 'National', 'England', 'England', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), period, sum(den), sum(num)
  FROM pairs WHERE org_type = 'COUNTRY_RESPONSIBILITY' GROUP BY period
),
rate_x AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name, period,
         CAST(d AS DOUBLE) AS denominator, CAST(n AS DOUBLE) AS numerator,
         CASE WHEN d <> 0 THEN CAST(n AS DOUBLE) / CAST(d AS DOUBLE) END AS rate, n AS nx, d AS dx
  FROM levels
),
rate_table AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name, period, denominator, numerator, rate
  FROM rate_x
)"""

# Whole-history and phase centre lines as aggregate-and-join.
_LIMITS = """
known AS (SELECT * FROM rate_x WHERE entity_code IS NOT NULL),
base_all AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name,
         CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar_all
  FROM known GROUP BY ALL
),
hist AS (
  SELECT k.*, b.pbar_all,
    CASE WHEN k.denominator > 0 AND b.pbar_all * (1 - b.pbar_all) >= 0
         THEN b.pbar_all + 3 * sqrt(b.pbar_all * (1 - b.pbar_all) / k.denominator) END AS ucl_all,
    CASE WHEN k.denominator > 0 AND b.pbar_all * (1 - b.pbar_all) >= 0
         THEN b.pbar_all - 3 * sqrt(b.pbar_all * (1 - b.pbar_all) / k.denominator) END AS lcl_all
  FROM known k JOIN base_all b
    ON k.org_level = b.org_level AND k.entity_code = b.entity_code
   AND k.entity_name IS NOT DISTINCT FROM b.entity_name
   AND k.area_name IS NOT DISTINCT FROM b.area_name
   AND k.region_name IS NOT DISTINCT FROM b.region_name
),
phased AS (
  SELECT *, CASE WHEN period < DATE '2020-03-01' THEN 'before' ELSE 'after' END AS phase
  FROM hist WHERE period IS NOT NULL AND period <> DATE '2020-03-01'
),
base_phase AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name, phase,
         CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar
  FROM phased GROUP BY ALL
),
chart AS (
  SELECT h.org_level, h.entity_name, h.entity_code, h.area_name, h.region_name, b.pbar,
    CASE WHEN h.denominator > 0 AND b.pbar * (1 - b.pbar) >= 0
         THEN b.pbar + 3 * sqrt(b.pbar * (1 - b.pbar) / h.denominator) END AS ucl,
    CASE WHEN h.denominator > 0 AND b.pbar * (1 - b.pbar) >= 0
         THEN b.pbar - 3 * sqrt(b.pbar * (1 - b.pbar) / h.denominator) END AS lcl,
    h.period, h.denominator, h.numerator, h.rate, h.pbar_all, h.ucl_all, h.lcl_all, h.phase
  FROM phased h JOIN base_phase b
    ON h.org_level = b.org_level AND h.entity_code = b.entity_code AND h.phase = b.phase
   AND h.entity_name IS NOT DISTINCT FROM b.entity_name
   AND h.area_name IS NOT DISTINCT FROM b.area_name
   AND h.region_name IS NOT DISTINCT FROM b.region_name
)"""

RATES_CTE = "WITH " + _BASE
CHART_CTE = "WITH " + _BASE + "," + _LIMITS

CHART_SELECT = (
    "SELECT org_level, entity_name, entity_code, area_name, region_name, pbar, ucl, lcl, period, "
    "denominator, numerator, rate, pbar_all, ucl_all, lcl_all FROM chart"
)

RATE_TABLE_SQL = RATES_CTE + "\nSELECT * FROM rate_table"

HISTORY_LIMITS_SQL = CHART_CTE + """
SELECT org_level, entity_name, entity_code, area_name, region_name, period, denominator,
       numerator, rate, pbar_all, ucl_all, lcl_all FROM hist"""

CHART_TABLE_SQL = CHART_CTE + "\n" + CHART_SELECT

CURRENT_UNITS_SQL = RATES_CTE + "\nSELECT * FROM units"

COMBINED_FEED_SQL = """
SELECT org_type, org_code, measure, measure_value, period FROM feed_legacy
UNION ALL
SELECT org_type, org_code, measure, measure_value, period FROM feed_current"""

PIVOT_MEASURES_SQL = RATES_CTE + """
SELECT org_type, org_code, period,
  CAST(max(CASE WHEN measure = 'ESTIMATE_65_PLUS' THEN measure_value END) AS DOUBLE) AS estimate_65_plus,
  CAST(max(CASE WHEN measure = 'REGISTER_65_PLUS' THEN measure_value END) AS DOUBLE) AS register_65_plus,
  CAST(max(CASE WHEN measure = 'RATE_65_PLUS' THEN measure_value END) AS DOUBLE) AS rate_65_plus,
  CAST(max(CASE WHEN measure = 'REGISTER_UNDER_65' THEN measure_value END) AS DOUBLE) AS register_under_65,
  CAST(max(CASE WHEN measure = 'REGISTER_ALL_AGES' THEN measure_value END) AS DOUBLE) AS register_all_ages,
  CAST(max(CASE WHEN measure = 'PATIENTS_65_PLUS' THEN measure_value END) AS DOUBLE) AS patients_65_plus
FROM stacked GROUP BY org_type, org_code, period"""

RESTATED_LEAF_ROWS_SQL = RATES_CTE + """
SELECT org_type, org_code, period, num AS numerator, den AS denominator,
       unit_code, unit_name, area_code, area_name, region_code, region_name FROM leaf"""

PHASE_BASELINES_SQL = RATES_CTE + """,
known AS (SELECT * FROM rate_x WHERE entity_code IS NOT NULL),
tagged AS (
  SELECT *, 'all' AS phase FROM known
  UNION ALL SELECT *, 'before' FROM known WHERE period < DATE '2020-03-01'
  UNION ALL SELECT *, 'after' FROM known WHERE period > DATE '2020-03-01'
)
SELECT org_level, entity_code, entity_name, area_name, region_name, phase,
       count(*) AS periods, CAST(sum(nx) AS DOUBLE) AS numerator, CAST(sum(dx) AS DOUBLE) AS denominator,
       CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar
FROM tagged GROUP BY ALL"""

NATIONAL_CONTROL_CHART_SQL = RATES_CTE + """,
nat AS (SELECT * FROM rate_x WHERE org_level = 'National'),
b AS (SELECT CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS p FROM nat)
SELECT period, denominator, numerator, rate, p AS pbar_all,
  CASE WHEN denominator > 0 AND p * (1 - p) >= 0 THEN p + 3 * sqrt(p * (1 - p) / denominator) END AS ucl_all,
  CASE WHEN denominator > 0 AND p * (1 - p) >= 0 THEN p - 3 * sqrt(p * (1 - p) / denominator) END AS lcl_all
FROM nat, b"""

CHART_TABLE_CODE_JOINED_SQL = RATES_CTE + """,
b AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name,
         CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar_all
  FROM rate_x GROUP BY ALL
),
s AS (
  SELECT DISTINCT b.org_level, b.entity_code, b.entity_name, b.area_name, b.region_name, b.pbar_all,
    CASE WHEN a.denominator > 0 AND b.pbar_all * (1 - b.pbar_all) >= 0
         THEN b.pbar_all + 3 * sqrt(b.pbar_all * (1 - b.pbar_all) / a.denominator) END AS ucl_all,
    CASE WHEN a.denominator > 0 AND b.pbar_all * (1 - b.pbar_all) >= 0
         THEN b.pbar_all - 3 * sqrt(b.pbar_all * (1 - b.pbar_all) / a.denominator) END AS lcl_all,
    a.period, a.denominator, a.numerator, a.rate
  FROM b JOIN rate_table a ON b.entity_code = a.entity_code
),
xb AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name,
         CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar
  FROM rate_x WHERE period < DATE '2020-03-01' GROUP BY ALL
),
xa AS (
  SELECT org_level, entity_code, entity_name, area_name, region_name,
         CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar
  FROM rate_x WHERE period > DATE '2020-03-01' GROUP BY ALL
),
ph AS (
  SELECT x.*, y.period, y.denominator, y.numerator, y.rate, y.pbar_all, y.ucl_all, y.lcl_all
  FROM xb x JOIN s y ON x.entity_code = y.entity_code WHERE y.period < DATE '2020-03-01'
  UNION ALL
  SELECT x.*, y.period, y.denominator, y.numerator, y.rate, y.pbar_all, y.ucl_all, y.lcl_all
  FROM xa x JOIN s y ON x.entity_code = y.entity_code WHERE y.period > DATE '2020-03-01'
)
SELECT DISTINCT org_level, entity_name, entity_code, area_name, region_name, pbar,
  CASE WHEN denominator > 0 AND pbar * (1 - pbar) >= 0 THEN pbar + 3 * sqrt(pbar * (1 - pbar) / denominator) END AS ucl,
  CASE WHEN denominator > 0 AND pbar * (1 - pbar) >= 0 THEN pbar - 3 * sqrt(pbar * (1 - pbar) / denominator) END AS lcl,
  period, denominator, numerator, rate, pbar_all, ucl_all, lcl_all
FROM ph"""

_ID = "org_level, entity_code, entity_name, area_name, region_name"

LIMIT_BREACHES_SQL = CHART_CTE + f"""
SELECT {_ID}, period, 'phase' AS basis,
       CASE WHEN rate > ucl THEN 'above' ELSE 'below' END AS side, rate, ucl AS upper, lcl AS lower
FROM chart WHERE rate > ucl OR rate < lcl
UNION ALL
SELECT {_ID}, period, 'all', CASE WHEN rate > ucl_all THEN 'above' ELSE 'below' END,
       rate, ucl_all, lcl_all
FROM chart WHERE rate > ucl_all OR rate < lcl_all"""

RUN_RULE_SIGNALS_SQL = CHART_CTE + f""",
s AS (
  SELECT *, CASE WHEN rate > pbar THEN 'above' WHEN rate < pbar THEN 'below' END AS side FROM chart
),
f AS (
  SELECT *, CASE WHEN side IS NULL OR lag(side) OVER w IS NULL OR side <> lag(side) OVER w
                 THEN 1 ELSE 0 END AS brk
  FROM s WINDOW w AS (PARTITION BY {_ID}, phase ORDER BY period)
),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY {_ID}, phase ORDER BY period
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f
)
SELECT {_ID}, phase, side, min(period) AS start_period, max(period) AS end_period, count(*) AS points
FROM g WHERE side IS NOT NULL
GROUP BY {_ID}, phase, side, grp HAVING count(*) >= 8"""

TREND_SIGNALS_SQL = CHART_CTE + f""",
s AS (
  SELECT {_ID}, period, rate,
         lag(period) OVER w AS prev_period,
         CASE WHEN rate > lag(rate) OVER w THEN 'up' WHEN rate < lag(rate) OVER w THEN 'down' END AS direction
  FROM chart WINDOW w AS (PARTITION BY {_ID} ORDER BY period)
),
f AS (
  SELECT *, CASE WHEN direction IS NULL OR lag(direction) OVER w IS NULL
                   OR direction <> lag(direction) OVER w THEN 1 ELSE 0 END AS brk
  FROM s WINDOW w AS (PARTITION BY {_ID} ORDER BY period)
),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY {_ID} ORDER BY period
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f
)
SELECT {_ID}, direction, min(prev_period) AS start_period, max(period) AS end_period,
       count(*) + 1 AS points
FROM g WHERE direction IS NOT NULL
GROUP BY {_ID}, direction, grp HAVING count(*) + 1 >= 6"""

ZONE_RULE_SIGNALS_SQL = CHART_CTE + f""",
s AS (
  SELECT *, CASE WHEN rate > pbar + 2 * ((ucl - pbar) / 3) THEN 'above'
                 WHEN rate < pbar - 2 * ((ucl - pbar) / 3) THEN 'below' END AS side
  FROM chart
),
c AS (
  SELECT *, sum(CASE WHEN side = 'above' THEN 1 ELSE 0 END) OVER w AS na,
            sum(CASE WHEN side = 'below' THEN 1 ELSE 0 END) OVER w AS nb
  FROM s WINDOW w AS (PARTITION BY {_ID}, phase ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT {_ID}, period, side, rate, pbar FROM c
WHERE (side = 'above' AND na >= 2) OR (side = 'below' AND nb >= 2)"""

ENTITY_SUMMARY_SQL = CHART_CTE + f"""
SELECT {_ID}, min(period) AS first_period, max(period) AS last_period, count(*) AS points,
       sum(numerator) AS numerator, sum(denominator) AS denominator, max(pbar_all) AS pbar_all,
       max(CASE WHEN phase = 'before' THEN pbar END) AS pbar_before,
       max(CASE WHEN phase = 'after' THEN pbar END) AS pbar_after,
       count(CASE WHEN rate > ucl OR rate < lcl THEN 1 END) AS breaches
FROM chart GROUP BY {_ID}"""

_PRE_POST = f""",
pp AS (
  SELECT {_ID},
         max(CASE WHEN phase = 'before' THEN pbar END) AS pbar_before,
         max(CASE WHEN phase = 'after' THEN pbar END) AS pbar_after
  FROM chart GROUP BY {_ID}
  HAVING count(CASE WHEN phase = 'before' THEN 1 END) > 0 AND count(CASE WHEN phase = 'after' THEN 1 END) > 0
),
ppc AS (
  SELECT *, pbar_after - pbar_before AS change,
         CASE WHEN pbar_before <> 0 THEN (pbar_after - pbar_before) / pbar_before END AS relative_change
  FROM pp
)"""

PRE_POST_CHANGE_SQL = CHART_CTE + _PRE_POST + "\nSELECT * FROM ppc"

TOP_DECLINERS_SQL = CHART_CTE + _PRE_POST + f"""
SELECT {_ID}, pbar_before, pbar_after, change,
       CAST(row_number() OVER (ORDER BY change, entity_code, entity_name NULLS LAST) AS INTEGER) AS position
FROM ppc WHERE org_level = 'Sub ICB' AND change IS NOT NULL
ORDER BY position LIMIT 10"""

LATEST_PERIOD_LEAGUE_SQL = CHART_CTE + f"""
SELECT {_ID}, period, rate, denominator,
       CAST(rank() OVER (ORDER BY rate DESC) AS INTEGER) AS rank
FROM chart
WHERE org_level = 'Sub ICB' AND rate IS NOT NULL
  AND period = (SELECT max(period) FROM chart WHERE org_level = 'Sub ICB')"""

RANK_WITHIN_AREA_SQL = CHART_CTE + f"""
SELECT {_ID}, period, rate,
       CAST(rank() OVER (PARTITION BY period, area_name ORDER BY rate DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY period, area_name) AS units
FROM chart WHERE org_level = 'Sub ICB' AND rate IS NOT NULL"""

MONTH_OVER_MONTH_CHANGE_SQL = CHART_CTE + f"""
SELECT {_ID}, period, rate, lag(period) OVER w AS previous_period, lag(rate) OVER w AS previous_rate,
       rate - lag(rate) OVER w AS change
FROM chart WINDOW w AS (PARTITION BY {_ID} ORDER BY period)"""

_PRIOR = """CASE WHEN period = last_day(period) THEN last_day(period - INTERVAL 12 MONTH)
                 ELSE CAST(period - INTERVAL 12 MONTH AS DATE) END"""

YEAR_OVER_YEAR_CHANGE_SQL = CHART_CTE + f""",
c AS (SELECT *, CAST({_PRIOR} AS DATE) AS prior FROM chart)
SELECT c.org_level, c.entity_code, c.entity_name, c.area_name, c.region_name, c.period, c.rate,
       p.rate AS prior_rate, c.rate - p.rate AS change
FROM c LEFT JOIN chart p
  ON c.org_level = p.org_level AND c.entity_code = p.entity_code
 AND c.entity_name IS NOT DISTINCT FROM p.entity_name
 AND c.area_name IS NOT DISTINCT FROM p.area_name
 AND c.region_name IS NOT DISTINCT FROM p.region_name
 AND p.period = c.prior"""

ROLLING_12M_RATE_SQL = CHART_CTE + f""",
c AS (SELECT *, CAST({_PRIOR} AS DATE) AS prior FROM chart)
SELECT c.org_level, c.entity_code, c.entity_name, c.area_name, c.region_name, c.period,
       sum(p.numerator) AS numerator_12m, sum(p.denominator) AS denominator_12m,
       CASE WHEN sum(p.denominator) <> 0 THEN sum(p.numerator) / sum(p.denominator) END AS rate_12m,
       count(*) AS points
FROM c JOIN chart p
  ON c.org_level = p.org_level AND c.entity_code = p.entity_code
 AND c.entity_name IS NOT DISTINCT FROM p.entity_name
 AND c.area_name IS NOT DISTINCT FROM p.area_name
 AND c.region_name IS NOT DISTINCT FROM p.region_name
 AND p.period > c.prior AND p.period <= c.period
GROUP BY c.org_level, c.entity_code, c.entity_name, c.area_name, c.region_name, c.period"""

RATE_QUANTILES_BY_PERIOD_SQL = CHART_CTE + """
SELECT period, count(*) AS units, min(rate) AS min_rate,
       quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS median,
       quantile_cont(rate, 0.75) AS q3, max(rate) AS max_rate
FROM chart WHERE org_level = 'Sub ICB' AND rate IS NOT NULL GROUP BY period"""

DENOMINATOR_JUMPS_SQL = CHART_CTE + f""",
c AS (
  SELECT {_ID}, period, denominator, lag(period) OVER w AS previous_period,
         lag(denominator) OVER w AS previous_denominator
  FROM chart WHERE org_level = 'Sub ICB' WINDOW w AS (PARTITION BY {_ID} ORDER BY period)
)
SELECT *, (denominator - previous_denominator) / previous_denominator AS relative_change
FROM c WHERE previous_denominator > 0 AND denominator IS NOT NULL
  AND abs((denominator - previous_denominator) / previous_denominator) > 0.2"""

REGION_GAP_TO_NATIONAL_SQL = CHART_CTE + f"""
SELECT r.org_level, r.entity_code, r.entity_name, r.area_name, r.region_name, r.period, r.rate,
       n.rate AS national_rate, r.rate - n.rate AS gap
FROM chart r LEFT JOIN (SELECT period, max(rate) AS rate FROM chart WHERE org_level = 'National' GROUP BY period) n
  ON r.period = n.period
WHERE r.org_level = 'Region'"""

UNIT_GAP_TO_AREA_SQL = CHART_CTE + """
SELECT u.org_level, u.entity_code, u.entity_name, u.area_name, u.region_name, u.period, u.rate,
       a.entity_code AS area_code, a.rate AS area_rate, u.rate - a.rate AS gap
FROM (SELECT * FROM chart WHERE org_level = 'Sub ICB') u
LEFT JOIN (SELECT * FROM chart WHERE org_level = 'ICB') a
  ON u.period = a.period AND u.area_name = a.area_name"""

UNIT_SHARE_OF_AREA_SQL = RATES_CTE + """,
a AS (
  SELECT period, entity_name, sum(numerator) AS n, sum(denominator) AS d
  FROM rate_table WHERE org_level = 'ICB' GROUP BY period, entity_name
)
SELECT u.entity_code, u.entity_name, u.area_name, u.period,
       CASE WHEN a.n <> 0 THEN u.numerator / a.n END AS numerator_share,
       CASE WHEN a.d <> 0 THEN u.denominator / a.d END AS denominator_share
FROM (SELECT * FROM rate_table WHERE org_level = 'Sub ICB') u
LEFT JOIN a ON u.period = a.period AND u.area_name = a.entity_name"""

FUNNEL_LIMITS_SQL = RATES_CTE + f""",
p AS (SELECT max(period) AS period FROM rate_table WHERE org_level = 'National'),
n AS (SELECT max(rate) AS p0 FROM rate_table WHERE org_level = 'National' AND period = (SELECT period FROM p)),
u AS (
  SELECT r.*, n.p0,
         CASE WHEN r.denominator > 0 AND n.p0 * (1 - n.p0) >= 0 THEN sqrt(n.p0 * (1 - n.p0) / r.denominator) END AS s
  FROM rate_table r, n
  WHERE r.org_level = 'Sub ICB' AND r.entity_code IS NOT NULL AND r.period = (SELECT period FROM p)
)
SELECT {_ID}, period, denominator, rate, p0 AS national_rate,
       p0 + 2 * s AS upper2, p0 - 2 * s AS lower2, p0 + 3 * s AS upper3, p0 - 3 * s AS lower3,
       CASE WHEN rate > p0 + 3 * s THEN 'above' WHEN rate < p0 - 3 * s THEN 'below' END AS outside
FROM u"""

CHART_ENTITIES_SQL = CHART_CTE + f"""
SELECT {_ID}, count(*) AS points, max(period) AS last_period FROM chart GROUP BY {_ID}"""

SHARED_ENTITY_CODES_SQL = RATES_CTE + f""",
ids AS (SELECT DISTINCT {_ID} FROM rate_table WHERE entity_code IS NOT NULL)
SELECT entity_code, count(*) AS identities,
       list_sort(list_distinct(list(org_level))) AS levels,
       list_sort(list_distinct(list(entity_name) FILTER (WHERE entity_name IS NOT NULL))) AS names
FROM ids GROUP BY entity_code HAVING count(*) >= 2"""

CHART_DROPPED_ROWS_SQL = RATES_CTE + """
SELECT *, CASE WHEN period IS NULL THEN 'no_period' ELSE 'on_cutoff' END AS reason
FROM rate_table
WHERE entity_code IS NOT NULL AND (period IS NULL OR period = DATE '2020-03-01')"""

PERIOD_COMPLETENESS_SQL = RATES_CTE + """,
p AS (SELECT DISTINCT period FROM rate_table WHERE org_level = 'National'),
c AS (SELECT count(DISTINCT unit_code) AS current FROM units),
r AS (
  SELECT period, count(DISTINCT entity_code) AS reporting FROM rate_table
  WHERE org_level = 'Sub ICB' AND entity_code IS NOT NULL AND rate IS NOT NULL GROUP BY period
)
SELECT p.period, coalesce(r.reporting, 0) AS reporting, c.current,
       CASE WHEN c.current <> 0 THEN coalesce(r.reporting, 0) / c.current END AS share
FROM p CROSS JOIN c LEFT JOIN r ON p.period = r.period"""

NATIONAL_VS_REGIONS_SQL = RATES_CTE + """
SELECT period,
  sum(CASE WHEN org_level = 'National' THEN denominator END) AS national_den,
  sum(CASE WHEN org_level = 'National' THEN numerator END) AS national_num,
  sum(CASE WHEN org_level = 'Region' AND entity_code IS NOT NULL THEN denominator END) AS regions_den,
  sum(CASE WHEN org_level = 'Region' AND entity_code IS NOT NULL THEN numerator END) AS regions_num,
  sum(CASE WHEN org_level = 'Region' AND entity_code IS NULL THEN denominator END) AS unmapped_den,
  sum(CASE WHEN org_level = 'National' THEN denominator END)
    - sum(CASE WHEN org_level = 'Region' AND entity_code IS NOT NULL THEN denominator END) AS den_gap
FROM rate_table WHERE org_level IN ('National', 'Region') GROUP BY period"""

STALE_UNITS_SQL = RATES_CTE + """,
l AS (SELECT max(period) AS latest FROM rate_table WHERE org_level = 'National'),
lp AS (
  SELECT entity_code AS unit_code, max(period) AS last_period FROM rate_table
  WHERE org_level = 'Sub ICB' AND entity_code IS NOT NULL AND denominator IS NOT NULL GROUP BY entity_code
)
SELECT u.unit_code, lp.last_period, l.latest,
       CAST((year(l.latest) - year(lp.last_period)) * 12 + month(l.latest) - month(lp.last_period) AS INTEGER) AS months_behind
FROM (SELECT DISTINCT unit_code FROM units) u CROSS JOIN l LEFT JOIN lp ON u.unit_code = lp.unit_code
WHERE lp.last_period IS NULL OR lp.last_period < l.latest"""

MISSING_PERIODS_SQL = RATES_CTE + """,
cal AS (SELECT DISTINCT period FROM rate_table WHERE org_level = 'National' AND period = last_day(period)),
ur AS (SELECT * FROM rate_table WHERE org_level = 'Sub ICB' AND entity_code IS NOT NULL),
f AS (SELECT entity_code AS unit_code, min(period) AS first FROM ur GROUP BY entity_code),
e AS (
  SELECT u.unit_code, cal.period
  FROM (SELECT DISTINCT unit_code FROM units) u JOIN f ON u.unit_code = f.unit_code
  JOIN cal ON cal.period >= f.first
)
SELECT unit_code, period FROM e
WHERE NOT EXISTS (SELECT 1 FROM ur WHERE ur.entity_code = e.unit_code AND ur.period = e.period AND ur.rate IS NOT NULL)"""

_KEY = "org_type, org_code, measure, period"

FEED_OVERLAP_SQL = f"""
WITH l AS (SELECT {_KEY}, count(*) AS legacy_rows, CAST(max(measure_value) AS DOUBLE) AS legacy_max
           FROM feed_legacy GROUP BY ALL),
     c AS (SELECT {_KEY}, count(*) AS current_rows, CAST(max(measure_value) AS DOUBLE) AS current_max
           FROM feed_current GROUP BY ALL)
SELECT l.org_type, l.org_code, l.measure, l.period, legacy_rows, current_rows, legacy_max, current_max,
       legacy_max IS DISTINCT FROM current_max AS differs
FROM l JOIN c USING (org_type, org_code, measure, period)"""

DUPLICATE_FEED_KEYS_SQL = RATES_CTE + f""",
full_rows AS (SELECT DISTINCT * FROM stacked)
SELECT s.org_type, s.org_code, s.measure, s.period, s.rows, s.rows - d.n AS exact_repeats,
       s.distinct_values, s.min_value, s.max_value, s.loads
FROM (SELECT {_KEY}, count(*) AS rows, count(DISTINCT measure_value) AS distinct_values,
             CAST(min(measure_value) AS DOUBLE) AS min_value, CAST(max(measure_value) AS DOUBLE) AS max_value,
             count(DISTINCT loaded_at) AS loads
      FROM stacked GROUP BY ALL HAVING count(*) >= 2) s
JOIN (SELECT {_KEY}, count(*) AS n FROM full_rows GROUP BY ALL) d
  USING (org_type, org_code, measure, period)"""

FEED_VALIDATION_SQL = """
WITH t AS (
  SELECT 'legacy' AS source, * FROM feed_legacy
  UNION ALL SELECT 'current', * FROM feed_current
),
r AS (
  SELECT *, CASE
    WHEN org_type IS NULL OR org_type NOT IN ('CCG', 'SUB_ICB_LOC', 'STP', 'ICB', 'REGION', 'COUNTRY_RESPONSIBILITY') THEN 'unknown_type'
    WHEN measure IS NULL OR measure NOT IN ('ESTIMATE_65_PLUS', 'REGISTER_65_PLUS', 'RATE_65_PLUS',
                         'REGISTER_UNDER_65', 'REGISTER_ALL_AGES', 'PATIENTS_65_PLUS') THEN 'unknown_measure'
    WHEN measure_value IS NULL THEN 'null_value'
    WHEN measure_value < 0 THEN 'negative_value'
    WHEN measure = 'ESTIMATE_65_PLUS' AND measure_value = 0 THEN 'zero_denominator'
    WHEN period IS NULL OR period <> last_day(period) THEN 'not_month_end'
    WHEN regexp_matches(org_code, '^\\s|\\s$') OR org_code <> upper(org_code) THEN 'code_format'
  END AS reason FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL"""

FEED_PERIOD_PROFILE_SQL = """
WITH t AS (
  SELECT 'legacy' AS source, * FROM feed_legacy
  UNION ALL SELECT 'current', * FROM feed_current
)
SELECT source, period, org_type, count(*) AS rows, count(DISTINCT org_code) AS codes,
       count(*) - count(measure_value) AS null_values, min(loaded_at) AS first_load, max(loaded_at) AS last_load
FROM t GROUP BY ALL"""

CODE_MATCH_VARIANTS_SQL = RATES_CTE + """,
codes AS (SELECT org_code, count(*) AS rows FROM stacked WHERE org_type IN ('CCG', 'SUB_ICB_LOC') GROUP BY org_code),
old AS (SELECT DISTINCT old_code FROM code_crosswalk)
SELECT c.org_code, list_sort(list_distinct(list(o.old_code))) AS matched, c.rows
FROM codes c JOIN old o ON upper(rtrim(c.org_code)) = upper(rtrim(o.old_code))
WHERE c.org_code NOT IN (SELECT old_code FROM old)
GROUP BY c.org_code, c.rows"""

UNMAPPED_CODES_SQL = RATES_CTE + """,
lp AS (SELECT upper(rtrim(org_code)) AS code, period, den FROM pairs WHERE org_type IN ('CCG', 'SUB_ICB_LOC')),
links AS (
  SELECT upper(rtrim(x.old_code)) AS code,
         bool_or(u.unit_code IS NOT NULL) AS reaches
  FROM code_crosswalk x
  LEFT JOIN (SELECT DISTINCT upper(rtrim(unit_code)) AS unit_code FROM units) u
    ON upper(rtrim(x.new_code)) = u.unit_code
  WHERE x.new_code IS NOT NULL GROUP BY 1
)
SELECT lp.code AS org_code,
       CASE WHEN links.code IS NULL THEN 'no_crosswalk' ELSE 'no_current_unit' END AS reason,
       count(*) AS keys, min(period) AS first_period, max(period) AS last_period, sum(den) AS denominator
FROM lp LEFT JOIN links ON lp.code = links.code
WHERE links.code IS NULL OR NOT links.reaches
GROUP BY 1, 2"""

CROSSWALK_SPLITS_SQL = """
SELECT upper(rtrim(old_code)) AS old_code,
       list_sort(list_distinct(list(upper(rtrim(new_code))))) AS successors,
       count(DISTINCT upper(rtrim(new_code))) AS successor_count, count(*) AS rows
FROM code_crosswalk WHERE new_code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT upper(rtrim(new_code))) >= 2"""

HIERARCHY_CONFLICTS_SQL = RATES_CTE + """
SELECT unit_code, count(*) AS versions,
       list_sort(list_distinct(list(unit_name) FILTER (WHERE unit_name IS NOT NULL))) AS names,
       list_sort(list_distinct(list(area_code))) AS areas
FROM units GROUP BY unit_code HAVING count(*) >= 2"""

HIERARCHY_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM org_hierarchy),
e AS (SELECT DISTINCT unit_code, effective_to FROM r),
v AS (
  SELECT a.unit_code, a.effective_to,
         CAST(1 + count(b.effective_to) FILTER (WHERE a.effective_to IS NULL OR b.effective_to < a.effective_to) AS INTEGER) AS version,
         max(b.effective_to) FILTER (WHERE a.effective_to IS NULL OR b.effective_to < a.effective_to) + 1 AS effective_from
  FROM e a LEFT JOIN e b ON a.unit_code = b.unit_code AND b.effective_to IS NOT NULL
  GROUP BY a.unit_code, a.effective_to
)
SELECT r.*, v.version, CAST(v.effective_from AS DATE) AS effective_from, r.effective_to IS NULL AS is_current
FROM r JOIN v ON r.unit_code = v.unit_code AND r.effective_to IS NOT DISTINCT FROM v.effective_to"""

REPORTS_AFTER_RETIREMENT_SQL = RATES_CTE + """,
ret AS (
  SELECT upper(rtrim(unit_code)) AS code, max(effective_to) AS ended FROM org_hierarchy
  GROUP BY 1 HAVING count(*) FILTER (WHERE effective_to IS NULL) = 0
)
SELECT ret.code AS org_code, ret.ended, min(s.period) AS first_period, max(s.period) AS last_period, count(*) AS rows
FROM stacked s JOIN ret ON upper(rtrim(s.org_code)) = ret.code
WHERE s.org_type IN ('CCG', 'SUB_ICB_LOC') AND s.period > ret.ended
GROUP BY 1, 2"""

LEAF_TYPE_DOUBLE_REPORTS_SQL = RATES_CTE + """
SELECT org_code, measure, period,
       CAST(max(measure_value) FILTER (WHERE org_type = 'CCG') AS DOUBLE) AS ccg_max,
       CAST(max(measure_value) FILTER (WHERE org_type = 'SUB_ICB_LOC') AS DOUBLE) AS sub_icb_max,
       count(*) FILTER (WHERE org_type = 'CCG') AS ccg_rows,
       count(*) FILTER (WHERE org_type = 'SUB_ICB_LOC') AS sub_icb_rows
FROM stacked WHERE org_type IN ('CCG', 'SUB_ICB_LOC')
GROUP BY org_code, measure, period
HAVING count(*) FILTER (WHERE org_type = 'CCG') > 0 AND count(*) FILTER (WHERE org_type = 'SUB_ICB_LOC') > 0"""

PUBLISHED_RATE_MISMATCH_SQL = PIVOT_MEASURES_SQL.replace(
    "SELECT org_type, org_code, period,\n  CAST(max(CASE WHEN measure = 'ESTIMATE_65_PLUS'",
    ", pv AS (SELECT org_type, org_code, period,\n  CAST(max(CASE WHEN measure = 'ESTIMATE_65_PLUS'",
    1,
) + """)
SELECT org_type, org_code, period, rate_65_plus, 100 * register_65_plus / estimate_65_plus AS computed,
       rate_65_plus - 100 * register_65_plus / estimate_65_plus AS difference
FROM pv
WHERE rate_65_plus IS NOT NULL AND register_65_plus IS NOT NULL AND estimate_65_plus IS NOT NULL
  AND estimate_65_plus <> 0 AND abs(rate_65_plus - 100 * register_65_plus / estimate_65_plus) > 0.01"""

REGISTER_SUM_MISMATCH_SQL = PIVOT_MEASURES_SQL.replace(
    "SELECT org_type, org_code, period,\n  CAST(max(CASE WHEN measure = 'ESTIMATE_65_PLUS'",
    ", pv AS (SELECT org_type, org_code, period,\n  CAST(max(CASE WHEN measure = 'ESTIMATE_65_PLUS'",
    1,
) + """)
SELECT org_type, org_code, period, register_all_ages, register_65_plus, register_under_65,
       register_all_ages - (register_65_plus + register_under_65) AS difference
FROM pv
WHERE register_all_ages IS NOT NULL AND register_65_plus IS NOT NULL AND register_under_65 IS NOT NULL
  AND abs(register_all_ages - (register_65_plus + register_under_65)) > 0.0001"""

RESTATEMENT_BRIDGE_SQL = RATES_CTE + """,
rep AS (SELECT period, coalesce(sum(den), 0) AS reported_den FROM pairs WHERE org_type IN ('CCG', 'SUB_ICB_LOC') GROUP BY period),
kept AS (
  SELECT period, coalesce(sum(den) FILTER (WHERE unit_code IS NOT NULL), 0) AS restated_den,
         coalesce(sum(den) FILTER (WHERE unit_code IS NULL), 0) AS unmapped_den
  FROM leaf GROUP BY period
)
SELECT rep.period, reported_den, coalesce(restated_den, 0) AS restated_den, coalesce(unmapped_den, 0) AS unmapped_den,
       coalesce(restated_den, 0) + coalesce(unmapped_den, 0) - reported_den AS excess_den
FROM rep LEFT JOIN kept ON rep.period = kept.period"""

MERGED_UNIT_CONTRIBUTIONS_SQL = RATES_CTE + """,
c AS (
  SELECT unit_code, unit_name, period, upper(rtrim(org_code)) AS org_code, sum(num) AS numerator, sum(den) AS denominator
  FROM leaf WHERE unit_code IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN sum(denominator) OVER w <> 0 THEN denominator / sum(denominator) OVER w END AS den_share
FROM c WINDOW w AS (PARTITION BY unit_code, unit_name, period)"""

REPORTED_VS_DERIVED_AREAS_SQL = RATES_CTE + """,
rep AS (
  SELECT upper(rtrim(org_code)) AS area_code, period, sum(den) AS reported_den, sum(num) AS reported_num
  FROM pairs WHERE org_type IN ('STP', 'ICB') GROUP BY 1, 2
),
der AS (
  SELECT entity_code AS area_code, period, sum(denominator) AS derived_den, sum(numerator) AS derived_num
  FROM rate_table WHERE org_level = 'ICB' AND entity_code IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(rep.area_code, der.area_code) AS area_code, coalesce(rep.period, der.period) AS period,
       reported_den, reported_num, derived_den, derived_num, reported_den - derived_den AS den_gap
FROM rep FULL OUTER JOIN der ON rep.area_code = der.area_code AND rep.period = der.period"""

NEWEST_VALUE_RATES_SQL = RATE_TABLE_SQL.replace(
    "FROM stacked GROUP BY org_type, org_code, period",
    "FROM (SELECT * FROM stacked QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY org_type, org_code, measure, period))"
    " GROUP BY org_type, org_code, period",
    1,
)

MEASURE_STORE_UPSERT_SQL = RATES_CTE + f"""
SELECT {_KEY}, max(measure_value) AS measure_value, count(*) AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM stacked GROUP BY ALL"""

LATEST_VALUE_UPSERT_SQL = RATES_CTE + f"""
SELECT {_KEY}, max(measure_value) AS measure_value, max(loaded_at) AS loaded_at, min(load_id) AS load_id
FROM (SELECT * FROM stacked QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {_KEY}))
GROUP BY ALL"""

LATE_REVISION_STREAM_SQL = RATES_CTE + f""",
loads AS (SELECT {_KEY}, loaded_at, max(measure_value) AS value FROM stacked GROUP BY ALL),
l AS (
  SELECT *, lag(loaded_at) OVER w AS previous_loaded_at, lag(value) OVER w AS previous_value
  FROM loads WINDOW w AS (PARTITION BY {_KEY} ORDER BY loaded_at)
)
SELECT {_KEY}, loaded_at, value, previous_loaded_at, previous_value,
       value IS DISTINCT FROM previous_value AS changed
FROM l WHERE previous_loaded_at IS NOT NULL"""

LOAD_MONITOR_SQL = """
WITH t AS (
  SELECT 'legacy' AS source, * FROM feed_legacy
  UNION ALL SELECT 'current', * FROM feed_current
)
SELECT source, load_id, min(loaded_at) AS loaded_at, count(*) AS rows, count(DISTINCT period) AS periods,
       max(period) AS newest_period, min(period) AS oldest_period,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - period > 92) AS late_rows,
       count(*) - count(measure_value) AS null_values
FROM t GROUP BY source, load_id"""

CHART_INCREMENTAL_REFRESH_SQL = CHART_TABLE_SQL

CHART_PARTITIONED_EXPORT_SQL = CHART_TABLE_SQL

CHART_AS_OF_LOAD_SQL = CHART_TABLE_SQL.replace(
    "FROM stacked GROUP BY org_type, org_code, period",
    "FROM stacked WHERE loaded_at <= TIMESTAMPTZ '2021-06-30 00:00:00+00' GROUP BY org_type, org_code, period",
    1,
)

REPORTED_LEVEL_CHART_SQL = RATES_CTE.replace(
    "rate_table AS (", "unused_rates AS (", 1
).replace("rate_x AS (", "unused_rate_x AS (", 1) + """,
lv AS (
  SELECT CASE WHEN org_type IN ('STP', 'ICB') THEN 'ICB' ELSE 'Region' END AS org_level,
         upper(rtrim(org_code)) AS entity_code, period, sum(den) AS d, sum(num) AS n
  FROM pairs WHERE org_type IN ('STP', 'ICB', 'REGION') GROUP BY 1, 2, 3
),
rate_x AS (
  SELECT org_level, entity_code, CAST(NULL AS VARCHAR) AS entity_name, CAST(NULL AS VARCHAR) AS area_name,
         CAST(NULL AS VARCHAR) AS region_name, period, CAST(d AS DOUBLE) AS denominator, CAST(n AS DOUBLE) AS numerator,
         CASE WHEN d <> 0 THEN CAST(n AS DOUBLE) / CAST(d AS DOUBLE) END AS rate, n AS nx, d AS dx
  FROM lv
),""" + _LIMITS + """
SELECT org_level, entity_code, period, denominator, numerator, rate, pbar, ucl, lcl, pbar_all, ucl_all, lcl_all
FROM chart"""

POINT_IN_TIME_RATES_SQL = RATES_CTE + """,
xw AS (
  SELECT upper(rtrim(old_code)) AS ok, upper(rtrim(new_code)) AS nk, count(*) AS times
  FROM code_crosswalk GROUP BY 1, 2
),
ver AS (
  SELECT DISTINCT unit_code, unit_name, area_code, area_name, region_code, region_name, effective_to
  FROM org_hierarchy WHERE unit_type = 'CLINICAL COMMISSIONING GROUP'
),
k AS (
  SELECT p.org_type, p.org_code, p.period, p.num, p.den, xw.ok, xw.nk, coalesce(xw.times, 1) AS times
  FROM pairs p LEFT JOIN xw ON upper(rtrim(p.org_code)) = xw.ok
  WHERE p.org_type IN ('CCG', 'SUB_ICB_LOC')
),
c AS (
  SELECT k.*, v.unit_code, v.unit_name, v.area_code, v.area_name, v.region_code, v.region_name, v.effective_to
  FROM k LEFT JOIN ver v ON k.nk = upper(rtrim(v.unit_code))
   AND (v.effective_to IS NULL OR v.effective_to >= k.period)
),
pick AS (
  SELECT * FROM c
  QUALIFY unit_code IS NULL
       OR effective_to IS NOT DISTINCT FROM min(effective_to) OVER (PARTITION BY org_type, org_code, period, ok, nk)
),
leafp AS (SELECT period, num * times AS num, den * times AS den, unit_code, unit_name, area_code, area_name,
                 region_code, region_name FROM pick),
lvl AS (
  SELECT 'Sub ICB' AS org_level, unit_code AS entity_code, unit_name AS entity_name, area_name,
         CAST(NULL AS VARCHAR) AS region_name, period, sum(den) AS d, sum(num) AS n
  FROM leafp GROUP BY unit_code, unit_name, area_name, period
  UNION ALL
  SELECT 'ICB', area_code, area_name, area_name, region_name, period, sum(den), sum(num)
  FROM leafp GROUP BY area_code, area_name, region_name, period
  UNION ALL
  SELECT 'Region', region_code, region_name, CAST(NULL AS VARCHAR), region_name, period, sum(den), sum(num)
  FROM leafp GROUP BY region_code, region_name, period
)
SELECT org_level, entity_code, entity_name, area_name, region_name, period,
       d AS denominator, n AS numerator, CASE WHEN d <> 0 THEN n / d END AS rate
FROM lvl"""

# Exact counterparts of the approximate summaries, for checking their error.
EXACT_REPORTING_CODES_SQL = """
WITH t AS (SELECT 'legacy' AS source, * FROM feed_legacy UNION ALL SELECT 'current', * FROM feed_current)
SELECT source, period, count(DISTINCT upper(rtrim(org_code))) AS codes, count(*) AS rows FROM t GROUP BY ALL"""

EXACT_CODE_ROWS_SQL = RATES_CTE + """
SELECT upper(rtrim(org_code)) AS org_code, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM stacked GROUP BY 1"""

SCAN_TABLE_SQL = "SELECT org_type, org_code, measure, measure_value, period FROM feed_legacy"

SINK_OVERWRITE_SQL = RATE_TABLE_SQL

FILTER_CURRENT_SQL = """
SELECT * FROM org_hierarchy WHERE effective_to IS NULL AND unit_type = 'CLINICAL COMMISSIONING GROUP'"""

FILTER_ORG_TYPE_SQL = RATES_CTE + """
SELECT org_type, org_code, measure, measure_value, period FROM stacked WHERE org_type IN ('CCG', 'SUB_ICB_LOC')"""

FILTER_PHASE_SQL = RATES_CTE + """
SELECT *, CASE WHEN period < DATE '2020-03-01' THEN 'before' ELSE 'after' END AS phase
FROM rate_table WHERE entity_code IS NOT NULL AND period <> DATE '2020-03-01'"""

JOIN_CROSSWALK_SQL = RATES_CTE + """
SELECT p.org_type, p.org_code, p.period, x.new_code
FROM pairs p LEFT JOIN code_crosswalk x ON upper(rtrim(p.org_code)) = upper(rtrim(x.old_code))
WHERE p.org_type IN ('CCG', 'SUB_ICB_LOC')"""

JOIN_HIERARCHY_SQL = RATES_CTE + """
SELECT x.old_code, x.new_code, u.unit_code, u.unit_name, u.area_code, u.area_name, u.region_code, u.region_name
FROM code_crosswalk x LEFT JOIN units u ON upper(rtrim(x.new_code)) = upper(rtrim(u.unit_code))"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM org_hierarchy"

UNION_DISTINCT_SQL = """
SELECT org_type, org_code, measure, measure_value, period FROM feed_legacy
UNION
SELECT org_type, org_code, measure, measure_value, period FROM feed_current"""

GROUPED_SUM_SQL = RATES_CTE + """
SELECT org_type, period, CAST(sum(num) AS DOUBLE) AS numerator, CAST(sum(den) AS DOUBLE) AS denominator
FROM pairs GROUP BY org_type, period"""

RATIO_OF_SUMS_SQL = RATES_CTE + """
SELECT org_type, period, CAST(sum(num) AS DOUBLE) AS numerator, CAST(sum(den) AS DOUBLE) AS denominator,
       CASE WHEN sum(den) <> 0 THEN CAST(sum(num) AS DOUBLE) / CAST(sum(den) AS DOUBLE) END AS rate
FROM pairs GROUP BY org_type, period"""

LEVEL_RATES_SQL = RATES_CTE + "\nSELECT * FROM rate_table WHERE org_level <> 'National'"

REPORTED_TOTAL_SQL = RATES_CTE + "\nSELECT * FROM rate_table WHERE org_level = 'National'"

CENTRE_LINE_SQL = RATES_CTE + """
SELECT org_level, entity_code, entity_name, area_name, region_name,
       CASE WHEN sum(dx) <> 0 THEN CAST(sum(nx) AS DOUBLE) / CAST(sum(dx) AS DOUBLE) END AS pbar
FROM rate_x WHERE entity_code IS NOT NULL GROUP BY ALL"""

BINOMIAL_SIGMA_SQL = CHART_CTE + """
SELECT org_level, entity_code, entity_name, area_name, region_name, period, denominator, pbar_all,
       CASE WHEN denominator > 0 AND pbar_all * (1 - pbar_all) >= 0
            THEN sqrt(pbar_all * (1 - pbar_all) / denominator) END AS sigma
FROM hist"""

_CLOSURE = """
cur AS (SELECT DISTINCT upper(rtrim(unit_code)) AS code FROM units),
links AS (
  SELECT DISTINCT upper(rtrim(old_code)) AS node, upper(rtrim(new_code)) AS nxt FROM code_crosswalk
  WHERE new_code IS NOT NULL AND upper(rtrim(old_code)) <> upper(rtrim(new_code))
),
starts AS (SELECT DISTINCT upper(rtrim(old_code)) AS s FROM code_crosswalk),
walk(s, node, hops, path) AS (
  SELECT s, s, 0, [s] FROM starts
  UNION ALL
  SELECT w.s, l.nxt, w.hops + 1, list_append(w.path, l.nxt)
  FROM walk w JOIN links l ON l.node = w.node
  WHERE w.node NOT IN (SELECT code FROM cur) AND NOT list_contains(w.path, l.nxt)
),
ends AS (
  SELECT s, node AS final, hops FROM walk WHERE node IN (SELECT code FROM cur)
  UNION ALL
  SELECT s, node, hops FROM walk w
  WHERE node NOT IN (SELECT code FROM cur) AND NOT EXISTS (SELECT 1 FROM links l WHERE l.node = w.node)
  UNION ALL
  SELECT w.s, w.node, w.hops FROM walk w JOIN links l ON l.node = w.node
  WHERE w.node NOT IN (SELECT code FROM cur) AND list_contains(w.path, l.nxt)
),
closure AS (
  SELECT e.s AS old_code, e.final AS final_code, CAST(min(e.hops) AS INTEGER) AS hops,
         bool_or(c.code IS NOT NULL) AS is_current
  FROM ends e LEFT JOIN cur c ON e.final = c.code GROUP BY e.s, e.final
)"""

CROSSWALK_CLOSURE_SQL = "WITH RECURSIVE " + _BASE + "," + _CLOSURE + "\nSELECT * FROM closure"

CHAIN_RESTATED_RATES_SQL = "WITH RECURSIVE " + _BASE + "," + _CLOSURE + """,
chain_leaf AS (
  SELECT p.period, p.num, p.den, u.unit_code, u.unit_name, u.area_name
  FROM pairs p
  LEFT JOIN closure c ON upper(rtrim(p.org_code)) = c.old_code AND c.is_current
  LEFT JOIN units u ON c.final_code = upper(rtrim(u.unit_code))
  WHERE p.org_type IN ('CCG', 'SUB_ICB_LOC')
)
SELECT 'Sub ICB' AS org_level, unit_code AS entity_code, unit_name AS entity_name, area_name,
       CAST(NULL AS VARCHAR) AS region_name, period, CAST(sum(den) AS DOUBLE) AS denominator,
       CAST(sum(num) AS DOUBLE) AS numerator,
       CASE WHEN sum(den) <> 0 THEN CAST(sum(num) AS DOUBLE) / CAST(sum(den) AS DOUBLE) END AS rate
FROM chain_leaf GROUP BY unit_code, unit_name, area_name, period"""


def _renamed_base(suffix: str, pairs_source: str) -> str:
    """The shared rate-table CTEs under suffixed names, pivoting ``pairs_source``."""
    import re

    body = re.sub(r"\b(stacked|pairs|units|leaf|levels|rate_x|rate_table)\b", r"\1" + suffix, _BASE)
    return body.replace(f"FROM stacked{suffix} GROUP BY org_type, org_code, period",
                        f"FROM {pairs_source} GROUP BY org_type, org_code, period", 1)


REVISION_IMPACT_SQL = (
    "WITH "
    + _renamed_base(
        "_first",
        "(SELECT * FROM stacked_first QUALIFY loaded_at = min(loaded_at) "
        "OVER (PARTITION BY org_type, org_code, measure, period))",
    )
    + ","
    + _renamed_base("_final", "stacked_final")
    + """
SELECT coalesce(a.org_level, b.org_level) AS org_level, coalesce(a.entity_code, b.entity_code) AS entity_code,
       coalesce(a.entity_name, b.entity_name) AS entity_name, coalesce(a.area_name, b.area_name) AS area_name,
       coalesce(a.region_name, b.region_name) AS region_name, coalesce(a.period, b.period) AS period,
       a.rate AS rate_first, b.rate AS rate_final, b.rate - a.rate AS change
FROM (SELECT * FROM rate_table_first WHERE entity_code IS NOT NULL) a
FULL OUTER JOIN (SELECT * FROM rate_table_final WHERE entity_code IS NOT NULL) b
  ON a.org_level = b.org_level AND a.entity_code = b.entity_code
 AND a.entity_name IS NOT DISTINCT FROM b.entity_name AND a.area_name IS NOT DISTINCT FROM b.area_name
 AND a.region_name IS NOT DISTINCT FROM b.region_name AND a.period IS NOT DISTINCT FROM b.period"""
)

BREACH_EPISODES_SQL = CHART_CTE + f""",
s AS (
  SELECT *, CASE WHEN rate > ucl THEN 'above' WHEN rate < lcl THEN 'below' END AS side FROM chart
),
f AS (
  SELECT *, CASE WHEN side IS NULL OR lag(side) OVER w IS NULL OR side <> lag(side) OVER w
                 THEN 1 ELSE 0 END AS brk
  FROM s WINDOW w AS (PARTITION BY {_ID}, phase ORDER BY period)
),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY {_ID}, phase ORDER BY period
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f
)
SELECT {_ID}, phase, side, min(period) AS start_period, max(period) AS end_period, count(*) AS points,
       max(CASE WHEN side = 'above' THEN rate - ucl ELSE lcl - rate END) AS worst_excess
FROM g WHERE side IS NOT NULL
GROUP BY {_ID}, phase, side, grp"""

UNIT_PERCENTILE_HISTORY_SQL = CHART_CTE + f"""
SELECT {_ID}, period, rate, percent_rank() OVER (PARTITION BY period ORDER BY rate) AS percentile,
       count(*) OVER (PARTITION BY period) AS units
FROM chart WHERE org_level = 'Sub ICB' AND rate IS NOT NULL"""

UNIT_BREACH_ALERTS_SQL = CHART_CTE + f""",
s AS (
  SELECT *, CASE WHEN rate > ucl THEN 'above' WHEN rate < lcl THEN 'below' END AS side,
         max(period) OVER () AS latest
  FROM chart WHERE org_level = 'Sub ICB'
),
a AS (
  SELECT *, max(CASE WHEN period = latest THEN side END) OVER (PARTITION BY {_ID}) AS alert
  FROM s WHERE period > CASE WHEN latest = last_day(latest) THEN last_day(latest - INTERVAL 12 MONTH)
                             ELSE latest - INTERVAL 12 MONTH END
)
SELECT {_ID}, alert, period, side, rate, pbar, ucl, lcl FROM a WHERE alert IS NOT NULL"""

_BEFORE_NEWEST_LOAD = CHART_TABLE_SQL.replace(
    "FROM stacked GROUP BY org_type, org_code, period",
    "FROM stacked WHERE loaded_at < (SELECT max(loaded_at) FROM stacked) GROUP BY org_type, org_code, period",
    1,
)
_SIDE = "CASE WHEN rate > ucl THEN 'above' WHEN rate < lcl THEN 'below' END AS side"

RELEASE_CHECK_SQL = f"""
SELECT n.org_level, n.entity_code, n.entity_name, n.area_name, n.region_name, n.period,
       CASE WHEN o.period IS NULL THEN 'added'
            WHEN (o.rate IS NULL) <> (n.rate IS NULL) OR abs(n.rate - o.rate) > 1e-9 * greatest(abs(n.rate), abs(o.rate))
              THEN 'restated'
            WHEN o.side IS DISTINCT FROM n.side THEN 'signal' END AS change,
       o.rate AS old_rate, n.rate AS new_rate, o.side AS old_side, n.side AS new_side
FROM (SELECT *, {_SIDE} FROM ({CHART_TABLE_SQL})) n
LEFT JOIN (SELECT *, {_SIDE} FROM ({_BEFORE_NEWEST_LOAD})) o
  ON n.org_level = o.org_level AND n.entity_code = o.entity_code AND n.period = o.period
 AND n.entity_name IS NOT DISTINCT FROM o.entity_name
 AND n.area_name IS NOT DISTINCT FROM o.area_name
 AND n.region_name IS NOT DISTINCT FROM o.region_name
WHERE change IS NOT NULL"""

RATE_CHANGE_DRIVERS_SQL = RATES_CTE + """,
u AS (
  SELECT entity_code, entity_name, area_name, period, rate,
         denominator / sum(denominator) OVER w AS share, sum(numerator) OVER w / sum(denominator) OVER w AS area_rate
  FROM rate_table
  WHERE org_level = 'Sub ICB' AND entity_code IS NOT NULL AND numerator IS NOT NULL AND denominator > 0
    AND period = last_day(period)
  WINDOW w AS (PARTITION BY area_name, period)
),
a AS (SELECT DISTINCT area_name, period, area_rate FROM u),
years AS (
  SELECT p.area_name, p.period, last_day(p.period - INTERVAL 12 MONTH) AS earlier, p.area_rate AS now, q.area_rate AS past
  FROM a p JOIN a q ON p.area_name IS NOT DISTINCT FROM q.area_name AND q.period = last_day(p.period - INTERVAL 12 MONTH)
),
members AS (
  SELECT DISTINCT u.entity_code, u.entity_name, y.* FROM years y
  JOIN u ON u.area_name IS NOT DISTINCT FROM y.area_name AND u.period IN (y.period, y.earlier)
),
pairs_of AS (
  SELECT m.*, coalesce(p.share, 0) AS sp, coalesce(q.share, 0) AS sq,
         coalesce(p.rate, q.rate) AS rp, coalesce(q.rate, p.rate) AS rq
  FROM members m
  LEFT JOIN u p ON p.entity_code = m.entity_code AND p.entity_name IS NOT DISTINCT FROM m.entity_name
    AND p.area_name IS NOT DISTINCT FROM m.area_name AND p.period = m.period
  LEFT JOIN u q ON q.entity_code = m.entity_code AND q.entity_name IS NOT DISTINCT FROM m.entity_name
    AND q.area_name IS NOT DISTINCT FROM m.area_name AND q.period = m.earlier
)
SELECT entity_code, entity_name, area_name, period, (sp + sq) / 2 * (rp - rq) AS rate_effect,
       (sp - sq) * ((rp + rq) / 2 - (now + past) / 2) AS mix_effect, now - past AS area_change
FROM pairs_of"""

UNMAPPED_CODE_CANDIDATES_SQL = RATES_CTE + """,
own AS (SELECT DISTINCT upper(rtrim(unit_code)) AS unit FROM units),
links AS (
  SELECT DISTINCT upper(rtrim(old_code)) AS code, own.unit
  FROM code_crosswalk JOIN own ON own.unit = upper(rtrim(new_code))
),
targets AS (
  SELECT code AS candidate, list_sort(list(DISTINCT unit)) AS unit_codes
  FROM (SELECT unit AS code, unit FROM own UNION SELECT * FROM links) GROUP BY code
),
reported AS (
  SELECT DISTINCT upper(rtrim(org_code)) AS code, period FROM stacked WHERE org_type IN ('CCG', 'SUB_ICB_LOC')
),
subjects AS (SELECT DISTINCT code FROM reported WHERE code NOT IN (SELECT code FROM links)),
near AS (
  SELECT s.code AS org_code, t.candidate, t.unit_codes, damerau_levenshtein(s.code, t.candidate) AS edits
  FROM subjects s, targets t WHERE damerau_levenshtein(s.code, t.candidate) <= 1
),
counted AS (
  SELECT n.*, CASE WHEN edits = 0 THEN 0 ELSE (
    SELECT count(*) FROM reported a JOIN reported b ON a.period = b.period WHERE a.code = n.org_code AND b.code = n.candidate
  ) END AS shared_periods FROM near n
)
SELECT org_code, candidate, unit_codes, edits, shared_periods,
       rank() OVER (PARTITION BY org_code ORDER BY edits, shared_periods) AS position
FROM counted"""
