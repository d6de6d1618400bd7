"""Incremental jobs: keyed measure stores, revision and load monitoring, and a
chart kept current as loads arrive.

Each job first adds the files that arrived since its last run, at most
``max_files_per_trigger`` of each feed at a time, and then returns the whole
table.  Its store lies under ``out_dir``, by default under the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key, utc_date
from ratewatch.operators.hierarchy import current_units
from ratewatch.operators.limits import chart_from_rates
from ratewatch.operators.rates import rates_from_pairs
from ratewatch.operators.reshape import spread
from ratewatch.sources.feeds import load_inputs
from ratewatch.sources.store import is_published, publish_table, read_published
from ratewatch.spec import CHART_COLUMNS, IDENTITY, ChartSpec, DEFAULT_SPEC
from ratewatch.streaming.feeds import both_feeds
from ratewatch.streaming.partials import Step, add_available, read_store, store_path, write_periods

KEY = ("org_type", "org_code", "measure", "period")
#: The keyed stores group in this order.  Largest structs are found in sorted rows, which are then in order to be written by period.
SORTED_KEY = ("period", "measure", "org_type", "org_code")


def _updated(
    spark: SparkSession,
    name: str,
    folder: str,
    out_dir: str | None,
    max_files_per_trigger: int | None,
    summarise: Step,
    merge: Step,
    together: Sequence[str] = (),
) -> DataFrame:
    """Brings the store ``name`` up to date and returns it."""
    rows, store = both_feeds(spark, folder, max_files_per_trigger), store_path(spark, name, folder, out_dir)
    add_available(rows, summarise, merge, store, together=together)
    return read_store(spark, store, summarise(rows).schema)


def measure_store_upsert(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keyed store of (org_type, org_code, measure, period) holding the largest
    value, the number of rows seen and the first and last load times."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SORTED_KEY).agg(
            F.max(F.struct("measure_value"))["measure_value"].alias("measure_value"),
            F.count(F.lit(1)).alias("rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def merge(stored: DataFrame) -> DataFrame:
        return stored.groupBy(*KEY).agg(
            F.max("measure_value").alias("measure_value"),
            F.sum("rows").alias("rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    store = _updated(spark, "measure_store", folder, out_dir, max_files_per_trigger, summarise, merge, SORTED_KEY[:2])
    return store.select(*KEY, "measure_value", "rows", "first_loaded_at", "last_loaded_at")


def latest_value_upsert(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keyed store where the most recently loaded value wins; rows arriving
    late never overwrite a later load."""

    def summarise(rows: DataFrame) -> DataFrame:
        # Structs order field by field with NULL first: the latest load, then
        # its largest non-NULL value / its smallest load id.
        return rows.groupBy(*SORTED_KEY).agg(
            F.max(F.struct("loaded_at", "measure_value")).alias("value"),
            F.max(F.struct("loaded_at", (-F.col("load_id")).alias("negative_id"))).alias("load"),
        )

    def merge(stored: DataFrame) -> DataFrame:
        return stored.groupBy(*KEY).agg(F.max("value").alias("value"), F.max("load").alias("load"))

    latest = _updated(spark, "latest_value_store", folder, out_dir, max_files_per_trigger, summarise, merge, SORTED_KEY[:2])
    return latest.select(*KEY, "value.measure_value", "value.loaded_at", (-F.col("load.negative_id")).alias("load_id"))


def revisions(loads: DataFrame) -> DataFrame:
    """Every load of a key after its first, with the previous load's value."""
    w = Window.partitionBy(*KEY).orderBy("loaded_at")
    return (
        spread(loads, loads.count(), *KEY).withColumn("previous_loaded_at", F.lag("loaded_at").over(w))
        .withColumn("previous_value", F.lag("value").over(w))
        .where(F.col("previous_loaded_at").isNotNull())
        .withColumn("changed", ~F.col("value").eqNullSafe(F.col("previous_value")))
        .select(*KEY, "loaded_at", "value", "previous_loaded_at", "previous_value", "changed")
    )


def late_revision_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every re-sent key in a later load with its previous and new value."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SORTED_KEY, "loaded_at").agg(F.max(F.struct("measure_value"))["measure_value"].alias("value"))

    def merge(stored: DataFrame) -> DataFrame:
        return stored.groupBy(*KEY, "loaded_at").agg(F.max("value").alias("value"))

    return revisions(_updated(spark, "late_revisions", folder, out_dir, max_files_per_trigger, summarise, merge, SORTED_KEY[:2]))


def load_monitor(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    late_days: int = 92,
) -> DataFrame:
    """Per feed and load: arrival time, size, periods covered, late rows and NULL values."""
    late = F.datediff(utc_date("loaded_at"), F.col("period")) > F.lit(late_days)

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy("source", "load_id", "period").agg(
            F.min("loaded_at").alias("loaded_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.count(F.when(F.col("measure_value").isNull(), 1)).alias("null_values"),
        )

    def merge(stored: DataFrame) -> DataFrame:
        sums = (F.sum(c).alias(c) for c in ("rows", "late_rows", "null_values"))
        return stored.groupBy("source", "load_id", "period").agg(F.min("loaded_at").alias("loaded_at"), *sums)

    parts = _updated(spark, f"load_monitor_{late_days}", folder, out_dir, max_files_per_trigger, summarise, merge)
    return parts.groupBy("source", "load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("periods"),
        F.max("period").alias("newest_period"),
        F.min("period").alias("oldest_period"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("null_values").alias("null_values"),
    )


def overdue_reports(
    spark: SparkSession,
    folder: str,
    spec: ChartSpec = DEFAULT_SPEC,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    grace_days: int = 92,
) -> DataFrame:
    """Months that a current unit had not reported when its deadline, ``grace_days`` after the month, had passed.

    Only units that had reported an earlier month by then are expected.  An alert stands as soon as any
    load arrives after the deadline; ``arrived_at`` is filled in when the report comes after all.
    The store keeps the first arrival per unit and month, so neither order nor repeats matter.
    """
    leaf = F.col("org_type").isin(*spec.leaf_types)
    unit = F.when(leaf, code_key("org_code", spec.case_sensitive)).alias("unit_code")

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy(unit, F.last_day("period").alias("period")).agg(
            F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")
        )

    def merge(stored: DataFrame) -> DataFrame:
        return stored.groupBy("unit_code", "period").agg(
            F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at")
        )

    seen = _updated(spark, "unit_arrivals", folder, out_dir, max_files_per_trigger, summarise, merge)
    newest = utc_date(seen.agg(F.max("last_loaded_at")).scalar())
    units = current_units(load_inputs(spark, folder).hierarchy, spec)
    units = units.select(code_key("unit_code", spec.case_sensitive).alias("unit_code")).distinct()
    arrived = F.struct("period", "first_loaded_at")
    # A unit has one entry a month, so its history is a short array.
    months = seen.where("period is not null").join(units, "unit_code").groupBy("unit_code").agg(
        F.collect_list(arrived).alias("arrivals"), F.add_months(F.trunc(F.min("period"), "month"), 1).alias("start")
    )
    last = F.date_sub(newest, grace_days + 1)  # a month that ends later can't be overdue yet
    months = months.where(F.col("start") <= last).select(
        "unit_code", "arrivals", F.explode(F.sequence("start", last, F.expr("interval 1 month"))).alias("first_day")
    ).withColumn("period", F.last_day("first_day")).where(F.col("period") <= last)
    deadline = F.date_add("period", grace_days)
    own = F.filter("arrivals", lambda a: a["period"] == F.col("period"))
    earlier = F.exists("arrivals", lambda a: (a["period"] < F.col("period")) & (utc_date(a["first_loaded_at"]) <= F.col("deadline")))
    months = months.select("unit_code", "period", deadline.alias("deadline"), "arrivals", F.try_element_at(own, F.lit(1))["first_loaded_at"].alias("arrived_at"))
    late = F.col("arrived_at").isNull() | (utc_date("arrived_at") > F.col("deadline"))
    return months.where(late & earlier).select("unit_code", "period", "deadline", "arrived_at")


def chart_incremental_refresh(
    spark: SparkSession,
    folder: str,
    spec: ChartSpec = DEFAULT_SPEC,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the published chart current as feed loads arrive.

    What is kept of the feeds is the largest numerator and denominator per organisation and period,
    which repeated deliveries and out-of-order arrival cannot change.  After each batch, rates are
    computed anew for the periods that it changed, and limits for the organisations whose rates
    changed; all other rows of the chart are carried over.  When the crosswalk or the hierarchy has
    changed, everything is computed anew.
    """
    key = ("org_type", "org_code", "period")
    m, v = F.col("measure"), F.col("measure_value")

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("org_type").isin(*spec.leaf_types, spec.total_type)).groupBy(*key).agg(
            F.max(F.when(m == F.lit(spec.numerator), v)).alias("num"),
            F.max(F.when(m == F.lit(spec.denominator), v)).alias("den"),
        )

    def merge(stored: DataFrame) -> DataFrame:
        return stored.groupBy(*key).agg(F.max("num").alias("num"), F.max("den").alias("den"))

    rows = both_feeds(spark, folder, max_files_per_trigger)
    store = store_path(spark, "chart_live", folder, out_dir, spec)
    i = load_inputs(spark, folder)
    pairs_schema = summarise(rows).schema
    rates_schema = rates_from_pairs(spark.createDataFrame([], pairs_schema), i.crosswalk, i.hierarchy, spec).schema
    structure = f"{_fingerprint(i.crosswalk)}_{_fingerprint(i.hierarchy)}"
    rates_store, target = f"{store}/rates-{structure}", f"{store}/chart-{structure}"

    def refresh(number: int, periods: list[str] | None) -> None:
        former = read_store(spark, rates_store, rates_schema, periods)
        pairs = read_store(spark, store, pairs_schema, periods)
        write_periods(rates_from_pairs(pairs, i.crosswalk, i.hierarchy, spec), rates_store, number)
        rates = read_store(spark, rates_store, rates_schema)
        if not is_published(spark, target):
            publish_table(chart_from_rates(rates, spec).select(*CHART_COLUMNS), target)
            return
        now = read_store(spark, rates_store, rates_schema, periods)
        changed = now.exceptAll(former).select(*IDENTITY).distinct().toDF(*(f"_{c}" for c in IDENTITY))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in IDENTITY))
        fresh = chart_from_rates(rates.join(changed, same, "left_semi"), spec).select(*CHART_COLUMNS)
        publish_table(read_published(spark, target).join(changed, same, "left_anti").unionByName(fresh), target)

    def after_batch(number: int, periods: list[str]) -> None:
        # A new structure starts from all periods.
        refresh(number, periods if is_published(spark, target) else None)

    add_available(rows, summarise, merge, store, after_batch)
    if not is_published(spark, target):
        refresh(0, None)
    return read_published(spark, target).select(*CHART_COLUMNS)


def _fingerprint(table: DataFrame) -> str:
    """A number that changes with the rows of a table, whatever their order."""
    total = table.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{total[0]}{total[1] or 0:+}"
