"""Changes within a history that single points inside the limits don't show."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.operators.limits import phase_of
from ratewatch.spec import IDENTITY, ChartSpec, DEFAULT_SPEC

SIGNALS = "ewma double, ewma_limit double, cusum_high double, cusum_low double, ewma_side string, cusum_side string"


def small_shifts(
    chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC, weight: float = 0.2, slack: float = 0.5, decision: float = 5.0
) -> DataFrame:
    """Weighs each chart point with those before it, by a moving average (EWMA) and by cumulative sums (CUSUM).

    ``z`` is a point's distance from its phase's centre line in units of the phase's own noise, taken
    from differences between neighbours, which a lasting shift hardly touches.  Both statistics start at
    0 in each phase and again after each signal; points without ``z`` leave them as they are.
    """
    phase = Window.partitionBy(*IDENTITY, "_phase")
    history = phase.orderBy("period")
    root = F.sqrt(F.col("pbar") * (1 - F.col("pbar")) / F.col("denominator"))
    usable = F.col("rate").isNotNull() & F.col("ucl").isNotNull() & (root > 0)
    noise = F.avg(F.abs(F.col("x") - F.col("previous"))).over(phase) / 1.128
    points = (
        chart.withColumn("_phase", phase_of("period", spec.cutoff))
        .select(*IDENTITY, "_phase", "period", F.when(usable, (F.col("rate") - F.col("pbar")) / root).alias("x"))
        .withColumn("previous", F.last("x", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("noise", noise)
        .select(
            *IDENTITY, "_phase", "period", F.when(F.col("noise") >= 1e-9, F.col("x") / F.col("noise")).alias("z"),
            (F.row_number().over(history) == 1).alias("_starts"),
        )
        .sortWithinPartitions(*IDENTITY, "_phase", "period")  # the windows have left them in this order
    )

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ewma = high = low = 0.0
        seen = 0
        for batch in batches:
            rows = []
            for z, starts in zip(batch.column("z").to_pylist(), batch.column("_starts").to_pylist()):
                if starts:
                    ewma = high = low = 0.0
                    seen = 0
                if z is not None:
                    ewma = weight * z + (1 - weight) * ewma
                    seen += 1
                    high, low = max(0.0, high + z - slack), max(0.0, low - z - slack)
                limit = 3 * math.sqrt(weight / (2 - weight) * (1 - (1 - weight) ** (2 * seen)))
                ewma_side = "above" if ewma > limit else "below" if ewma < -limit else None
                cusum_side = "above" if high > decision else "below" if low > decision else None
                rows.append((ewma, limit, high, low, ewma_side, cusum_side))
                if ewma_side:
                    ewma, seen = 0.0, 0
                if cusum_side:
                    high = low = 0.0
            made = zip(*rows) if rows else [[]] * 6
            kinds = [pa.float64()] * 4 + [pa.string()] * 2
            columns = [batch.column(c) for c in (*IDENTITY, "period", "z")] + [pa.array(c, k) for c, k in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[*IDENTITY, "period", "z", *(c.split()[0] for c in SIGNALS.split(", "))])

    identity = ", ".join(f"{c} string" for c in IDENTITY)
    return points.mapInArrow(follow, f"{identity}, period date, z double, {SIGNALS}")


def best_phases(numerator: np.ndarray, denominator: np.ndarray, least_points: int = 8, penalty: float = 3.0) -> list[int]:
    """Where the phases of one history start: the partition with the least total cost.

    A phase costs the squared distances of its rates from its centre line, weighted by denominator, and
    a fixed amount that rises with the history's own noise.  Of partitions that cost the same within a
    relative 1e-9, the one with the fewest phases counts, then the one with the earliest next phase.
    """
    n, rate = len(numerator), numerator / denominator
    if n < 2 * least_points:
        return [0]
    noise = np.mean(np.diff(rate) ** 2 / (1 / denominator[1:] + 1 / denominator[:-1]))
    if not noise >= 1e-12:
        return [0]
    # Sums about the common rate, so that little is lost when large numbers are subtracted.
    apart = rate - numerator.sum() / denominator.sum()
    sums = [np.concatenate(([0], np.cumsum(denominator * apart**k))) for k in range(3)]
    d, first, second = (s[None, :] - s[:, None] for s in sums)  # from row i up to row j
    allowed = np.subtract.outer(np.arange(n + 1), np.arange(n + 1)) <= -least_points
    with np.errstate(invalid="ignore", divide="ignore"):
        cost = np.where(allowed, np.maximum(second - first**2 / d, 0) + penalty * math.log(n) * noise, np.inf)
    # rest[k][i]: the least cost of the rows from i on in k + 1 phases.
    rest = [cost[:, n]]
    while len(rest) < n // least_points:
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    most = min(r[0] for r in rest) * (1 + 1e-9)
    more = next(k for k, r in enumerate(rest) if r[0] <= most)
    starts, spent = [0], 0.0
    for k in range(more - 1, -1, -1):
        total = spent + cost[starts[-1]] + rest[k]
        start = int(np.argmax(total <= max(most, total.min())))
        spent += cost[starts[-1], start]
        starts.append(start)
    return starts


def multiple_phases(chart: DataFrame) -> DataFrame:
    """Each identity's history in as many phases as it supports, each with its own centre line.

    One identity has a row per period, so its history fits into one task.
    """
    points = chart.where(F.col("numerator").isNotNull() & (F.col("denominator") > 0))
    columns = [*IDENTITY, "period", "numerator", "denominator"]

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("period")
        starts = best_phases(table.column("numerator").to_numpy(), table.column("denominator").to_numpy())
        phase = np.searchsorted(starts, np.arange(len(table)), side="right")
        return table.append_column("phase", pa.array(phase.astype(np.int32)))

    identity = ", ".join(f"{c} string" for c in IDENTITY)
    divided = points.select(*columns).groupBy(*IDENTITY).applyInArrow(
        divide, f"{identity}, period date, numerator double, denominator double, phase int"
    )
    phases = divided.groupBy(*IDENTITY, "phase").agg(
        F.min("period").alias("start_period"), F.max("period").alias("end_period"), F.count("*").alias("points"),
        F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator"),
    ).withColumn("pbar", F.col("numerator") / F.col("denominator"))
    change = F.col("pbar") - F.lag("pbar").over(Window.partitionBy(*IDENTITY).orderBy("phase"))
    return phases.withColumn("change", change)
