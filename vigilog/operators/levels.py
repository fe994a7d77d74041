"""Change point detection: find the days on which the rate of a daily series shifts.

Each series is segmented into the periods that minimise its Poisson deviance plus a penalty per
period. The exact optimum is found with PELT (Killick, Fearnhead and Eckley, 2012), a dynamic
program that prunes start points which can no longer be optimal. Series are processed in parallel.

Attacks come in bursts, so counts are overdispersed relative to Poisson. The penalty is scaled by
``dispersion``, which is estimated from first differences so that level shifts barely inflate it.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilog.operators.series import DailySeries

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGEPOINT_PENALTY = 3.0
# Costs are scaled by this factor and rounded, so that equally good segmentations tie exactly.
UNITS_PER_DEVIANCE = 2**16


def detect_level_shifts(
    series: DailySeries, penalty: float = CHANGEPOINT_PENALTY
) -> DataFrame:
    """Return one row per series and ``period``, numbered from 1, covering the full date range.

    Each period has ``first_day``, ``last_day``, ``n_days``, the record count ``n``, the daily
    ``rate`` and its ``change`` from the previous period. The penalty per period is ``penalty``
    times the dispersion times the log of the total number of days. Ties go to the earlier change
    point. A large enough spike becomes its own period.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    n_days, keys = series.n_days, series.keys

    def segment_series(
        days: pa.Array, counts: pa.Array, penalties: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False)
            for column in (days, counts, penalties)
        )
        periods = (_find_optimal_segments(*row, n_days) for row in zip(*columns))
        return pa.array(periods, pa.list_(pa.list_(pa.int64())))

    scaled_penalty = penalty * F.col("dispersion") * math.log(max(n_days, 2))
    periods = F.arrow_udf(segment_series, "array<array<long>>")(
        "days.t", "days.n", scaled_penalty
    )
    start, end, n = (F.col("bounds")[i] for i in range(3))
    rate = n / (end - start)
    window = Window.partitionBy(*keys).orderBy("place")
    return (
        _with_dispersion(series)
        .select(
            *keys, "dispersion", F.posexplode_outer(periods).alias("place", "bounds")
        )
        .select(
            *keys,
            (F.col("place") + 1).alias("period"),
            F.date_from_unix_date((start + series.first_day).cast("int")).alias(
                "first_day"
            ),
            F.date_from_unix_date((end + series.first_day - 1).cast("int")).alias(
                "last_day"
            ),
            (end - start).cast("int").alias("n_days"),
            n.alias("n"),
            rate.alias("rate"),
            (rate - F.lag(rate).over(window)).alias("change"),
            "dispersion",
        )
    )


def _with_dispersion(series: DailySeries) -> DataFrame:
    """Collect the non-empty ``days`` of each series and estimate its ``dispersion``.

    The estimate is half the mean squared first difference divided by the mean, floored at 1.
    """
    t = F.col("t")
    n = F.col("n")
    window = Window.partitionBy(*series.keys).orderBy("t")
    next_day_count = F.when(
        F.lead(t).over(window) == t + 1, F.lead(n).over(window)
    ).otherwise(0)
    sq_diff_to_next = F.when(
        t < series.n_days - 1, (n - next_day_count) ** 2
    ).otherwise(0)
    sq_diff_from_zero = F.when(
        F.lag(t, default=-1).over(window) < t - 1, n**2
    ).otherwise(0)
    variance = F.sum("steps") / (2 * max(series.n_days - 1, 1))
    ratio = F.try_divide(variance * series.n_days, F.sum(n))
    n_partitions = series.counts.sparkSession.sparkContext.defaultParallelism
    return (
        series.counts.repartition(n_partitions, *series.keys)
        .withColumn("steps", sq_diff_to_next + sq_diff_from_zero)
        .groupBy(*series.keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(t, n))).alias("days"),
            F.greatest(ratio, F.lit(1.0)).alias("dispersion"),
        )
    )


def _find_optimal_segments(
    days: np.ndarray, counts: np.ndarray, penalty: float, n_days: int
) -> list[list[int]]:
    """Return the start, exclusive end and record count of each period in the optimal segmentation.

    An optimal boundary never falls inside a run of empty days, so the runtime depends on the number
    of non-empty days, even if an outlier date extends the date range.
    """
    boundaries = np.unique(np.concatenate([[0, n_days], days, days + 1]))
    totals = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, boundaries)]
    penalty = np.rint(penalty * UNITS_PER_DEVIANCE)
    best_cost = np.zeros(len(boundaries))
    previous = np.zeros(len(boundaries), int)
    starts = np.zeros(1, int)
    for end in range(1, len(boundaries)):
        n = totals[end] - totals[starts]
        deviance = (
            -2 * n * np.log(np.maximum(n, 1) / (boundaries[end] - boundaries[starts]))
        )
        costs = best_cost[starts] + np.rint(deviance * UNITS_PER_DEVIANCE)
        best_cost[end], previous[end] = costs.min() + penalty, starts[costs.argmin()]
        tolerance = 2 + abs(best_cost[end]) * 1e-14
        starts = np.append(starts[costs <= best_cost[end] + tolerance], end)

    periods, end = [], len(boundaries) - 1
    while end:
        start = previous[end]
        periods.append(
            [
                int(boundaries[start]),
                int(boundaries[end]),
                int(totals[end] - totals[start]),
            ]
        )
        end = start
    return periods[::-1]
