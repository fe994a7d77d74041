"""Backtests of a weekly seasonal forecast, one model per daily series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.models.sarima import COEFFICIENTS, ORDERS, SparseSeries, fit, predict
from vigilog.operators.series import DailySeries

DAYS_PER_WEEK = 7
_Z_95 = 1.959964


def backtest(
    series: DailySeries, horizon: int = 28, min_training_days: int = 56
) -> DataFrame:
    """Hold out the last ``horizon`` days of each series and forecast them from the preceding days.

    Each row has the day's ``actual`` count, the seasonal ``naive`` baseline (the same weekday of
    the last training week), the ``forecast`` with its 95% prediction interval, and the fitted
    model. Series that are too short are skipped. Each task fits whole series, which hold only one
    count per day with records.
    """
    keys = list(series.keys)
    n_training = series.n_days - horizon
    series = series.where(F.lit(n_training >= min_training_days))

    def forecast_series(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        train_pdf = pdf[pdf["t"] < n_training]
        counts = SparseSeries(dict(zip(train_pdf["t"], train_pdf["n"])), n_training)
        coefficients = fit(counts, DAYS_PER_WEEK)
        expected, std_error = predict(counts, DAYS_PER_WEEK, coefficients, horizon)
        return pd.DataFrame(
            {
                **dict(zip(keys, key)),
                "t": range(n_training, n_training + horizon),
                "naive": np.resize(counts.last(DAYS_PER_WEEK), horizon),
                "expected": expected,
                "error": std_error,
                **dict(zip(COEFFICIENTS, coefficients)),
            }
        )

    estimates_ddl = ", ".join(
        f"{name} double" for name in ("expected", "error", *COEFFICIENTS)
    )
    schema = f"{series.counts.select(*keys).schema.toDDL()}, t int, naive bigint, {estimates_ddl}"
    forecasts = series.counts.groupBy(*keys).applyInPandas(forecast_series, schema)

    expected = F.col("expected")
    margin = _Z_95 * F.col("error")
    zero = F.lit(0.0)
    return (
        series.zero_filled(since=n_training)
        .join(forecasts, [*keys, "t"])
        .select(
            *keys,
            "event_day",
            F.col("n").alias("actual"),
            "naive",
            F.greatest(expected, zero).alias("forecast"),
            F.greatest(expected - margin, zero).alias("lower_95"),
            F.greatest(expected + margin, zero).alias("upper_95"),
            F.struct(
                F.lit(f"{ORDERS}[{DAYS_PER_WEEK}]").alias("orders"), *COEFFICIENTS
            ).alias("model"),
        )
    )
