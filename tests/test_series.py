"""Tests for correlograms (against direct solutions), spike detection and seasonal forecasts."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.helpers import make_df, make_attack_log, run_sql, to_sorted_tuples
from vigilog.models import forecast, sarima
from vigilog.operators import series
from vigilog.operators.correlogram import compute_correlogram, select_pacf
from vigilog.operators.series import DailySeries
from vigilog.queries import timeline, timeline_sql


def _make_daily_series(spark, counts):
    """Build a Malware series from daily counts, padding the log with a partial day at each end."""
    days = [
        date(2023, 1, 1) + timedelta(t)
        for t, n in enumerate([1, *counts, 1])
        for _ in range(n)
    ]
    log_df = make_attack_log(
        spark, [{"ts": f"{day} 12:00:00", "attack_type": "Malware"} for day in days]
    )
    return DailySeries.of_attack_types(log_df, ["Malware"])


def _collect_by_lag(correlogram_df, column):
    return [row[column] for row in correlogram_df.orderBy("lag_days").collect()]


def test_acf_and_pacf_match_known_values(spark):
    correlogram_df = compute_correlogram(_make_daily_series(spark, [1, 2, 3, 4, 5, 6]))
    assert _collect_by_lag(correlogram_df, "acf")[:3] == pytest.approx(
        [1, 0.5, 0.057143], abs=1e-6
    )
    assert _collect_by_lag(select_pacf(correlogram_df), "pacf") == pytest.approx(
        [1, 0.6, -0.428571], abs=1e-6
    )


def test_correlations_match_the_yule_walker_equations(spark):
    counts = np.random.default_rng(5).poisson(1.0 + np.arange(260) % 7 // 5)
    z, n = counts - counts.mean(), len(counts)
    acf = np.array([z[: n - lag] @ z[lag:] for lag in range(101)]) / (z @ z)
    r = acf * n / (n - np.arange(101))
    lags = np.abs(np.subtract.outer(range(100), range(100)))
    pacf = [1] + [
        np.linalg.solve(r[lags[:k, :k]], r[1 : k + 1])[-1] for k in range(1, 101)
    ]

    correlogram_df = compute_correlogram(_make_daily_series(spark, counts))
    assert _collect_by_lag(correlogram_df, "acf") == pytest.approx(acf, abs=1e-12)
    assert _collect_by_lag(correlogram_df, "pacf") == pytest.approx(pacf, abs=1e-9)


@pytest.mark.parametrize(
    ("counts", "pacf"),
    [
        ([3] * 8, [None] * 4),
        ([0] * 8, [None] * 4),
        ([0, 1] * 5, [1.0, -1.0, None, None, None]),
        ([2], []),
        ([], []),
    ],
    ids=["constant", "silent", "singular", "one_day", "no_days"],
)
def test_degenerate_series(spark, counts, pacf):
    correlogram_df = compute_correlogram(_make_daily_series(spark, counts))
    assert correlogram_df.count() == len(counts)
    assert _collect_by_lag(select_pacf(correlogram_df), "pacf") == pacf


def test_series_operations_scale_to_extreme_date_ranges(spark):
    days = ["0001-01-01", "2023-01-01", "2023-01-02", "9999-12-31"]
    log_df = make_attack_log(
        spark, [{"ts": f"{day} 00:00:00", "attack_type": "DDoS"} for day in days]
    )
    daily_series = DailySeries.of_attack_types(log_df, ["DDoS"])
    assert _collect_by_lag(compute_correlogram(daily_series), "acf")[
        :3
    ] == pytest.approx([1, 0.5, 0], abs=1e-5)

    agg_exprs = ("count(*)", "count(z_score)", "count_if(is_spike)")
    assert to_sorted_tuples(
        series.detect_daily_spikes(daily_series).selectExpr(*agg_exprs)
    ) == [(3_652_057, 29, 1)]
    forecast_summary_df = forecast.backtest(daily_series).selectExpr(
        "count(*)", "string(max(event_day))"
    )
    assert to_sorted_tuples(forecast_summary_df) == [(28, "9999-12-30")]


def test_spike_detection_is_independent_of_date_chunk_size(spark, monkeypatch):
    daily_series = _make_daily_series(
        spark, [int(n) for n in np.random.default_rng(1).poisson(2, 60)]
    )
    expected = to_sorted_tuples(
        series.detect_daily_spikes(daily_series, baseline_days=9)
    )
    monkeypatch.setattr(series, "_STRETCH_DAYS", 4)
    assert (
        to_sorted_tuples(series.detect_daily_spikes(daily_series, baseline_days=9))
        == expected
    )


def test_sarima_on_sparse_series_matches_zero_filled_series():
    values = {0: 3, 5: 1, 9: 4, 300: 2, 371: 6, 1500: 5}
    sparse = sarima.SparseSeries(values, 1700)
    dense = sarima.SparseSeries(dict.fromkeys(range(1700), 0) | values, 1700)
    coefficients = np.array([0.4, 0.97, -0.98])
    expected = np.array(sarima.predict(dense, 7, coefficients, 14))
    assert np.array(sarima.predict(sparse, 7, coefficients, 14)) == pytest.approx(
        expected
    )
    assert sarima.fit(sparse, 7) == pytest.approx(sarima.fit(dense, 7))


def test_large_counts_do_not_overflow_or_lose_precision(spark):
    rows = [("DDoS", t, 10**12 + t) for t in range(6)]
    counts_df = make_df(spark, "attack_type string, t int, n long", rows)
    correlogram_df = compute_correlogram(
        DailySeries(counts_df, ("attack_type",), first_day=0, n_days=6)
    )
    assert _collect_by_lag(correlogram_df, "acf")[:2] == [1.0, 0.5]


def test_spike_requires_full_baseline_window_with_nonzero_variance(spark):
    spikes_df = series.detect_daily_spikes(
        _make_daily_series(spark, [2, 2, 2, 9, 1, 2, 3, 5, 1, 2, 3, 6]), baseline_days=3
    )
    rows = spikes_df.orderBy("event_day").collect()
    assert [rows[t].z_score for t in (2, 3, 7, 11)] == [None, None, 3.0, 4.0]
    assert [t for t, row in enumerate(rows) if row.is_spike] == [11]


def test_fitting_recovers_the_coefficients_of_a_simulated_series():
    ar, ma, seasonal_ma = 0.6, 0.3, -0.5
    e = np.random.default_rng(2).normal(size=4000)
    y = np.zeros(4000)
    for t in range(8, len(y)):
        noise = (
            e[t] + ma * e[t - 1] + seasonal_ma * e[t - 7] + ma * seasonal_ma * e[t - 8]
        )
        y[t] = y[t - 7] + ar * (y[t - 1] - y[t - 8]) + noise
    simulated = sarima.SparseSeries(dict(enumerate(y)), len(y))
    coefficients = sarima.fit(simulated, 7)
    _, std_errors = sarima.predict(simulated, 7, coefficients, 2)
    assert coefficients == pytest.approx([ar, ma, seasonal_ma], abs=0.05)
    assert std_errors == pytest.approx([1, np.hypot(1, ar + ma)], rel=0.05)


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir", "large_dir"])
def test_forecasts_meet_error_and_coverage_thresholds_on_holdout(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = timeline.seasonal_forecast(spark, data_dir).collect()
    counts = {
        row[:2]: row[2] for row in run_sql(timeline_sql.DAILY_SPIKES, data_dir)[1]
    }
    holdout_start = max(day for _, day in counts) - timedelta(27)

    assert sorted(row[:2] for row in rows) == sorted(
        key for key in counts if key[1] >= holdout_start
    )
    for row in rows:
        same_weekday = holdout_start + timedelta(
            (row.event_day - holdout_start).days % 7 - 7
        )
        assert (row.actual, row.naive) == (
            counts[row[:2]],
            counts[row.attack_type, same_weekday],
        )
        assert 0 <= row.lower_95 <= row.forecast <= row.upper_95 < float("inf")
    forecast_error, naive_error = (
        sum(abs(r[column] - r.actual) for r in rows) for column in ("forecast", "naive")
    )
    assert forecast_error <= 1.5 * naive_error
    assert sum(
        row.lower_95 <= row.actual <= row.upper_95 for row in rows
    ) >= 0.75 * len(rows)


def test_holdout_counts_do_not_leak_into_training(spark):
    train_counts = list(np.random.default_rng(4).poisson(3, 56))
    zero_holdout_df, high_holdout_df = (
        forecast.backtest(_make_daily_series(spark, train_counts + [n] * 28)).drop(
            "actual"
        )
        for n in (0, 9)
    )
    assert (
        to_sorted_tuples(zero_holdout_df) == to_sorted_tuples(high_holdout_df)
        and zero_holdout_df.count() == 28
    )


def test_forecast_is_empty_for_short_series_and_constant_for_constant_series(
    spark, empty_dir
):
    assert timeline.seasonal_forecast(spark, empty_dir).isEmpty()
    assert forecast.backtest(_make_daily_series(spark, [2] * 83)).isEmpty()
    forecast_df = forecast.backtest(_make_daily_series(spark, [2] * 84))
    assert set(to_sorted_tuples(forecast_df, "lower_95", "forecast", "upper_95")) == {
        (2.0, 2.0, 2.0)
    }
