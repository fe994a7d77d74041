"""Time series queries: daily attack counts, autocorrelation, spikes and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.operators import bursts, geoip, levels, series
from vigilog.operators.correlogram import (
    MAX_LAG,
    select_acf,
    compute_correlogram,
    select_pacf,
)
from vigilog.operators.series import DailySeries
from vigilog.plans import learning
from vigilog.queries.lookups import range_index
from vigilog.schemas import ATTACK_TYPES
from vigilog.sources.files import join_path
from vigilog.sources.tables import load
from vigilog.workspace import new_scratch_path


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per day and type, excluding the incomplete first and last days."""
    return series.daily_counts(DailySeries.of(load(spark, data_dir, "attack_log")))


def _load_series_by_type(spark: SparkSession, data_dir: str) -> DailySeries:
    return DailySeries.of_attack_types(load(spark, data_dir, "attack_log"))


def daily_acf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute the autocorrelation of daily counts per attack type to identify seasonality."""
    return select_acf(
        compute_correlogram(_load_series_by_type(spark, data_dir), max_lag)
    )


def daily_pacf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute the partial autocorrelation of daily counts per type for model order selection."""
    return select_pacf(
        compute_correlogram(_load_series_by_type(spark, data_dir), max_lag)
    )


def _load_series_by_country(spark: SparkSession, data_dir: str) -> DailySeries:
    log = load(spark, data_dir, "attack_log")
    geolocated = geoip.locate_roles(
        log, range_index(spark, data_dir), ["source"], ["country"]
    )
    has_valid_keys = F.col("source_country").isNotNull() & F.col("attack_type").isin(
        *ATTACK_TYPES
    )
    return DailySeries.of(geolocated, by=["source_country"]).where(has_valid_keys)


def country_correlograms(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the ACF and PACF of daily counts per source country and attack type."""
    return compute_correlogram(_load_series_by_country(spark, data_dir), max_lag).drop(
        "n_days"
    )


def daily_change_points(
    spark: SparkSession, data_dir: str, penalty: float = levels.CHANGEPOINT_PENALTY
) -> DataFrame:
    """Segment each attack type's series at the change points in its daily rate."""
    return levels.detect_level_shifts(_load_series_by_type(spark, data_dir), penalty)


def country_change_points(
    spark: SparkSession, data_dir: str, penalty: float = levels.CHANGEPOINT_PENALTY
) -> DataFrame:
    """Detect change points in the daily rate per source country and attack type."""
    return levels.detect_level_shifts(_load_series_by_country(spark, data_dir), penalty)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each attack type by weekday and hour."""
    return series.build_weekday_hour_profile(load(spark, data_dir, "attack_log"))


def daily_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = series.BASELINE_DAYS,
    threshold: float = series.SPIKE_THRESHOLD,
) -> DataFrame:
    """Detect daily spikes per attack type against a trailing baseline (four weeks by default)."""
    return series.detect_daily_spikes(
        _load_series_by_type(spark, data_dir), baseline_days, threshold
    )


def source_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's records into bursts, splitting on gaps longer than 30 minutes."""
    return bursts.find_source_bursts(load(spark, data_dir, "attack_log"))


def seasonal_forecast(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Backtest a seasonal ARIMA model on the last four weeks of each attack type."""
    log = load(spark, data_dir, "attack_log")
    output_dir = tables or new_scratch_path(spark, "forecast")
    return learning.backtest_forecast(log, join_path(output_dir, "backtest")).drop(
        "model"
    )
