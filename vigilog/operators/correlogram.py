"""Autocorrelation (ACF) and partial autocorrelation (PACF) of any number of daily series.

With ``z`` the mean-centred series of ``n`` days, let ``S(k)`` be the sum of ``z[t] * z[t + k]``.
The ACF is ``S(k) / S(0)``. The PACF is the last coefficient of the order-k Yule-Walker equations
on the adjusted estimates ``r(k) = (S(k) / (n - k)) / (S(0) / n)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.operators.series import DailySeries
from vigilog.relational.columns import total
from vigilog.relational.lookup import LookupTable

MAX_LAG = 100
_EXACT_DECIMAL_TYPE = "decimal(18, 0)"
# Correlations and residual variances below these respective thresholds are floating-point noise.
_ZERO_TOLERANCE = 1e-12
_SINGULARITY_TOLERANCE = 1e-10


def compute_correlogram(series: DailySeries, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute ``n_days``, ``n_records``, ``acf`` and ``pacf`` per series and ``lag_days``.

    The ACF and PACF are null for a constant series. The PACF is also null beyond
    :func:`max_pacf_lag` and from the first order whose equations have no unique solution.
    """
    n_days, lag = series.n_days, F.col("lag_days")
    lag_sums = _compute_lag_sums(series, min(max_lag, n_days - 1))
    sums_by_lag = F.sort_array(F.collect_list(F.struct("lag", "s")))[
        "s"
    ]  # At most max_lag + 1 items
    acf = F.transform("s", lambda s: F.try_divide(s, F.col("s")[0]))
    adjusted_acf = F.transform("acfs", lambda value, k: value * n_days / (n_days - k))
    return (
        lag_sums.groupBy(*series.keys, "n_records")
        .agg(sums_by_lag.alias("s"))
        .withColumn("acfs", acf)
        .withColumn("r", adjusted_acf)
        .withColumn(
            "pacfs", _durbin_levinson(F.col("r"), max_pacf_lag(n_days, max_lag))
        )
        .select(
            *series.keys,
            "n_records",
            "pacfs",
            F.posexplode("acfs").alias("lag_days", "acf"),
        )
        .select(
            *series.keys,
            lag,
            F.lit(n_days).alias("n_days"),
            "n_records",
            _snap_to_zero(F.col("acf")).alias("acf"),
            _snap_to_zero(F.get("pacfs", lag)).alias("pacf"),
        )
    )


def max_pacf_lag(n_days: int, max_lag: int = MAX_LAG) -> int:
    """Return the largest PACF lag to estimate, which must be below half the series length."""
    return min(max_lag, n_days // 2 - 1)


def select_acf(correlations: DataFrame) -> DataFrame:
    """Select the ACF from :func:`compute_correlogram` output."""
    return correlations.drop("n_records", "pacf")


def select_pacf(correlations: DataFrame) -> DataFrame:
    """Select the PACF from :func:`compute_correlogram` output, at lags where it is estimated."""
    is_estimated = 2 * (F.col("lag_days") + 1) <= F.col("n_days")
    return correlations.where(is_estimated).drop("n_records", "acf")


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)


def _compute_lag_sums(series: DailySeries, max_lag: int) -> DataFrame:
    """Compute ``s = n * n * S(lag)`` per series and lag.

    Expanding the centred products leaves sums over non-empty days only, so the cost does not grow
    when an outlier date extends the date range. All terms are also integers, so the sums are
    exact.
    """
    lookup = LookupTable.stored(series.counts)
    n_days = series.n_days
    t = F.col("t")
    lag = F.col("lag")
    count = F.col("n")
    n_partitions = lookup.table.sparkSession.sparkContext.defaultParallelism
    exploded_df = lookup.table.repartition(n_partitions, *series.keys).withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    )
    pairs = lookup.select(*series.keys, "t", count.alias("later")).attach(
        exploded_df, {**{key: F.col(key) for key in series.keys}, "t": t + lag}
    )

    products = total(
        count.cast(_EXACT_DECIMAL_TYPE) * F.col("later").cast(_EXACT_DECIMAL_TYPE)
    )
    # Each day appears once as the earlier and once as the later factor, except near the boundaries.
    factors = F.sum(count * ((t + lag < n_days).cast("int") + (t >= lag).cast("int")))
    n_total = F.sum(count).cast(_EXACT_DECIMAL_TYPE)
    scaled = (
        products * n_days * n_days
        - n_total * factors * n_days
        + n_total * n_total * (n_days - lag)
    )
    return pairs.groupBy(*series.keys, lag).agg(
        F.sum(count).alias("n_records"), scaled.cast("double").alias("s")
    )


def _durbin_levinson(r: Column, max_lag: int) -> Column:
    """Compute the PACF at lags 0 to ``max_lag`` from the autocorrelations ``r`` (Durbin, 1960)."""

    def make_state(phi: Column, variance: Column, pacf: Column) -> Column:
        return F.struct(
            phi.alias("phi"), variance.alias("variance"), pacf.alias("pacf")
        )

    def update_state(acc: Column, phi_kk: Column) -> Column:
        phi = F.zip_with(
            acc.phi, F.reverse(acc.phi), lambda fwd, rev: fwd - phi_kk * rev
        )
        variance = acc.variance * (1 - phi_kk * phi_kk)
        return make_state(
            F.array_append(phi, phi_kk), variance, F.array_append(acc.pacf, phi_kk)
        )

    def solve_next_order(acc: Column, r_k: Column) -> Column:
        r_reversed = F.reverse(F.slice(r, 2, F.size(acc.phi)))
        terms = F.zip_with(acc.phi, r_reversed, lambda phi, r_j: phi * r_j)
        explained = F.aggregate(
            terms, F.lit(0.0), lambda partial_sum, term: partial_sum + term
        )
        phi_kk = F.when(
            F.abs(acc.variance) > _SINGULARITY_TOLERANCE,
            (r_k - explained) / acc.variance,
        )
        # Wrap the coefficient in a single-element array so it is evaluated only once.
        return F.transform(F.array(phi_kk), lambda value: update_state(acc, value))[0]

    initial_state = make_state(
        F.array().cast("array<double>"), F.lit(1.0), F.array(r[0])
    )
    final_state = F.aggregate(
        F.slice(r, 2, max(max_lag, 0)), initial_state, solve_next_order
    )
    return F.slice(final_state.pacf, 1, max_lag + 1)
