"""A seasonal ARIMA (1,0,1)(0,1,1) model for a single daily series, run inside Spark tasks.

With ``w[t] = y[t] - y[t - s]`` and ``B`` the one-day backshift operator, the model is
``(1 - ar B) w = (1 + ma B)(1 + seasonal_ma B^s) e``. It is fitted by conditional least squares
(Box and Jenkins, "Time Series Analysis", 1970). Series store only their non-zero days, and long
runs of zeros are handled in closed form, so an outlier date adds almost no cost.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialize this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = "(1,0,1)(0,1,1)"
COEFFICIENTS = ("ar", "ma", "seasonal_ma")

_MAX_COEFFICIENT = 0.98
_GRID_POINTS = 9
_N_REFINEMENTS = 6
_GRID_SHRINK_FACTOR = 2.5
_SHORT_RUN = 64


class SparseSeries(NamedTuple):
    """A sparse series of ``length`` days, indexed from 0. Missing days have the value 0."""

    values: Mapping[int, float]
    length: int

    def last(self, n_days: int) -> np.ndarray:
        """Return the last ``n_days`` values as a dense array."""
        return np.array(
            [self.values.get(t, 0) for t in range(self.length - n_days, self.length)]
        )

    def changes(self, period: int) -> list[tuple[int, float]]:
        """Return ``(day, difference)`` for each day whose seasonal difference may be non-zero."""
        value = self.values.get
        days = sorted({t + shift for t in self.values for shift in (0, period)})
        return [
            (t, value(t, 0) - value(t - period, 0))
            for t in days
            if period <= t < self.length
        ]


class _ResidualState:
    """Residual sum of squares and recent one-step residuals, vectorized over candidates."""

    def __init__(
        self, series: SparseSeries, period: int, candidates: np.ndarray
    ) -> None:
        self._ar, self._ma, self._seasonal_ma = candidates.T
        self._last_change = 0.0
        self.squared = np.zeros(len(candidates))
        self.recent = deque(np.zeros((period + 1, len(candidates))), maxlen=period + 1)
        next_day = period
        for day, diff in series.changes(period):
            self._coast(day - next_day)
            self._step(diff)
            next_day = day + 1
        self._coast(series.length - next_day)

    def _step(self, diff: float) -> None:
        recent = self.recent
        seasonal = self._seasonal_ma * (recent[1] + self._ma * recent[0])
        recent.append(
            diff - self._ar * self._last_change - self._ma * recent[-1] - seasonal
        )
        self._last_change = diff
        self.squared += np.square(recent[-1])

    def _coast(self, n_days: int) -> None:
        """Advance over zero-difference days, using transition matrix powers for long runs."""
        for _ in range(min(n_days, _SHORT_RUN)):
            self._step(0.0)
        if n_days <= _SHORT_RUN:
            return
        state = np.array(self.recent).T[:, :, None]
        transition = np.tile(np.eye(len(self.recent), k=1), (len(state), 1, 1))
        transition[:, -1, 0] -= self._seasonal_ma * self._ma
        transition[:, -1, 1] -= self._seasonal_ma
        transition[:, -1, -1] -= self._ma
        cost = transition[:, -1, :, None] * transition[:, -1, None, :]
        for bit in reversed(f"{n_days - _SHORT_RUN:b}"):
            if bit == "1":
                self.squared += (state.swapaxes(1, 2) @ cost @ state).ravel()
                state = transition @ state
            cost = cost + transition.swapaxes(1, 2) @ cost @ transition
            transition = transition @ transition
        self.recent.extend(state[:, :, 0].T)


def fit(series: SparseSeries, period: int) -> np.ndarray:
    """Estimate the least-squares coefficients with a coarse-to-fine grid search.

    The search is restricted to the stationary and invertible region, and always converges.
    """
    axis = np.linspace(-1, 1, _GRID_POINTS)
    offsets = np.stack(np.meshgrid(axis, axis, axis), axis=-1).reshape(
        -1, len(COEFFICIENTS)
    )
    offsets = offsets[
        np.argsort(np.abs(offsets).sum(axis=1), kind="stable")
    ]  # Break ties by smallest offset
    best = np.zeros(len(COEFFICIENTS))
    radius = _MAX_COEFFICIENT
    for _ in range(_N_REFINEMENTS):
        candidates = np.clip(
            best + radius * offsets, -_MAX_COEFFICIENT, _MAX_COEFFICIENT
        )
        losses = _ResidualState(series, period, candidates).squared
        best = candidates[np.isclose(losses, losses.min(), rtol=1e-12, atol=0).argmax()]
        radius /= _GRID_SHRINK_FACTOR
    return best


def predict(
    series: SparseSeries, period: int, coefficients: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return point forecasts and standard errors for the next ``horizon`` days."""
    residuals = _ResidualState(series, period, coefficients[None])
    variance = residuals.squared[0] / (series.length - period - len(coefficients))
    history = series.last(period + 1), np.ravel(residuals.recent)
    expected = _simulate_forward(*history, np.zeros(horizon), period, coefficients)
    zero_state = np.zeros(period + 1)
    unit_impulse = np.eye(horizon)[0]
    impulse_response = _simulate_forward(
        zero_state, zero_state, unit_impulse, period, coefficients
    )
    return expected, np.sqrt(variance * np.cumsum(np.square(impulse_response)))


def _simulate_forward(
    values: np.ndarray,
    residuals: np.ndarray,
    shocks: np.ndarray,
    period: int,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Simulate the model from past ``values`` and ``residuals``, given future ``shocks``."""
    ar, ma, seasonal_ma = coefficients
    y = np.concatenate([values, shocks])
    e = np.concatenate([residuals, shocks])
    for t in range(len(values), len(y)):
        noise = (
            e[t]
            + ma * e[t - 1]
            + seasonal_ma * (e[t - period] + ma * e[t - period - 1])
        )
        y[t] = y[t - period] + ar * (y[t - 1] - y[t - period - 1]) + noise
    return y[len(values) :]
