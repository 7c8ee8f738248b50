"""Volatility models fitted independently to each pair's daily returns.

Spark aggregates the ticks and fits the pairs in parallel. A task holds one return per calendar day.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotemill.cluster import repartition_across_cores

_MAX_PERSISTENCE = 0.999

# Search over logit(alpha + beta) and logit(alpha / (alpha + beta)). This gives finer resolution
# near the bounds, where the GARCH likelihood of daily returns often has a narrow peak.
_SEARCH_LOW = np.array([-10.0, -14.0])
_SEARCH_HIGH = np.array(
    [np.log(_MAX_PERSISTENCE / (1 - _MAX_PERSISTENCE)) - 1e-9, 14.0]
)
_COARSE_POINTS = (43, 43)
_MAX_PEAKS = 4
_REFINEMENT_STEPS = 3


def _fit_each_pair(
    returns: DataFrame, fit: Callable[[pd.DataFrame], list[tuple]], schema: str
) -> DataFrame:
    """Apply `fit` to each pair's date-sorted returns; `schema` lists the columns after `pair`."""

    def fit_pair(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *row) for row in fit(pdf.sort_values("date"))])

    return (
        repartition_across_cores(returns, "pair", tasks_per_core=2)
        .groupBy("pair")
        .applyInPandas(fit_pair, f"pair STRING, {schema}")
    )


def _to_garch_params(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    persistence, alpha_share = np.moveaxis(1 / (1 + np.exp(-logits)), -1, 0)
    return persistence * alpha_share, persistence * (1 - alpha_share)


def garch_log_likelihood(
    sq_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log likelihood and one-step variance forecast, vectorized over the parameters."""
    target_variance = sq_returns.mean()
    omega = (1 - alpha - beta) * target_variance
    variance = np.full_like(alpha, target_variance)
    loss = np.zeros_like(alpha)
    for sq_return in sq_returns.tolist():
        loss += np.log(variance) + sq_return / variance
        variance = omega + alpha * sq_return + beta * variance
    return -loss / 2, variance


def _build_grid(
    low: np.ndarray, high: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.stack(
        np.meshgrid(*map(np.linspace, low, high, shape), indexing="ij"), axis=-1
    )


def optimize_garch_params(sq_returns: np.ndarray) -> tuple[float, float]:
    """Search a coarse grid, then refine the best local maxima, as outliers can produce several."""
    grid = _build_grid(_SEARCH_LOW, _SEARCH_HIGH, _COARSE_POINTS)
    loglik, _ = garch_log_likelihood(sq_returns, *_to_garch_params(grid))
    neighbors = np.lib.stride_tricks.sliding_window_view(
        np.pad(loglik, 1, mode="edge"), (3, 3)
    )
    is_peak = loglik >= neighbors.max(axis=(2, 3))
    peaks = grid[is_peak][np.argsort(-loglik[is_peak], kind="stable")[:_MAX_PEAKS]]

    radius = 2 * (grid[1, 1] - grid[0, 0])
    for _ in range(_REFINEMENT_STEPS):
        offsets = _build_grid(-radius, radius, (13, 13)).reshape(-1, 2)
        candidates = np.clip(peaks[:, None] + offsets, _SEARCH_LOW, _SEARCH_HIGH)
        loglik, _ = garch_log_likelihood(sq_returns, *_to_garch_params(candidates))
        peaks = candidates[np.arange(len(peaks)), loglik.argmax(axis=1)]
        radius /= 3
    return _to_garch_params(peaks[loglik.max(axis=1).argmax()])


def fit_garch(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting by maximum likelihood on percent returns.

    Returns `alpha`, `beta` and the one-day-ahead volatility forecast for each pair. Pairs with
    fewer than `min_returns` observations or only zero returns are omitted.
    """

    def fit(pdf: pd.DataFrame) -> list[tuple]:
        sq_returns = (100 * pdf["log_return"].to_numpy()) ** 2
        if len(sq_returns) < min_returns or not sq_returns.any():
            return []
        alpha, beta = optimize_garch_params(sq_returns)
        loglik, variance = garch_log_likelihood(
            sq_returns, np.array(alpha), np.array(beta)
        )
        return [(len(sq_returns), alpha, beta, float(loglik), float(np.sqrt(variance)))]

    return _fit_each_pair(
        returns,
        fit,
        "return_count BIGINT, alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE, "
        "next_volatility DOUBLE",
    )


def find_optimal_segments(
    sq_returns: np.ndarray, min_length: int
) -> list[tuple[int, int]]:
    """Return the (start, end) indices of the minimum-cost segments, using optimal partitioning.

    A segment of n values with mean m costs n * ln(m), plus a penalty of 3 * ln(count).
    """
    count = len(sq_returns)
    penalty = 3 * np.log(count)
    cost = np.full(count + 1, np.inf)
    cost[0] = 0
    last_start = np.zeros(count + 1, dtype=int)
    for end in range(min_length, count + 1):
        # Sum backwards to avoid precision loss when low volatility follows high volatility.
        lengths = np.arange(min_length, end + 1)
        means = np.cumsum(sq_returns[:end][::-1])[min_length - 1 :] / lengths
        total_costs = cost[end - lengths] + lengths * np.log(means + 1e-12) + penalty
        best_idx = total_costs.argmin()
        cost[end], last_start[end] = total_costs[best_idx], end - lengths[best_idx]

    segments, end = [], count
    while end:
        segments.append((int(last_start[end]), end))
        end = int(last_start[end])
    return segments[::-1]


def volatility_segments(returns: DataFrame, min_length: int = 20) -> DataFrame:
    """Segment each pair's returns at volatility change points, at least `min_length` rows each."""

    def fit(pdf: pd.DataFrame) -> list[tuple]:
        sq_returns = pdf["log_return"].to_numpy() ** 2
        dates = pdf["date"].tolist()
        return [
            (
                i,
                dates[start],
                dates[end - 1],
                end - start,
                np.sqrt(sq_returns[start:end].mean()),
            )
            for i, (start, end) in enumerate(
                find_optimal_segments(sq_returns, min_length), start=1
            )
        ]

    return _fit_each_pair(
        returns,
        fit,
        "segment_no INT, start_date DATE, end_date DATE, return_count BIGINT, volatility DOUBLE",
    )
