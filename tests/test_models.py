"""Test each model against a single-machine reference implementation."""

from datetime import date, timedelta
from functools import cache
from itertools import groupby, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.models import factors, regimes, regression, volatility
from quotemill.models.regression import TEST_START_DATE
from quotemill.queries import models
from quotemill.queries.sql import COMMON_CTES
from tests.builders import make_df
from tests.comparison import by_pair, run_duckdb_query


def make_returns_df(spark, returns_by_pair, start_date=date(2019, 10, 1)):
    rows = [
        (pair, start_date + timedelta(days=day), value)
        for pair, values in returns_by_pair.items()
        for day, value in enumerate(values)
    ]
    return make_df(spark, "pair STRING, date DATE, log_return DOUBLE", rows)


def build_regression_dataset(data_dir, lookback, feature_fn):
    """Return test keys, the design matrix (intercept first), percent returns and a train mask."""
    keys, features, targets = [], [], []
    for pair, rows in by_pair(data_dir, "log_returns", "date, log_return").items():
        values = 100 * np.array([value for _, value in rows])
        for index in range(lookback, len(rows)):
            keys.append((pair, rows[index][0]))
            features.append([1, *feature_fn(values[:index])])
            targets.append(values[index])
    train_mask = np.array([day < TEST_START_DATE for _, day in keys])
    test_keys = [key for key in keys if key[1] >= TEST_START_DATE]
    return test_keys, np.array(features), np.array(targets), train_mask


def test_move_forecast_matches_least_squares_fit(spark, data_dir):
    keys, x, returns, train_mask = build_regression_dataset(
        data_dir,
        22,
        lambda history: [np.abs(history[-days:]).mean() for days in (1, 5, 22)],
    )
    weights = np.linalg.lstsq(x[train_mask], np.abs(returns[train_mask]))[0]
    rows = sorted(models.next_day_move_forecast(spark, data_dir).collect())
    assert [row[:2] for row in rows] == keys
    expected = np.column_stack([np.abs(returns), x @ weights])[~train_mask]
    np.testing.assert_allclose([row[2:] for row in rows], expected, rtol=1e-9)


def test_direction_forecast_matches_l2_logistic_regression(spark, data_dir):
    keys, x, returns, train_mask = build_regression_dataset(
        data_dir, 3, lambda history: history[-3:]
    )
    x_train = x[train_mask]
    y_train = returns[train_mask] > 0
    weights = np.zeros(4)
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train / len(x_train) + ridge
        gradient = x_train.T @ (probs - y_train) / len(x_train) + ridge @ weights
        weights -= np.linalg.solve(hessian, gradient)

    rows = sorted(models.next_day_direction_model(spark, data_dir).collect())
    assert [row[:2] for row in rows] == keys
    assert [row["went_up"] for row in rows] == list(returns[~train_mask] > 0)
    expected = 1 / (1 + np.exp(-x[~train_mask] @ weights))
    np.testing.assert_allclose(
        [row["up_probability"] for row in rows], expected, rtol=1e-9
    )


def test_forecasts_are_null_for_degenerate_training_data(spark):
    constant_returns_df = make_returns_df(spark, {"AAABBB": [0.013] * 120})
    for forecast in (regression.move_forecast, regression.direction_forecast):
        assert {row[-1] for row in forecast(constant_returns_df).collect()} == {None}


def test_expected_spreads_match_tick_level_fit(spark, data_dir):
    ticks = run_duckdb_query(data_dir, f"{COMMON_CTES} FROM clean WHERE bid < ask").df()
    ticks["hour"] = ticks["quoted_at"].dt.hour
    design = pd.get_dummies(ticks[["pair", "hour"]], columns=["pair", "hour"]).to_numpy(
        float
    )
    train_mask = (ticks["quoted_at"] < pd.Timestamp(TEST_START_DATE)).to_numpy()
    log_spread = np.log(ticks["spread"].to_numpy())
    fitted = (
        design
        @ np.linalg.lstsq(design[train_mask], log_spread[train_mask], rcond=1e-10)[0]
    )
    expected = (
        ticks.assign(
            train_ticks=train_mask,
            expected_spread=np.exp(fitted),
            test_ticks=~train_mask,
            test_rmse=np.where(train_mask, np.nan, (log_spread - fitted) ** 2),
        )
        .groupby(["pair", "hour"], as_index=False)
        .agg(
            {
                "train_ticks": "sum",
                "expected_spread": "first",
                "test_ticks": "sum",
                "test_rmse": lambda squared_errors: squared_errors.mean() ** 0.5,
            }
        )
        .query("train_ticks > 0")
        .reset_index(drop=True)
    )
    actual = (
        models.expected_spread_model(spark, data_dir).orderBy("pair", "hour").toPandas()
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-9)


def test_factors_match_leading_covariance_eigenvectors(spark, data_dir):
    returns = run_duckdb_query(data_dir, f"{COMMON_CTES} FROM log_returns").df()
    matrix = returns.pivot(index="date", columns="pair", values="log_return").fillna(0)
    eigvals, eigvecs = np.linalg.eigh(matrix.cov())
    actual = (
        models.currency_return_factors(spark, data_dir)
        .orderBy("factor", "pair")
        .toPandas()
    )
    assert list(actual["factor"].unique()) == [1, 2, 3]
    for factor, rows in actual.groupby("factor"):
        loadings = eigvecs[:, -factor] * np.sign(max(eigvecs[:, -factor], key=abs))
        assert list(rows["pair"]) == list(matrix.columns)
        np.testing.assert_allclose(rows["loading"], loadings, atol=1e-9)
        np.testing.assert_allclose(
            rows["variance_share"], eigvals[-factor] / eigvals.sum()
        )


def test_pair_and_its_inverse_share_one_factor(spark):
    returns = [0.01, -0.03, 0.02]
    returns_df = make_returns_df(
        spark, {"AAABBB": returns, "BBBAAA": [-value for value in returns]}
    )
    assert sorted(factors.fit_return_factors(returns_df).collect()) == [
        (1, "AAABBB", pytest.approx(0.5**0.5), pytest.approx(1)),
        (1, "BBBAAA", pytest.approx(-(0.5**0.5)), pytest.approx(1)),
    ]
    assert factors.fit_return_factors(
        make_returns_df(spark, {"AAABBB": [0.0] * 5})
    ).isEmpty()


def compute_reference_garch(percent_returns, alpha, beta):
    target_variance = np.mean(percent_returns**2)
    variance, log_likelihood = target_variance, 0
    for value in percent_returns:
        log_likelihood = log_likelihood - 0.5 * (np.log(variance) + value**2 / variance)
        variance = (
            (1 - alpha - beta) * target_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def grid_search_max_likelihood(percent_returns):
    near_zero = np.geomspace(1e-6, 0.05, 40)
    axis = np.concatenate([near_zero, np.linspace(0, 0.999, 100), 0.999 - near_zero])
    alpha, beta = np.array(
        [point for point in product(axis, axis) if sum(point) <= 0.999]
    ).T
    return compute_reference_garch(percent_returns, alpha, beta)[0].max()


def test_garch_fit_is_near_optimal_for_pairs_with_enough_history(spark, data_dir):
    series = {
        pair: 100 * np.array([value for _, value in rows])
        for pair, rows in by_pair(data_dir, "log_returns", "date, log_return").items()
    }
    rows = models.garch_volatility_fit(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (pair, len(values))
        for pair, values in series.items()
        if len(values) >= 60 and values.any()
    ]
    for pair, _, alpha, beta, *metrics in rows:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert metrics == pytest.approx(
            compute_reference_garch(series[pair], alpha, beta)
        )
        assert metrics[0] >= grid_search_max_likelihood(series[pair]) - 0.05


@pytest.mark.parametrize("seed", range(12))
def test_garch_optimizer_handles_outliers_and_zero_return_runs(seed):
    rng = np.random.default_rng(seed)
    values = rng.standard_t(2 + seed % 3, 600) * np.repeat(rng.lognormal(size=6), 100)
    values[rng.integers(600, size=seed % 4)] *= 200
    values[100 : 100 + 20 * (seed % 5)] = 0
    log_likelihood, _ = compute_reference_garch(
        values, *volatility.optimize_garch_params(values**2)
    )
    assert log_likelihood >= grid_search_max_likelihood(values) - 0.05


def test_garch_optimizer_finds_low_persistence_maximum():
    rng, values = np.random.default_rng(1), [0.0]
    for _ in range(3_000):
        values.append(rng.normal(0, (0.85 + 0.15 * values[-1] ** 2) ** 0.5))
    values = np.array(values)
    log_likelihood, _ = compute_reference_garch(
        values, *volatility.optimize_garch_params(values**2)
    )
    assert log_likelihood >= grid_search_max_likelihood(values) - 0.005


def segment_cost(values, series_length):
    return len(values) * np.log(np.mean(values**2) + 1e-12) + 3 * np.log(series_length)


def brute_force_min_segmentation_cost(values):
    @cache
    def min_cost_from(start):
        ends = [*range(start + 20, len(values) - 19), len(values)]
        return min(
            segment_cost(values[start:end], len(values))
            + (min_cost_from(end) if end < len(values) else 0)
            for end in ends
        )

    return min_cost_from(0)


def test_volatility_segmentation_has_minimum_cost(spark, data_dir):
    series = by_pair(data_dir, "log_returns", "date, log_return")
    rows = sorted(models.price_regime_breaks(spark, data_dir).collect())
    for pair, segments in groupby(rows, lambda row: row["pair"]):
        days, values = zip(*series.pop(pair))
        values, start, cost = np.array(values), 0, 0
        for segment_number, row in enumerate(segments, start=1):
            end = start + row["return_count"]
            assert row[1:4] == (segment_number, days[start], days[end - 1])
            assert end - start >= min(20, len(values))
            assert row["volatility"] == pytest.approx(
                np.mean(values[start:end] ** 2) ** 0.5
            )
            start, cost = end, cost + segment_cost(values[start:end], len(values))
        assert start == len(values)
        assert cost == pytest.approx(
            brute_force_min_segmentation_cost(values), rel=0, abs=1e-6
        )
    assert not series


def compute_inertia(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def run_lloyd_kmeans(points, rng):
    centroids = rng.choice(points, 4, replace=False)
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return labels


def test_regime_clustering_of_daily_z_scores_is_near_optimal(spark, data_dir):
    daily_features = run_duckdb_query(
        data_dir,
        f"""{COMMON_CTES} SELECT pair, date, ln(count(*)) AS a, ln(1 + avg(spread)) AS s,
                            ln(1 + 10000 * (max(mid) / min(mid) - 1)) AS r
                     FROM clean GROUP BY ALL HAVING count(*) >= 2 ORDER BY pair, date""",
    ).df()

    def standardize(values):
        return (
            (values - values.mean()) / values.std(ddof=0)
            if np.ptp(values) > 1e-12
            else 0.0
        )

    per_pair = daily_features.groupby("pair")
    expected = np.column_stack(
        [per_pair[name].transform(standardize) for name in "asr"]
    )
    actual = (
        models.market_regime_clusters(spark, data_dir)
        .orderBy("pair", "date")
        .toPandas()
    )
    points = actual[list(regimes.FEATURES)].to_numpy()
    np.testing.assert_allclose(points, expected, atol=1e-9)

    mean_ranges = actual.groupby("regime")["range_z"].mean()
    assert (
        list(mean_ranges.index) == [0, 1, 2, 3] and mean_ranges.is_monotonic_increasing
    )
    rng = np.random.default_rng(0)
    best_inertia = min(
        compute_inertia(points, run_lloyd_kmeans(points, rng)) for _ in range(30)
    )
    assert compute_inertia(points, actual["regime"].to_numpy()) <= 1.03 * best_inertia


@pytest.mark.parametrize(
    ("ranges", "expected"),
    [
        ([0.5, 0.5, 0.5], [0, 0, 0]),
        ([0.0001, 0.0002, 0.0001, 3.0], [0, 1, 0, 2]),
        ([0.01, 0.011, 0.05, 0.051, 0.09, 9.0], [0, 0, 1, 1, 2, 3]),
    ],
)
def test_regime_clustering_separates_close_points(spark, ranges, expected):
    schema = "activity_z DOUBLE, spread_z DOUBLE, range_z DOUBLE"
    features_df = make_df(spark, schema, [(0, 0, value) for value in ranges])
    regime_by_range = dict(
        regimes.cluster_days(features_df).select("range_z", "regime").collect()
    )
    assert [regime_by_range[value] for value in ranges] == expected


def test_regimes_do_not_depend_on_partitioning(spark):
    points = np.random.default_rng(2).normal(size=(2_000, 3)).tolist()
    features_df = make_df(
        spark, "activity_z DOUBLE, spread_z DOUBLE, range_z DOUBLE", points
    )
    first, second = (regimes.cluster_days(features_df.repartition(n)) for n in (1, 5))
    assert sorted(first.collect()) == sorted(second.collect())


def test_regime_clustering_of_large_input_is_near_optimal_and_partition_independent(
    spark,
):
    rng = np.random.default_rng(3)
    points = (
        rng.standard_t(5, (100_000, 3))
        + 9 * np.eye(4, 3)[rng.integers(4, size=100_000)]
    )
    features_df = spark.createDataFrame(
        pa.table(dict(zip(regimes.FEATURES, points.T.copy())))
    )
    first, second = (
        regimes.cluster_days(features_df.repartition(n)).toArrow().sort_by("activity_z")
        for n in (3, 4)
    )
    assert first == second
    best_inertia = min(
        compute_inertia(points, run_lloyd_kmeans(points, rng)) for _ in range(3)
    )
    assert (
        compute_inertia(points[points[:, 0].argsort()], first["regime"].to_numpy())
        <= 1.01 * best_inertia
    )
