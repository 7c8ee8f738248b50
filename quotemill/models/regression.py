"""Regressions on prices, rates and spreads.

Spark aggregates the training data, so the linear systems to solve have a small, fixed size.
Models are trained on dates before `split_date` and applied to dates on or after it.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions import clock, statistics
from quotemill.operators.daily import by_date
from quotemill.operators.ticks import clean_ticks

TEST_START_DATE = date(2020, 1, 1)

_HOURS_PER_DAY = 24
_MAX_NEWTON_STEPS = 100


def _linear_predictor(
    intercept: float, weights: np.ndarray, features: list[str]
) -> Column:
    terms = (float(weight) * F.col(name) for weight, name in zip(weights, features))
    return sum(terms, F.lit(float(intercept)))


def fit_differential_regression(changes: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit per-pair OLS of monthly price change on the previous month's rate differential."""
    y = F.col("price_change")
    x = F.col("differential")
    slope = F.when(statistics.has_variation(x), F.regr_slope(y, x))
    return (
        changes.filter(x.isNotNull())
        .groupBy("pair")
        .agg(
            F.count("*").alias("months"),
            slope.alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            (statistics.correlation(x, y) ** 2).alias("r_squared"),
        )
        .filter((F.col("months") >= min_months) & F.col("slope").isNotNull())
    )


def _fit_least_squares(train_df: DataFrame, features: list[str], target: str) -> Column:
    """Fit OLS and return the prediction expression, or null if there is no unique solution."""
    columns = [*features, target]
    count, means, covariance = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in features)),
    ).first()
    if count > len(features):
        means = np.array(means)
        covariance = np.array(covariance)
        feature_cov = covariance[:, :-1]
        target_cov = covariance[:, -1]
        rank_tolerance = 1e-14 * (np.trace(feature_cov) + means[:-1] @ means[:-1])
        if np.linalg.matrix_rank(feature_cov, tol=rank_tolerance) == len(features):
            weights = np.linalg.solve(feature_cov, target_cov)
            return _linear_predictor(
                means[-1] - weights @ means[:-1], weights, features
            )
    return F.lit(None).cast("double")


def move_forecast(
    returns: DataFrame,
    split_date: date = TEST_START_DATE,
    horizons: tuple[int, ...] = (1, 5, 22),
) -> DataFrame:
    """Predict each day's absolute return, in percent, from trailing means of absolute returns.

    All pairs share one linear model with daily, weekly and monthly horizons, following the
    heterogeneous autoregressive (HAR) model of Corsi (2009).
    """
    features = {
        f"mean_{days}": F.avg("actual_move").over(by_date().rowsBetween(-days, -1))
        for days in horizons
    }
    features_df = materialize(
        returns.withColumn("actual_move", 100 * F.abs("log_return"))
        .withColumns({**features, "move_no": F.row_number().over(by_date())})
        .filter(F.col("move_no") > max(horizons))
    )
    is_training = F.col("date") < split_date
    prediction = _fit_least_squares(
        features_df.filter(is_training), list(features), "actual_move"
    )
    return features_df.filter(~is_training).select(
        "pair", "date", "actual_move", prediction.alias("predicted_move")
    )


def _fit_logistic(
    train_df: DataFrame, features: list[str], target: str, penalty: float
) -> Column:
    """Fit logistic regression and return the probability expression, or null if a class is absent.

    Each Newton iteration is one aggregation. With so few features, it converges to full precision
    in a few iterations, whereas MLlib's optimizer stops at about seven digits.
    """
    if not train_df.agg(statistics.has_variation(F.col(target))).first()[0]:
        return F.lit(None).cast("double")

    terms = ["1", *features]
    gradient_exprs = [f"avg((chance - int({target})) * {a})" for a in terms]
    hessian_exprs = [
        f"avg(chance * (1 - chance) * {a} * {b})" for a in terms for b in terms
    ]
    log_loss = (
        f"avg(log1p(exp(-abs(score))) + greatest(IF({target}, -score, score), 0))"
    )
    ridge = 2 * penalty * np.diag([0] + [1] * len(features))

    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial_weights = weights + step
        score = _linear_predictor(trial_weights[0], trial_weights[1:], features)
        probability = 1 / (1 + F.exp(-score))
        scored_df = train_df.withColumns({"score": score, "chance": probability})
        stats = np.array(
            scored_df.selectExpr(log_loss, *gradient_exprs, *hessian_exprs).first()
        )
        (loss,), gradient, hessian = np.split(stats, [1, 1 + len(terms)])
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(
            hessian.reshape(ridge.shape) + ridge, gradient + ridge @ weights
        )
        if np.abs(step).max() < 1e-11:
            return probability
    raise RuntimeError("The logistic fit did not converge.")


def direction_forecast(
    returns: DataFrame,
    split_date: date = TEST_START_DATE,
    lags: int = 3,
    penalty: float = 0.005,
) -> DataFrame:
    """Predict the probability of a daily price increase from the pair's lagged percent returns.

    All pairs share one logistic model that minimizes mean log loss plus `penalty` times the squared
    weights (L2 regularization). The probability is null unless the training set has both classes.
    """
    features = {
        f"lag_{lag}": 100 * F.lag("log_return", lag).over(by_date())
        for lag in range(1, lags + 1)
    }
    features_df = materialize(
        returns.withColumns({**features, "went_up": F.col("log_return") > 0}).dropna()
    )
    is_training = F.col("date") < split_date
    probability = _fit_logistic(
        features_df.filter(is_training), list(features), "went_up", penalty
    )
    return features_df.filter(~is_training).select(
        "pair", "date", "went_up", probability.alias("up_probability")
    )


def _weighted_pair_mean(value: Column) -> Column:
    """Average a value over each pair's hours, weighted by training tick count."""
    window = Window.partitionBy("pair")
    weight = F.col("train_ticks")
    return F.sum(weight * value).over(window) / F.sum(weight).over(window)


def _fit_hour_effects(hourly_stats: DataFrame) -> list[float]:
    """Estimate the spread model's 24 hour-of-day fixed effects.

    Demeaning within each pair eliminates the pair effects from the normal equations, leaving
    one equation per hour regardless of the number of pairs.
    """
    window = Window.partitionBy("pair")
    weight = F.col("train_ticks")
    mean = F.col("train_mean")
    equations = (
        hourly_stats.withColumn("share", weight / F.sum(weight).over(window))
        .withColumn("excess", mean - _weighted_pair_mean(mean))
        .withColumn("shares", F.collect_list(F.struct("hour", "share")).over(window))
        .select(
            "hour",
            weight,
            "excess",
            F.inline("shares").alias("other_hour", "other_share"),
        )
        .groupBy("hour", "other_hour")
        .agg(F.sum(weight * F.col("other_share")), F.sum(weight * F.col("excess")))
    )
    cross_weights = np.zeros((_HOURS_PER_DAY, _HOURS_PER_DAY))
    excess = np.zeros(_HOURS_PER_DAY)
    for hour, other_hour, cross_weight, total_excess in equations.collect():
        if hour == other_hour:
            excess[hour] = total_excess
        else:
            cross_weights[hour, other_hour] = cross_weight
    system = np.diag(cross_weights.sum(axis=1)) - cross_weights
    return np.linalg.lstsq(system, excess, rcond=1e-13)[0].tolist()


def fit_spread_model(ticks: DataFrame, split_date: date = TEST_START_DATE) -> DataFrame:
    """Fit ln(spread) = a(pair) + b(hour) on ticks before `split_date` and evaluate on the rest.

    A single scan computes the count, mean and variance per pair and hour, which are sufficient
    statistics for the fit and its test error. Ticks without a positive spread are excluded.
    """
    millis = F.col("millis")
    log_spread = F.ln("spread")
    is_training = clock.millis_to_date(millis) < split_date
    hourly_stats = materialize(
        clean_ticks(ticks.filter(F.col("bid") < F.col("ask")))
        .select(
            "pair",
            clock.millis_to_hour(millis).alias("hour"),
            F.when(is_training, log_spread).alias("train"),
            F.when(~is_training, log_spread).alias("test"),
        )
        .groupBy("pair", "hour")
        .agg(
            F.count("train").alias("train_ticks"),
            F.avg("train").alias("train_mean"),
            F.count("test").alias("test_ticks"),
            F.avg("test").alias("test_mean"),
            F.var_pop("test").alias("test_variance"),
        )
        .filter(F.col("train_ticks") > 0)
    )
    hour_effect = F.lit(_fit_hour_effects(hourly_stats))[F.col("hour")]
    pair_effect = _weighted_pair_mean(F.col("train_mean") - hour_effect)
    bias = F.col("test_mean") - F.col("fitted")
    return hourly_stats.withColumn("fitted", pair_effect + hour_effect).select(
        "pair",
        "hour",
        "train_ticks",
        F.exp("fitted").alias("expected_spread"),
        "test_ticks",
        F.sqrt(F.col("test_variance") + bias * bias).alias("test_rmse"),
    )
