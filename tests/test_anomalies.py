"""Test unsupervised detection of anomalies injected into a synthetic random walk."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.models import anomalies
from quotemill.operators.ticks import clean_ticks
from quotemill.queries.models import tick_anomaly_scores
from tests.builders import make_df, tick, make_ticks_df
from tests.comparison import assert_matches_sql

NEWS_HOUR, THIN_HOUR = 14, 22


def generate_market_data(spark, start, seed):
    """Return six days of ticks, events on alternate days, and each tick's anomaly label or None."""
    rng = np.random.default_rng(seed)
    mid, ticks, labels = 1.5, [], []
    for step in range(6 * 24 * 120):
        timestamp = start + timedelta(seconds=30 * step)
        after_news = timestamp.hour == NEWS_HOUR and timestamp.day % 2 == 0
        mid *= np.exp(rng.normal(0, 2e-3 if after_news else 5e-5))
        spread = (2e-3 if timestamp.hour == THIN_HOUR else 2e-4) * rng.lognormal(0, 0.1)
        label = None if after_news or step % 97 else ("jump", "spread")[step % 2]
        quoted_mid = mid * (1.004 if label == "jump" else 1)
        half_spread = quoted_mid * spread / 2 * (10 if label == "spread" else 1)
        ticks.append(
            tick(
                "AAABBB", timestamp, quoted_mid - half_spread, quoted_mid + half_spread
            )
        )
        labels.append(label)
    events = [(start.replace(day=day, hour=NEWS_HOUR),) for day in (2, 4, 6)]
    return (
        make_ticks_df(spark, ticks),
        make_df(spark, "event_time TIMESTAMP_NTZ", events),
        labels,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    ticks, events, _ = generate_market_data(spark, datetime(2020, 1, 1), seed=1)
    return anomalies.fit_profiles(anomalies.build_minute_context(ticks, events))


def get_anomaly_reasons(ticks, events, profiles):
    scored = anomalies.score_ticks(ticks, events, profiles)
    return [
        reason for (reason,) in scored.orderBy("tick_time").select("reason").collect()
    ]


def test_detects_anomalies_in_unseen_month_without_flagging_news_or_illiquid_hours(
    spark, profiles
):
    ticks, events, labels = generate_market_data(spark, datetime(2020, 6, 1), seed=2)
    reasons = get_anomaly_reasons(ticks, events, profiles)
    true_positives = sum(
        reason == label for reason, label in zip(reasons, labels) if label
    )
    assert true_positives >= 0.98 * sum(map(bool, labels))
    assert true_positives >= 0.98 * sum(map(bool, reasons))


def test_flags_news_volatility_when_events_are_missing(spark, profiles):
    ticks, events, labels = generate_market_data(spark, datetime(2020, 6, 1), seed=2)
    assert (
        sum(map(bool, get_anomaly_reasons(ticks, events.limit(0), profiles)))
        > sum(map(bool, labels)) + 30
    )


@pytest.mark.parametrize(
    "pause",
    [timedelta(seconds=1), timedelta(minutes=1), timedelta(days=9), timedelta(days=63)],
)
def test_flags_every_frozen_tick_across_time_slots(spark, profiles, pause):
    times = [datetime(2020, 6, 1, 10) + step * pause for step in range(5)]
    frozen_ticks = [tick("AAABBB", time, 1.5, 1.5003) for time in times]
    no_events = make_df(spark, "event_time TIMESTAMP_NTZ", [])
    assert set(
        get_anomaly_reasons(make_ticks_df(spark, frozen_ticks), no_events, profiles)
    ) == {"frozen"}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_flags_nearly_all_ticks_on_constant_price_days(spark, sample_dir, size):
    data_dir = str(Path(sample_dir).with_name(size))
    n_flagged, n_ticks = (
        clean_ticks(tick_anomaly_scores(spark, data_dir))
        .groupBy("pair", F.substring("tick_time", 1, 8))
        .agg(
            F.expr("min(mid) = max(mid) AND count(DISTINCT millis) >= 5 AS stuck"),
            F.count("reason").alias("flagged"),
            F.count("*").alias("ticks"),
        )
        .where("stuck")
        .agg(F.sum("flagged"), F.sum("ticks"))
        .first()
    )
    assert n_flagged >= 0.95 * n_ticks


def test_does_not_flag_persistent_level_shift_mid_minute(spark, profiles):
    start = datetime(2020, 6, 1, 10)
    bids = [(1.5 if step < 33 else 1.53) + step * 1e-6 for step in range(66)]
    shifted_ticks = [
        tick("AAABBB", start + timedelta(seconds=10 * step), bid, bid + 0.0003)
        for step, bid in enumerate(bids)
    ]
    no_events = make_df(spark, "event_time TIMESTAMP_NTZ", [])
    assert set(
        get_anomaly_reasons(make_ticks_df(spark, shifted_ticks), no_events, profiles)
    ) == {None}


def test_every_tick_gets_one_score(spark, data_dir):
    scored = tick_anomaly_scores(spark, data_dir)
    assert_matches_sql(scored.drop("anomaly_score", "reason"), data_dir, "FROM ticks")
    scores = scored.toPandas()
    assert scores["anomaly_score"].between(0, 1).all()
    assert (scores["reason"].notna() == (scores["anomaly_score"] > 0.5)).all()
    is_malformed = (scores["tick_time"].str.len() != 18) | ~scores.eval(
        "0 < bid <= ask"
    )
    assert (scores["anomaly_score"][is_malformed] == 1).all()
