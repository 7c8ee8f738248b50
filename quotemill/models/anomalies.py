"""Tick anomaly scores from 0 to 1, where a score above 0.5 indicates a likely feed error.

Ticks that fail validation score 1. Valid ticks are compared with a baseline profile for their pair
and hour of day, fitted on quantiles so that it is robust to the errors themselves:

* 'jump': the mid is far outside the surrounding price band, given the time that band spans;
* 'spread': the spread is far wider or narrower than usual;
* 'frozen': the tick is part of a run of stale prices, where the profile shows these are rare.

The hour after a world event has a separate profile, since real news also moves prices. Bands and
profiles are computed from per-minute aggregates, which avoids sorting the ticks by time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize, salted_left_join
from quotemill.functions import clock, prices
from quotemill.functions.statistics import sorted_array_median
from quotemill.operators.ticks import clean_ticks, defect, with_millis

POST_EVENT_PERIOD = 24

# Number of active minutes on each side of a minute in its context window.
_CONTEXT_RADIUS = 2
# A price is stale once it has been quoted at this many consecutive distinct timestamps.
_STALE_REPEAT_THRESHOLD = 4
# Weight of the prior, in minutes, when shrinking a profile towards its pair's average.
_PRIOR_MINUTES = 30
# Normalized deviation at which a tick scores 0.5.
_SCORE_MIDPOINT = 5.0
# Baseline fraction of stale minutes at which a stale tick scores 0.5.
_USUAL_STALE_RATE = 0.05
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Minimum scales for low-variance pairs: for the log spread, and for jumps in basis points.
_MIN_SPREAD_SCALE = 0.1
_MIN_JUMP_SCALE = 0.5


def _minute_bucket() -> Column:
    return clock.time_bucket(F.col("millis"), clock.MINUTE)


def _assign_overlapping_buckets(minutes: DataFrame, overlap: int) -> DataFrame:
    """Assign minutes to four-week buckets, replicating `overlap` adjacent rows on each side.

    For rows where `is_own` is true, a window partitioned by `slot` and pair that extends at most
    `overlap` rows each way gives the same result as one over the pair's full history.
    """
    minute = F.col("minute")
    own_bucket = F.col("own_slot")
    bucket_window = Window.partitionBy(own_bucket, "pair").orderBy(minute)
    lag_minute, lead_minute = (
        shift(minute, overlap).over(bucket_window) for shift in (F.lag, F.lead)
    )
    bucketed = materialize(
        minutes.withColumn(
            "own_slot", clock.time_bucket(minute * clock.MINUTE, 4 * clock.WEEK)
        ).withColumn("at_edge", lag_minute.isNull() | lead_minute.isNull())
    )
    neighbor_window = (
        Window.partitionBy("pair").orderBy(own_bucket).rowsBetween(-overlap, overlap)
    )
    buckets = bucketed.select("pair", own_bucket).distinct()
    neighbors = buckets.withColumn(
        "nearby", F.collect_list(own_bucket).over(neighbor_window)
    )
    boundary_rows = bucketed.filter("at_edge").join(neighbors, ["pair", "own_slot"])
    return (
        boundary_rows.select(
            *bucketed.columns,
            F.explode(F.array_remove("nearby", own_bucket)).alias("slot"),
        )
        .unionByName(bucketed.withColumn("slot", own_bucket))
        .select(*minutes.columns, "slot", (F.col("slot") == own_bucket).alias("is_own"))
    )


def build_minute_context(ticks: DataFrame, events: DataFrame) -> DataFrame:
    """Compute spread statistics, the profile `period` and a price band per pair and active minute.

    The band from `floor` to `ceiling` excludes the lowest and highest per-minute mids in the
    context window, so it ignores an isolated spike but spans both sides of a level shift.
    """
    event_minute = clock.time_bucket(
        clock.floor_millis(F.col("event_time")), clock.MINUTE
    )
    post_event_minutes = (
        events.select(
            F.explode(F.sequence(event_minute, event_minute + 59)).alias("minute")
        )
        .distinct()
        .withColumn("after_event", F.lit(POST_EVENT_PERIOD))
    )
    start_millis = F.col("minute") * clock.MINUTE
    by_minute = Window.partitionBy("slot", "pair").orderBy("minute")
    context_window = by_minute.rowsBetween(-_CONTEXT_RADIUS, _CONTEXT_RADIUS)
    span = F.max("open_minute").over(context_window) - F.min("open_minute").over(
        context_window
    )
    flat_price = F.when(F.col("low") == F.col("high"), F.col("low"))
    run_length = F.sum("times").over(Window.partitionBy("slot", "pair", "run_no"))
    # Bitmap for a cheap distinct timestamp count: near exact at low cardinality, never overcounts.
    time_bitmap = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash("millis"))
    )
    mids = F.col("mids")
    trim_count = (F.size(mids) > 2).cast("int")
    minute_stats = (
        clean_ticks(ticks)
        .groupBy("pair", _minute_bucket().alias("minute"))
        .agg(
            F.count("*").alias("matches"),
            F.bit_count(time_bitmap).alias("times"),
            F.avg("mid").alias("mid"),
            F.min("mid").alias("low"),
            F.max("mid").alias("high"),
            F.avg(F.log1p("spread")).alias("log_spread"),
            F.var_pop(F.log1p("spread")).alias("spread_variance"),
        )
    )
    return (
        _assign_overlapping_buckets(
            minute_stats, max(_CONTEXT_RADIUS, _STALE_REPEAT_THRESHOLD - 1)
        )
        .withColumn("open_minute", clock.to_market_millis(start_millis) / clock.MINUTE)
        .withColumns(
            {
                "mids": F.sort_array(F.collect_list("mid").over(context_window)),
                "root_minutes": F.sqrt(1 + span),
                "goes_on": (flat_price == F.lag(flat_price).over(by_minute)).eqNullSafe(
                    True
                ),
            }
        )
        .withColumn("run_no", F.count_if(~F.col("goes_on")).over(by_minute))
        .withColumn(
            "frozen", flat_price.isNotNull() & (run_length >= _STALE_REPEAT_THRESHOLD)
        )
        .filter("is_own")
        .drop("slot", "is_own", "times", "goes_on", "run_no")
        .join(broadcast_if_small(post_event_minutes), "minute", "left")
        .withColumn(
            "wander", 10_000 * F.abs(F.ln(F.col("mid") / sorted_array_median(mids)))
        )
        .withColumns(
            {"floor": mids[trim_count], "ceiling": mids[F.size(mids) - 1 - trim_count]}
        )
        .withColumn(
            "period", F.coalesce("after_event", clock.millis_to_hour(start_millis))
        )
        .drop("mid", "low", "high", "open_minute", "mids", "after_event")
    )


def fit_profiles(context: DataFrame) -> DataFrame:
    """Fit a baseline per pair and period, shrinking sparse periods towards the pair's average."""

    def quantile(value: Column, probability: float | list[float]) -> Column:
        return F.percentile_approx(value, probability, accuracy=1_000)

    quartiles = quantile(F.col("log_spread"), [0.25, 0.5, 0.75])
    between_minute_std = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    scales = {
        "jump_scale": quantile(F.col("wander") / F.col("root_minutes"), 0.9),
        "spread_scale": F.sqrt(
            between_minute_std**2 + quantile(F.col("spread_variance"), 0.5)
        ),
        "frozen_share": F.avg(F.col("frozen").cast("int")),
    }
    by_pair = Window.partitionBy("pair")
    minutes = F.col("minutes")

    def shrink_to_pair_mean(name: str) -> Column:
        pair_mean = F.sum(minutes * F.col(name)).over(by_pair) / F.sum(minutes).over(
            by_pair
        )
        return (minutes * F.col(name) + _PRIOR_MINUTES * pair_mean) / (
            minutes + _PRIOR_MINUTES
        )

    return (
        context.groupBy("pair", "period")
        .agg(
            F.count("*").alias("minutes"),
            quartiles[1].alias("usual_log_spread"),
            *(scale.alias(name) for name, scale in scales.items()),
        )
        .withColumns({name: shrink_to_pair_mean(name) for name in scales})
    )


def _deviation_score(deviations: Column) -> Column:
    odds = (deviations / _SCORE_MIDPOINT) ** 4
    return odds / (1 + odds)


def _anomaly_scores_by_reason() -> dict[str, Column]:
    """Return a score column per reason for valid ticks joined to minute context and profiles."""
    bid, ask = F.col("bid"), F.col("ask")
    log_mid = F.ln(prices.mid(bid, ask))
    outside_band_bps = 10_000 * F.greatest(
        log_mid - F.ln("ceiling"), F.ln("floor") - log_mid
    )
    # The mid can fluctuate by half the spread regardless of elapsed time.
    jump = F.greatest(outside_band_bps - F.expm1("usual_log_spread") / 2, F.lit(0))
    baseline_jump = _MIN_JUMP_SCALE + F.col("jump_scale") * F.col("root_minutes")
    spread_deviation = F.log1p(prices.spread(bid, ask)) - F.col("usual_log_spread")
    return {
        "jump": _deviation_score(jump / baseline_jump),
        "spread": _deviation_score(
            spread_deviation / F.greatest("spread_scale", F.lit(_MIN_SPREAD_SCALE))
        ),
        "frozen": F.col("frozen").cast("int")
        / (1 + F.col("frozen_share") / _USUAL_STALE_RATE),
    }


def score_ticks(
    ticks: DataFrame, events: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Add an `anomaly_score` to each tick, and a `reason` for likely errors.

    Profiles are fitted on `ticks` unless `profiles` is provided. A valid tick with no matching
    profile gets a null score.
    """
    context = materialize(build_minute_context(ticks, events))
    profiles = materialize(fit_profiles(context) if profiles is None else profiles)
    scoring_context = context.drop("wander", "log_spread", "spread_variance")
    keyed_ticks = with_millis(ticks).withColumns(
        {"minute": _minute_bucket(), "defect": defect()}
    )

    scores = _anomaly_scores_by_reason()
    max_score = F.greatest(*scores)
    reasons = (
        F.when((F.col(name) == max_score) & (max_score > 0.5), name) for name in scores
    )
    return (
        salted_left_join(
            keyed_ticks, scoring_context, ["minute", "pair"], applies=F.isnull("defect")
        )
        .join(broadcast_if_small(profiles), ["pair", "period"], "left")
        .withColumns(scores)
        .select(
            *ticks.columns,
            F.when(F.isnull("defect"), max_score).otherwise(1.0).alias("anomaly_score"),
            F.coalesce("defect", *reasons).alias("reason"),
        )
    )
