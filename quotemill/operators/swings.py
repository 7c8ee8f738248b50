"""Swing point detection: the alternating peaks and troughs in a pair's full tick history.

A peak is confirmed once the mid falls below it by a threshold fraction, and a trough once the mid
rises above it by the same fraction. This is a sequential state machine per pair, but its state
converges quickly regardless of earlier history, so time segments can be scanned in parallel:

* Until a segment contains a move that reaches the threshold, only its new highs and lows can affect
  the scan, whatever the incoming state. Those rows are emitted and the rest are pruned.
* After a move that reaches the threshold both as a rise and as a fall, all incoming states have
  converged. Later swings are final, and one row with the end state replaces the remaining ticks.

The first rule alone prunes nearly all of a dense feed before the row-by-row scan: a Spark window
applies it up to each slice's first threshold move, and NumPy applies it between threshold moves.
Both rules then reduce each slice, and then each month of slices. This leaves a few price levels per
pair and month, regardless of tick count, for a final scan from the start of the pair's history.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions import clock, prices
from quotemill.operators.ordered import with_bin_offsets
from quotemill.operators.slices import ROWS_PER_SLICE
from quotemill.operators.ticks import QUOTE_ORDER, slice_window, assign_quote_slices

# Row roles. SEEKING rows record a segment's end state at the extreme being tracked, and sort
# after the TICK row of the same quote. PEAK and TROUGH rows are confirmed swing points.
TICK, SEEKING_PEAK, SEEKING_TROUGH, PEAK, TROUGH = range(5)

_SCHEMA = (
    "role INT, confirmed BIGINT, mid DOUBLE, millis BIGINT, bid FLOAT, ask FLOAT, "
    "pair STRING, stretch BIGINT"
)
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]
_ROLE, _MID, _MILLIS, _PAIR, _STRETCH = map(
    _COLUMNS.index, ("role", "mid", "millis", "pair", "stretch")
)

# The smallest segment worth pruning, and the number of rows examined per pruning step.
_MIN_ROWS_TO_PRUNE = 64
_LOOK_AHEAD = 4_096


def find_swing_candidates(
    ticks: DataFrame, threshold: float, slice_size: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the quotes in each slice that set a new high or low, or follow a threshold move."""
    mid = F.col("mid")
    high = F.col("high")
    low = F.col("low")
    prior_window, cumulative_window = (
        slice_window().rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    reaches_threshold = (mid <= (1 - threshold) * high) | (mid >= (1 + threshold) * low)
    return (
        assign_quote_slices(ticks, slice_size)
        .withColumn("mid", prices.mid(F.col("bid"), F.col("ask")))
        .withColumns(
            {
                "high": F.max(mid).over(prior_window),
                "low": F.min(mid).over(prior_window),
            }
        )
        .withColumn("has_moved", F.bool_or(reaches_threshold).over(cumulative_window))
        .where(high.isNull() | (mid > high) | (mid < low) | F.col("has_moved"))
        .select("slice", "pair", *QUOTE_ORDER, "mid")
    )


def flag_new_extremes(mids: np.ndarray, threshold: float) -> np.ndarray:
    """Return a boolean mask of mids that set a new high or low since the last threshold move."""
    keep_mask, start = np.ones(len(mids), bool), 0
    while start < len(mids):
        chunk = mids[start : start + _LOOK_AHEAD]
        highs = np.maximum.accumulate(chunk[:-1])
        lows = np.minimum.accumulate(chunk[:-1])
        reaches_threshold = (chunk[1:] <= (1 - threshold) * highs) | (
            chunk[1:] >= (1 + threshold) * lows
        )
        rows_before_move = np.append(reaches_threshold, True).argmax()
        keep_mask[start + 1 :][:rows_before_move] = (
            (chunk[1:] > highs) | (chunk[1:] < lows)
        )[:rows_before_move]
        start += rows_before_move + 1
    return keep_mask


def _prune_batch(batch: pd.DataFrame, threshold: float) -> pd.DataFrame:
    keep_mask = np.ones(len(batch), bool)
    mids = batch["mid"].to_numpy()
    is_tick = batch["role"].to_numpy() == TICK
    keys = batch[["pair", "stretch"]].assign(is_tick=is_tick)
    starts = np.flatnonzero(keys.ne(keys.shift()).any(axis=1))
    ends = np.append(starts[1:], len(batch))
    should_prune = is_tick[starts] & (ends - starts >= _MIN_ROWS_TO_PRUNE)
    for start, end in zip(starts[should_prune], ends[should_prune]):
        keep_mask[start:end] = flag_new_extremes(mids[start:end], threshold)
    return batch[keep_mask]


def _with_role(row: tuple, role: int, confirmed: int = 0) -> tuple:
    return (role, confirmed, *row[_MID:])


def reduce_segment(
    rows: Iterable[tuple], threshold: float, from_start: bool
) -> Iterator[tuple]:
    """Reduce a time-ordered segment to its unresolved candidates, confirmed swings and end state.

    Set `from_start` if no rows precede the segment; only confirmed swings are emitted then.
    """
    down_factor = 1 - threshold
    up_factor = 1 + threshold
    has_converged = from_start
    high = low = None
    for row in rows:
        role, mid = row[_ROLE], row[_MID]
        if role >= PEAK:
            yield row
        elif role != TICK:
            has_converged = True
            high, low = (row, None) if role == SEEKING_PEAK else (None, row)
        elif (is_peak := high and mid <= down_factor * high[_MID]) or (
            low and mid >= up_factor * low[_MID]
        ):
            extreme = high if is_peak else low
            high, low = (None, row) if is_peak else (row, None)
            if has_converged:
                yield _with_role(
                    extreme, PEAK if is_peak else TROUGH, confirmed=row[_MILLIS]
                )
                continue
            yield row
            lower, upper = sorted((extreme[_MID], mid))
            has_converged = lower <= down_factor * upper and upper >= up_factor * lower
            if not has_converged:
                high = low = None
        else:
            if not (high or low):
                high = low = row
            elif high and mid > high[_MID]:
                high = row
            elif low and mid < low[_MID]:
                low = row
            else:
                continue
            if not has_converged:
                yield row
    if has_converged and not from_start:
        yield (
            _with_role(high, SEEKING_PEAK) if high else _with_role(low, SEEKING_TROUGH)
        )


def _reduce_segments(
    df: DataFrame, segment_key: Column, threshold: float, from_start: bool = False
) -> DataFrame:
    """Reduce each pair's segments as sorted streams, so no segment has to fit in memory."""

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pruned_batches = (_prune_batch(batch, threshold) for batch in batches)
        rows = (
            row
            for batch in pruned_batches
            for row in batch.itertuples(index=False, name=None)
        )
        segments = groupby(rows, key=itemgetter(_PAIR, _STRETCH))
        reduced_rows = (
            row
            for _, segment in segments
            for row in reduce_segment(segment, threshold, from_start)
        )
        for chunk in batched(reduced_rows, 10_000):
            yield pd.DataFrame(chunk, columns=_COLUMNS)

    # Confirmed points pass through unchanged, so salt them by timestamp to avoid skew.
    salt = F.when(F.col("role") >= PEAK, F.col("millis"))
    return (
        df.withColumn("stretch", segment_key.cast("long"))
        .select(*_COLUMNS)
        .repartition("stretch", "pair", salt)
        .sortWithinPartitions("stretch", "pair", *QUOTE_ORDER, "role")
        .mapInPandas(reduce_partition, _SCHEMA)
    )


def find_swing_points(
    ticks: DataFrame, threshold: float = 0.01, slice_size: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find each pair's peaks and troughs confirmed by a `threshold` move, numbered in time order."""
    millis = F.col("millis")
    candidates = find_swing_candidates(ticks, threshold, slice_size).withColumns(
        {"role": F.lit(TICK), "confirmed": F.lit(0).cast("long")}
    )
    for segment_key in (F.col("slice"), clock.time_bucket(millis, 30 * clock.DAY)):
        candidates = _reduce_segments(candidates, segment_key, threshold)
    points = _reduce_segments(candidates, F.lit(0), threshold, from_start=True)
    points = materialize(
        points.withColumn("minute", clock.time_bucket(millis, clock.MINUTE))
    )

    offsets = with_bin_offsets(
        points.groupBy("pair", "minute").count(), ["pair"], "minute", "count"
    )
    rank_in_minute = F.row_number().over(
        Window.partitionBy("pair", "minute").orderBy(*QUOTE_ORDER)
    )
    return points.join(offsets, ["pair", "minute"]).select(
        "pair",
        (F.col("before") + rank_in_minute).alias("swing_no"),
        F.when(F.col("role") == PEAK, "peak").otherwise("trough").alias("kind"),
        clock.millis_to_timestamp(millis).alias("quoted_at"),
        "mid",
        clock.millis_to_timestamp(F.col("confirmed")).alias("confirmed_at"),
    )
