"""Deterministic sampling of raw ticks for exploratory analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.operators.ordered import explode_copies, with_bin_offsets

_FILE_KEYS = ["pair", "ym"]
_TICK_COLUMNS = ["tick_time", "bid", "ask"]


def _with_sampling_hash(ticks: DataFrame, seed: int) -> DataFrame:
    """Add `lot`, a content hash scaled to [0, 1]. Each duplicate of a tick gets its own hash."""
    tick_counts = ticks.groupBy(*_FILE_KEYS, *_TICK_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    # xxhash64 skips nulls, so include a flag to distinguish a null bid from a null ask.
    row_hash = F.xxhash64(
        F.lit(seed), *_FILE_KEYS, *_TICK_COLUMNS, F.isnull("bid"), "copy_no"
    )
    return (
        explode_copies(tick_counts)
        .withColumn("lot", row_hash / 2.0**64 + 0.5)
        .drop("copy_no")
    )


def sample_ticks_per_file(
    ticks: DataFrame,
    one_in: int = 100,
    seed: int = 42,
    margin: float = 5,
    bin_size: int = 100_000,
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each monthly file's n ticks and add their `weight`.

    The rows with the lowest hashes are selected, so the sample is independent of input order and
    task retries. Only candidates with a hash up to `margin` standard deviations above the expected
    cutoff are ranked. If any file has too few candidates, the margin is increased. Ranking runs in
    bins of about `bin_size` rows. Neither `margin` nor `bin_size` affects which rows are sampled.
    """
    file_counts = materialize(
        ticks.groupBy(*_FILE_KEYS).agg(F.count("*").alias("size"))
    )
    sample_size = F.ceil(F.col("size") / one_in)
    expected_rank = F.col("lot") * F.col("size")
    hashed_ticks = (
        _with_sampling_hash(ticks, seed)
        .join(broadcast_if_small(file_counts), _FILE_KEYS)
        .withColumn("bin", F.floor(expected_rank / bin_size))
    )
    while True:
        cutoff = sample_size + margin * (F.sqrt(sample_size) + margin)
        candidates = materialize(hashed_ticks.filter(expected_rank <= cutoff))
        bins = with_bin_offsets(
            candidates.groupBy(*_FILE_KEYS, "bin").count(), _FILE_KEYS, "bin", "count"
        )
        if (
            file_counts.join(bins, _FILE_KEYS, "left")
            .filter(F.zeroifnull("total") < sample_size)
            .isEmpty()
        ):
            break
        margin = 2 * margin + 1

    rank_in_bin = F.row_number().over(
        Window.partitionBy(*_FILE_KEYS, "bin").orderBy("lot", *_TICK_COLUMNS)
    )
    return (
        candidates.withColumn("in_bin", rank_in_bin)
        .join(bins, [*_FILE_KEYS, "bin"])
        .filter(F.col("before") + F.col("in_bin") <= sample_size)
        .select(
            *_FILE_KEYS, *_TICK_COLUMNS, (F.col("size") / sample_size).alias("weight")
        )
    )
