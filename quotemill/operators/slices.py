"""Skew-aware range partitioning into slices small enough for a single task to sort."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize

ROWS_PER_SLICE = 500_000

_SAMPLES_PER_SLICE = 400


def _floor_to_multiple(col_name: str, width: Column) -> Column:
    return F.try_subtract(col_name, F.pmod(col_name, width))


@dataclass(frozen=True)
class Slices:
    """Ranges of the integer column `at` for each `keys` group, identified by their lower bound."""

    keys: Sequence[str]
    at: str
    length: int | None
    cuts: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        keys: Sequence[str],
        range_col: str,
        length: int | None,
        max_rows: int,
    ) -> Self:
        """Fit slice boundaries by repeatedly splitting slices estimated to exceed `max_rows`.

        Starts from buckets of `length`, or from the full range if it is None. `sample` must come
        from `sample_for_slicing` with the same `max_rows`. The sample affects only how work is
        distributed, never the results.
        """
        slices = cls(keys, range_col, length)
        sample = materialize(sample.select(*keys, range_col))
        load_factor = F.count("*") / min(max_rows, _SAMPLES_PER_SLICE)
        span = F.max(range_col).cast("double") - F.min(range_col)
        while True:
            # A slice that stays oversized contains a hot spot, so split more finely on each pass.
            num_splits = F.greatest(1.5 * load_factor, F.lit(3 ** len(slices.cuts)))
            oversized_slices = materialize(
                slices.assign(sample)
                .filter(~F.col("is_point"))
                .groupBy(*keys, "slice")
                .agg(
                    F.when(load_factor > 1, F.floor(span / num_splits) + 1).alias(
                        "width"
                    )
                )
                .dropna(subset="width")
            )
            if oversized_slices.isEmpty():
                return slices
            slices = replace(
                slices, cuts=(*slices.cuts, broadcast_if_small(oversized_slices))
            )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's `slice` and an `is_point` flag for slices split down to a single value."""
        start = (
            _floor_to_multiple(self.at, F.lit(self.length))
            if self.length
            else F.lit(-(2**63))
        )
        df = df.withColumns({"slice": start, "is_point": F.lit(False)})
        width = F.col("width")
        split_exprs = {
            "slice": F.greatest("slice", _floor_to_multiple(self.at, width)),
            "is_point": F.col("is_point") | width.eqNullSafe(1),
        }
        for oversized_slices in self.cuts:
            df = df.join(oversized_slices, [*self.keys, "slice"], "left")
            df = df.withColumns(split_exprs).drop("width")
        return df


def sample_for_slicing(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample enough rows to estimate which slices exceed `max_rows`."""
    return df.sample(min(1.0, _SAMPLES_PER_SLICE / max_rows), seed=0)
