import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.operators.sampling import sample_ticks_per_file
from quotemill.sources.datasets import read_dataset
from tests.builders import make_ticks_df


def stringify_rows(rows):
    """Count rows as strings, because NaN != NaN would break direct comparison."""
    return Counter(str(row[:5]) for row in rows)


@pytest.mark.parametrize("one_in", [100, 3, 1])
def test_sample_is_exactly_stratified_by_file(spark, odd_dir, one_in):
    ticks_df = read_dataset(spark, odd_dir, "ticks")
    population = ticks_df.collect()
    sample = sample_ticks_per_file(ticks_df, one_in).collect()
    population_sizes = Counter(row[:2] for row in population)
    sample_sizes = Counter(row[:2] for row in sample)
    assert sample_sizes == {
        file: math.ceil(size / one_in) for file, size in population_sizes.items()
    }
    assert all(
        row["weight"] == population_sizes[row[:2]] / sample_sizes[row[:2]]
        for row in sample
    )
    assert stringify_rows(sample) <= stringify_rows(population)


def test_sample_depends_on_seed_but_not_on_row_order_or_tuning(spark, odd_dir):
    ticks_df = read_dataset(spark, odd_dir, "ticks")
    sample = stringify_rows(sample_ticks_per_file(ticks_df).collect())
    assert (
        stringify_rows(
            sample_ticks_per_file(ticks_df.repartition(7, F.col("bid"))).collect()
        )
        == sample
    )
    assert (
        stringify_rows(sample_ticks_per_file(ticks_df, margin=0, bin_size=2).collect())
        == sample
    )
    assert stringify_rows(sample_ticks_per_file(ticks_df, seed=43).collect()) != sample


def test_duplicate_and_invalid_rows_are_sampled_with_equal_probability(spark):
    file_rows = [(None, None, None)] * 50 + [(str(n), 1.0, 2.0) for n in range(50)]
    ticks_df = make_ticks_df(
        spark, [("AAABBB", str(ym), *row) for ym in range(400) for row in file_rows]
    )
    sample = sample_ticks_per_file(ticks_df, one_in=10).collect()
    duplicate_counts = Counter(row["ym"] for row in sample if row["tick_time"] is None)
    assert duplicate_counts.total() / len(sample) == pytest.approx(0.5, abs=0.03)
    assert len(set(duplicate_counts.values())) > 5
