"""Statistics that Spark lacks, or whose built-in form fails on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def has_variation(value: Column) -> Column:
    """Check whether a group's values differ. Computed variance can be nonzero for equal values."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over a group; null if either column is constant."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), pearson)
