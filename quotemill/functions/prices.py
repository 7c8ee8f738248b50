"""Price arithmetic. Prices are stored as 32-bit floats and cast to double for calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Check whether the value is finite and positive. Nulls propagate."""
    return (value > 0) & (value < math.inf)


def is_valid_quote(bid: Column, ask: Column) -> Column:
    """Check whether bid and ask are valid prices and the bid does not exceed the ask."""
    return (bid > 0) & (bid <= ask) & (ask < math.inf)


def mid(bid: Column, ask: Column) -> Column:
    return (bid.cast("double") + ask.cast("double")) / 2


def mid_price(quote: Column) -> Column:
    """Return the mid price of a struct with `bid` and `ask` fields."""
    return mid(quote["bid"], quote["ask"])


def spread(bid: Column, ask: Column) -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    return F.try_divide(
        10_000 * (ask.cast("double") - bid.cast("double")), mid(bid, ask)
    )


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change between two unfiltered means; null if `start` is zero."""
    return F.try_divide(100 * (end - start), start)


def percent_growth(start: Column, end: Column) -> Column:
    """Return the percent change between two positive prices. Equal ratios give equal results."""
    return 100 * (end / start - 1)


def apply_sign(change: Column, keep_sign: Column) -> Column:
    """Negate `change` unless `keep_sign` is true. Adding zero normalizes -0.0 to 0.0."""
    return F.when(keep_sign, change).otherwise(-change) + 0.0
