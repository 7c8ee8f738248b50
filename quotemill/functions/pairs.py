"""Currency pair codes. A pair's price is units of its quote currency per unit of its base."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_currency(pair: Column) -> Column:
    return F.substring(pair, 1, 3)


def quote_currency(pair: Column) -> Column:
    return F.right(pair, F.lit(3))


def is_pair_code(pair: Column) -> Column:
    """Check whether the code is exactly six uppercase ASCII letters."""
    return pair.rlike(r"^[A-Z]{6}\z")


def has_distinct_currencies(pair: Column) -> Column:
    return is_pair_code(pair) & (base_currency(pair) != quote_currency(pair))


def explode_pair_sides(pair: Column) -> Column:
    """Explode each pair into two rows with `side` ('base' or 'quote'), `currency` and `other`."""
    base = base_currency(pair)
    quote = quote_currency(pair)
    sides = [
        F.struct(
            F.lit(side).alias("side"), currency.alias("currency"), other.alias("other")
        )
        for side, currency, other in (("base", base, quote), ("quote", quote, base))
    ]
    return F.inline(F.array(*sides))
