"""Enrich pairs from the currency lookup table (currency, country, code).

`country` is where a currency's interest rate is published and `code` is its map location.
They differ for a currency union, which is displayed at one of its member countries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions.pairs import base_currency, explode_pair_sides, quote_currency


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct pairs in tick or daily data."""
    return df.select("pair").distinct()


def get_default_pair(df: DataFrame) -> DataFrame:
    """Return the default chart pair (first in code point order), or no rows for empty input."""
    return distinct_pairs(df).orderBy("pair").limit(1)


def with_currencies(df: DataFrame) -> DataFrame:
    """Add the `base_currency` and `quote_currency` of each row's pair."""
    pair = F.col("pair")
    return df.withColumns(
        {"base_currency": base_currency(pair), "quote_currency": quote_currency(pair)}
    )


def with_countries(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the base and quote currency, country and map code; unmatched lookups are null."""
    enriched_df = with_currencies(df)
    columns = enriched_df.columns
    for side in ("base", "quote"):
        lookup = currencies.toDF(*(f"{side}_{column}" for column in currencies.columns))
        enriched_df = enriched_df.join(lookup, f"{side}_currency", "left")
    return enriched_df.select(
        *columns, "base_country", "quote_country", "base_code", "quote_code"
    )


def with_country_attributes(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the `currency` and map `code` of each row's country; unmatched lookups are null."""
    return df.join(currencies, "country", "left").select(
        *df.columns, "currency", "code"
    )


def explode_currencies(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct `currency` in its pair, with its `side`."""
    return df.select("*", explode_pair_sides(F.col("pair"))).filter(
        (F.col("side") == "base") | (F.col("currency") != F.col("other"))
    )


def pairs_by_country(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the pairs in `df` that contain each country's currency, with that currency's side."""
    return (
        explode_currencies(distinct_pairs(df))
        .join(currencies, "currency")
        .select("country", "currency", "code", "pair", "side")
    )


def build_picker_options(
    df: DataFrame, currencies: DataFrame, default_country: str
) -> DataFrame:
    """Build the options for the pair and country pickers, flagging the default in each."""
    pairs = materialize(distinct_pairs(df))
    pickers = [
        choices.select(
            F.lit(column).alias("picker"),
            F.col(column).alias("choice"),
            F.col(column).eqNullSafe(default).alias("is_default"),
        )
        for choices, column, default in (
            (pairs, "pair", get_default_pair(pairs).scalar()),
            (currencies, "country", default_country),
        )
    ]
    return pickers[0].unionByName(pickers[1])
