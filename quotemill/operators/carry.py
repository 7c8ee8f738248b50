"""Carry analysis: daily prices joined to the interest rates of each pair's two countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions import clock, prices
from quotemill.operators.currencies import explode_currencies, with_currencies
from quotemill.operators.daily import compute_monthly_changes
from quotemill.operators.rates import (
    currency_rates,
    find_rate_moves,
    forward_fill_rates,
)


def with_rate_differential(df: DataFrame, rates_by_currency: DataFrame) -> DataFrame:
    """Add `base_rate`, `quote_rate` and their `differential` for each row's `rate_month`."""
    df = with_currencies(df)
    lookup = rates_by_currency.select("currency", "month", "rate")
    for side in ("base", "quote"):
        join_keys = [f"{side}_currency", "rate_month"]
        df = df.join(lookup.toDF(*join_keys, f"{side}_rate"), join_keys, "left")
    return df.withColumn(
        "differential", F.col("base_rate").cast("double") - F.col("quote_rate")
    )


def prices_with_rates(
    daily: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Join each daily price to the latest base and quote rates published as of that date."""
    daily = materialize(daily)
    effective_rates = forward_fill_rates(
        rates, currencies, until=daily.agg(F.max("date")).scalar()
    )
    daily_with_month = daily.withColumn("rate_month", F.trunc("date", "month"))
    return with_rate_differential(daily_with_month, effective_rates).select(
        "pair", "date", "price", "base_rate", "quote_rate", "differential"
    )


def changes_with_differential(
    daily: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Join monthly `price_change` to the prior month's rate `differential` (no forward fill)."""
    changes = compute_monthly_changes(daily).withColumn(
        "rate_month", F.add_months("month", -1)
    )
    return with_rate_differential(changes, currency_rates(rates, currencies)).select(
        "pair", "month", "price_change", "differential"
    )


def compute_carry_returns(
    daily: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Compute monthly price change plus `carry`, the net interest on holding the base currency."""
    carry = F.col("differential") / 12
    return changes_with_differential(daily, rates, currencies).select(
        "pair",
        "month",
        "price_change",
        carry.alias("carry"),
        (F.col("price_change") + carry).alias("total_change"),
    )


def compute_rate_move_responses(
    daily: DataFrame,
    rates: DataFrame,
    currencies: DataFrame,
    min_rate_change: float = 0.25,
) -> DataFrame:
    """Compute a currency's change in each pair between the months before and after a rate move.

    Prices are not required for the month of the rate move itself.
    """
    two_months_ahead = (
        Window.partitionBy("pair")
        .orderBy(clock.month_index(F.col("before")))
        .rangeBetween(2, 2)
    )
    before_after_prices = (
        daily.repartition("pair")
        .groupBy("pair", F.trunc("date", "month").alias("before"))
        .agg(F.avg("price").alias("price_before"))
        .withColumn("price_after", F.max("price_before").over(two_months_ahead))
        .dropna(subset="price_after")
        .withColumn("month", F.add_months("before", 1))
    )
    growth = prices.percent_growth(F.col("price_before"), F.col("price_after"))
    return (
        explode_currencies(before_after_prices)
        .join(
            find_rate_moves(rates, currencies, min_rate_change), ["currency", "month"]
        )
        .select(
            "country",
            "month",
            "pair",
            "rate_change",
            "price_before",
            "price_after",
            prices.apply_sign(growth, F.col("side") == "base").alias("currency_change"),
        )
    )
