"""Backtests of interest rate strategies: forward hedges and a carry portfolio.

Both use the output of `compute_daily_quotes`, buy at the ask, sell at the bid, and rely only on
the previous month's interest rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import prices
from quotemill.operators.carry import with_rate_differential
from quotemill.operators.daily import by_date
from quotemill.operators.rates import currency_rates


def _forward_fill_quotes(quotes: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill each daily `quote` over missing dates for up to `max_age_days`."""
    day_before_next = F.date_sub(F.lead("date").over(by_date()), 1)
    return (
        quotes.withColumn(
            "until", F.least(day_before_next, F.date_add("date", max_age_days))
        )
        .withColumn("date", F.explode(F.sequence("date", "until")))
        .select("pair", "date", F.struct("bid", "ask").alias("quote"))
    )


def evaluate_forward_hedges(
    probes: DataFrame,
    quotes: DataFrame,
    rates: DataFrame,
    currencies: DataFrame,
    tenor_months: int = 3,
    max_age_days: int = 7,
) -> DataFrame:
    """Price a forward of `tenor_months` for each probe and compare it with an unhedged trade.

    The forward price is the spot price accrued at the quote currency's rate and discounted at the
    base currency's. `hedge_gain` is the saving on the probe's amount against the spot price on
    `due_date`, in quote currency. Quotes may be up to `max_age_days` old. Probes are deduplicated,
    and an output is null if any of its inputs is missing.
    """
    filled_quotes = broadcast_if_small(
        materialize(_forward_fill_quotes(quotes, max_age_days))
    )
    interest_rates = broadcast_if_small(materialize(currency_rates(rates, currencies)))
    spot_date = F.col("probe_time").cast("date")
    amount = F.col("amount")
    trades = probes.select(
        "probe_id",
        "pair",
        "amount",
        spot_date.alias("spot_date"),
        F.add_months(spot_date, tenor_months).alias("due_date"),
        F.add_months(F.trunc(spot_date, "month"), -1).alias("rate_month"),
    ).distinct()
    for leg in ("spot", "due"):
        join_keys = ["pair", f"{leg}_date"]
        trades = trades.join(filled_quotes.toDF(*join_keys, leg), join_keys, "left")

    def execution_price(leg: str) -> Column:
        is_buy = (amount > 0) & ~F.isnan(amount)
        return F.when(is_buy, F.col(leg)["ask"]).otherwise(F.col(leg)["bid"])

    def growth_factor(side: str) -> Column:
        return 1 + F.col(f"{side}_rate").cast("double") / (100 * 12 / tenor_months)

    forward_price = F.try_divide(
        execution_price("spot") * growth_factor("quote"), growth_factor("base")
    )
    return with_rate_differential(trades, interest_rates).select(
        "probe_id",
        "due_date",
        execution_price("spot").alias("spot_price"),
        forward_price.alias("forward_price"),
        execution_price("due").alias("due_price"),
        (amount * (execution_price("due") - forward_price) + 0.0).alias("hedge_gain"),
    )


def build_carry_positions(
    quotes: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Build monthly carry positions with their rank (`place`) and percent return (`earning`).

    Pairs with a nonzero rate differential are ranked by its absolute value, descending. A position
    is long the higher-yielding currency from the previous month's last quoted day to this month's.
    Its return is a twelfth of the absolute differential plus the price return, or only the interest
    in a month without quotes. Months after the latest quote are excluded.
    """
    monthly_closes = materialize(
        quotes.groupBy("pair", F.trunc("date", "month").alias("month")).agg(
            F.max_by(F.struct("bid", "ask"), "date").alias("closed")
        )
    )
    entry_quotes = (
        monthly_closes.toDF("pair", "rate_month", "opened")
        .withColumn("month", F.add_months("rate_month", 1))
        .filter(F.col("month") <= monthly_closes.agg(F.max("month")).scalar())
    )
    rate_diff = F.col("differential")
    long_return = prices.percent_growth(F.col("opened.ask"), F.col("closed.bid"))
    short_return = -prices.percent_growth(F.col("opened.bid"), F.col("closed.ask"))
    price_return = F.coalesce(
        F.when(rate_diff > 0, long_return).otherwise(short_return), F.lit(0.0)
    )
    rank_window = Window.partitionBy("month").orderBy(F.abs(rate_diff).desc(), "pair")
    return (
        with_rate_differential(entry_quotes, currency_rates(rates, currencies))
        .filter(rate_diff != 0)
        .join(monthly_closes, ["pair", "month"], "left")
        .select(
            "month",
            "pair",
            F.row_number().over(rank_window).alias("place"),
            (F.abs(rate_diff) / 12 + price_return).alias("earning"),
        )
    )


def backtest(positions: DataFrame, sizes: Sequence[int] = (5,)) -> DataFrame:
    """Compute the `pairs`, mean `percent_return` and `equity` per portfolio `size` and month.

    A portfolio equally weights each month's top `size` positions from `build_carry_positions`.
    Equity starts at 100 and compounds over the portfolio's rows (at most one per calendar month).
    """
    cumulative_window = Window.partitionBy("size").orderBy("month")
    return (
        positions.withColumn("size", F.explode(F.lit(sorted(set(sizes)))))
        .filter(F.col("place") <= F.col("size"))
        .groupBy("size", "month")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "pair")))["pair"].alias(
                "pairs"
            ),
            F.avg("earning").alias("percent_return"),
        )
        .withColumn(
            "equity",
            100 * F.product(1 + F.col("percent_return") / 100).over(cumulative_window),
        )
    )
