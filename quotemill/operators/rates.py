"""Short-term interest rates, in percent per year, by location and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import clock, prices


def normalize_rates(raw_rates: DataFrame) -> DataFrame:
    """Normalize raw rates to (location, value, date). Non-monthly periods get a null date."""
    date = clock.period_month(F.col("time_period"))
    return raw_rates.select("location", "value", date.alias("date"))


def compute_monthly_rates(rates: DataFrame) -> DataFrame:
    """Return the largest finite published value per location and `month` as `rate`."""
    is_valid = F.col("date").isNotNull() & prices.is_finite(F.col("value"))
    return (
        rates.filter(is_valid)
        .groupBy("location", F.col("date").alias("month"))
        .agg(F.max("value").alias("rate"))
    )


def currency_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the monthly `rate` for each listed currency, joined on its country."""
    return (
        compute_monthly_rates(rates)
        .withColumnRenamed("location", "country")
        .join(currencies, "country")
        .select("currency", "country", "month", "rate")
    )


def forward_fill_rates(
    rates: DataFrame, currencies: DataFrame, until: Column
) -> DataFrame:
    """Return each currency's `rate` for every `month` up to `until`, forward-filling gaps."""
    next_published_month = F.lead("month").over(
        Window.partitionBy("currency").orderBy("month")
    )
    last_month_index = F.coalesce(
        clock.month_index(next_published_month) - 1, clock.month_index(until)
    )
    extra_months = F.greatest(
        last_month_index - clock.month_index(F.col("month")), F.lit(0)
    )
    return (
        currency_rates(rates, currencies)
        .withColumn("extra_months", extra_months)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "extra_months")))
        .select("currency", F.add_months("month", "age").alias("month"), "rate")
    )


def find_rate_moves(
    rates: DataFrame, currencies: DataFrame, min_change: float = 0.25
) -> DataFrame:
    """Find months whose rate moved at least `min_change` points from the prior calendar month."""
    month_window = Window.partitionBy("currency").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    rate = F.col("rate").cast("double")
    change = F.when(is_consecutive, rate - F.lag(rate).over(month_window))
    return (
        currency_rates(rates, currencies)
        .select("currency", "country", "month", change.alias("rate_change"))
        .filter(F.abs("rate_change") >= min_change)
    )
