"""Date and time expressions in feed time, which has no time zone or daylight saving.

Operators represent times as `millis`, the milliseconds since 1970-01-01 in feed time. This keeps
time arithmetic in integers and independent of the session time zone.

Tick timestamps (`yyyyMMdd HHmmssSSS`) are cast to one integer and split into fields arithmetically.
This is more than twice as fast as Spark's format parser and does not depend on its parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The market closes from Friday 17:00 to Sunday 17:00; 1970-01-02 was a Friday.
_FIRST_MARKET_CLOSE = DAY + 17 * HOUR
_WEEKEND_DURATION = 2 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def tick_date(text: Column) -> Column:
    """Parse the yyyyMMdd prefix of a tick timestamp, ignoring the rest; null if invalid."""
    parts = F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    return F.when(
        text.rlike(r"^(?!0000)\d{8}"), F.concat_ws("-", *parts).try_cast("date")
    )


def parse_time_digits(text: Column) -> Column:
    """Parse a tick timestamp's 17 digits for `digits_to_millis`; negative or null if malformed."""
    has_valid_format = (F.octet_length(text) == 18) & (F.instr(text, " ") == 9)
    # Prefixing a 1 makes the cast reject signs and spaces, and preserves the digit count.
    number = F.concat(F.lit("1"), F.replace(text, F.lit(" "))).try_cast("long")
    return F.when(has_valid_format, number - 10**17)


def digits_to_millis(digits: Column) -> Column:
    """Convert the output of `parse_time_digits` to `millis`; null for an invalid date or time."""

    def extract_field(length: int, trailing_digits: int) -> Column:
        return (
            F.call_function("div", digits, F.lit(10**trailing_digits)) % 10**length
        ).cast("int")

    year = extract_field(4, 13)
    month = extract_field(2, 11)
    day = extract_field(2, 9)
    hour = extract_field(2, 7)
    minute = extract_field(2, 5)
    millis_of_minute = extract_field(5, 0)
    first_of_month = F.add_months(
        F.expr("DATE '1969-12-01'"), (year - 1970) * 12 + month
    )
    date = F.date_add(first_of_month, day - 1)
    # An out-of-range month or day rolls over into a different month.
    is_valid_date = (F.month(date) == month) & (year > 0)
    is_valid_time = (hour < 24) & (minute < 60) & (millis_of_minute < MINUTE)
    millis_of_day = F.when(
        is_valid_date & is_valid_time, hour * HOUR + minute * MINUTE + millis_of_minute
    )
    return F.unix_date(date).cast("long") * DAY + millis_of_day


def period_month(text: Column) -> Column:
    """Return the first day of a `yyyy-MM` period; null for quarters, years and other formats."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d\z"), text.try_cast("date"))


def month_index(date: Column) -> Column:
    """Return an index that increments by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def time_bucket(millis: Column, bucket_millis: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `millis`."""
    return F.floor(millis / bucket_millis)


def millis_to_date(millis: Column) -> Column:
    return F.date_from_unix_date(time_bucket(millis, DAY).cast("int"))


def millis_to_hour(millis: Column) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.pmod(time_bucket(millis, HOUR), F.lit(24)).cast("int")


def millis_to_timestamp(millis: Column) -> Column:
    return F.expr(_EPOCH) + millis * F.expr("INTERVAL '0.001' SECOND")


def _fractional_millis(timestamp: Column) -> Column:
    # `timestampdiff` would convert through the session time zone; subtraction does not.
    return (timestamp - F.expr(_EPOCH)).cast("decimal(20, 6)") * SECOND


def floor_millis(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to `millis`, rounding down."""
    return F.floor(_fractional_millis(timestamp)).cast("long")


def ceil_millis(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to `millis`, rounding up."""
    return F.ceil(_fractional_millis(timestamp)).cast("long")


def to_market_millis(millis: Column) -> Column:
    """Subtract weekend closures from `millis`, so differences measure elapsed trading time."""
    since_first_close = millis - _FIRST_MARKET_CLOSE
    closed_this_week = F.least(
        F.pmod(since_first_close, F.lit(WEEK)), F.lit(_WEEKEND_DURATION)
    )
    return (
        millis
        - time_bucket(since_first_close, WEEK) * _WEEKEND_DURATION
        - closed_this_week
    )
