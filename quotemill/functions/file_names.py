"""Build and parse monthly feed file names, the only source of a tick's pair and month."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed names a tick file DAT_ASCII_<pair>_T_<yyyyMM>.csv.
_PREFIX = "DAT_ASCII_"
_INFIX = "_T_"
_SUFFIX = ".csv"

# Default archive name template, formatted with the pair and the month.
ARCHIVE_NAME_FORMAT = "FEED_ASCII_%s_T_T%s.zip"


def tick_file_name(pair: Column, ym: Column) -> Column:
    return F.concat(F.lit(_PREFIX), pair, F.lit(_INFIX), ym, F.lit(_SUFFIX))


def archive_name(
    pair: Column, ym: Column, name_format: str = ARCHIVE_NAME_FORMAT
) -> Column:
    return F.format_string(name_format, pair, ym)


def is_month_code(ym: Column) -> Column:
    """Check whether the code is exactly six digits."""
    return ym.rlike(r"^\d{6}\z")


def is_tick_file_name(name: Column) -> Column:
    """Check for an exact tick file name, with six uppercase letters and a six-digit month."""
    return name.rlike(rf"^{_PREFIX}[A-Z]{{6}}{_INFIX}\d{{6}}{re.escape(_SUFFIX)}\z")


def parse_tick_file_name(name: Column) -> dict[str, Column]:
    """Extract the `pair` and `ym` columns from a tick file name by position."""
    month_suffix_length = len(f"yyyyMM{_SUFFIX}")
    pair_length = F.length(name) - (len(_PREFIX) + len(_INFIX) + month_suffix_length)
    return {
        "pair": F.substring(name, len(_PREFIX) + 1, pair_length),
        "ym": F.substring(name, -month_suffix_length, len("yyyyMM")),
    }
