"""Helpers for parsing individual CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Standard CSV escapes a quote by doubling it and treats spaces as part of the field.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unterminated quoted field extends to the end of the line.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+'

# Spark's cast alone would also accept Java literals such as 1.5f and 0x1p1.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|(?i:infinity|inf|nan)) *+\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_min_fields(line: Column, count: int) -> Column:
    """Check whether the line has at least `count` fields, including empty ones."""
    return line.rlike(f"^(?:{_FIELD_PATTERN},){{{count - 1}}}")


def first_field(line: Column) -> Column:
    """Return the text before the first comma, unquoted. Much cheaper than a full parse."""
    field = F.substring_index(line, ",", 1)
    return F.when(
        field.like('"%"'), F.substring(field, 2, F.length(field) - 2)
    ).otherwise(field)


def leading_fields(line: Column, count: int) -> Column:
    """Return an array starting with the first `count` fields, unquoted. The rest is not parsed."""

    def extract_field(position: int) -> Column:
        field = F.regexp_extract(
            line, f"^(?:{_FIELD_PATTERN},){{{position}}}({_FIELD_PATTERN})", 1
        )
        content = F.regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quote_aware_fields = F.array(*map(extract_field, range(count)))
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", count + 1)
    )


def parse_fields(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse `line_text` by position into the string and numeric columns of `schema`.

    Missing fields, empty fields and invalid numbers become null. Any extra fields are ignored.
    """
    columns = {}
    for position, field in enumerate(StructType.fromDDL(schema)):
        text = F.get("fields", position)
        is_valid = (
            text != ""
            if field.dataType == StringType()
            else text.rlike(_NUMBER_PATTERN)
        )
        columns[field.name] = F.when(is_valid, text.try_cast(field.dataType))
    fields = leading_fields(F.col("line_text"), len(columns))
    return lines_df.withColumn("fields", fields).withColumns(columns).drop("fields")
