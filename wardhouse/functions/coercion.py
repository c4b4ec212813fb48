"""Strict casts from strings. Invalid input returns null instead of being coerced or raising.

Spark's built-in casts are too lenient: they trim whitespace and accept `1.0`, `yes` or a bare date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardhouse.functions.times import TIME_OF_DAY_PATTERN


def strict_integer(text: Column) -> Column:
    """Parse a bigint, accepting only an optional minus sign followed by up to 18 digits."""
    return when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def strict_time(text: Column) -> Column:
    """Parse a timestamp, accepting only valid `yyyy-MM-dd HH:mm:ss` values in years 1 to 9999."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} " + TIME_OF_DAY_PATTERN + r"\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def strict_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings `true` and `false`."""
    return when(text.isin("true", "false"), text == "true")
