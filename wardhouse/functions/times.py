"""Wall-clock time arithmetic.

The sources record local timestamps without a time zone. Spark's `date_format`, `date_trunc` and
`timestampdiff` convert these through the session time zone, which shifts them around daylight
saving transitions. These expressions avoid that conversion, so results are session-independent.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_format,
    expr,
    hour,
    lit,
    lpad,
    make_dt_interval,
    trunc,
    when,
    year,
)

TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine a date and an `HH:mm:ss` string; null if either is null or the time is invalid."""
    hours, minutes, seconds = (
        time_of_day.substr(pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    since_midnight = make_dt_interval(lit(0), hours, minutes, seconds)
    is_valid = time_of_day.rlike(rf"\A{TIME_OF_DAY_PATTERN}\z")
    return when(is_valid, day.cast("timestamp_ntz") + since_midnight)


def request_time() -> Column:
    """Return the timestamp a visit was requested for, combining `dt_data` and `dt_hora`."""
    return combine_date_time(col("dt_data"), col("dt_hora"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from `start` to `end`; negative if `end` is earlier."""
    return seconds_between(start, end).cast("double") / 60


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Like `minutes_between`, but treat a negative duration as invalid and return null."""
    return when(end >= start, minutes_between(start, end))


def time_slot(moment: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `moment`."""
    since_epoch = moment - timestamp_ntz_literal(EPOCH)
    whole_slots = call_function(
        "div", since_epoch, expr(f"INTERVAL {seconds:d} SECONDS")
    )
    return when(moment < timestamp_ntz_literal(EPOCH), whole_slots - 1).otherwise(
        whole_slots
    )


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(moment))


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return a sequential month index, in which consecutive months differ by one."""
    return year(day) * 12 + F.month(day)


def month_label(day: Column) -> Column:
    """Format a date as the vaccination table's year and month, such as `2021/03`."""
    return date_format(day, "yyyy/MM")


def booking_time_text(moment: Column, corrected: bool = False) -> Column:
    """Format a booking timestamp as a string without fractional seconds.

    The visits table's legacy format uses a 12-hour clock with the month in place of the minutes:
    2021-03-09 15:47:12 becomes `2021-03-09 03:03:12`. This remains the default to keep new rows
    consistent with existing ones. Set `corrected` to get the correct `yyyy-MM-dd HH:mm:ss`.
    """
    text = moment.cast("string").substr(1, 19)
    if corrected:
        return text
    clock_hour = lpad(((hour(moment) + 11) % 12 + 1).cast("string"), 2, "0")
    day = text.substr(1, 10)
    month = text.substr(6, 2)
    seconds = text.substr(18, 2)
    return concat(day, lit(" "), clock_hour, lit(":"), month, lit(":"), seconds)
