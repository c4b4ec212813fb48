"""Compute daily queue backlogs from item open and close dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    stack,
    when,
)


def daily_backlog(
    df: DataFrame,
    keys: Sequence[str],
    opened_on: Column,
    closed_on: Column,
    start: date,
    end: date,
) -> DataFrame:
    """Count `opened`, `closed` and `backlog` items per queue and `backlog_date`, `start` to `end`.

    `keys` identify a queue. `opened_on` and `closed_on` are dates. An item with a null `closed_on`
    stays open, and a close date before the open date is clamped to it. Items still open from before
    `start` count toward the `backlog`. The running sum covers one row per queue and day, regardless
    of the number of items or how long they stay open.
    """
    closed_on = when(closed_on.isNotNull(), greatest(opened_on, closed_on))
    day, one, zero = col("day"), lit(1), lit(0)
    # The third event is a no-op that extends every queue's date range back to `start`.
    events = stack(
        lit(3), opened_on, one, zero, closed_on, zero, one, lit(start), zero, zero
    )
    queue_window = Window.partitionBy(*keys).orderBy("day")
    fill_until = coalesce(date_sub(lead(day).over(queue_window), 1), lit(end))
    is_event_day = col("backlog_date") == day
    return (
        df.filter(opened_on.isNotNull())
        .select(*keys, events.alias("day", "opened", "closed"))
        .filter(day <= end)
        .groupBy(*keys, "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumns(
            {
                "backlog": F.sum(col("opened") - col("closed")).over(queue_window),
                "quiet_until": fill_until,
            }
        )
        .filter(day >= start)
        .withColumn("backlog_date", explode(sequence(day, col("quiet_until"))))
        .select(
            *keys,
            "backlog_date",
            when(is_event_day, col("opened")).otherwise(0).alias("opened"),
            when(is_event_day, col("closed")).otherwise(0).alias("closed"),
            "backlog",
        )
    )
