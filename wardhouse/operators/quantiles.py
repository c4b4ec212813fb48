"""Exact quantiles that, unlike `percentile`, avoid collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from wardhouse.operators.ordered import group_sum, with_window_measures, sum_before


def ranked_values(
    df: DataFrame, keys: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Build a histogram with one row per group and distinct `value`, including its rank range.

    Group the result by `keys` and aggregate it with `quantile`, `lower_median` or `value_count`.
    Null values are not ranked. `extra_aggs` are computed in the same aggregation, which avoids a
    second scan when a report also needs totals.
    """
    histogram = (
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(count("value").alias("_copies"), *extra_aggs)
    )
    frequency = col("_copies")
    return with_window_measures(
        histogram,
        keys,
        ["value"],
        _first_rank=sum_before(frequency),
        _values=group_sum(frequency),
    )


def _value_at_rank(rank: Column) -> Column:
    first_rank = col("_first_rank")
    return F.max(
        when((first_rank <= rank) & (rank < first_rank + col("_copies")), col("value"))
    )


def value_count() -> Column:
    """Aggregate function: return the number of non-null values."""
    return F.sum("_copies")


def quantile(fraction: float) -> Column:
    """Aggregate function: return the quantile, linearly interpolated between the nearest values."""
    rank = (col("_values") - 1) * fraction
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def lower_median() -> Column:
    """Aggregate function: return the middle value (the lower if there are two), keeping its type."""
    return _value_at_rank(floor((col("_values") - 1) / 2))
