"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task, which becomes a straggler when one group holds
a large share of the rows. `with_window_measures` splits such groups into slices of consecutive
rows, evaluates the window within each slice, and adjusts the result with a carry-over value
computed from one-row summaries of the other slices.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from wardhouse.functions.evaluation import pushdown_barrier
from wardhouse.operators.sizing import is_broadcastable, get_shuffle_partitions
from wardhouse.scratch import materialize

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 65_535


class WindowMeasure(NamedTuple):
    """A window function decomposed so that it can be computed slice by slice.

    `over` applies the function over a window: first to the rows of a slice, then to the summaries
    of a group's slices. `summarize` aggregates a slice's values, given their sort keys.
    `combine` merges the within-slice result with the carry-over value, which may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_measure(
    value: Column, agg_fn: Callable, combine_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, window: agg_fn(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: agg_fn(v),
        combine_fn,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the group's preceding rows, or 0 if there are none."""
    zero = lit(0)
    return _preceding_measure(
        value, F.sum, lambda a, b: coalesce(a, zero) + coalesce(b, zero)
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows in the group."""
    return sum_before(lit(1))


def min_before(value: Column) -> WindowMeasure:
    """Return a measure for the minimum non-null value in the group's preceding rows."""
    return _preceding_measure(value, F.min, least)


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null value in the group's preceding rows."""
    return _preceding_measure(value, F.max, greatest)


def _offset_measure(
    value: Column, offset_fn: Callable, summarize_fn: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
    return WindowMeasure(
        struct(value.alias("value")),
        lambda v, window: offset_fn(v).over(window),
        summarize_fn,
        lambda in_slice, carryover: coalesce(in_slice, carryover)["value"],
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's value, or null for the group's first row."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value, or null for the group's last row."""
    return _offset_measure(value, lead, min_by)


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda in_slice, carryover: coalesce(carryover, in_slice),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return group_sum(lit(1))


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and sorted by `order_by`.

    The sort is ascending with nulls first, and must have no ties within a group. Null keys form a
    group. Small inputs use a standard window. Large inputs are materialized once and shuffled once.
    """
    if is_broadcastable(df):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        no_carryover = lit(None)
        return df.withColumns(
            {
                name: m.combine(m.over(m.value, window), no_carryover)
                for name, m in measures.items()
            }
        )

    sliced = _with_slices(materialize(df, "scan"), keys, order_by)
    summaries = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy("_group", "_slice")
        .agg(
            *(
                m.summarize(m.value, struct(*order_by)).alias(name)
                for name, m in measures.items()
            )
        )
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = struct(
        *(m.over(col(name), summary_window).alias(name) for name, m in measures.items())
    )
    # There are at most two rows per boundary, so MAX_BOUNDARIES limits the broadcast size.
    carryover_df = broadcast(
        summaries.select("_group", "_slice", carryover.alias("_carried"))
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        sliced.withColumns(
            {name: m.over(m.value, slice_window) for name, m in measures.items()}
        )
        .withColumn("_group", struct(*keys))
        .join(carryover_df, ["_group", "_slice"], "left")
        .select(
            *df.columns,
            *(
                m.combine(col(name), col("_carried")[name]).alias(name)
                for name, m in measures.items()
            ),
        )
    )


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row to a slice of its group by adding `_group` and `_slice` columns.

    `_slice` counts the group's boundaries at or before the row, and is null if the group has none.
    Boundaries are randomly sampled rows, so each group is split in proportion to its size,
    regardless of its values. They affect only partitioning, and are materialized so that retried
    tasks see the same boundaries.
    """
    target_boundaries = min(
        get_shuffle_partitions(df) * BOUNDARIES_PER_PARTITION, MAX_BOUNDARIES // 2
    )
    boundary_limit = 2 * target_boundaries - 1
    keyed = df.withColumns({"_group": struct(*keys), "_position": struct(*order_by)})
    boundaries = materialize(
        keyed.select("_group", "_position")
        .sample(target_boundaries / max(df.count(), 2 * target_boundaries), seed=0)
        .limit(boundary_limit)
        .groupBy("_group")
        .agg(sort_array(collect_list("_position")).alias("_cuts")),
        "cuts",
    )
    keyed = keyed.join(broadcast(boundaries), "_group", "left")
    keyed = keyed.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
    # Unroll the binary search into one projection per step to keep it in whole-stage codegen.
    for power in reversed(range(math.ceil(math.log2(boundary_limit + 1)))):
        candidate = col("_slice") + 2**power
        reaches_boundary = get("_cuts", candidate - 1) <= col("_position")
        keyed = keyed.withColumn(
            "_slice", when(reaches_boundary, candidate).otherwise(col("_slice"))
        )
    # Block predicate pushdown: a filter expression would triple in size at each projection.
    return keyed.drop("_cuts", "_position").withColumn(
        "_slice", pushdown_barrier(col("_slice"))
    )
