"""Row numbering and pagination of a totally ordered table, without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from wardhouse.operators.sizing import get_shuffle_partitions
from wardhouse.scratch import checkpoint

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
ROW_BITS = 33
# Spark pads part file numbers to five digits, so beyond this count file names sort out of order.
MAX_RANGES = 100_000
# A top-k plan sends offset + limit rows from every partition to a single task.
MAX_TOP_K = 10_000


def page_count(total: Column, page_size: int) -> Column:
    """Return the number of pages needed for `total` items, which is also the page of item `total`."""
    full_pages = call_function("div", total, lit(page_size))
    return full_pages + (total % page_size > 0).cast("bigint")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], alias: str = "row_no"
) -> DataFrame:
    """Sort ascending with nulls last and prepend a global, 1-based row number column.

    The sorted partitions are checkpointed and only their row counts are collected. The result stays
    sorted, so it can be written without sorting again.
    """
    sort_exprs = [asc_nulls_last(name) for name in order_by]
    if get_shuffle_partitions(df) <= MAX_RANGES:
        sorted_df = df.orderBy(*sort_exprs)
    else:
        sorted_df = df.repartitionByRange(MAX_RANGES, *sort_exprs).sortWithinPartitions(
            *sort_exprs
        )
    indexed_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_range", shiftright("_id", ROW_BITS))
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    start_rows = list(accumulate(partition_sizes.values(), initial=1))[:-1]
    partition_offsets = pa.table(
        {
            "_range": pa.array(partition_sizes.keys(), pa.int64()),
            "_start": pa.array(start_rows, pa.int64()),
        }
    )
    row_number = col("_start") + col("_id").bitwiseAND(2**ROW_BITS - 1)
    return indexed_df.join(
        broadcast(df.sparkSession.createDataFrame(partition_offsets)), "_range"
    ).select(row_number.alias(alias), *df.columns)


def paginate(
    df: DataFrame, order_by: Sequence[str], limit: int, offset: int = 0
) -> DataFrame:
    """Skip `offset` rows and return the next `limit`. The sort order must have no ties."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    if offset + limit <= MAX_TOP_K:
        return df.orderBy(*map(asc_nulls_last, order_by)).offset(offset).limit(limit)
    numbered_df = with_row_number(df, order_by, "_row")
    return numbered_df.filter(col("_row").between(offset + 1, offset + limit)).drop(
        "_row"
    )
