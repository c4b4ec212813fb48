"""Size checks for choosing between a plan for small inputs and one that scales to any size.

Sizes come from the file listings that Spark already has, so a check reads no data. They are an
upper bound only for results with no more rows than their inputs: filters, aggregates and joins on
keys. An input of unknown size, such as a database table or a stream, is treated as large.
"""

import math

from pyspark.sql import DataFrame

from wardhouse.scratch import materialize

# The size Spark reports for a table with no size statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size in bytes of the input tables in the logical plan of `df`."""
    if df.isStreaming:
        return math.inf
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all inputs together are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame, limit_bytes: int) -> DataFrame:
    """Add a broadcast hint if the inputs are within `limit_bytes`; otherwise let Spark decide."""
    return df.hint("broadcast") if estimate_input_bytes(df) <= limit_bytes else df


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df, label)


def ensure_repeatable(df: DataFrame, label: str) -> DataFrame:
    """Ensure repeatable reads by materializing `df`, unless all of its inputs are files.

    Files are listed once, whereas a database would be queried again and could return different rows.
    """
    is_file_backed = df.inputFiles() and estimate_input_bytes(df) < UNKNOWN_BYTES
    return df if is_file_backed else materialize(df, label)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input so that expensive work is not limited to one or two tasks."""
    if not is_broadcastable(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to `repartition` stops Spark from coalescing small partitions that are about to grow.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
