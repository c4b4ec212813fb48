"""Skew-tolerant row expansion, where one input row may produce a large share of the output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from wardhouse.operators.sizing import get_shuffle_partitions

ROWS_PER_BLOCK = 10_000


def repeat_rows(
    df: DataFrame, repeats: Column, index_col: str, at_most: int | None = None
) -> DataFrame:
    """Repeat each row `repeats` times, numbering the copies from 1 in `index_col`.

    Copies are generated in blocks that are first repartitioned across the cluster. The shuffle is
    skipped if `at_most`, the caller's known upper bound on `repeats`, fits in one block.
    """
    repeats = repeats.cast("bigint")
    start = col("_start")
    block_starts = sequence(lit(1), repeats, lit(ROWS_PER_BLOCK))
    blocks = df.filter(repeats > 0).withColumn("_start", explode(block_starts))
    if at_most is None or at_most > ROWS_PER_BLOCK:
        blocks = blocks.repartition(get_shuffle_partitions(df), *blocks.columns)
    indices = sequence(start, least(start + ROWS_PER_BLOCK - 1, repeats))
    return blocks.withColumn(index_col, explode(indices)).drop("_start")
