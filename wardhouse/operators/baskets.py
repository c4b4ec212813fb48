"""Co-occurrence counts for items from a fixed catalogue, such as sites or procedures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from wardhouse.operators.sizing import materialize_if_large


def co_occurrence(
    df: DataFrame, basket_keys: Sequence[str], item_col: str
) -> DataFrame:
    """Return joint and per-item basket counts for each co-occurring item pair `a` < `b`.

    The counts are `together`, `count_a`, `count_b`, and `baskets` for the total. To avoid a
    self-join, each basket is reduced to its itemset, whose size is bounded by the catalogue rather
    than the row count. Identical itemsets are then counted, so only distinct ones are exploded.
    """
    item_sets = (
        df.groupBy(*basket_keys)
        .agg(sort_array(collect_set(item_col)).alias("items"))
        .groupBy("items")
        .count()
    )
    item_sets = materialize_if_large(item_sets, "item-sets")
    # Include self-pairs, which give the number of baskets containing each item.
    items_suffix = F.slice("items", col("position") + 1, size("items"))
    item_count = F.max(when(col("a") == col("b"), col("together")))
    return (
        item_sets.select("*", posexplode("items").alias("position", "a"))
        .select("a", explode(items_suffix).alias("b"), "count")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
        .withColumns(
            {
                f"count_{side}": item_count.over(Window.partitionBy(side))
                for side in "ab"
            }
        )
        .filter(col("a") != col("b"))
        .withColumn("baskets", item_sets.agg(F.sum("count")).scalar())
    )
