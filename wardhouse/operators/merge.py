"""Operators for merging new rows into existing data: deduplicate, insert, upsert, diff and count.

Keys must not be null. Each input must be unique by key, so the joins are one-to-one and cannot be
skewed. The exceptions are `keep_first` and `collapse_runs`, which deduplicate their input.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wardhouse.functions.text import concat_matching_names


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def nulls_last(*columns: str) -> list[Column]:
    """Build an ascending, nulls-last sort order for `keep_first`."""
    return [expr for name in columns for expr in (col(name).isNull(), col(name))]


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in ascending `order_by` order.

    Uses an aggregation so that skewed keys are partially reduced before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def filter_new_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`."""
    return batch.join(existing, list(keys), "left_anti").select(*batch.columns)


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on `keys`, packing each side's non-key columns into `old` and `new` structs.

    A struct is null if the key is missing from that side. Both structs use the columns of `old`.
    """
    value_struct = struct(*(name for name in old.columns if name not in keys))
    return old.select(*keys, value_struct.alias("old")).join(
        new.select(*keys, value_struct.alias("new")), list(keys), "full"
    )


def filter_new_or_changed(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Return the keys and `update` columns of batch rows that are new or differ in those columns."""
    joined = join_old_and_new(existing.select(*keys, *update), batch, keys)
    return joined.filter(isnotnull("new") & ~equal_null("old", "new")).select(
        *keys, "new.*"
    )


def changed_columns(columns: Iterable[str]) -> Column:
    """Return the changed column names of a `join_old_and_new` row, or null if a side is missing."""
    old, new = col("old"), col("new")
    changed_names = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in columns}
    )
    return when(old.isNotNull() & new.isNotNull(), changed_names)


def detect_drift(
    existing: DataFrame, extract: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `join_old_and_new` rows of existing keys that no longer match the extract.

    Adds `drift` and `stale_columns`. `drift` is `gone` if the key is missing from the extract, and
    `stale` if its values differ.
    """
    return (
        join_old_and_new(existing, extract, keys)
        .filter(isnotnull("old") & ~equal_null("old", "new"))
        .withColumns(
            {
                "drift": when(isnull("new"), "gone").otherwise("stale"),
                "stale_columns": changed_columns(set(existing.columns) - set(keys)),
            }
        )
    )


def upsert_columns(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and overwrite the `update` columns of matched rows, even with nulls.

    Other columns, and existing rows missing from the batch, are left unchanged.
    """

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        preferred, fallback = ("new", "old") if name in update else ("old", "new")
        return f"IF({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`) AS `{name}`"

    return join_old_and_new(existing, batch, keys).selectExpr(
        *map(build_merge_expr, existing.columns)
    )


def collapse_runs(
    rows: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Reduce to one row per key as if upserted in run order, regardless of arrival order.

    Each row carries the `first_run` and `last_run` it covers. The `update` columns come from a
    key's last run and the other columns from its first. The result can be collapsed again with
    additional rows, and duplicate rows have no effect.
    """
    excluded_columns = [*keys, *update, "first_run", "last_run"]
    insert_only_columns = [
        name for name in rows.columns if name not in excluded_columns
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            min_by(struct("first_run", *insert_only_columns), "first_run").alias(
                "_first"
            ),
            max_by(struct("last_run", *update), "last_run").alias("_last"),
        )
        .select(*keys, "_first.*", "_last.*")
        .select(*rows.columns)
    )


def load_counts(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Count `stored`, `extracted` and `matched` keys, grouped by the key column `group_col`."""
    is_stored = col("_stored")
    is_extracted = col("_extracted")
    return (
        existing.select(*keys, lit(True).alias("_stored"))
        .join(batch.select(*keys, lit(True).alias("_extracted")), list(keys), "full")
        .groupBy(group_col)
        .agg(
            count_if(is_stored).alias("stored"),
            count_if(is_extracted).alias("extracted"),
            count_if(is_stored & is_extracted).alias("matched"),
        )
    )
