"""Fact-to-dimension joins, and skew-resistant joins between large tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardhouse.operators.sizing import (
    is_broadcastable,
    materialize_if_large,
    get_shuffle_partitions,
)
from wardhouse.scratch import materialize

ROWS_PER_SALT_SETTING = "spark.wardhouse.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000
SAMPLES_PER_SALT = 50
MAX_SALTED_KEYS = 100_000
MAX_SALTS = 4_096


class Dimension(NamedTuple):
    """A dimension table and its join keys, with columns already aliased for its role."""

    rows: DataFrame
    on: list[str]

    def flagged(self, name: str) -> "Dimension":
        """Add an always-true indicator column to identify matched rows after an outer join."""
        return Dimension(self.rows.withColumn(name, lit(True)), self.on)


def inner_join_dimensions(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Inner join each dimension, dropping facts whose join key is null or unmatched."""
    for dimension in dimensions:
        facts = facts.join(dimension.rows, dimension.on)
    return facts


def left_join_dimensions(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Left join each dimension, leaving its columns null where the join key is null or unmatched."""
    for dimension in dimensions:
        facts = facts.join(dimension.rows, dimension.on, "left")
    return facts


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join child rows to their parent (many-to-one), salting skewed keys.

    A small parent table is broadcast. Otherwise, skewed keys are detected by sampling the children.
    Each gets a number of salts proportional to its row count. Its children are salted by a hash of
    the `spread_by` columns, and only its parent row is replicated. Sampling affects partitioning,
    never the result. Duplicate children get the same salt, so deduplicate or aggregate them first.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would repeat the copies of a hot parent")
    on = list(on)
    if is_broadcastable(parents):
        return children.join(broadcast(parents), on, how)
    skewed_keys = (
        None if is_broadcastable(children) else _find_skewed_keys(children, on)
    )
    if skewed_keys is None:
        return children.join(parents, on, how)

    num_salts = coalesce("_salts", lit(1))
    # Null keys never match, so those rows can take any salt to spread them across partitions.
    has_null_key = reduce(or_, map(isnull, on))
    child_salt = pmod(
        xxhash64(*spread_by), when(has_null_key, MAX_SALTS).otherwise(num_salts)
    )
    parent_salts = explode(sequence(lit(0), num_salts - 1))
    salted_children = (
        children.join(skewed_keys, on, "left")
        .withColumn("_salt", child_salt)
        .drop("_salts")
    )
    salted_parents = (
        parents.join(skewed_keys, on, "left")
        .withColumn("_salt", parent_salts)
        .drop("_salts")
    )
    return salted_children.join(salted_parents, [*on, "_salt"], how).drop("_salt")


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return a broadcast table of skewed keys and their `_salts` count, or None if there are none.

    Any key outside the top `MAX_SALTED_KEYS` accounts for less than 1/100,000 of the rows and is
    joined unsalted.
    """
    spark = df.sparkSession
    rows_per_salt = int(
        spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    num_salts = least(ceil(count("*") / (fraction * rows_per_salt)), lit(MAX_SALTS))
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_salts.alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    # Collect to the driver so that both sides of the join and any retried tasks see the same keys.
    collected = top_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(collected, top_keys.schema))
        if collected.num_rows
        else None
    )


def join_exists(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return the child rows that have a matching parent (a left semi join).

    Orphans are rare, so for large inputs the orphan keys are computed first, using only the key
    columns. If they are small enough to broadcast, the child rows are never shuffled.
    """
    on = list(on)
    parents = parents.select(*on)
    if is_broadcastable(parents):
        return join_parent(children, parents, on, "left_semi", spread_by=spread_by)
    children = children.dropna(subset=on)
    orphan_keys = materialize(
        children.select(*on).distinct().join(parents, on, "left_anti"), "orphans"
    )
    return join_parent(children, orphan_keys, on, "left_anti", spread_by=spread_by)


def join_children(
    parents: DataFrame, children: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join parents to their children, returning one row per match or unmatched parent.

    Spark cannot split a skewed key on the nullable side of an outer join, so matched rows and
    unmatched parents are computed separately. Both inputs are read more than once.
    """
    on = list(on)
    matched = join_parent(children, parents, on, spread_by=children.columns)
    unmatched_parents = parents.join(children.select(*on).distinct(), on, "left_anti")
    return matched.unionByName(unmatched_parents, allowMissingColumns=True)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile: int = 1_000
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Both inputs are read more than once.

    Each skewed key is salted on both sides, spreading its pairs across tasks in tiles of about
    `tile` rows per side. Salt counts are kept only for keys that need multiple tiles, so they can
    be broadcast and each side is shuffled once. These keys are detected by sampling, which affects
    partitioning, never the result.
    """
    on = list(on)
    fraction = min(1.0, SAMPLES_PER_SALT / tile)

    def count_salts(df: DataFrame, alias: str) -> DataFrame:
        sample = df.select(*on).dropna().sample(fraction, seed=0)
        num_salts = ceil(count("*") / (fraction * tile))
        return sample.groupBy(*on).agg(num_salts.alias(alias)).filter(col(alias) > 1)

    # Materialize so that both sides of the join and any retried tasks see the same salt counts.
    salt_counts = materialize(
        count_salts(left, "_rows").join(count_salts(right, "_columns"), on, "full"),
        "grids",
    )

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            join_parent(df, salt_counts, on, "left", spread_by=df.columns)
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .repartition(get_shuffle_partitions(df), *on, "_rows", "_columns")
        )

    salted_dfs = add_salts(left, "_rows", "_columns"), add_salts(
        right, "_columns", "_rows"
    )
    return (
        salted_dfs[0]
        .join(salted_dfs[1], [*on, "_rows", "_columns"])
        .drop("_rows", "_columns")
    )
