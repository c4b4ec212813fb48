"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Split the shorter of two strings into four segments. Two edits affect at most two of them, so the
other two appear unchanged in the longer string, at most slightly shifted (the partition filter
of Li, Deng, Wang and Feng, 2011). Strings are bucketed by those unchanged segments and compared
only within a bucket. A bucket that is still oversized, for example due to a common surname, is
split the same way on the remaining segments. There are no false negatives.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from wardhouse.operators.joins import join_parent
from wardhouse.operators.merge import union_all
from wardhouse.operators.sizing import materialize_if_large, get_shuffle_partitions
from wardhouse.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 4

# All placements of two edits: the edited segments `i` and `j`, the length difference between
# the two strings, and the shift of the segments between `i` and `j`.
EDIT_PATTERNS = [
    (i, j, length_diff, shift)
    for i, j in combinations(range(NUM_SEGMENTS), 2)
    for length_diff in range(MAX_EDITS + 1)
    for shift in ([0] if j == i + 1 else range(length_diff - 1, 2))
]


def find_similar_strings(
    df: DataFrame, block_col: str, text_col: str, bucket_size: int = 128
) -> DataFrame:
    """Find pairs of strings with the same blocking key and an edit distance of one or two.

    `df` must be unique on `block_col` and `text_col`. Each pair is returned once, as the blocking
    key, `text_a`, `text_b` and `distance`. `bucket_size` affects only performance.
    """
    # Index each string under its own length (as a base entry) and under the two shorter lengths.
    length_diff = col("surplus")
    entries = (
        materialize_if_large(
            df.select(block_col, col(text_col).alias("text")), "strings"
        )
        .withColumn("surplus", explode(sequence(lit(0), lit(MAX_EDITS))))
        .withColumns({"rest": col("text"), "is_base": length_diff == 0})
        .withColumn("bucket", xxhash64(block_col, length("text") - length_diff))
    )
    matches = []
    while True:
        # Stop splitting once at most MAX_EDITS characters remain: all strings in the bucket match.
        splittable = entries.filter(col("is_base") & (length("rest") > MAX_EDITS))
        oversized_buckets = (
            splittable.groupBy("bucket").count().filter(col("count") > bucket_size)
        )
        oversized_buckets = materialize(
            oversized_buckets.select("bucket"), "crowded-buckets"
        )
        if oversized_buckets.isEmpty():
            return union_all(
                [*matches, _compare_within_buckets(entries, block_col)]
            ).distinct()
        entries_to_compare, entries_to_split = (
            join_parent(entries, oversized_buckets, ["bucket"], how, spread_by=["text"])
            for how in ("left_anti", "left_semi")
        )
        matches.append(_compare_within_buckets(entries_to_compare, block_col))
        repartitioned = entries_to_split.repartition(
            get_shuffle_partitions(df), "bucket", "text"
        )
        entries = materialize(_split_buckets(repartitioned), "bucket-entries")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Rebucket each entry once per edit pattern, by the unedited segments of its `rest` column."""
    patterns = expr(
        f"inline(array({', '.join(f'struct{pattern}' for pattern in EDIT_PATTERNS)}))"
    )
    i, j, length_diff, shift, remainder = map(
        col, ("i", "j", "surplus", "shift", "rest")
    )

    def get_boundary(segment: Column) -> Column:
        return floor(segment * (length(remainder) - length_diff) / NUM_SEGMENTS)

    def get_substring(start: Column, end: Column) -> Column:
        return remainder.substr(start + 1, end - start)

    offsets = [
        lit(0),
        get_boundary(i),
        get_boundary(i + 1) + shift,
        get_boundary(j) + shift,
        get_boundary(j + 1) + length_diff,
        length(remainder),
    ]
    prefix, first_edited, middle, second_edited, suffix = map(
        get_substring, offsets, offsets[1:]
    )
    return (
        entries.select("*", patterns.alias("i", "j", "for_surplus", "shift"))
        .filter(
            (col("for_surplus") == length_diff)
            & (offsets[1] <= offsets[2])
            & (offsets[3] <= offsets[4])
        )
        .withColumns(
            {
                "bucket": xxhash64("bucket", i, j, prefix, middle, suffix),
                "rest": concat(first_edited, second_edited),
                "is_base": col("is_base") & (shift == 0),
            }
        )
        .select(*entries.columns)
    )


def _compare_within_buckets(entries: DataFrame, block_col: str) -> DataFrame:
    """Compare each entry with its bucket's base entries, which are few even in a large bucket."""
    base_entries = entries.filter("is_base").select(
        block_col, "bucket", col("text").alias("text_a")
    )
    candidates = entries.select(
        block_col, "bucket", "surplus", col("text").alias("text_b")
    )
    distance = levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        join_parent(
            candidates, base_entries, [block_col, "bucket"], spread_by=["text_b"]
        )
        .filter(
            ((col("surplus") > 0) | (col("text_a") < col("text_b"))) & (distance > 0)
        )
        .select(block_col, "text_a", "text_b", distance.alias("distance"))
    )
