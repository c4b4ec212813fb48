"""Distributed suffix array and longest common prefix (LCP) construction over line id sequences.

The input has one row per line, with `DOC_KEY`, `line_no` and `line_id`. Consecutively numbered
lines form a segment, whose length is held in the `stretch` column. Each line starts a suffix that
extends to the end of its segment. No step needs more than one document's lines, or a bounded slice
of the array, in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from wardhouse.llm.corpus import DOC_KEY, stored
from wardhouse.operators.joins import join_parent
from wardhouse.operators.ordered import count_before, with_window_measures, lag_value
from wardhouse.scratch import release

LINE_KEY = [*DOC_KEY, "line_no"]
# Prefix doubling is local to a document, so several doublings can share one global sort.
DOUBLINGS_PER_RANKING = 3
PREFIX_GROWTH_FACTOR = 2**DOUBLINGS_PER_RANKING


def document_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY).orderBy("line_no")


def build_suffix_array(lines: DataFrame, min_stretch: int = 1) -> DataFrame:
    """Build and materialize the suffix array, with `LINE_KEY`, `line_id`, `slot` and `lcp`.

    `line_id` and `slot` define the sort order. `lcp` is the number of leading lines a suffix shares
    with its predecessor. Segments shorter than `min_stretch` lines are excluded.
    """
    suffixes = stored(
        _build_suffixes(lines).filter(col("stretch") >= min_stretch), "line-suffixes"
    )
    levels = _build_rank_levels(suffixes)
    # A segment's ranks are final at the first level whose prefix length covers the whole segment.
    fully_ranked = (
        level.filter(col("stretch") <= PREFIX_GROWTH_FACTOR**i)
        for i, level in enumerate(levels)
    )
    sorted_suffixes = with_window_measures(
        reduce(DataFrame.unionByName, fully_ranked),
        ["line_id"],
        ["ranks", *LINE_KEY],
        slot=count_before(),
        neighbour=lag_value(struct(*LINE_KEY, "before", "rest", "ranks")),
    )
    lcp_bounds = stored(_with_lcp_bounds(sorted_suffixes), "line-neighbours")
    result = stored(
        _with_lcp(lcp_bounds, suffixes.select(*LINE_KEY, "line_id")),
        "line-suffix-array",
    )
    release(lcp_bounds, *levels)
    return result


def _build_suffixes(lines: DataFrame) -> DataFrame:
    """Build one suffix per line, with `ranks` initialized to its line id.

    Adds the previous line id in the segment (`before`), the segment length (`stretch`) and the
    suffix length (`rest`).
    """
    segmented = lines.withColumn(
        "gaps", col("line_no") - row_number().over(document_window())
    )
    segment_window = Window.partitionBy(*DOC_KEY, "gaps")
    return segmented.select(
        *LINE_KEY,
        "line_id",
        lag("line_id").over(segment_window.orderBy("line_no")).alias("before"),
        count("*").over(segment_window).alias("stretch"),
        (F.max("line_no").over(segment_window) - col("line_no") + 1).alias("rest"),
        array("line_id").alias("ranks"),
    )


def _build_rank_levels(suffixes: DataFrame) -> list[DataFrame]:
    """Rank suffixes by prefix doubling, returning one DataFrame per level.

    Level n appends the rank of the first `PREFIX_GROWTH_FACTOR**n` lines to `ranks`. Only segments
    longer than the current prefix length are processed, so the levels shrink quickly.
    """
    max_segment_length = suffixes.agg(F.max("stretch")).first()[0] or 0
    levels, prefix_length = [suffixes], 1
    while prefix_length < max_segment_length:
        active = levels[-1].filter(col("stretch") > prefix_length)
        active = active.withColumn("prefix", F.slice("ranks", -1, 1))
        for _ in range(DOUBLINGS_PER_RANKING):
            doubled = concat(
                "prefix", lead("prefix", prefix_length).over(document_window())
            )
            prefix = when(col("rest") > prefix_length, doubled).otherwise(col("prefix"))
            active = active.withColumn("prefix", prefix)
            prefix_length = 2 * prefix_length
        levels.append(_rank_prefixes(stored(active, "line-prefixes")))
    return levels


def _rank_prefixes(suffixes: DataFrame) -> DataFrame:
    """Append the rank of `prefix` to `ranks` and drop `prefix`.

    Ranks may have gaps, which avoids counting rows across partitions.
    """
    prefixes = suffixes.select("prefix").distinct().orderBy("prefix")
    ranks = stored(
        prefixes.withColumn("rank", monotonically_increasing_id()), "line-ranks"
    )
    joined = join_parent(suffixes, ranks, ["prefix"], spread_by=LINE_KEY)
    ranked = joined.withColumn("ranks", array_append("ranks", col("rank")))
    level = stored(ranked.drop("prefix", "rank"), "line-level")
    release(suffixes, ranks)
    return level


def _with_lcp_bounds(sorted_suffixes: DataFrame) -> DataFrame:
    """Bound each LCP using the deepest level at which the adjacent suffixes have the same rank.

    If both are preceded by the same line, the bounds are null: the LCP is one less than that of
    the suffix starting on the previous line.
    """
    rank_matches = zip_with(
        "ranks", "neighbour.ranks", lambda left, right: left == right
    )
    n_matching_levels = size(F.filter(rank_matches, lambda is_match: is_match))
    min_suffix_length = least("rest", "neighbour.rest")
    same_previous_line = coalesce(col("before") == col("neighbour.before"), lit(False))

    def clamp_bound(n_lines: Column) -> Column:
        clamped = when(isnull("neighbour"), 0).otherwise(
            least(n_lines.cast("long"), min_suffix_length)
        )
        return when(~same_previous_line, clamped.cast("int"))

    return sorted_suffixes.select(
        *LINE_KEY,
        "line_id",
        "slot",
        struct(*(col("neighbour")[name].alias(name) for name in LINE_KEY)).alias(
            "neighbour"
        ),
        clamp_bound(F.pow(PREFIX_GROWTH_FACTOR, n_matching_levels - 1)).alias("least"),
        clamp_bound(F.pow(PREFIX_GROWTH_FACTOR, n_matching_levels) - 1).alias("most"),
    )


def _with_lcp(lcp_bounds: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `lcp` by comparing lines within the bounds, or derive it from the previous line.

    The compared prefixes sum to O(n log n) lines (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    pairs = lcp_bounds.filter("least < most").select(
        struct(*LINE_KEY).alias("suffix"),
        "neighbour",
        explode(sequence("least", col("most") - 1)).alias("offset"),
    )
    exploded_pairs = pairs.select(
        "suffix", "offset", inline(array("suffix", "neighbour"))
    )
    mismatches = (
        exploded_pairs.withColumn("line_no", col("line_no") + col("offset"))
        .join(lines, LINE_KEY)
        .select("suffix.*", "offset", "line_id")
        .repartition(*DOC_KEY)
        .groupBy(*LINE_KEY, "offset")
        .agg((F.min("line_id") < F.max("line_id")).alias("differs"))
        .filter("differs")
        .groupBy(*LINE_KEY)
        .agg(F.min("offset").alias("mismatch"))
    )
    # The end position of the common prefix is non-decreasing within a document.
    prefix_end = F.max(col("line_no") + coalesce("mismatch", "most")).over(
        document_window()
    )
    return lcp_bounds.join(mismatches, LINE_KEY, "left").select(
        *LINE_KEY, "line_id", "slot", (prefix_end - col("line_no")).alias("lcp")
    )
