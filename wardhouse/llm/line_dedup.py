"""Line-level deduplication using only native DataFrame operations.

Lines are mapped to ids, and `line_suffixes` builds a suffix array over the id sequences. Adjacent
suffixes with a long enough longest common prefix (LCP) form an LCP interval. Their shared prefix
is a repeated run of lines that cannot be extended across all its occurrences. The first occurrence
is kept and the others are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardhouse.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    join_on_doc_key,
    with_doc_key,
    stored,
)
from wardhouse.llm.line_suffixes import LINE_KEY, document_window, build_suffix_array
from wardhouse.operators.joins import join_parent
from wardhouse.operators.ordered import max_before, with_window_measures
from wardhouse.scratch import release

MIN_LINES = 1
# Match a newline before a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES
) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also starts at an earlier position.

    Positions are ordered by document (see `corpus`), then by line number. Runs are detected on the
    original input. Lines are compared after trimming whitespace. Blank lines neither count towards
    nor break a run, and are kept or removed with the preceding line. Replaces `text` and adds
    `n_removed_lines` and `longest_removed_run`.

    By default a single line counts as a run, so only the first occurrence of each line is kept. A
    run's length is the LCP of all suffixes that start with its first `min_lines` lines.

    Null and empty texts are unchanged; a text with all lines removed becomes empty. Rows with the
    same id and text are treated as one document, so they get identical results and are not
    deduplicated against each other. Empty input yields empty output. Other columns pass through
    unless their names collide with an output column.
    """
    runs = find_repeated_runs(documents, min_lines)
    line_numbers = sequence("first_new_line", col("line_no") + col("length") - 1)
    removals = runs.groupBy(*DOC_KEY).agg(
        flatten(collect_list(line_numbers)).alias("_removed"),
        F.max("length").alias("longest_removed_run"),
    )
    deduplicated_text = _remove_lines(col("text"), col("_removed"))
    return (
        join_on_doc_key(documents, stored(removals, "line-removals"))
        .withColumns(
            {
                "text": when(isnull("_removed"), col("text")).otherwise(
                    deduplicated_text
                ),
                "n_removed_lines": coalesce(array_size("_removed"), lit(0)),
                "longest_removed_run": coalesce("longest_removed_run", lit(0)),
            }
        )
        .drop("_removed")
    )


def find_repeated_runs(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Find duplicate runs, excluding first occurrences and runs contained in another duplicate.

    Returns `LINE_KEY`, `length`, the occurrence count (`copies`) and the position of the `first`
    occurrence. `first_new_line` is the run's first line not covered by a preceding duplicate run.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    suffixes = _build_repeated_line_suffix_array(documents, min_lines)

    interval_start = when(col("lcp") < min_lines, col("slot"))
    scanned = with_window_measures(
        suffixes, ["line_id"], ["slot"], opened=max_before(interval_start)
    )
    members = stored(
        scanned.withColumn("opened", coalesce(interval_start, "opened")),
        "line-intervals",
    )
    release(suffixes)
    intervals = members.groupBy("line_id", "opened").agg(
        F.min(when(isnull(interval_start), col("lcp"))).alias("length"),
        count("*").alias("copies"),
        F.min(struct(*LINE_KEY)).alias("first"),
    )
    repeated_runs = stored(intervals.filter("copies > 1"), "line-runs")
    occurrences = join_parent(
        members, repeated_runs, ["line_id", "opened"], spread_by=LINE_KEY
    )

    run_end = col("line_no") + col("length")
    max_previous_end = F.max(run_end).over(
        document_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.filter(struct(*LINE_KEY) > col("first"))
        .withColumn("first_new_line", greatest("line_no", max_previous_end))
        .filter(col("first_new_line") < run_end)
        .select(*LINE_KEY, "length", "copies", "first", "first_new_line")
    )


def _build_repeated_line_suffix_array(
    documents: DataFrame, min_lines: int
) -> DataFrame:
    """Build a suffix array over duplicated lines only, since no repeated run spans a unique line.

    Lines are identified by a 128-bit digest to avoid shuffling their text.
    """
    lines = with_doc_key(documents.select("doc_id", "text")).select(
        *DOC_KEY, posexplode(split("text", LINE_BREAK_PATTERN)).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        "line != ''"
    )
    digest_columns = {half: xxhash64(lit(half), "line") for half in ("high", "low")}
    digests = stored(trimmed.withColumns(digest_columns).drop("line"), "line-digests")
    repeated_digests = digests.groupBy(*digest_columns).count().filter("count > 1")
    line_ids = stored(
        repeated_digests.withColumn("line_id", monotonically_increasing_id()),
        "line-ids",
    )
    lines_with_ids = join_parent(
        digests, line_ids, list(digest_columns), spread_by=LINE_KEY
    )
    suffixes = build_suffix_array(
        lines_with_ids.select(*LINE_KEY, "line_id").distinct(), min_stretch=min_lines
    )
    release(digests, line_ids)
    return suffixes


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # The single-element array binds the lines to a lambda variable, so the text is split only once.
    return transform(array(split(text, LINE_BREAK_PATTERN)), join_remaining_lines)[0]
