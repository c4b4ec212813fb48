"""Utilities for merging word spans and removing them from text.

A span is a row with `DOC_KEY` and the zero-based word offsets `start` (inclusive) and `end`
(exclusive). Spans may overlap or be duplicated.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, isnull, struct

from wardhouse.llm.batches import vectorize, with_computed_columns
from wardhouse.llm.corpus import DOC_KEY, WHITE_SPACE, join_on_doc_key

SPAN_COLUMNS = ["span_starts", "span_ends"]
IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate spans by `DOC_KEY` into unsorted `SPAN_COLUMNS` arrays for `merge_spans`."""
    grouped = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return grouped.select(*DOC_KEY, "spans.start", "spans.end").toDF(
        *DOC_KEY, *SPAN_COLUMNS
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans. `starts` and `ends` need not be aligned."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span and its trailing whitespace from `text`.

    Adds the original word count `n_words`, `n_removed`, and the merged spans as `span_starts` and
    `span_ends`. A null text stays null.
    """
    with_spans = join_on_doc_key(documents, group_spans_by_document(spans)).withColumn(
        "_is_null", isnull("text")
    )
    result = with_computed_columns(
        with_spans,
        ["text", "_is_null", *SPAN_COLUMNS],
        vectorize(_remove_text_spans),
        "text string, n_words long, n_removed long, span_starts array<int>, span_ends array<int>",
    )
    return result.drop("_is_null")


def _remove_text_spans(
    text: bytes, is_null: bool, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    in_word = IS_WORD_BYTE.take(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.flatnonzero(in_word[1:] > in_word[:-1])
    if starts is None:
        return None if is_null else text, len(word_offsets), 0, [], []
    starts, ends = merge_spans(starts, ends)
    offsets = np.append(word_offsets, len(text))
    retained_ranges = zip(
        [0, *offsets[ends]], [*offsets[starts], len(text)], strict=True
    )
    remaining_text = b"".join(text[start:end] for start, end in retained_ranges)
    return (
        remaining_text,
        len(word_offsets),
        int((ends - starts).sum()),
        starts.tolist(),
        ends.tolist(),
    )
