"""Deduplicate long passages with a sparse suffix array, keeping the first occurrence.

Only suffixes at minimiser positions are indexed, about one in twenty. Duplicate passages have
minimisers at the same relative positions, so their suffixes sort together. Adjacent suffixes are
compared, and matches are extended in both directions until they cover a full window. Each suffix
stores only the words of the windows that selected it, so comparisons need no corpus lookup.
Matches from consecutive minimisers overlap to cover passages of any length.

Suffixes with the same left context may not be adjacent in suffix order, so each task also sorts by
left context. A window is a duplicate where the runs of matching rows in the two sort orders
intersect. Each task processes a bounded slice of the array. Suffixes of a very common phrase span
many slices, so their windows are resolved in a final aggregation to avoid missing duplicates.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, xxhash64

from wardhouse.llm.batches import flat_map_rows, split_batches
from wardhouse.llm.corpus import DOC_KEY, stored
from wardhouse.llm.minimisers import (
    compute_minimisers,
    get_ngram_size,
    find_candidate_regions,
)
from wardhouse.llm.spans import remove_spans
from wardhouse.operators.joins import join_parent
from wardhouse.scratch import release

WINDOW_WORDS = 50
FINDING_COLUMNS = [*DOC_KEY, "start", "end", "digest"]
FINDING_SCHEMA = (
    f"{DOC_KEY[0]} long, {DOC_KEY[1]} long, start int, end int, digest binary"
)


def remove_later_copies(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that has an earlier occurrence.

    An earlier occurrence is in a document that sorts first (see `corpus`), or at a lower offset in
    the same document. Duplicates are detected on the original input by exact word match. Replaces
    `text` and adds `n_words`, `n_removed`, `span_starts` and `span_ends`, as in
    `spans.remove_spans`.

    Texts that are null, empty or shorter than the window are unchanged. Rows with the same id and
    text count as one document, so they get identical results and are not deduplicated against each
    other. Empty input returns an empty result. Other columns pass through unless their names
    conflict with an added column.
    """
    return remove_spans(documents, find_duplicate_spans(documents, window))


def find_duplicate_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return a materialized table of the spans covered by windows with an earlier occurrence."""
    regions = find_candidate_regions(documents, window)

    def compare_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from SuffixArraySlice(batch, window).findings()

    findings = build_sparse_suffix_array(regions, window).mapInArrow(
        compare_suffixes, FINDING_SCHEMA
    )
    findings = stored(findings, "suffix-findings")
    release(regions)

    position = struct(*DOC_KEY, "start")
    unresolved = findings.filter(isnotnull("digest"))
    first_positions = stored(
        unresolved.groupBy("digest").agg(F.min(position).alias("first")),
        "first-windows",
    )
    resolved = join_parent(
        unresolved, first_positions, ["digest"], spread_by=[*DOC_KEY, "start"]
    )
    duplicates = resolved.filter(position > col("first")).drop("first")
    spans = stored(
        findings.filter(isnull("digest")).unionByName(duplicates).drop("digest"),
        "copies",
    )
    release(findings, first_positions)
    return spans


def build_sparse_suffix_array(regions: DataFrame, window: int) -> DataFrame:
    """Return the sorted minimiser suffixes as `suffix`, `before` (left context) and `positions`.

    Every word has a trailing space so that byte ordering keeps equal word sequences adjacent. The
    left context is stored in reverse word order. Suffixes from one region that match on both sides
    share a row.

    Rows are assigned a `bucket` by leading n-gram, which keeps the keys Spark samples for range
    partitioning short. Large buckets are salted across several partitions.
    """

    def extract_suffixes(region: bytes, offset: int) -> tuple:
        words = region.split()
        positions_by_key = defaultdict(list)
        for bucket, position, start, end in np.column_stack(
            compute_minimisers(words, window)
        ).tolist():
            contexts = words[position:end], reversed(words[start:position])
            positions_by_key[
                bucket, *(b" ".join([*context, b""]) for context in contexts)
            ].append(offset + position)
        return *zip(*positions_by_key), list(positions_by_key.values())

    schema = "bucket long, suffix binary, before binary, positions array<int>"
    return (
        flat_map_rows(regions, ["words", "start"], extract_suffixes, schema, DOC_KEY)
        .repartitionByRange("bucket", xxhash64(*DOC_KEY, "positions"))
        .sortWithinPartitions("bucket", "suffix")
    )


class SuffixArraySlice:
    """A contiguous range of rows from the sparse suffix array."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self._batch, self._window = batch, window
        self._reaches = range(window - get_ngram_size(window) + 1)
        self._positions = pc.list_element(batch["positions"], 0).to_numpy()
        sort_keys = np.column_stack(
            [*(batch[name].to_numpy() for name in DOC_KEY), self._positions]
        )
        self._precedence = np.unique(sort_keys, axis=0, return_inverse=True)[1].ravel()

        right_ids, self._right_lengths = _encode_words(batch["suffix"], window)
        left_ids, self._left_lengths = _encode_words(batch["before"], self._reaches[-1])
        self._right_matches = _adjacent_lcp_lengths(right_ids)
        ngram_ids = np.cumsum(self._right_matches < get_ngram_size(window))
        self._left_order = np.lexsort([*left_ids.T[::-1], ngram_ids])
        self._left_matches = _adjacent_lcp_lengths(left_ids[self._left_order])

    def findings(self) -> Iterator[pa.RecordBatch]:
        """Yield confirmed duplicate spans, then unresolved candidate windows with a `digest`."""
        yield self._repeats_within_rows()
        # Only the first and last buckets can extend into another slice.
        buckets = self._batch["bucket"].to_numpy()
        in_boundary_bucket = np.isin(buckets, buckets[[0, -1]])
        is_duplicate = np.zeros((self._batch.num_rows, len(self._reaches)), bool)
        unresolved = []
        for left_offset in self._reaches:
            rows, has_earlier_match = self._windows(left_offset)
            is_duplicate[rows[has_earlier_match], left_offset] = True
            unresolved += [
                (row, left_offset)
                for row in rows[~has_earlier_match & in_boundary_bucket[rows]]
            ]

        # All windows of a suffix contain its first word, so they merge into one span.
        rows = np.flatnonzero(is_duplicate.any(axis=1))
        min_offsets = is_duplicate[rows].argmax(axis=1)
        max_offsets = (is_duplicate[rows] * self._reaches).max(axis=1)
        positions = self._positions[rows]
        yield self._spans(
            rows, positions - max_offsets, positions - min_offsets + self._window
        )

        rows, left_offsets = np.array(unresolved, np.int64).reshape(-1, 2).T
        starts = self._positions[rows] - left_offsets
        digests = [self._digest(row, left_offset) for row, left_offset in unresolved]
        yield self._spans(rows, starts, starts + self._window, digests)

    def _windows(self, left_offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the rows with a window starting `left_offset` words before the suffix.

        Returns the row indices and a mask of those whose window has an earlier occurrence in this
        slice.
        """
        right_length = self._window - left_offset
        rows = np.flatnonzero(
            (self._left_lengths >= left_offset) & (self._right_lengths >= right_length)
        )
        right_runs = np.cumsum(self._right_matches < right_length)
        left_runs = np.empty_like(right_runs)
        left_runs[self._left_order] = np.cumsum(self._left_matches < left_offset)
        window_keys = right_runs[rows] * (self._batch.num_rows + 1) + left_runs[rows]
        window_ids = np.unique(window_keys, return_inverse=True)[1]
        min_precedence = np.full(len(rows), self._batch.num_rows)
        np.minimum.at(min_precedence, window_ids, self._precedence[rows])
        return rows, self._precedence[rows] > min_precedence[window_ids]

    def _repeats_within_rows(self) -> pa.RecordBatch:
        rows = pc.list_parent_indices(self._batch["positions"]).to_numpy()
        positions = self._batch["positions"].flatten().to_numpy()
        is_repeat = positions > self._positions[rows]
        rows = rows[is_repeat]
        repeat_positions = positions[is_repeat]
        return self._spans(
            rows,
            repeat_positions - self._left_lengths[rows],
            repeat_positions + self._right_lengths[rows],
        )

    def _digest(self, row: int, left_offset: int) -> bytes:
        left_context, suffix = (
            self._batch[name][row].as_py().split() for name in ("before", "suffix")
        )
        words = [
            *reversed(left_context[:left_offset]),
            *suffix[: self._window - left_offset],
        ]
        return hashlib.sha256(b" ".join(words)).digest()

    def _spans(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        digests: list | None = None,
    ) -> pa.RecordBatch:
        columns = [
            *(self._batch[name].take(rows) for name in DOC_KEY),
            *(pa.array(bounds, pa.int32()) for bounds in (starts, ends)),
            (
                pa.array(digests, pa.binary())
                if digests
                else pa.nulls(len(rows), pa.binary())
            ),
        ]
        return pa.record_batch(columns, names=FINDING_COLUMNS)


def _encode_words(texts: pa.Array, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of dictionary-encoded words, each row ending in -1, and the word counts."""
    tokens = pc.split_pattern(texts, " ")
    lengths = pc.list_value_length(tokens).to_numpy() - 1
    columns = np.arange(max_words + 1)
    word_ids = np.empty((len(texts), len(columns)), np.int32)
    word_ids[columns <= lengths[:, None]] = (
        tokens.flatten().dictionary_encode().indices.to_numpy()
    )
    word_ids[columns >= lengths[:, None]] = -1
    return word_ids, lengths


def _adjacent_lcp_lengths(word_ids: np.ndarray) -> np.ndarray:
    """Return the length in words of each row's longest common prefix with the previous row."""
    is_prefix_end = (word_ids[1:] != word_ids[:-1]) | (word_ids[1:] < 0)
    return np.concatenate([[0], is_prefix_end.argmax(axis=1)])
