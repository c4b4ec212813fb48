"""Minimiser sampling to find candidate regions for duplicate word windows.

A window's minimiser is its n-gram with the smallest hash (Roberts et al., 2004). Identical windows
select the same n-gram at the same offset, and overlapping windows usually select the same position,
so a small fraction of positions represents all windows. A window whose minimiser is selected
nowhere else cannot have a duplicate. This prunes most of the corpus without shuffling a row per
word and has no false negatives: hash collisions only add false positives.
"""

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wardhouse.llm.batches import flat_map_rows
from wardhouse.llm.corpus import DOC_KEY, with_doc_key, stored
from wardhouse.llm.spans import SPAN_COLUMNS, merge_spans, group_spans_by_document
from wardhouse.operators.joins import join_parent
from wardhouse.scratch import release

# Long enough to make chance matches rare, and short enough to fit many n-grams in a window.
MAX_NGRAM_SIZE = 12
HASH_BASE = 0x9E3779B97F4A7C15
WINDOW_BATCH_SIZE = 2**15


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each `length`-word n-gram. Requires at least `length` words."""
    powers = np.full(length, HASH_BASE, np.uint64).cumprod()
    return np.correlate(hashes, powers).view(np.int64)


def get_ngram_size(window: int) -> int:
    return min(MAX_NGRAM_SIZE, (window + 1) // 2)


def compute_minimisers(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return minimiser hashes, positions, and the start and end of the windows selecting each."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    hashes = sequence_hashes(hash_words(words), get_ngram_size(window))
    hash_windows = sliding_window_view(hashes, window - get_ngram_size(window) + 1)
    batch_starts = range(0, len(hash_windows), WINDOW_BATCH_SIZE)
    offsets = np.concatenate(
        [hash_windows[i : i + WINDOW_BATCH_SIZE].argmin(axis=1) for i in batch_starts]
    )
    positions = offsets + np.arange(len(hash_windows))
    starts = np.flatnonzero(np.diff(positions, prepend=-1))
    ends = np.append(starts[1:], len(hash_windows)) + window - 1
    return hashes[positions[starts]], positions[starts], starts, ends


def find_candidate_regions(documents: DataFrame, window: int) -> DataFrame:
    """Find and materialize disjoint regions covering every occurrence of every repeated window.

    Each region has `DOC_KEY`, its `start` word offset in the document, and its space-separated
    `words`. A document with duplicate input rows yields its regions once per row.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")

    def extract_anchors(text: bytes) -> tuple[np.ndarray, ...]:
        hashes, _, starts, ends = compute_minimisers(text.split(), window)
        return hashes, starts, ends

    texts = with_doc_key(documents.select("doc_id", "text"))
    anchors = flat_map_rows(
        texts, ["text"], extract_anchors, "phrase long, start int, end int", DOC_KEY
    )
    anchors = stored(anchors, "anchors")
    repeated_hashes = stored(
        anchors.groupBy("phrase").count().filter("count > 1").drop("count"), "phrases"
    )
    candidates = join_parent(
        anchors, repeated_hashes, ["phrase"], "left_semi", spread_by=[*DOC_KEY, "start"]
    )
    spans = stored(group_spans_by_document(candidates), "candidate-spans")
    release(anchors, repeated_hashes)

    with_spans = texts.join(spans, DOC_KEY)
    regions = flat_map_rows(
        with_spans,
        ["text", *SPAN_COLUMNS],
        _extract_regions,
        "start int, words binary",
        DOC_KEY,
    )
    regions = stored(regions, "regions")
    release(spans)
    return regions


def _extract_regions(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    words = text.split()
    starts, ends = merge_spans(starts, ends)
    return starts, [
        b" ".join(words[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
