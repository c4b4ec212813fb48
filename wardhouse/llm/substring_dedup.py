"""Remove all occurrences of long repeated word sequences using a compacted De Bruijn graph.

Each k-word window is an edge from its first k - 1 words to its last k - 1, and each document is a
walk. A node is a junction if its occurrences differ in the preceding or following word. The graph
does not branch between junctions, so all edges on such a path have the same count, and a single
comparison checks a passage of any length (Minkin, Pham and Medvedev, 2017).

Junctions are found by aggregation and joined back to split the walks into compacted paths. Each
path is then read from its source offsets and is a duplicate only if the same words occur at two
locations. Node hash collisions only produce shorter paths, split consistently across occurrences.
"""

import hashlib
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, collect_set, inline, posexplode

from wardhouse.llm.batches import flat_map_rows, vectorize, with_computed_columns
from wardhouse.llm.corpus import DOC_KEY, stored
from wardhouse.llm.minimisers import (
    HASH_BASE,
    find_candidate_regions,
    sequence_hashes,
    hash_words,
)
from wardhouse.llm.spans import remove_spans
from wardhouse.operators.joins import join_parent
from wardhouse.scratch import release

WINDOW_WORDS = 35
REGION = [*DOC_KEY, "start"]


def remove_repeated_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including the first, and duplicates are detected on the original
    input. Words are compared exactly, ignoring the whitespace between them. Replaces `text` and
    adds `n_words`, `n_removed`, `span_starts` and `span_ends`, as in `spans.remove_spans`.

    Texts that are null, empty or shorter than the window are unchanged. Each row counts as a
    separate occurrence, even with a duplicate or null id. Empty input returns an empty result.
    Other columns pass through unless their names conflict with an added column.
    """
    return remove_spans(documents, repeated_spans(documents, window))


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return a materialized table of the spans covered by repeated windows."""
    regions = find_candidate_regions(documents, window)
    paths = build_compacted_paths(regions, window)
    release(regions)

    path_counts = paths.groupBy("digest").agg(F.sum("walks").alias("walks"))
    repeated_digests = stored(path_counts.filter("walks > 1"), "repeated-paths")
    repeated_paths = join_parent(
        paths, repeated_digests, ["digest"], "left_semi", spread_by=REGION
    )
    spans = repeated_paths.select(
        *DOC_KEY, inline(arrays_zip("starts", "ends")).alias("start", "end")
    )
    spans = stored(spans, "repeated-spans")
    release(paths, repeated_digests)
    return spans


def build_compacted_paths(regions: DataFrame, window: int) -> DataFrame:
    """Return a materialized table with one row per region and non-branching path in it.

    Each row has the `digest` of the path's words, its occurrence count (`walks`), and the `starts`
    and `ends` of the document spans covered by those occurrences.
    """
    contexts = flat_map_rows(
        regions,
        ["words"],
        partial(_nodes_with_context, window=window),
        "node long, way long",
    )
    nodes = contexts.groupBy("node").agg(
        (F.min("way") < F.max("way")).alias("branches")
    )
    junctions = stored(nodes.filter("branches").select("node"), "junctions")

    hash_nodes = vectorize(
        lambda words: (sequence_hashes(hash_words(words.split()), window - 1),)
    )
    walks = with_computed_columns(regions, ["words"], hash_nodes, "nodes array<long>")
    visits = walks.select(*REGION, posexplode("nodes").alias("step", "node"))
    junction_visits = join_parent(
        visits, junctions, ["node"], "left_semi", spread_by=[*DOC_KEY, "step"]
    )
    split_points = junction_visits.groupBy(*REGION).agg(
        collect_set("step").alias("stops")
    )
    split_points = stored(split_points, "stops")

    paths = flat_map_rows(
        regions.join(split_points, REGION, "left"),
        ["words", "start", "stops"],
        lambda words, start, junction_offsets: _split_walk(
            words, start, junction_offsets, window
        ),
        "digest binary, walks long, starts array<int>, ends array<int>",
        REGION,
    )
    paths = stored(paths, "paths")
    release(junctions, split_points)
    return paths


def _nodes_with_context(words: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a walk's node hashes in order, and a hash of the words before and after each node.

    A missing word at either end of the walk is padded with 0.
    """
    word_hashes = hash_words(words.split())
    node_hashes = sequence_hashes(word_hashes, window - 1)
    padded = np.pad(word_hashes, 1)
    context_hashes = padded[: len(node_hashes)] * np.uint64(HASH_BASE) + padded[window:]
    return node_hashes, context_hashes.view(np.int64)


def _split_walk(
    words: bytes, start: int, junction_offsets: np.ndarray | None, window: int
) -> tuple:
    """Split a walk at its junctions, merging overlapping spans of the same path (e.g. a cycle)."""
    tokens, words_per_node = words.split(), window - 1
    boundaries = sorted(
        {
            0,
            *(() if junction_offsets is None else junction_offsets.tolist()),
            len(tokens) - words_per_node,
        }
    )
    counts = Counter()
    starts = defaultdict(list)
    ends = defaultdict(list)
    for first, last in pairwise(boundaries):
        digest = hashlib.sha256(
            b" ".join(tokens[first : last + words_per_node])
        ).digest()
        counts[digest] += 1
        if ends[digest] and ends[digest][-1] >= start + first:
            ends[digest].pop()
        else:
            starts[digest].append(start + first)
        ends[digest].append(start + last + words_per_node)
    return list(counts), *(list(column.values()) for column in (counts, starts, ends))
