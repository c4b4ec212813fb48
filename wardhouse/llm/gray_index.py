"""Hamming-distance search over 64-bit fingerprints using a hierarchical Gray-order index.

Fingerprints adjacent in Gray order share most bits. Each consecutive group is summarized by a node
holding its common bits, and nodes are summarized recursively (Tang et al., 2015). The distance to
a node's bits is a lower bound for its subtree, which is pruned if that exceeds the threshold.

Fingerprints within distance d match on at least one of d + 1 bands. Each band has its own index,
with fingerprints rotated to make that band the prefix. Any prefix mismatch is pruned immediately.

Sorted fingerprints are split into pages of bounded size, regardless of skew. Levels above the pages
are DataFrames traversed with joins. Levels within a page are arrays processed in a single task.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from wardhouse.llm.batches import flat_map_rows
from wardhouse.llm.corpus import MAX_LONG, stored
from wardhouse.operators.sizing import get_shuffle_partitions

FINGERPRINT_BITS = 64
TABLE_FAN_OUT = 16
ARRAY_FAN_OUT = 4
MAX_FRONTIER = 2**16
PAGE_SCHEMA = "turn int, position long, ones long, zeros long, codes array<long>"


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 2**16
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the near-duplicate graph.

    The input has one row per distinct `fingerprint`. Each task reduces its matching pairs to a
    spanning forest, so the edge count of a dense cluster is proportional to its size.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    band_bits = FINGERPRINT_BITS // (max_distance + 1)
    band_mask = -1 << (FINGERPRINT_BITS - band_bits)
    rotations = range(0, band_bits * (max_distance + 1), band_bits)
    pages = stored(_build_pages(fingerprints, rotations, page_size), "gray-pages")

    # Range partitions are similar in size, so this assigns ordered page ids with few gaps.
    num_partitions, stride = (
        pages.agg(F.max("part") + 1, F.max("position") + 1).fillna(1).first()
    )
    pages = pages.withColumn(
        "node", col("part").cast("long") * stride + col("position")
    )
    pairs = _find_candidate_page_pairs(
        pages, num_partitions * stride, max_distance, band_mask
    )
    for side in ("left", "right"):
        codes = pages.select("turn", "node", "codes").toDF(
            "turn", side, f"{side}_codes"
        )
        pairs = pairs.join(codes, ["turn", side])
    return flat_map_rows(
        pairs.repartition(get_shuffle_partitions(pairs), "left", "right"),
        ["left_codes", "right_codes", "turn"],
        lambda left, right, rotation: _build_spanning_forest(
            left, right, rotation, max_distance, band_mask
        ),
        "a long, b long",
    )


def _build_pages(
    fingerprints: DataFrame, rotations: range, page_size: int
) -> DataFrame:
    """Build pages of rotated `codes` in Gray order, with masks of common `ones` and `zeros`."""
    exploded_df = fingerprints.select(
        "fingerprint", explode(lit(list(rotations))).alias("turn")
    )
    rotate_expr = f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {FINGERPRINT_BITS} - turn)"
    ranked_df = exploded_df.select("turn", expr(rotate_expr).alias("code")).withColumn(
        "rank", col("code")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_rank = col("rank").bitwiseXOR(-MAX_LONG - 1)

    def split_into_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        position = 0
        for rotation, group in groupby(rows, itemgetter(0)):
            while len(
                codes := np.fromiter(
                    map(itemgetter(1), islice(group, page_size)), np.int64
                )
            ):
                bitmasks = {"ones": codes, "zeros": ~codes}
                yield pa.record_batch(
                    {"turn": pa.array([rotation], pa.int32()), "position": [position]}
                    | {
                        name: [np.bitwise_and.reduce(bits)]
                        for name, bits in bitmasks.items()
                    }
                    | {"codes": [codes]}
                )
                position += 1

    sorted_df = ranked_df.orderBy("turn", unsigned_rank).select("turn", "code")
    return sorted_df.mapInArrow(split_into_pages, PAGE_SCHEMA).withColumn(
        "part", spark_partition_id()
    )


def _find_candidate_page_pairs(
    pages: DataFrame, num_page_slots: int, max_distance: int, band_mask: int
) -> DataFrame:
    """Return the page pairs (`left` <= `right`) per rotation that remain after top-down pruning."""

    def get_mismatched_bits(ones_side: str, zeros_side: str) -> Column:
        return col(f"{ones_side}_ones").bitwiseAND(col(f"{zeros_side}_zeros"))

    diff_bits = get_mismatched_bits("left", "right").bitwiseOR(
        get_mismatched_bits("right", "left")
    )
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(band_mask) == 0
    )
    spans = [1]
    while spans[-1] * TABLE_FAN_OUT < num_page_slots:
        spans.append(spans[-1] * TABLE_FAN_OUT)

    pairs = pages.selectExpr("turn", "0L AS left", "0L AS right").distinct()
    for span in reversed(spans):
        level = pages.groupBy("turn", expr(f"node div {span}").alias("child")).agg(
            bit_and("ones"), bit_and("zeros")
        )
        level = level.withColumn("parent", expr(f"child div {TABLE_FAN_OUT}"))
        for side in ("left", "right"):
            children = level.toDF(
                "turn", f"{side}_child", f"{side}_ones", f"{side}_zeros", side
            )
            pairs = pairs.join(children, ["turn", side])
        pairs = pairs.filter(
            (col("left_child") <= col("right_child")) & is_candidate
        ).selectExpr("turn", "left_child AS left", "right_child AS right")
    return pairs


class PatternTree:
    """In-memory index for one page. Each node masks the common bits not covered by an ancestor."""

    def __init__(self, codes: np.ndarray):
        ones, zeros = codes, ~codes
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            offsets = np.arange(0, len(ones), ARRAY_FAN_OUT)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(x, offsets) for x in (ones, zeros)
            )
            parent_mask = np.repeat(parent_ones | parent_zeros, ARRAY_FAN_OUT)[
                : len(ones)
            ]
            self.levels.insert(0, ((ones | zeros) & ~parent_mask, ones & ~parent_mask))
            ones, zeros = parent_ones, parent_zeros
        self.levels.insert(0, (ones | zeros, ones))

    def search(
        self, probes: np.ndarray, max_distance: int, band_mask: np.uint64
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe indices and code indices of matching pairs in bounded-size batches."""
        zeros = np.zeros(len(probes), np.int64)
        stack = [(0, np.arange(len(probes)), zeros, zeros)]
        while stack:
            depth, probe_idx, node_idx, distance = stack.pop()
            masks, patterns = self.levels[depth]
            diff_bits = (probes[probe_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance) & ((diff_bits & band_mask) == 0)
            )
            if depth + 1 == len(self.levels):
                yield probe_idx[candidates], node_idx[candidates]
                continue
            child_count = len(self.levels[depth + 1][0])
            for start in range(0, len(candidates), MAX_FRONTIER):
                parent = np.repeat(
                    candidates[start : start + MAX_FRONTIER], ARRAY_FAN_OUT
                )
                child = (
                    node_idx[parent] * ARRAY_FAN_OUT
                    + np.arange(len(parent)) % ARRAY_FAN_OUT
                )
                parent = parent[child < child_count]
                child = child[child < child_count]
                stack.append((depth + 1, probe_idx[parent], child, distance[parent]))


def _build_spanning_forest(
    left: np.ndarray,
    right: np.ndarray,
    rotation: int,
    max_distance: int,
    band_mask: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match two pages and return edges from each non-root fingerprint to its component minimum."""
    codes = np.concatenate([left, right]).view(np.uint64)
    fingerprints = (
        codes >> rotation | codes << (FINGERPRINT_BITS - rotation) % FINGERPRINT_BITS
    ).view(np.int64)
    vertices, vertex_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(vertices))
    tree = PatternTree(codes[len(left) :])
    unsigned_mask = np.uint64(band_mask % 2**FINGERPRINT_BITS)
    for probe_idx, match_idx in tree.search(
        codes[: len(left)], max_distance, unsigned_mask
    ):
        roots = _union_pairs(
            roots, vertex_indices[probe_idx], vertex_indices[len(left) + match_idx]
        )
    is_non_root = roots != np.arange(len(vertices))
    return vertices[is_non_root], vertices[roots[is_non_root]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using vectorized union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
