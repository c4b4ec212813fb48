"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates are partitioned into shards and queries into blocks, so neither has to fit in memory.
Each task builds an inverted index for one shard. For each query in a block, it accumulates weighted
postings into a dense array of candidate scores and selects the shard's top k with a partial sort.
The per-shard results are then merged for each query.

A sparse vector is a row with `id`, `terms` (array of int) and `weights` (array of long).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardhouse.llm.corpus import MAX_LONG

HIT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantize(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse vectors with weights floor(scale * x), omitting zeros.

    Vectors that are null or contain a null or non-finite component are dropped. Weights are clamped
    to the range of a long. Other columns are ignored.
    """
    components = col(vector_column).cast("array<double>")
    quantized = embeddings.filter(
        forall(components, lambda x: F.abs(x) < math.inf)
    ).select(
        col(id_column).cast("long").alias("id"),
        transform(components, lambda x: floor(x * scale)).alias("dense"),
    )
    terms = array_compact(
        transform("dense", lambda weight, index: when(weight != 0, index))
    )
    weights = F.filter("dense", lambda weight: weight != 0)
    return quantized.select("id", terms.alias("terms"), weights.alias("weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    All candidates whose id differs from the query's are ranked, even with a zero or negative score.
    Ties are broken by ascending id. Rows with a null id, terms or weights are dropped. Duplicate
    candidates are ranked once per row. Identical queries are deduplicated, and distinct queries
    that share an id are ranked separately. Scores are clamped to the range of a long. The result is
    empty if either input is empty. Other columns are ignored.

    Each task holds about `shard_rows` candidates and `block_rows` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = candidates.select("id", "terms", "weights").dropna()
    queries = queries.select("id", "terms", "weights").dropna().distinct()
    num_shards = math.ceil(candidates.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_rows) or 1

    def group_by_tile(
        vectors: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        return (
            vectors.withColumn("hash", xxhash64("id", "terms", "weights"))
            .withColumn(bucket_column, pmod("hash", lit(num_buckets)).cast("int"))
            .withColumn(replica_column, _explode_range(num_replicas))
            .groupBy("shard", "block")
        )

    hits = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            ", ".join(f"{name} long" for name in HIT_COLUMNS),
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class InvertedIndex:
    """Maps each term in a shard to its posting list of row indices and weights."""

    def __init__(self, shard: pa.Table):
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        lengths = pc.list_value_length(shard["terms"]).to_numpy()
        rows = np.repeat(np.arange(shard.num_rows), lengths)[term_order]
        weights = (
            pc.list_flatten(shard["weights"]).to_numpy().astype(np.int64)[term_order]
        )
        unique_terms, offsets = np.unique(terms[term_order], return_index=True)
        posting_lists = zip(np.split(rows, offsets[1:]), np.split(weights, offsets[1:]))
        self._by_term = dict(zip(unique_terms.tolist(), posting_lists))
        self._heaviest = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        self._row_count = shard.num_rows

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Compute the inner product of a query with every row."""
        may_overflow = self._heaviest * sum(map(abs, weights)) > MAX_LONG
        scores = np.zeros(self._row_count, object if may_overflow else np.int64)
        for term, weight in zip(terms, weights, strict=True):
            if term in self._by_term:
                rows, posting_weights = self._by_term[term]
                np.add.at(
                    scores,
                    rows,
                    posting_weights.astype(scores.dtype, copy=False) * weight,
                )
        return (
            scores.clip(-MAX_LONG - 1, MAX_LONG).astype(np.int64)
            if may_overflow
            else scores
        )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = []
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        index = InvertedIndex(shard)
        for query in queries.to_pylist():
            scores = index.scores(query["terms"], query["weights"])
            eligible_rows = np.flatnonzero(ids != query["id"])
            top_rows = eligible_rows[_top_k_indices(scores[eligible_rows], k)]
            hits += [
                (query["id"], query["hash"], ids[row], scores[row]) for row in top_rows
            ]
    columns = np.array(hits, np.int64).reshape(-1, len(HIT_COLUMNS)).T
    return pa.table(dict(zip(HIT_COLUMNS, columns, strict=True)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
