import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import to_multiset, with_conflicting_columns
from tests.support import create_df, get_physical_plan
from wardhouse.llm.top_k import quantize, top_k

SCHEMA = "vec_id long, embedding array<double>"


def clamp_to_long(value: int) -> int:
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> Counter:
    valid_vectors = [
        (vec_id, tuple(clamp_to_long(math.floor(256 * x)) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = Counter()
    for query_id, query in {row for row in valid_vectors if row[0] % query_stride == 0}:
        scored = [
            (-clamp_to_long(sum(a * b for a, b in zip(query, vector))), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        hits.update(
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        )
    return hits


def search(spark, rows: list[tuple], query_stride: int, k: int, **tile_sizes):
    vectors_df = quantize(with_conflicting_columns(create_df(spark, SCHEMA, rows)))
    return top_k(
        vectors_df.filter(f"id % {query_stride} = 0"), vectors_df, k, **tile_sizes
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 7, "block_rows": 9}])
def test_results_match_brute_force_regardless_of_tile_size(spark, sizes):
    rng = random.Random(0)
    values = [0.0, 0.0, 0.0, 0.001, -0.001, 0.5, -0.5, 0.26]
    rows = [
        (vec_id, rng.choices(values, k=rng.randint(3, 6))) for vec_id in range(-10, 110)
    ]
    rows += [(vec_id, [0.5, 0.5, 0.5]) for vec_id in range(200, 260)]
    edge_cases = [
        None,
        [],
        [0.0],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e9, -1e9],
        [1e30],
    ]
    rows += [(300 + 5 * i, vector) for i, vector in enumerate(edge_cases)]
    rows += [(None, [1.0]), rows[10], rows[11], (5, [-1.0, 2.0]), (400, [0.1] * 5_000)]
    hits_df = search(spark, rows, 5, 4, **sizes)
    assert to_multiset(hits_df) == brute_force_top_k(rows, 5, 4)
    assert "Cartesian" not in get_physical_plan(
        hits_df
    ) and "Broadcast" not in get_physical_plan(hits_df)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])]
    assert sorted(to_multiset(search(spark, rows, 50, 5))) == [
        (0, 1, 2, 0),
        (0, 2, 1, -65536),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_hits_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 50, 5).collect() == []
