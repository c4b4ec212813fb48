"""Test the generic operators against brute-force results, including skewed keys and nulls."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tests.support import (
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
    to_sorted_rows,
)
from wardhouse.operators import merge, ordered, paging, quantiles
from wardhouse.operators.events import join_requests
from wardhouse.operators.expansion import repeat_rows
from wardhouse.operators.graph import connected_components, page_rank
from wardhouse.operators.joins import ROWS_PER_SALT_SETTING, join_parent
from wardhouse.operators.similarity import find_similar_strings
from wardhouse.operators.sizing import broadcast_if_small, is_broadcastable


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="module")
def unadapted(spark_at_scale):
    """Return a session with large-input plans, no AQE and eight partitions, to measure task skew."""
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set(ROWS_PER_SALT_SETTING, "100")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, rng, how):
    keys = [1] * 5 + [2, 3, 4, 9, 9, None]
    child_df = create_df(
        spark_at_scale, "k int, id int", [(rng.choice(keys), n) for n in range(400)]
    )
    parent_df = create_df(
        spark_at_scale, "k int, v string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    salted_df = join_parent(child_df, parent_df, ["k"], how, spread_by=["id"])
    assert "_salt" in get_physical_plan(salted_df)
    assert to_sorted_rows(salted_df) == to_sorted_rows(
        child_df.join(parent_df, "k", how)
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(unadapted, hot_key):
    child_df = unadapted.range(20_000).selectExpr(
        f"IF(id < 10000, {hot_key}, id) AS k", "id"
    )
    parent_df = unadapted.range(20_000).selectExpr("id AS k", "id AS v")
    joined_df = join_parent(child_df, parent_df, ["k"], "left", spread_by=["id"])
    assert get_max_partition_fraction(joined_df) < 0.2


def test_join_requests_avoids_skew_from_duplicate_events(unadapted):
    events_df = unadapted.range(20_000).selectExpr(
        "least(id, 9999) AS k", "least(id, 9999) AS at"
    )
    matched_df = join_requests(events_df, unadapted.range(10_000).toDF("k"), "k")
    assert matched_df.count() == 10_000
    assert get_max_partition_fraction(matched_df) < 0.2


def test_repeat_rows_distributes_large_counts_across_partitions(unadapted):
    counts_df = create_df(
        unadapted, "k string, n int", [("none", 0), ("one", 1), ("hot", 1_000_001)]
    )
    repeated_df = repeat_rows(counts_df, col("n"), "copy")
    stats_df = repeated_df.groupBy("k").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert to_sorted_rows(stats_df) == [("hot", *[1_000_001] * 3), ("one", 1, 1, 1)]
    assert get_max_partition_fraction(repeated_df) < 0.25


def test_broadcast_depends_on_estimated_size(spark):
    df = spark.range(1_000)
    assert is_broadcastable(df) and not is_broadcastable(spark.range(10**9))
    assert broadcast_if_small(df, 100) is df
    assert broadcast_if_small(df, 10**6) is not df


def test_window_measures_match_brute_force(either_spark, rng):
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (rng.choice(keys), i, rng.choice([None, *range(-5, 6)])) for i in range(600)
    ]
    rows += [("hot", None, 3), ("lone", 1, None)]
    value = col("v")
    result_df = ordered.with_window_measures(
        create_df(either_spark, "k string, at int, v int", rng.sample(rows, len(rows))),
        ["k"],
        ["at"],
        count=ordered.count_before(),
        total=ordered.sum_before(value),
        low=ordered.min_before(value),
        high=ordered.max_before(value),
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        size=ordered.group_size(),
    )
    groups = defaultdict(list)
    for key, _, value, *measures in to_sorted_rows(result_df):
        groups[key].append((value, measures))
    assert sum(map(len, groups.values())) == len(rows)
    for group in groups.values():
        values = [value for value, _ in group]
        for i, (_, measures) in enumerate(group):
            preceding = [value for value in values[:i] if value is not None]
            min_max = [min(preceding, default=None), max(preceding, default=None)]
            lag_lead = [[None, *values][i], [*values, None][i + 1]]
            assert measures == [i, sum(preceding), *min_max, *lag_lead, len(values)]


def test_window_measures_distribute_single_group_across_partitions(unadapted):
    df = unadapted.range(20_000).selectExpr("1 AS k", "id * id AS at")
    result_df = ordered.with_window_measures(
        df, ["k"], ["at"], count=ordered.count_before()
    )
    assert get_max_partition_fraction(result_df.filter("count * count = at")) < 0.3


def test_window_measures_plan_stays_small_with_many_shuffle_partitions(spark_at_scale):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(100).selectExpr("1 AS k", "id")
    result_df = ordered.with_window_measures(
        df, ["k"], ["id"], size=ordered.group_size()
    )
    assert len(get_physical_plan(result_df.filter("size > 1"))) < 50_000


def test_quantiles_match_numpy(either_spark, rng):
    groups = {
        size: [float(rng.randrange(60)) for _ in range(size)]
        for size in (1, 2, 3, 10, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    values = create_df(either_spark, "k int, v double", [*rows, (0, None)])
    measures = [quantiles.value_count(), quantiles.lower_median()]
    measures += [quantiles.quantile(0.5), quantiles.quantile(0.9)]
    ranked_df = quantiles.ranked_values(values, ["k"], col("v"))
    all_null_row, *actual_rows = to_sorted_rows(ranked_df.groupBy("k").agg(*measures))
    assert all_null_row == (0, 0, None, None, None)
    for (size, values), row in zip(groups.items(), actual_rows, strict=True):
        lower_median = sorted(values)[(size - 1) // 2]
        assert row == pytest.approx(
            (size, size, lower_median, *np.quantile(values, [0.5, 0.9]))
        )


def test_keep_first_selects_whole_row_with_nulls_last(spark):
    rows = [(1, 2, "A"), (1, 1, "B"), (1, 1, None), (1, None, "0"), (2, None, None)]
    stock_df = create_df(spark, "exam int, material int, lot string", rows)
    deduplicated_df = merge.keep_first(
        stock_df, ["exam"], merge.nulls_last("material", "lot")
    )
    assert to_sorted_rows(deduplicated_df) == [(1, 1, "B"), (2, None, None)]


def test_row_numbers_are_ordered_across_partitions(unadapted, tmp_path):
    df = unadapted.range(5_000).selectExpr(
        "IF(id = 7, NULL, hash(id) * 1000000L + id) AS k"
    )
    paging.with_row_number(df, ["k"]).write.csv(str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/part-*"))
    row_numbers, keys = zip(
        *(line.split(",") for path in files for line in path.read_text().split())
    )
    assert len(files) == 8
    assert list(map(int, row_numbers)) == list(range(1, 5_001))
    assert keys[-1] == "" and list(map(int, keys[:-1])) == sorted(map(int, keys[:-1]))


@pytest.mark.parametrize("offset", [3, paging.MAX_TOP_K + 3, 19_998])
def test_paginate_returns_correct_page_at_any_offset(spark, offset):
    page_df = paging.paginate(spark.range(20_000), ["id"], limit=5, offset=offset)
    assert to_sorted_rows(page_df) == [(i,) for i in range(20_000)[offset : offset + 5]]


def test_connected_components_handles_long_chain(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(leaf, 1_000) for leaf in range(1_001, 1_050)]
    edges_df = create_df(
        spark,
        "a int, b int",
        [*chain, *star, (2_000, 2_001), (3_000, 3_000), (None, 1)],
    )
    members = defaultdict(list)
    for node, component in to_sorted_rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(201)),
        list(range(1_000, 1_050)),
        [2_000, 2_001],
    ]


@pytest.mark.parametrize("dead_ends", [[], [(2, 4, 1), (0, 5, 2)]])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5), (3, 0, 1), *dead_ends]
    num_nodes = 4 + len(dead_ends)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(3):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        create_df(spark, "source int, target int, weight bigint", edges), 3, 0.85
    )
    assert [row[-1] for row in to_sorted_rows(ranks_df)] == pytest.approx(scores)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def test_find_similar_strings_returns_all_pairs_when_buckets_are_split(spark, rng):
    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "A", "😀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    words = ["AB", "ABABAB", "ANA LOBO", "ANA LOBO SA", "PACIENTE A IDENTIFICAR"]
    rows = sorted(
        {(rng.choice([1, 1, 1, 2]), add_typos(rng.choice(words))) for _ in range(500)}
    )
    same_day_pairs = (
        (day, a, b)
        for (day, a), (other_day, b) in combinations(rows, 2)
        if day == other_day
    )
    distances = ((day, a, b, edit_distance(a, b)) for day, a, b in same_day_pairs)
    names_df = create_df(spark, "day int, name string", rows)
    matches_df = find_similar_strings(names_df, "day", "name", bucket_size=3)
    assert len(re.findall("Join", get_physical_plan(matches_df))) > 3
    assert sorted(
        (day, *sorted([a, b]), edits) for day, a, b, edits in to_sorted_rows(matches_df)
    ) == [pair for pair in distances if pair[-1] <= 2]
