import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df
from wardhouse.llm import mixing, queries
from wardhouse.llm.apportionment import apportion
from wardhouse.llm.corpus import stored

SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCK_CONFIG = mixing.MixConfig(block_tokens=8, shard_tokens=500)


def reference_apportion(votes: list[int], seats: int) -> list[int]:
    allocations = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocations[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocations[i] + 1),
            )
        ] += 1
    return allocations


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped: dict = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in sources if name not in capped)
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in sources
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["a", "B", "é", "￿", "𝄞", "", None]
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 60)), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (900, None, "silent"),
        (901, "x", "tiny"),
    ]
    return [*rows, rows[0], rows[0], (902, generate_text("long", 3_000), "B")]


def test_apportion_matches_sequential_sainte_lague_allocation(either_spark):
    rng = random.Random(1)
    cases = [
        ([53, 24, 23], 7),
        ([1, 1, 1], 2),
        ([0, 0], 3),
        ([5], 0),
        ([1000] + [1] * 30, 400),
    ]
    for _ in range(30):
        cases.append((rng.choices(range(9), k=rng.randint(1, 9)), rng.randrange(60)))
    rows, expected = [], []
    for case_id, (votes, seats) in enumerate(cases):
        rows += [(case_id, *party_votes, seats) for party_votes in enumerate(votes)]
        expected += [
            (case_id, *allocation)
            for allocation in enumerate(reference_apportion(votes, seats))
        ]
    votes_df = create_df(
        either_spark, "house int, party int, votes long, house_seats long", rows
    )
    assert expected[:3] == [(0, 0, 3), (0, 1, 2), (0, 2, 2)]
    assert sorted(to_multiset(apportion(votes_df))) == expected


def test_each_source_is_within_tolerance_of_redistributed_target(either_spark, corpus):
    docs_df = with_conflicting_columns(create_df(either_spark, SCHEMA, corpus))
    mix_rows = mixing.mix_sources(
        docs_df, mixing.round_robin_weights(5, 2, 1), SMALL_BLOCK_CONFIG
    ).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in mix_rows) == Counter(
        corpus
    )

    sizes = Counter()
    rows_by_shard = defaultdict(list)
    for row in mix_rows:
        assert row["size"] == len(words(row.text)) and 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        rows_by_shard[row.source, row.shard].append(row)
    targets = reference_targets(sizes)
    for source, target in targets.items():
        rows = [row for row in mix_rows if row.source == source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [float(target)] * len(rows)
        )
        tolerance = SMALL_BLOCK_CONFIG.block_tokens * (
            2 + len({row.shard for row in rows}) / 2
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            float(target), abs=tolerance
        )

    assert sum(source == "hot" for source, _ in rows_by_shard) > 4
    for rows in rows_by_shard.values():
        max_tokens = 2 * sum(row["size"] for row in rows)
        assert sum(row.taken for row in rows) == min(
            rows[0].quota * SMALL_BLOCK_CONFIG.block_tokens, max_tokens
        )
        epoch_counts = [row.taken / row["size"] for row in rows if row["size"]] or [0]
        assert (
            max(epoch_counts) - min(epoch_counts) <= 1
            and sum(epochs % 1 > 0 for epochs in epoch_counts) <= 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus):
    def sample_corpus(num_partitions: int, seed: int) -> Counter:
        docs_df = create_df(spark, SCHEMA, corpus).repartition(num_partitions)
        config = mixing.MixConfig(seed=seed)
        return to_multiset(
            mixing.mix_sources(docs_df, mixing.round_robin_weights(1), config),
            "text",
            "taken",
        )

    assert (
        sample_corpus(1, seed=0) == sample_corpus(7, seed=0) != sample_corpus(1, seed=1)
    )


def test_explicit_source_weights_with_unreachable_budget(spark):
    rows = [
        (1, generate_text(1, 16), "wanted"),
        (2, generate_text(2, 800), "unwanted"),
        (3, generate_text(3, 8), None),
    ]
    weight = mixing.weights_by_source({"wanted": 3, None: 0.5})
    mix_df = mixing.mix_sources(
        create_df(spark, SCHEMA, rows), weight, SMALL_BLOCK_CONFIG
    )
    assert sorted(to_multiset(mix_df, "doc_id", "target", "taken")) == [
        (1, 32, 32),
        (2, 0, 0),
        (3, 16, 16),
    ]


def test_mixed_corpus_contains_exactly_the_sampled_words(spark):
    rows = [(1, " a\tb\n\nc ", 3, 5), (2, "d e", 2, 0), (3, "f", 1, 2), (4, None, 0, 0)]
    result_df = mixing.build_mixed_corpus(
        create_df(spark, "id int, text string, size long, taken long", rows)
    )
    assert sorted(to_multiset(result_df, "id", "epoch", "text").elements()) == [
        (1, 0, " a\tb\n\nc "),
        (1, 1, " a\tb"),
        (3, 0, "f"),
        (3, 1, "f"),
    ]


def test_packing_plan_fills_blocks_without_gaps(spark, corpus):
    config = mixing.MixConfig(
        budget=1.2, max_epochs=9, block_tokens=8, shard_tokens=500
    )
    docs_df = create_df(spark, SCHEMA, corpus[:300])
    mix_df = stored(
        mixing.mix_sources(docs_df, mixing.round_robin_weights(2, 1), config), "mix"
    )
    tokens_by_block = Counter()
    tokens_by_doc = Counter()
    for segment in (
        mixing.build_packing_plan(mix_df, config).orderBy("position").collect()
    ):
        assert segment.position == tokens_by_block[segment[:3]]
        tokens_by_block[segment[:3]] += segment.end - segment.start
        tokens_by_doc[segment.doc_id] += segment.end - segment.start
    quotas = to_multiset(mix_df, "source", "shard", "quota")
    assert tokens_by_block == {
        (*shard_key, block): 8 for *shard_key, quota in quotas for block in range(quota)
    }
    assert tokens_by_doc == dict(
        list(to_multiset(mix_df.filter("taken > 0"), "doc_id", "taken"))
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    mix_df = mixing.mix_sources(
        create_df(spark, SCHEMA, rows), mixing.round_robin_weights(1)
    )
    assert list(to_multiset(mix_df, "target", "taken").elements()) == [(0, 0)] * len(
        rows
    )


def test_source_mix_matches_reference_targets_on_full_table(spark, data_dir):
    mix_df = queries.source_mix(spark, str(data_dir / "sf0.01"))
    totals = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    targets = reference_targets({source: size for source, size, _, _ in totals})
    for source, _, target, sampled_tokens in totals:
        assert target == pytest.approx(float(targets[source]))
        assert sampled_tokens == pytest.approx(
            target, abs=mixing.MixConfig().block_tokens
        )
