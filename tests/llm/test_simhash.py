import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df
from wardhouse.llm import queries
from wardhouse.llm.gray_index import PatternTree, find_near_duplicate_edges
from wardhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_near_duplicate_components(
    fingerprints, max_distance: int = 3
) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_components(fingerprints, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    min_id_by_fingerprint = {}
    for group in find_near_duplicate_components([fp for _, fp in fingerprints]):
        doc_ids = [
            doc_id for doc_id, fp in fingerprints if fp in group and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(group, min(doc_ids, default=None))
    return [(doc_id, fp, min_id_by_fingerprint[fp]) for doc_id, fp in fingerprints]


@pytest.fixture(scope="module")
def corpus():
    base_words = generate_text(0, 600).split()
    near_duplicates = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 600, 15)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a b c",
        generate_text(1, 20_000),
    ]
    texts += [generate_text(2, 40)] * 30 + [
        generate_text(seed, 40) for seed in range(3, 12)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:9],
        (3, generate_text(20, 9)),
        (None, generate_text(21, 9)),
        (None, "one"),
    ]


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 2**16), (3, 5), (0, 50), (6, 40)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    # Simulate a skewed band: these fingerprints share their upper 48 bits.
    fingerprints += [
        fingerprints[5] >> 16 << 16 | rng.getrandbits(16) for _ in range(120)
    ]
    for _ in range(300):
        flipped_bits = rng.sample(
            range(64), rng.randint(max(distance - 1, 1), distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), distance, page_size
    )
    assert find_components(
        fingerprints, edges_df.collect()
    ) == find_near_duplicate_components(fingerprints, distance)


def test_pattern_tree_assigns_each_bit_to_exactly_one_node_per_path():
    codes = np.array([0b0000, 0b0001, 0b0011, 0b0010, 0b0110, 0b0111], np.uint64)
    root, inner, leaves = (masks.tolist() for masks, _ in PatternTree(codes).levels)
    assert (root, inner, leaves) == (
        [2**64 - 0b1000],
        [0b100, 0b110],
        [0b011] * 4 + [0b001] * 2,
    )


def test_groups_match_brute_force(either_spark, corpus):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(either_spark, corpus))
    )
    expected = reference_groups(corpus)
    assert (
        len({fp for _, fp, _ in expected})
        > len({group_id for _, _, group_id in expected}) + 5
    )
    assert to_multiset(groups_df) == Counter(
        (doc_id, signed(fp), group_id) for doc_id, fp, group_id in expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, corpus):
    docs_df = with_conflicting_columns(create_documents_df(spark, corpus))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns

    fingerprints = [
        (row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()
    ]
    expected = reference_groups(corpus)
    groups = find_near_duplicate_components([fp for _, fp, _ in expected])
    assert [sum(fp in group for _, fp in fingerprints) for group in groups] == [
        1
    ] * len(groups)
    assert all((doc_id, fp, doc_id) in expected for doc_id, fp in fingerprints)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet")
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in table.to_pylist()]
    )
    actual = to_multiset(queries.simhash_groups(spark, str(data_dir / "sf0.001")))
    assert actual == {
        (doc_id, f"{fp:016x}", group_id): 1 for doc_id, fp, group_id in expected
    }
