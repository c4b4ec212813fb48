"""Tests for the passage deduplication operators: remove all copies, or keep only the first."""

from collections import Counter
from functools import partial
from itertools import product

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    find_duplicate_window_positions,
    create_documents_df,
    sort_distinct_documents,
    generate_overlapping_sequences,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import run_concurrently, get_selected_params
from wardhouse.llm import minimisers, queries, substring_dedup
from wardhouse.llm.corpus import normalize_whitespace
from wardhouse.llm.substring_dedup import (
    build_compacted_paths,
    remove_repeated_substrings,
)
from wardhouse.llm.suffix_dedup import remove_later_copies, build_sparse_suffix_array

OPERATORS = [remove_repeated_substrings, remove_later_copies]
# (seed, vocabulary size, window). Cases range from heavy branching to long exact duplicates.
CORPUS_PARAMS = [(1, 2, 9), (2, 4, 2), (3, 500, 35), (4, 3, 26)]


def generate_corpus(seed: int, vocab_size: int, window: int) -> list[tuple]:
    overlapping_texts = [
        " ".join(tokens)
        for tokens in generate_overlapping_sequences(seed, 70, vocab_size, 3 * window)
    ]
    hot_phrase_texts = [
        f"{generate_text(i % 7, 9)} {generate_text('hot', window - 1)} {generate_text(i % 5, 9)}"
        for i in range(40)
    ]
    whitespace_variant = "\n" + overlapping_texts[0].replace(" ", " \t") + "\r\n"
    periodic_texts = ["la " * 4 * window, "tick tock " * window, "lone " * window]
    rows = list(
        enumerate(
            [
                *overlapping_texts,
                *hot_phrase_texts,
                whitespace_variant,
                *periodic_texts,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    duplicate_row = (-1, generate_text("alone", 2 * window))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, overlapping_texts[1]),
        (None, overlapping_texts[2]),
        (3, overlapping_texts[4]),
        (None, None),
    ]


def outcome(doc_id, text: str | None, removed_positions: set[int]) -> tuple:
    remaining_words = tuple(
        word for i, word in enumerate(words(text)) if i not in removed_positions
    )
    return (
        doc_id,
        len(words(text)),
        len(removed_positions),
        remaining_words,
        text is None,
    )


def collect_results(result_df) -> Counter:
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return Counter((*row[:3], tuple(words(row.text)), row.text is None) for row in rows)


def reference_remove_all_copies(rows: list[tuple], window: int) -> Counter:
    sequences = [words(text) for _, text in rows]
    forward_matches = find_duplicate_window_positions(sequences, window)
    reverse_matches = find_duplicate_window_positions(
        [tokens[::-1] for tokens in sequences[::-1]], window
    )[::-1]
    return Counter(
        outcome(
            *row, forward_positions | {len(tokens) - 1 - i for i in reverse_positions}
        )
        for row, tokens, forward_positions, reverse_positions in zip(
            rows, sequences, forward_matches, reverse_matches, strict=True
        )
    )


def reference_remove_later_copies(docs_df, window: int) -> Counter:
    distinct_docs = sort_distinct_documents(docs_df)
    duplicate_positions = find_duplicate_window_positions(
        [words(text) for _, text in distinct_docs], window
    )
    removed_by_doc = dict(zip(distinct_docs, duplicate_positions, strict=True))
    return Counter(
        outcome(*row, removed_by_doc[row])
        for row in to_multiset(docs_df, "doc_id", "text").elements()
    )


@pytest.fixture(scope="module")
def on_patchwork(request, spark, spark_at_scale):
    def compute_actual_and_expected(
        operator, at_scale: bool, corpus_params: tuple
    ) -> tuple[Counter, Counter]:
        rows = generate_corpus(*corpus_params)
        window = corpus_params[-1]
        docs_df = with_conflicting_columns(
            create_documents_df(spark_at_scale if at_scale else spark, rows)
        )
        if operator is remove_later_copies:
            return collect_results(
                operator(docs_df, window)
            ), reference_remove_later_copies(docs_df, window)
        return collect_results(operator(docs_df, window)), reference_remove_all_copies(
            rows, window
        )

    return run_concurrently(
        {
            case: partial(compute_actual_and_expected, *case)
            for case in get_selected_params(request, "case")
        }
    )


@pytest.mark.parametrize("case", list(product(OPERATORS, [False, True], CORPUS_PARAMS)))
def test_deduplication_matches_brute_force(on_patchwork, case):
    actual, expected = on_patchwork[case].result()
    assert actual == expected


def test_node_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_sequence_hashes = minimisers.sequence_hashes
    monkeypatch.setattr(
        substring_dedup,
        "sequence_hashes",
        lambda *args: original_sequence_hashes(*args) % 61,
    )
    rows = generate_corpus(5, 50, 12)
    result_df = remove_repeated_substrings(create_documents_df(spark, rows), 12)
    assert collect_results(result_df) == reference_remove_all_copies(rows, 12)


def test_long_duplicate_produces_few_paths_and_suffixes(spark):
    passage = generate_text(0, 40_000)
    docs_df = create_documents_df(
        spark, [(1, f"before {passage} after"), (2, f"ahead {passage} behind")]
    )
    regions = minimisers.find_candidate_regions(docs_df, 35)
    assert build_compacted_paths(regions, 35).count() <= 6
    assert build_sparse_suffix_array(regions, 35).count() < 80_000 / 10
    assert sorted(
        to_multiset(
            remove_repeated_substrings(docs_df), "text", "span_starts", "span_ends"
        )
    ) == [
        ("ahead behind", (1,), (40_001,)),
        ("before after", (1,), (40_001,)),
    ]
    assert sorted(to_multiset(remove_later_copies(docs_df), "doc_id", "n_removed")) == [
        (1, 0),
        (2, 40_000),
    ]


@pytest.mark.parametrize("shape", [CORPUS_PARAMS[0], CORPUS_PARAMS[2]])
def test_finds_duplicates_across_arrow_batches(spark_at_scale, shape):
    docs_df = create_documents_df(spark_at_scale, generate_corpus(*shape))
    window = shape[-1]
    spark_at_scale.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert collect_results(
            remove_later_copies(docs_df, window)
        ) == reference_remove_later_copies(docs_df, window)
    finally:
        spark_at_scale.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, " x\n\na  b\tc\ny \n"), (3, "a b  d\n")]
    )
    assert sorted(to_multiset(remove_later_copies(docs_df, 3), "doc_id", "text")) == [
        (1, "a b c"),
        (2, " x\n\ny \n"),
        (3, "a b  d\n"),
    ]


def test_normalize_whitespace_preserves_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\0a \n b\t\tc\x0bd  e\x1f ",
        *map("".join, product("a \n", repeat=4)),
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assert dict(docs_df.select("text", normalize_whitespace("text")).collect()) == {
        text: " ".join(words(text)) for text in texts
    }


def test_preserves_invalid_utf8_bytes(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", "CAST(X'FF2061' AS STRING) AS text"
    )
    deduped_df = remove_later_copies(docs_df, 2).selectExpr("doc_id", "hex(text)")
    assert sorted(to_multiset(deduped_df)) == [(0, "FF2061"), (1, "")]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_later_copies_query_matches_reference(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    expected = reference_remove_later_copies(
        spark.read.parquet(f"{dataset_dir}/documents.parquet"), 50
    )
    assert (
        collect_results(queries.texts_without_later_copies(spark, dataset_dir))
        == expected
    )
