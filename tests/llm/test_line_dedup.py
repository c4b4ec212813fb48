from collections import Counter
from functools import partial
from os.path import commonprefix

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    find_duplicate_window_positions,
    create_documents_df,
    sort_distinct_documents,
    generate_overlapping_sequences,
    with_conflicting_columns,
)
from tests.support import run_concurrently, create_df, get_selected_params
from wardhouse.llm import line_suffixes, queries
from wardhouse.llm.corpus import WHITE_SPACE
from wardhouse.llm.line_dedup import remove_repeated_lines, find_repeated_runs


def split_lines(text: str | None) -> list[str]:
    return list(
        filter(None, (line.strip(WHITE_SPACE) for line in (text or "").split("\n")))
    )


def collect_results(result_df) -> Counter:
    rows = result_df.select("doc_id", "n_removed_lines", "text").collect()
    return Counter(
        (*row[:2], tuple(split_lines(row.text)), row.text is None) for row in rows
    )


def reference_line_dedup(docs_df, min_lines: int) -> Counter:
    distinct_docs = sort_distinct_documents(docs_df)
    duplicate_positions = find_duplicate_window_positions(
        [split_lines(text) for _, text in distinct_docs], min_lines
    )
    removed = dict(zip(distinct_docs, duplicate_positions, strict=True))
    expected = Counter()
    for doc_id, text in to_multiset(docs_df, "doc_id", "text").elements():
        remaining_lines = tuple(
            line
            for i, line in enumerate(split_lines(text))
            if i not in removed[doc_id, text]
        )
        expected[doc_id, len(removed[doc_id, text]), remaining_lines, text is None] += 1
    return expected


def test_suffix_array_is_sorted_with_correct_lcp_values(either_spark):
    sequences = [
        [int(item[1:-1]) for item in items]
        for items in generate_overlapping_sequences(1, 25, 3, 90)
    ]
    sequences += [[7] * 70, [7] * 8, [7] * 9, [7] * 64, [7]]
    rows = [
        (doc_no, 0, i, line_id)
        for doc_no, ids in enumerate(sequences)
        for i, line_id in enumerate(ids)
    ]
    lines_df = create_df(
        either_spark, "_doc_no long, _text_hash long, line_no int, line_id long", rows
    )
    suffix_array = (
        line_suffixes.build_suffix_array(lines_df).orderBy("line_id", "slot").collect()
    )

    suffixes = [sequences[row["_doc_no"]][row.line_no :] for row in suffix_array]
    assert len(suffixes) == len(rows) and suffixes == sorted(suffixes)
    adjacent_pairs = zip([[], *suffixes], suffixes)
    assert [row.lcp for row in suffix_array] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.fixture(scope="module")
def on_patchwork(request, spark):
    def run_case(vocab_size: int, min_lines: int) -> tuple[Counter, Counter]:
        texts = [
            "\n".join(items)
            for items in generate_overlapping_sequences(min_lines, 60, vocab_size, 14)
        ]
        rows = list(
            enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "same\n" * 40])
        )
        disjoint_doc = (-1, "p\nq\nr")
        rows += [
            disjoint_doc,
            disjoint_doc,
            (None, texts[1]),
            (None, texts[2]),
            (3, texts[4]),
            (None, None),
        ]
        docs_df = with_conflicting_columns(create_documents_df(spark, rows))
        return collect_results(
            remove_repeated_lines(docs_df, min_lines)
        ), reference_line_dedup(docs_df, min_lines)

    return run_concurrently(
        {
            shape: partial(run_case, *shape)
            for shape in get_selected_params(request, "shape")
        }
    )


@pytest.mark.parametrize("shape", [(400, 1), (400, 2), (3, 7), (30, 3)])
def test_line_dedup_matches_brute_force_reference(on_patchwork, shape):
    actual, expected = on_patchwork[shape].result()
    assert actual == expected


def test_removes_isolated_duplicate_lines(spark):
    texts = ["a\nmenu\nb", "c\nmenu\nd", "only line", "only line", "e\nf\ne"]
    result_df = remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    assert to_multiset(
        result_df, "doc_id", "text", "n_removed_lines", "longest_removed_run"
    ) == {
        (0, "a\nmenu\nb", 0, 0): 1,
        (1, "c\nd", 1, 1): 1,
        (2, "only line", 0, 0): 1,
        (3, "", 1, 1): 1,
        (4, "e\nf", 1, 1): 1,
    }


@pytest.mark.parametrize("min_lines", [1, 2])
def test_handles_skewed_line_and_long_duplicate_run(spark_at_scale, min_lines):
    long_text = "\n".join(map(str, range(5_000)))
    texts = [f"menu\nitem {i % 50}\nmenu\nown {i}" for i in range(300)] + [
        long_text,
        f"new\n{long_text}",
    ]
    docs_df = create_documents_df(spark_at_scale, enumerate(texts))
    result_df = remove_repeated_lines(docs_df, min_lines)
    assert collect_results(result_df) == reference_line_dedup(docs_df, min_lines)
    assert to_multiset(
        result_df.filter("doc_id = 301"), "text", "longest_removed_run"
    ) == {("new", 5_000): 1}


@pytest.mark.parametrize(
    ("min_lines", "wanted", "text"),
    [
        (1, [(2, 3, 2, 1), (2, 1, 2, 1)], "\n y\n\nz"),
        (2, [(2, 3, 2, 1)], "\n y\n\nz\nx\n"),
    ],
)
def test_runs_are_maximal_and_blank_lines_attach_to_preceding_line(
    spark, min_lines, wanted, text
):
    docs_df = create_documents_df(
        spark, [(1, "a\nb\nc\nx"), (2, "\n y\n\n a\r\n\n\nb\nc\n \nz\nx\n")]
    )
    runs_df = find_repeated_runs(docs_df, min_lines)
    assert to_multiset(
        runs_df.selectExpr("_doc_no", "length", "copies", "first._doc_no")
    ) == Counter(wanted)
    assert to_multiset(
        remove_repeated_lines(docs_df, min_lines).filter("doc_id = 2"), "text"
    ) == {(text,): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_line_dedup_matches_reference_on_full_table(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    expected = reference_line_dedup(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), 1
    )
    assert (
        collect_results(queries.texts_without_repeated_lines(spark, sf_dir)) == expected
    )
