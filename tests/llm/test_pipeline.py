"""Tests for the five pipeline stages, run in sequence on synthetic documents."""

import os
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Share this page.\nRead the next one."
TEXTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(10, 22)} | {
    1: "Too short.",
    2: generate_text(2, 80).upper(),
    3: f"{generate_text(3, 80)}\n{FOOTER}",
    4: f"{generate_text(4, 80)}\n{FOOTER}",
    5: f"{generate_text(3, 80)}\n{FOOTER}",
    6: generate_text(6, 5_000),
    7: generate_text(6, 5_000) + " Postscript.",
    8: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, f"s{doc_id % 3}", text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(create_df(spark, SCHEMA, [*rows, rows[0]]))
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    return corpus_dir


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Return the input documents followed by each stage's output, read back from Parquet."""
    dfs = [spark.read.parquet(str(folder / "documents.parquet"))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], str(folder)).write.parquet(str(folder / name))
        dfs.append(spark.read.parquet(str(folder / name)))
    return dfs


def test_each_filter_drops_only_expected_documents(outputs):
    ids_by_stage = [to_multiset(df, "doc_id") for df in outputs[:4]]
    dropped_ids = [
        sorted(doc_id for (doc_id,) in before - after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [[1, 2, 8], [5], [7, 10]]
    assert to_multiset(outputs[2].filter("doc_id IN (3, 4)"), "text") == {
        (TEXTS[3],): 1,
        (generate_text(4, 80),): 1,
    }


def test_shared_lines_are_kept_only_in_first_document(spark, folder):
    passage = generate_text("passage", 60)
    footer = "Share this page."
    unique_lines = {
        doc_id: [generate_text(f"{doc_id}-{i}", 80) for i in range(2)]
        for doc_id in (1, 2)
    }
    texts = {
        doc_id: "\n".join([head, passage, tail, footer])
        for doc_id, (head, tail) in unique_lines.items()
    }
    docs_df = create_df(
        spark,
        SCHEMA,
        [(doc_id, text, None, "s", len(text)) for doc_id, text in texts.items()],
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = stage(spark, docs_df, str(folder))
    expected = {1: texts[1], 2: "\n".join(unique_lines[2])}
    assert to_multiset(docs_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected.items()
    }


def test_stages_preserve_columns_and_update_n_chars(outputs):
    for df in outputs[1:5]:
        assert df.schema == outputs[0].schema
        assert df.filter("n_chars <> length(text)").isEmpty()
        assert set(to_multiset(df, "size", "n_words", "row", "`a.b`")) == {
            ("theirs",) * 4
        }


def test_mix_upsamples_word_count_by_50_percent(outputs):
    words_before, words_after = (
        sum(len(words(row.text)) for row in df.collect()) for df in outputs[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert max(to_multiset(outputs[4], "doc_id").values()) == 2


def test_full_pipeline_outputs_tokenized_mix(spark, folder, outputs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    mix_rows = outputs[4].collect()
    expected = Counter(
        (row.doc_id, tuple(tokenizer.encode(row.text).ids)) for row in mix_rows
    )
    assert to_multiset(outputs[5], "doc_id", "token_ids") == expected
    assert (
        to_multiset(corpus_pipeline.run(spark, str(folder)), "doc_id", "token_ids")
        == expected
    )


@pytest.mark.parametrize(("at", "rows_left"), list(enumerate([0, 12, 4, 0, 12])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, at, rows_left):
    _, stage = corpus_pipeline.STAGES[at]
    edge_case_df = create_df(
        spark, SCHEMA, [(None, text, None, None, None) for text in EDGE_CASE_TEXTS] * 2
    )
    assert (
        len(stage(spark, with_conflicting_columns(edge_case_df), str(folder)).collect())
        == rows_left
    )
    assert stage(spark, create_df(spark, SCHEMA, []), str(folder)).collect() == []
