import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan
from wardhouse.llm import bpe, queries

TRICKY_TEXTS = [
    "It's O'Neil'S 2024 ''s !'t 3.14",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w>",
    "ΟΔΟΣ İstanbul ẞ é ́ ﬁ ①② 한국어 😀👩‍👩‍👧",
    "a" * 127 + " " + "a" * 128 + " " + "a" * 129,
    "".join(map(chr, range(0x250))),
    " ".join(f"a{chr(code_point)}B" for code_point in range(0x250)),
    generate_text(1, 8_000).replace(" ", ""),
    generate_text(2, 30_000),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[tuple[int, ...], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


def test_codec_matches_reference_tokenizer_on_arbitrary_text(vocabulary):
    codec = bpe.Codec.load(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    fragments = st.text() | st.text("ab' \ns.1É") | st.just("<|endoftext|>")

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(fragments).map("".join)))
    def assert_matches_reference(texts):
        for text, ids in zip(
            texts, codec.encode([text.encode() for text in texts]), strict=True
        ):
            assert (tuple(ids), codec.decode(ids)) == reference_round_trip(
                tokenizer, text
            )

    assert_matches_reference()


def test_round_trip_handles_edge_case_long_and_duplicate_rows(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TRICKY_TEXTS),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, rows)).coalesce(2),
        vocabulary,
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text), "theirs")
        for doc_id, text in rows
    ]
    actual = to_multiset(decoded_df, "doc_id", "token_ids", "decoded", "`a.b`")
    assert sorted(actual.elements(), key=repr) == sorted(expected, key=repr)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_BYTES", 0)
    codec = bpe.Codec.load()
    texts = [b"said <|endoftext|> again"]
    assert codec.encode(texts)[0].tolist() == codec.encode(texts)[0].tolist()


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([320, None, -1, 10**6, 321],)]
    )
    assert to_multiset(bpe.decode(ids_df.coalesce(1)), "decoded") == {
        ("",): 2,
        ("a</w> b</w>",): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_and_decode(create_documents_df(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer_config(vocabulary):
    spec = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(spec)


def test_token_digests_match_reference_on_full_table(spark, data_dir):
    sf_dir = data_dir / "sf0.001"
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = {}
    for row in pq.read_table(sf_dir / "documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected[
            row["doc_id"], len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads)
        ] = 1
    assert to_multiset(queries.token_digests(spark, str(sf_dir))) == expected
