"""Byte-pair encoding (BPE) and decoding of documents using a byte-level JSON vocabulary.

The vocabulary file uses the `tokenizers` format, and the output matches that package. The file is
loaded on the driver and serialized with the tasks. No shuffle is required.

Rows are processed independently: duplicates get identical results, and empty input gives empty
output. Null text is treated as empty and has no tokens. No truncation or padding is applied.
Special tokens are never inserted, but those present in the text are encoded to their ids. Other
columns pass through unless they share a name with an output column.
"""

import json
import os
import re
from collections.abc import Iterable, Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardhouse.llm.batches import with_computed_columns
from wardhouse.llm.bpe_merges import NO_PART, MergeTable
from wardhouse.llm.bpe_words import BYTE_ALPHABET, PreTokenizer, token_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_SHORT_WORD_LENGTH = 128
MAX_REMEMBERED_BYTES = 64 * 2**20
CACHE_ENTRY_BYTES = 120
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(documents: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and the token count `n_tokens`.

    `vocab_path` defaults to `DEFAULT_VOCABULARY` in the directory given by `$TOKENIZER_DIR`.
    """
    codec = Codec.load(vocab_path)

    def encode_batch(texts: Sequence[bytes]) -> tuple:
        ids = codec.encode(texts)
        return [row.astype(np.int32) for row in ids], list(map(len, ids))

    schema = "token_ids array<int>, n_tokens long"
    return with_computed_columns(documents, ["text"], encode_batch, schema)


def decode(encoded_df: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, skipping null and unknown ids."""
    codec = Codec.load(vocab_path)

    def decode_batch(ids: Sequence[np.ndarray | None]) -> tuple:
        return (["" if row is None else codec.decode(row) for row in ids],)

    return with_computed_columns(
        encoded_df, ["token_ids"], decode_batch, "decoded string"
    )


def encode_and_decode(documents: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Encode and decode in a single pass to show each text as a model would receive it.

    Adds `packed_ids` (little-endian unsigned 32-bit integers), `n_tokens` and `decoded`.
    """
    codec = Codec.load(vocab_path)

    def round_trip_batch(texts: Sequence[bytes]) -> tuple:
        ids = codec.encode(texts)
        return (
            [row.tobytes() for row in ids],
            list(map(len, ids)),
            list(map(codec.decode, ids)),
        )

    schema = "packed_ids binary, n_tokens long, decoded string"
    return with_computed_columns(documents, ["text"], round_trip_batch, schema)


class Codec:
    """BPE encoder and decoder for one vocabulary, with a bounded cache of encoded text chunks."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_ids = _build_symbol_ids(vocab, "")
        self._final_ids = _build_symbol_ids(
            vocab, model.get("end_of_word_suffix") or ""
        )
        self._splitter = PreTokenizer(config)

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = {
            token.encode(): _pack_ids([token_id])
            for token, token_id in special_tokens.items()
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(b"(%s)" % (b"|".join(longest_first) or b"(?!)"))
        self._remembered = dict(self._specials)
        self._remembered_bytes = 0

        # If no decoder is configured, output the raw vocabulary tokens separated by spaces.
        to_bytes, self._separator = (
            (token_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | special_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Codec":
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(json.loads(vocab_file.read_text(encoding="utf-8")))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids for each text, encoding all uncached chunks in one batch."""
        if self._remembered_bytes > MAX_REMEMBERED_BYTES:
            self._remembered, self._remembered_bytes = dict(self._specials), 0
        chunked_texts = list(map(self._chunks, texts))
        self._remember(set().union(*chunked_texts).difference(self._remembered))
        packed_ids = (
            b"".join(map(self._remembered.get, chunks)) for chunks in chunked_texts
        )
        return [np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in packed_ids]

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))].astype(np.int32)
        tokens = self._spellings.take(valid_ids).drop_null()
        token_list = pa.ListArray.from_arrays([0, len(tokens)], tokens)
        return (
            pc.binary_join(token_list, self._separator)[0]
            .as_py()
            .decode(errors="replace")
        )

    def _chunks(self, text: bytes) -> list[bytes]:
        """Split around special tokens, and also on whitespace if the pre-tokenizer discards it."""
        chunks = []
        for i, segment in enumerate(self._special.split(text)):
            chunks += (
                segment.split()
                if self._splitter.drops_space and i % 2 == 0
                else [segment]
            )
        return chunks

    def _remember(self, chunks: Iterable[bytes]) -> None:
        words_by_chunk = {
            chunk: self._splitter.words(chunk.decode(errors="replace"))
            for chunk in chunks
        }
        words = sorted(set(chain.from_iterable(words_by_chunk.values())), key=len)
        length_buckets = (
            list(group)
            for _, group in groupby(words, lambda word: (len(word) - 1).bit_length())
        )
        ids_by_word = dict(
            zip(
                words,
                chain.from_iterable(map(self._merged, length_buckets)),
                strict=True,
            )
        )
        for chunk, chunk_words in words_by_chunk.items():
            ids = self._remembered[chunk] = b"".join(map(ids_by_word.get, chunk_words))
            self._remembered_bytes += len(chunk) + len(ids) + CACHE_ENTRY_BYTES

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Apply merges to words within a factor of two in length and return their packed ids."""
        lengths = np.array(list(map(len, words)))
        symbols = np.frombuffer(b"".join(words), np.uint8)
        last_indices = lengths.cumsum() - 1
        ids = self._inner_ids[symbols]
        ids[last_indices] = self._final_ids[symbols[last_indices]]
        if lengths.max() > MAX_SHORT_WORD_LENGTH:
            long_words = np.split(ids, last_indices[:-1] + 1)
            return [
                _pack_ids(self._merges.merge_long(word.tolist())) for word in long_words
            ]

        padded_ids = np.full((len(words), lengths.max()), NO_PART, np.int32)
        padded_ids[np.arange(lengths.max()) < lengths[:, None]] = ids
        merged = self._merges.merge_short(padded_ids)
        packed_ids = _pack_ids(merged[merged != NO_PART])
        end_offsets = (
            np.cumsum((merged != NO_PART).sum(axis=1)) * TOKEN_ID_DTYPE.itemsize
        )
        return [
            packed_ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids).astype(TOKEN_ID_DTYPE).tobytes()


def _build_symbol_ids(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup from each byte value to the token id of its symbol followed by `suffix`."""
    symbols = sorted(BYTE_ALPHABET, key=BYTE_ALPHABET.get)
    return np.array([ids[symbol + suffix] for symbol in symbols], np.int32)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("the vocabulary must be byte-level BPE")
    unsupported = {option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)}
    for token in config["added_tokens"]:
        unsupported |= {
            option for option in UNSUPPORTED_TOKEN_OPTIONS if token.get(option)
        }
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.add(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"the vocabulary uses {', '.join(sorted(unsupported))}: not supported"
        )
