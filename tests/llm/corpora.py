"""Synthetic test corpora and pure-Python reference helpers for text processing."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no\xa0break here \x1c\x85 é𝄞",
    "nul\0 x\n",
]
# Output and intermediate column names that could collide with columns in the input.
CONFLICTING_COLUMN_NAMES = (
    "start end count size line line_no digest words n_words fingerprint row rank target taken "
    "licenses token_ids failure_bits original first shard _0 _doc_no a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words: int) -> str:
    """Generate random five-letter words that resemble clean text."""
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices("abcdeilmnorstu", k=5)) for _ in range(num_words))
        + "."
    )


def generate_overlapping_sequences(
    seed: int, count: int, vocab_size: int, max_segment_len: int
) -> list[list[str]]:
    """Generate sequences by concatenating random items and slices of earlier sequences."""
    rng, sequences = random.Random(seed), [[]]
    for _ in range(count):
        items: list[str] = []
        for _ in range(rng.randint(1, 4)):
            source, length = rng.choice([*sequences, items]), rng.randint(
                1, max_segment_len
            )
            if rng.random() < 0.6 and source:
                start = rng.randrange(len(source))
                items = items + source[start : start + length]
            else:
                items = items + [
                    f"w{rng.randrange(vocab_size)}é" for _ in range(length)
                ]
        sequences.append(items)
    rng.shuffle(sequences)
    return sequences


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, converting array values to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def sort_distinct_documents(df: DataFrame) -> list[tuple]:
    """Return distinct (doc_id, text) pairs sorted by ID (nulls last), then by text hash."""
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    return list(
        map(tuple, df.select("doc_id", "text").distinct().orderBy(*sort_keys).collect())
    )


def find_duplicate_window_positions(
    sequences: list[list[str]], window: int
) -> list[set[int]]:
    """Return, per sequence, the positions covered by a window that duplicates an earlier one."""
    seen, duplicate_positions = set(), []
    for items in sequences:
        duplicate_positions.append(set())
        for start in range(len(items) - window + 1):
            ngram = tuple(items[start : start + window])
            if ngram in seen:
                duplicate_positions[-1].update(range(start, start + window))
            seen.add(ngram)
    return duplicate_positions
