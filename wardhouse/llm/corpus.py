"""Shared helpers for corpus operators: word matching, document keys and intermediate tables.

A document is a row with an integer `doc_id` and a `text`. Together they form a composite key, so
rows with duplicate or null ids are distinguished by their text. Rows that match on both are
duplicates of the same document. Documents are ordered by id (nulls last), then by text hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    trim,
    xxhash64,
)

from wardhouse.scratch import materialize
from wardhouse.session import default_setting

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
DOC_KEY = ["_doc_no", "_text_hash"]
MAX_LONG = 2**63 - 1
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table_name}.parquet")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")
    )


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Add the non-null `DOC_KEY` columns used to identify and sort documents."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_LONG))
    return documents.withColumns(
        dict(zip(DOC_KEY, (doc_id, xxhash64("text")), strict=True))
    )


def join_on_doc_key(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results_df` (one row per `DOC_KEY`) to the documents, replacing same-named columns.

    Results are never broadcast: they grow with the corpus, and their arrays are many times larger
    in memory than the file sizes Spark uses for its estimates.
    """
    keyed_df = with_doc_key(documents.drop(*results_df.columns))
    return keyed_df.join(results_df.hint("merge"), DOC_KEY, how).drop(*DOC_KEY)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared scratch storage and return the resulting table.

    Upstream shuffle files are no longer needed afterwards and can be as large as the corpus, so
    they are deleted immediately instead of waiting for garbage collection.
    """
    with default_setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, label)
