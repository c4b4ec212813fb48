"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input schema and update `n_chars` when `text` changes. Extra columns pass
through unchanged regardless of name, any column may be null, and empty input yields empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when

from wardhouse.llm import bpe, mixing
from wardhouse.llm.corpus import WORD_PATTERN, read_table, stored
from wardhouse.llm.line_dedup import remove_repeated_lines
from wardhouse.llm.quality_rules import STANDARD_POLICY, evaluate_rules
from wardhouse.llm.queries import SOURCE_WEIGHTS
from wardhouse.llm.simhash import drop_near_duplicates
from wardhouse.scratch import release

OPERATOR_COLUMNS = ("doc_id", "text", "source")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return _apply_operator(
        lambda df: evaluate_rules(df).filter(STANDARD_POLICY.keeps()), docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents left with no words as a result."""
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return _apply_operator(
        lambda df: remove_repeated_lines(df).filter(should_keep), docs
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, one row per use. Documents with no words are dropped."""
    weight = mixing.round_robin_weights(*SOURCE_WEIGHTS)
    return _apply_operator(
        lambda df: mixing.build_mixed_corpus(mixing.mix_sources(df, weight)), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` per row. Null text yields no tokens."""
    return bpe.encode(docs.select(*OPERATOR_COLUMNS)).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stored(stage(spark, docs, sf_dir), name)
        release(docs)
        docs = result_df
    return docs


def _apply_operator(
    operator: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> DataFrame:
    """Apply an operator, packing extra columns in a struct to avoid name collisions, then unpack."""
    quoted_cols = {name: col(f"`{name.replace('`', '``')}`") for name in docs.columns}
    extra_cols = [
        column for name, column in quoted_cols.items() if name not in OPERATOR_COLUMNS
    ]
    packed_col = struct(
        octet_length("text").alias("bytes"), struct(*extra_cols).alias("columns")
    )
    result_df = operator(docs.select(*OPERATOR_COLUMNS, packed_col.alias("original")))

    output_cols = {name: col("original.columns")[name] for name in docs.columns}
    output_cols |= {name: col(name) for name in OPERATOR_COLUMNS}
    if "n_chars" in output_cols:
        is_shortened = octet_length("text") < col("original.bytes")
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        output_cols["n_chars"] = when(is_shortened, text_length).otherwise(
            output_cols["n_chars"]
        )
    return result_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )
