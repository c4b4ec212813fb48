"""Queries that run each operator on a full table in a data folder, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lower, lpad, sha2

from wardhouse.llm import bpe, mixing, quality_rules
from wardhouse.llm.corpus import read_table, normalize_whitespace, stored
from wardhouse.llm.licenses import scan_licenses
from wardhouse.llm.line_dedup import remove_repeated_lines
from wardhouse.llm.simhash import find_near_duplicate_groups
from wardhouse.llm.substring_dedup import remove_repeated_substrings
from wardhouse.llm.suffix_dedup import remove_later_copies
from wardhouse.llm.top_k import quantize, top_k
from wardhouse.llm.warc_reader import read_warc, resolve_revisits
from wardhouse.llm.warc_writer import write_warc
from wardhouse.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(_read_texts(spark, folder)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_lines(_read_texts(spark, folder)).select(
        "doc_id", "n_removed_lines", "longest_removed_run", "text"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in scratch storage and read back each record's metadata."""
    archives = write_warc(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "archives")
    )
    records = stored(
        read_warc(archives).drop("payload", "fields", "url"), "warc-records"
    )
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its verdict under the standard policy.

    For a document rejected by exactly one rule, `n_lost_to_rule` is the number of documents
    rejected by that rule alone.
    """
    policy = quality_rules.STANDARD_POLICY
    metrics = quality_rules.write_quality_metrics(_read_texts(spark, folder))
    ablations = quality_rules.compute_rule_ablations(metrics, [policy]).selectExpr(
        "rule AS deciding_rule", "n_flipped AS n_lost_to_rule"
    )
    verdicts = (
        quality_rules.apply_policy(metrics, policy)
        .withColumn("base_failed", ~quality_rules.BASE_POLICY.keeps())
        .join(broadcast(ablations), "deciding_rule", "left")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    diagnostic_columns = ["failure_bits", "policy", "deciding_rule", "n_lost_to_rule"]
    return verdicts.select(
        "doc_id", *metric_columns, "base_failed", "kept", *diagnostic_columns
    )


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings and return word counts and a digest of each remaining text."""
    return remove_repeated_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def texts_without_later_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long passages across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_later_copies(_read_texts(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "source"
    )
    return mixing.mix_sources(
        documents, mixing.round_robin_weights(*SOURCE_WEIGHTS)
    ).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard", "quota"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(_read_texts(spark, folder)).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th vector, excluding itself."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter(col("id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS)
