"""Detect licenses by hashing canonicalized text, using only DataFrame operations.

Text is normalized to remove differences that do not affect its meaning, roughly following the SPDX
matching guidelines, and its SHA-256 digest is joined against those of known licenses. Only complete
segments match: a whole document, a whole line, or consecutive whole paragraphs such as a source
file header. A license with a modified condition, or a sentence that only mentions a license,
therefore never matches it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wardhouse.llm.corpus import DOC_KEY, join_on_doc_key, with_doc_key, stored
from wardhouse.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    build_license_catalog,
    build_long_license_catalog,
)
from wardhouse.operators.sizing import broadcast_if_small

# Optional comment markers, then "copyright" or a symbol, followed by a symbol, year or placeholder.
COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:(?:copyright|\(c\))[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©).*+"
    r"(?:\R[^\p{L}\p{N}\n]*+all rights reserved\.?)?"
)
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]++"
# Maps spelling variants to a canonical form. Applied after removing whitespace and punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}
MAX_BROADCAST_BYTES = 32 * 2**20
CATALOG_ENTRY_KEY = ["license_id", "category", "text_digest"]


def canonicalize_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and non-alphanumerics, and normalize spelling."""
    without_notices = regexp_replace(lower(text), COPYRIGHT_LINE_PATTERN, "")
    expanded_text = replace(without_notices, lit("&"), lit("and"))
    canonical = regexp_replace(expanded_text, NON_ALPHANUMERIC_PATTERN, "")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return canonical


def canonical_digest(text: Column) -> Column:
    return unhex(sha2(canonicalize_text(text), 256))


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add `licenses`, the most restrictive `license_category`, and `is_license_text` per document.

    `licenses` is a sorted array of ids. "All rights reserved" is included only if nothing else
    matches, because many licensed works also contain it. `is_license_text` is true if the entire
    document matches a catalog entry. `catalog` has `license_id`, `category` and `text` columns and
    overrides `build_license_catalog` and `build_long_license_catalog`. Categories not in
    `CATEGORIES` are treated as the most restrictive.

    Unmatched documents, including those with null or empty text, get an empty array and a null
    category. Duplicate rows get identical results, and empty input gives empty output. Catalog rows
    with a null value or empty canonical text are ignored. Other columns pass through unless they
    share a name with an output column.
    """
    return join_on_doc_key(documents, _match_licenses(documents, catalog)).withColumns(
        {
            "licenses": coalesce("licenses", array().cast("array<string>")),
            "is_license_text": coalesce("is_license_text", lit(False)),
        }
    )


def _match_licenses(documents: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Return one row per matched `DOC_KEY`. With a small catalog, only the matches are shuffled."""
    catalog_segments = stored(
        _hash_catalog_segments(documents.sparkSession, catalog), "licenses"
    )
    matched_segments = _hash_document_segments(documents).join(
        broadcast_if_small(catalog_segments, MAX_BROADCAST_BYTES), "digest"
    )
    matches = (
        matched_segments.withColumn("start", col("place") - col("piece"))
        .groupBy(*DOC_KEY, *CATALOG_ENTRY_KEY, "pieces", "start")
        .agg(collect_set("piece").alias("found"))
        .filter(size("found") == col("pieces"))
    )

    is_grant = col("license_id") != ALL_RIGHTS_RESERVED
    granted_ids = sort_array(collect_set(when(is_grant, col("license_id"))))
    license_ids = when(bool_or(is_grant), granted_ids).otherwise(
        lit([ALL_RIGHTS_RESERVED])
    )
    category_rank = array_position(lit(list(reversed(CATEGORIES))), col("category"))
    return matches.groupBy(*DOC_KEY).agg(
        license_ids.alias("licenses"),
        F.min(struct(~is_grant, category_rank, "category"))["category"].alias(
            "license_category"
        ),
        bool_or(col("start") == 0).alias("is_license_text"),
    )


def _hash_catalog_segments(spark: SparkSession, catalog: DataFrame | None) -> DataFrame:
    """Hash each catalog entry both as a whole and by paragraph.

    Returns one row per segment with its `digest`, index (`piece`) and segment count (`pieces`).
    """
    license_texts = build_license_catalog(spark) if catalog is None else catalog
    entries = license_texts.select(
        "license_id",
        "category",
        canonical_digest(col("text")).alias("text_digest"),
        _non_empty_digests(_split_paragraphs(col("text"))).alias("paragraphs"),
    )
    if catalog is None:
        entries = entries.unionByName(
            build_long_license_catalog(spark).toDF(*CATALOG_ENTRY_KEY),
            allowMissingColumns=True,
        )
    segmentations = entries.withColumn(
        "cut", explode(array(array("text_digest"), "paragraphs"))
    )
    segments = segmentations.select(
        *CATALOG_ENTRY_KEY,
        size("cut").alias("pieces"),
        posexplode("cut").alias("piece", "digest")
    )
    return segments.dropna().filter(_has_content(col("digest"))).distinct()


def _hash_document_segments(documents: DataFrame) -> DataFrame:
    """Return a `digest` for each document's full text (`place` 0), then its paragraphs and lines.

    Null separators ensure that only adjacent paragraphs have consecutive `place` values.
    """
    text, separator = col("text"), lit(None)
    lines = array_except(split(text, "\n"), array_append(_split_paragraphs(text), text))
    digests = concat(
        array(canonical_digest(text), separator),
        _non_empty_digests(_split_paragraphs(text)),
        flatten(
            transform(
                _non_empty_digests(lines), lambda digest: array(separator, digest)
            )
        ),
    )
    # Explode digests rather than text so that the join's null check does not recompute them.
    return with_doc_key(documents.select("doc_id", "text")).select(
        *DOC_KEY, posexplode(digests).alias("place", "digest")
    )


def _split_paragraphs(text: Column) -> Column:
    """Split text into paragraphs.

    Returns an empty array for single-paragraph text, since the full text is matched separately.
    """
    return array_remove(split(text, PARAGRAPH_BREAK_PATTERN), text)


def _non_empty_digests(texts: Column) -> Column:
    return F.filter(transform(texts, canonical_digest), _has_content)


def _has_content(digest: Column) -> Column:
    return digest != canonical_digest(lit(""))
