"""Near-duplicate detection by SimHash (Charikar, 2002) over word shingles.

Grouping scans the texts once and never shuffles them. Fingerprints are deduplicated before the
search in `gray_index`, so a group of exact duplicates costs no more than a single document.
"""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from wardhouse.llm.batches import with_computed_columns
from wardhouse.llm.corpus import DOC_KEY, with_doc_key, stored
from wardhouse.llm.gray_index import FINGERPRINT_BITS, find_near_duplicate_edges
from wardhouse.operators.graph import connected_components
from wardhouse.operators.joins import join_parent

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42


def compute_simhash(text: bytes, shingle_size: int = SHINGLE_SIZE) -> int:
    """Compute a signed 64-bit fingerprint by bitwise majority vote over XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_size` words is a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of a graph linking documents whose fingerprints are within
    Hamming distance `max_distance`. Null and blank texts have fingerprint zero and are matched like
    any other. Duplicate rows are preserved, and empty input yields empty output. `component_id` is
    null only if no group member has an id. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_size)
    representatives = stored(
        _fingerprint_representatives(fingerprints, max_distance).drop("first"),
        "fingerprint-leaders",
    )
    return join_parent(
        fingerprints, representatives, ["fingerprint"], spread_by=DOC_KEY
    ).select("doc_id", "fingerprint", col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, with all columns.

    If that document appears in multiple rows, only one is kept.
    """
    representatives = _fingerprint_representatives(
        _compute_fingerprints(documents, shingle_size), max_distance
    )
    retained_keys = (
        representatives.filter(col("first") == col("leader"))
        .select("leader.*")
        .select(*DOC_KEY)
    )
    rows = with_doc_key(documents.select("doc_id", "text", struct("*").alias("row")))
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("variant"))
    return (
        rows.select(
            *DOC_KEY, "row", xxhash64(col("row").cast("string")).alias("variant")
        )
        .withColumn("listing", row_number)
        .filter("listing = 1")
        .join(retained_keys, DOC_KEY)
        .select("row.*")
    )


def _compute_fingerprints(documents: DataFrame, shingle_size: int) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    with_fingerprints = with_computed_columns(
        with_doc_key(documents.select("doc_id", "text")),
        ["text"],
        lambda texts: [[compute_simhash(text, shingle_size) for text in texts]],
        "fingerprint long",
    )
    return stored(with_fingerprints.drop("text"), "fingerprints")


def _fingerprint_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to its `first` document and group representative (`leader`)."""
    first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    members = stored(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "group"), "fingerprint"
        ),
        "linked",
    )
    representatives = stored(
        members.groupBy("group").agg(F.min("first").alias("leader")), "leaders"
    )
    assignments = join_parent(
        members.drop("first"), representatives, ["group"], spread_by=["fingerprint"]
    )
    return distinct_fingerprints.join(assignments, "fingerprint", "left").select(
        "fingerprint", "first", coalesce("leader", "first").alias("leader")
    )
