"""Row hashing, for comparing wide rows without shuffling all their columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, sha2, unhex

DIGEST_BYTES = 16


def row_digest(columns: Iterable[str]) -> Column:
    """Hash scalar columns with SHA-256, truncated to 128 bits.

    Nulls hash the same as each other, but differently from empty strings.
    """
    strings = (col(name).cast("string") for name in columns)
    length_prefixed = (concat(octet_length(text), lit(":"), text) for text in strings)
    serialized_row = concat(*(coalesce(value, lit("-")) for value in length_prefixed))
    return unhex(sha2(serialized_row, 256).substr(1, 2 * DIGEST_BYTES))
