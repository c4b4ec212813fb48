"""Diff and merge large, partially overlapping tables while shuffling only the overlap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    lit,
    pmod,
    shiftright,
    substring,
    to_date,
    xxhash64,
)

from wardhouse.functions.digests import row_digest
from wardhouse.operators.merge import keep_first
from wardhouse.operators.sizing import estimate_input_bytes, is_broadcastable
from wardhouse.scratch import materialize

# Maximum file size at which position bitmaps are broadcast: about a million pages.
BITMAP_BYTES = 16 * 1024 * 1024


def find_added_rows(incoming: DataFrame, existing: DataFrame, time: str) -> DataFrame:
    """Return the `incoming` rows missing from `existing`, preserving duplicates like `exceptAll`.

    Each day in the `time` column is first compared by checksum (the sum of its row digests).
    Matching days add nothing, and days absent from `existing` add all their rows. Only the
    remaining days are compared row by row. Rows with a null `time` are treated as one extra day.
    """
    if is_broadcastable(incoming) and is_broadcastable(existing):
        return incoming.exceptAll(existing)
    day = to_date(time)

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        digest = F.hex(row_digest(df.columns))
        return df.select(day, digest, lit(sign)).toDF("_day", "digest", "sign")

    def checksum_diff(start: int) -> Column:
        digest_half = conv(substring("digest", start, 16), 16, 10).cast("decimal(20,0)")
        return F.sum(col("sign") * digest_half)

    daily_diff = (
        hash_rows(incoming, 1)
        .union(hash_rows(existing, -1))
        .groupBy("_day")
        .agg(
            ((checksum_diff(1) != 0) | (checksum_diff(17) != 0)).alias("differs"),
            (F.min("sign") < 0).alias("is_stored"),
        )
    )
    changed_days = materialize(daily_diff.filter("differs"), "differing-days")

    def filter_days(df: DataFrame, condition: str) -> DataFrame:
        # Safe to broadcast: there is at most one row per day.
        selected_days = broadcast(changed_days.filter(condition).select("_day"))
        return df.join(selected_days, day.eqNullSafe(col("_day")), "left_semi")

    late_rows = filter_days(incoming, "is_stored").exceptAll(
        filter_days(existing, "is_stored")
    )
    return late_rows.union(filter_days(incoming, "NOT is_stored"))


def prune_superseded_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    page_keys: Sequence[str],
    position: str,
) -> DataFrame:
    """Prefilter wide rows without shuffling them, leaving the result of `keep_first` unchanged.

    A row is located by `page_keys` and `position`, and `order` may use only these columns. The
    location of each key's first row is broadcast in per-page bitmaps. All rows at those locations
    are kept, so a page delivered twice still yields duplicate keys. If there are too many pages to
    broadcast the bitmaps, no rows are pruned.
    """
    if is_broadcastable(df):
        return df
    # A hash collision between 64-position blocks is harmless: it only keeps extra rows.
    block_hash = xxhash64(*page_keys, shiftright(position, 6))
    offset = pmod(coalesce(position, lit(0)), lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), offset)
    first_rows = keep_first(df.select(*keys, *page_keys, position), keys, order)
    bitmaps = first_rows.groupBy(block_hash.alias("_block")).agg(
        bit_or(mask).alias("_places")
    )
    bitmaps = materialize(bitmaps, "first-places")
    if estimate_input_bytes(bitmaps) > BITMAP_BYTES:
        return df
    is_first = (block_hash == col("_block")) & (mask.bitwiseAND(col("_places")) != 0)
    return df.join(broadcast(bitmaps), is_first, "left_semi")


def reduce_duplicate_keys(
    df: DataFrame, keys: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of `reducer(df)`, bypassing it for unique keys where possible.

    `reducer` must return one row per key and leave rows with a unique key unchanged. Duplicate keys
    are found from the key columns alone. If they are few enough to broadcast, all other rows pass
    through without a shuffle. The input is scanned up to three times.
    """
    if is_broadcastable(df):
        return reducer(df)
    # A hash collision is harmless: it only sends extra rows through `reducer`.
    key_hash = xxhash64(*keys)
    duplicate_keys = (
        df.groupBy(key_hash.alias("_key")).count().filter("count > 1").select("_key")
    )
    duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    if duplicate_keys.isEmpty():
        return df
    if not is_broadcastable(duplicate_keys):
        return reducer(df)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys), key_hash == col("_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(reducer(duplicates_df))
