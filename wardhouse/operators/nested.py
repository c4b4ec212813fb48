"""Strict parsing of paginated JSON.

Each body is parsed once into Spark's variant type. That parser rejects duplicate keys and very long
strings, and rounds very large integers, so affected pages fall back to `exact_json`. An item is a
struct with `fast` and `exact` fields, one of which is null. The functions here handle either form.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    map_keys,
    schema_of_variant,
    split,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wardhouse.operators.exact_json import parse_page_exact

# Matches negative zero or an integer that may overflow a long. Matches inside strings are harmless.
LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-?[0-9]{19}|-0(?![.eE]))"
MAX_TOTAL = 2**63 - 1


def parse_json_pages(
    pages: DataFrame, items_key: str, total_key: str, children_key: str | None = None
) -> DataFrame:
    """Parse each page's `body` and add its `items` and reported `total` as columns.

    `items` is null unless the whole body is one valid JSON object with an array under `items_key`.
    `total` is null unless it is written as a JSON integer, and is capped at `MAX_TOTAL`.
    `children_key` names the nested array that will later be read with `child_items`.
    """
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    # The sentinel is the hash of the body, which prevents the body from spoofing it.
    sentinel = xxhash64("body").cast("string")
    parsed = try_parse_json(concat(lit("["), "body", lit(',"'), sentinel, lit('"]')))
    is_fully_parsed = try_variant_get("_json", "$[1]", "string").eqNullSafe(sentinel)
    is_fast_path = col("_is_fast")
    exact_page = parse_page_exact(
        when(~is_fast_path, col("body")), items_key, total_key, children_key
    )

    items = when(
        is_fast_path, try_variant_get("_json", f"$[0].{items_key}", "array<variant>")
    )
    total = when(is_fast_path, try_variant_get("_json", f"$[0].{total_key}", "variant"))
    exact_total = col("_exact.total")
    return (
        pages.withColumn("_json", parsed)
        .withColumn(
            "_is_fast", is_fully_parsed & ~col("body").rlike(LOSSY_NUMBER_PATTERN)
        )
        .withColumns({"_exact": exact_page, "_items": items})
        .select(
            *pages.columns,
            _coalesce_items(col("_items"), col("_exact.items")).alias("items"),
            coalesce(
                when(schema_of_variant(total) == "BIGINT", total.try_cast("bigint")),
                exact_total.try_cast("bigint"),
                when(~exact_total.startswith("-"), MAX_TOTAL),
            ).alias("total"),
        )
    )


def _coalesce_items(fast: Column, exact: Column) -> Column:
    """Build item structs from whichever array is not null."""
    arrays = (
        coalesce(fast, array()).alias("fast"),
        coalesce(exact, array()).alias("exact"),
    )
    return when(fast.isNotNull() | exact.isNotNull(), arrays_zip(*arrays))


def as_record(item: Column) -> Column:
    """Convert a JSON object to a map of strings. Other JSON values become null.

    Unlike a struct, a map distinguishes a missing key from a null value.
    """
    return coalesce(
        item["exact"]["record"], item["fast"].try_cast("map<string,string>")
    )


def raw_text(item: Column) -> Column:
    """Serialize an item back to JSON."""
    return coalesce(item["exact"]["raw"], to_json(item["fast"]))


def child_items(item: Column, key: str) -> Column:
    """Return the items of the array under `key`, or null or empty if the value is not an array."""
    fast_items = try_variant_get(item["fast"], f"$.{key}", "array<variant>")
    return _coalesce_items(fast_items, item["exact"]["children"])


def missing_keys(record: Column, required_keys: Iterable[str]) -> Column:
    """Return a sorted array of the required keys missing from a record (all, if it is null)."""
    required_array = split(lit(",".join(sorted(required_keys))), ",")
    return coalesce(array_except(required_array, map_keys(record)), required_array)
