"""String expressions for labels and for keys that match people across source databases."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    java_method,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    regexp_substr,
    split_part,
    trim,
    upper,
    when,
)


def licence_id(number: Column, state: Column) -> Column:
    """Format a doctor's licence as `number-state`, or return null if either part is null."""
    return concat(number, lit("-"), state)


def complement_label(text: Column) -> Column:
    """Extract the description from a complement like `01 - TEXT`; empty if it has no separator."""
    return split_part(text, lit("- "), lit(2))


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def tax_key(tax_number: Column) -> Column:
    """Normalize a tax number to its 11 digits.

    Returns null for any other digit count, or for a placeholder made of one repeated digit.
    """
    digits = regexp_replace(tax_number, "[^0-9]+", "")
    return regexp_substr(digits, lit(r"\A(?!([0-9])\1{10})[0-9]{11}\z"))


def name_key(name: Column) -> Column:
    """Normalize a name: strip accents, uppercase, and trim and collapse spaces. Null becomes empty.

    Spark has no built-in Unicode decomposition, so this calls the ICU library bundled with it.
    """
    text = coalesce(name, lit(""))
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    is_ascii = octet_length(text) == length(text)
    unaccented = when(is_ascii, text).otherwise(
        regexp_replace(decomposed, r"\p{M}+", "")
    )
    return trim(regexp_replace(upper(unaccented), " {2,}", " "))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or null if none match."""
    names = (when(conditions[name], name) for name in sorted(conditions))
    return empty_as_null(concat_ws(",", *names))
