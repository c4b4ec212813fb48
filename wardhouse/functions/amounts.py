"""Expressions for monetary amounts. Decimal types are used throughout to keep totals exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when, zeroifnull

TOTAL_TYPE = "decimal(28,2)"


def signed_amount(amount: Column, is_expense: Column) -> Column:
    """Negate expense amounts. A null flag leaves the sign unchanged."""
    return when(is_expense, -amount).otherwise(amount)


def billed_amount() -> Column:
    """Return the sum of an exam's patient and insurer charges, treating nulls as 0."""
    return (zeroifnull("nr_vl_particular") + zeroifnull("nr_vl_convenio")).cast(
        TOTAL_TYPE
    )


def total_amount(amount: Column) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def total_positive(amount: Column) -> Column:
    """Sum the positive amounts (inflows) in a group."""
    return total_amount(when(amount > 0, amount))


def total_negative(amount: Column) -> Column:
    """Sum the negative amounts (outflows) in a group, preserving the sign."""
    return total_amount(when(amount < 0, amount))
