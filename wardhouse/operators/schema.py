"""Helpers for conforming DataFrames to a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, *extra_exprs: str) -> DataFrame:
    """Select the schema's columns by name, cast them to its types, and append `extra_exprs`."""
    cast_exprs = (
        f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return df.selectExpr(*cast_exprs, *extra_exprs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    untyped_df = spark.range(0).selectExpr(
        *(f"NULL AS `{name}`" for name in schema.names)
    )
    return conform(untyped_df.limit(0), schema)
