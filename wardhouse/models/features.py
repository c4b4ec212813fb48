"""Feature vectors for the linear models."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame

NUM_HASH_FEATURES = 2**14


def with_features(
    df: DataFrame,
    categorical: Mapping[str, Column],
    numeric: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a hashed `features` vector of one-hot categorical values and unscaled numeric values.

    Feature hashing avoids a pass to build a vocabulary and keeps the model size fixed. Nulls are
    ignored, so a row with missing values is scored on its remaining features.
    """
    inputs = {f"_{name}": value.cast("string") for name, value in categorical.items()}
    inputs |= {
        f"_{name}": value.cast("double") for name, value in (numeric or {}).items()
    }
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df.withColumns(inputs)).drop(*inputs)
