"""Registry of jobs by name. Each takes a SparkSession and landing path and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardhouse import (
    extracts,
    history,
    identity,
    models,
    plans,
    quality,
    reports,
    streaming,
)

PACKAGES = (extracts, plans, streaming, quality, history, reports, identity, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
