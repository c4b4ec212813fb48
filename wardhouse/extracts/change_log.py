"""Study lifecycle events from the teleradiology change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, sha2, unhex, when

from wardhouse.defaults import TELERADIOLOGY_SOURCE
from wardhouse.extracts.exams import join_visits
from wardhouse.functions.times import request_time
from wardhouse.sources import Sources
from wardhouse.sources.schemas import VISIT_KEY

# Sort orders for a report's signatures. The production table sorts by the logged value, compared
# as a string, so a backdated signature ranks ahead of one that was logged earlier.
ORDER_BY_LOGGED_VALUE = ("ds_after", "dt_log")
ORDER_BY_LOG_TIME = ("dt_log", "ds_after")


def is_integration() -> Column:
    """Return whether a log row records a study's arrival in the teleradiology system."""
    return (col("ds_table") == "atendimentos") & (col("ds_operation") == "INSERT")


def is_signature() -> Column:
    """Return whether a log row records a report signature, excluding revocations."""
    return col("ds_field").eqNullSafe("dt_assinado") & col("ds_after").isNotNull()


def filter_log_events(audit_log: DataFrame, condition: Column, key: str) -> DataFrame:
    """Return matching log rows with a timestamp and record id, renaming the id column to `key`."""
    events = audit_log.filter(
        condition & col("cd_key").isNotNull() & col("dt_log").isNotNull()
    )
    return events.withColumnRenamed("cd_key", key)


def value_digest() -> Column:
    """Hash `ds_after` for row comparison, since it can hold an entire report.

    Values shorter than a SHA-256 digest are returned as unhashed bytes.
    """
    value = col("ds_after").cast("binary")
    return when(length(value) < 32, value).otherwise(unhex(sha2(value, 256)))


def get_exam_requests(sources: Sources) -> DataFrame:
    """Return the id and `requested_at` time of each teleradiology exam with a matching visit."""
    sources = sources.of(TELERADIOLOGY_SOURCE)
    visits = sources.table("atendimentos").select(
        *VISIT_KEY, request_time().alias("requested_at")
    )
    return join_visits(sources.table("exames"), visits).select(
        "cd_exame", "requested_at"
    )
