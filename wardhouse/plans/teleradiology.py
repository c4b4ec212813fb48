"""Load the teleradiology production table and archive its source change log."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct, xxhash64, zeroifnull

from wardhouse.defaults import (
    PREVIOUS_RUN_TIME,
    PRODUCTION_END,
    PRODUCTION_START,
    TELERADIOLOGY_SOURCE,
)
from wardhouse.extracts.change_log import value_digest
from wardhouse.extracts.teleradiology import extract_production
from wardhouse.functions.times import month_start, timestamp_ntz_literal
from wardhouse.plans.loader import TableLoader
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import CODE, SCHEMAS, columns
from wardhouse.warehouse.loads import append_rows
from wardhouse.warehouse.store import Watermark, Table, TableSpec, resolve_warehouse
from wardhouse.warehouse.tables import TELERADIOLOGY

LOG_ARCHIVE = TableSpec(
    "audit_log_archive", columns(*SCHEMAS["audit_log"], batch_no=CODE)
)


def build_production_loader(
    sources: Sources,
    warehouse: str | None,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> TableLoader:
    """Build a loader that upserts the period's exams, updating every column except the site."""
    extract_fn = partial(extract_production, start=start, end=end)
    return TableLoader(sources, warehouse, TELERADIOLOGY, extract_fn)


def load_teleradiology_production(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    run: int | None = None,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Load one run, or every landed run, into the teleradiology table, and return the table."""
    sources = Sources(spark, landing, run)
    loader = build_production_loader(sources, warehouse, start, end)
    loader.load_all(sources.of(TELERADIOLOGY_SOURCE).runs("atendimentos"))
    return loader.table.read()


class BatchConflictError(ValueError):
    """Raised when a batch number is already archived with different rows."""


def archive_log_batch(archive: Table, log_df: DataFrame, batch_no: int) -> None:
    """Append a batch of log rows, preserving duplicates. Batches may arrive in any order.

    The log has no key, so the archive records each batch's row count and checksum. Appending the
    same batch again is a no-op; reusing its number for different rows raises `BatchConflictError`.
    """
    batch = log_df.withColumn("batch_no", lit(batch_no))
    watermark_names = [f"rows of batch {batch_no}", f"checksum of batch {batch_no}"]

    def compute_watermarks(batch: DataFrame) -> list[Watermark]:
        row_hash = xxhash64(struct("*").cast("string")).cast("decimal(38,0)")
        checksum = zeroifnull(F.sum(row_hash))
        totals = archive.spec.conform(batch).agg(count("*"), checksum).first()
        return list(map(Watermark, watermark_names, map(int, totals)))

    stored_watermarks = archive.version().marks
    if watermark_names[0] not in stored_watermarks:
        load = append_rows(archive, batch)
        load.publish(*compute_watermarks(load.incoming()))
    elif not set(compute_watermarks(batch)) <= stored_watermarks.items():
        raise BatchConflictError(
            f"batch {batch_no} has other rows than when it was archived"
        )


def archive_summary(archive_df: DataFrame) -> DataFrame:
    """Count archived rows, distinct rows and text characters per batch, month and logged table."""
    char_count = F.sum(zeroifnull(length("ds_after")))
    return (
        archive_df.groupBy(
            "batch_no",
            "ds_table",
            "dt_log",
            "cd_key",
            "ds_operation",
            "ds_field",
            value_digest(),
        )
        .agg(count("*").alias("copies"), char_count.alias("characters"))
        .groupBy(
            "batch_no", month_start(col("dt_log")).alias("month_start"), "ds_table"
        )
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("distinct_rows"),
            F.sum("characters").alias("text_chars"),
        )
    )


def append_change_log(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    cutoffs: Sequence[datetime] = (PREVIOUS_RUN_TIME,),
) -> DataFrame:
    """Archive the landed change log in batches split at the `cutoffs`, and summarize the archive.

    The last batch contains all remaining rows, including those with a null timestamp. Use this for
    the initial load and `archive_log_batch` for later increments. Rerunning it after the log has
    grown raises `BatchConflictError`.
    """
    archive = Table(spark, resolve_warehouse(spark, warehouse), LOG_ARCHIVE)
    remaining_df = Sources(spark, landing).table("audit_log")
    for batch_no, cutoff in enumerate(sorted(cutoffs), start=1):
        is_before_cutoff = col("dt_log") < timestamp_ntz_literal(cutoff)
        archive_log_batch(archive, remaining_df.filter(is_before_cutoff), batch_no)
        remaining_df = remaining_df.filter(~is_before_cutoff | col("dt_log").isNull())
    archive_log_batch(archive, remaining_df, len(cutoffs) + 1)
    return archive_summary(archive.read())
