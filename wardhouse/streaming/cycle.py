"""The ingestion cycle: land one run in the persistent landing folder, then run all streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import HELPDESK_SOURCE, TELERADIOLOGY_SOURCE
from wardhouse.plans.extraction import LandingError, LiveSources, land_run
from wardhouse.session import default_setting, run_concurrently
from wardhouse.sources.deliveries import list_deliveries
from wardhouse.streaming import change_log, loads, signatures

# A cycle's landed, inbox and published files all stay on disk, so favour a high compression ratio.
COMPRESSION = ("spark.sql.parquet.compression.codec", "zstd")


def run_cycle(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    run: int,
    live_sources: LiveSources,
    allow_broken_pages: bool = False,
) -> dict[str, DataFrame]:
    """Land a run and call `run_streams`. Rerunning the latest cycle leaves all tables unchanged.

    If some sources fail to land, the streams still process the others before the error is raised.
    With `allow_broken_pages`, no error is raised if a `short` helpdesk delivery is the only failure.
    """
    try:
        with default_setting(spark, *COMPRESSION):
            land_run(spark, landing, run, live_sources)
    except LandingError as error:
        if not (allow_broken_pages and error.failed == {HELPDESK_SOURCE: "short"}):
            run_streams(spark, landing, warehouse)
            raise
    return run_streams(spark, landing, warehouse)


def run_streams(
    spark: SparkSession, landing: str, warehouse: str
) -> dict[str, DataFrame]:
    """Run all streams concurrently on the new deliveries, and return their tables by job name."""
    complete = (d for d in list_deliveries(spark, landing) if not d.gaps())
    exams_run = max(
        (d.run for d in complete if d.source == TELERADIOLOGY_SOURCE), default=0
    )
    jobs = [
        partial(loads.stream_site_visit_loads),
        partial(loads.stream_ledger_upserts),
        partial(loads.stream_ticket_pages),
        partial(signatures.stream_report_milestones, run=exams_run),
        partial(change_log.stream_log_activity),
        partial(change_log.stream_edit_sessions),
        partial(signatures.stream_signature_matching),
    ]
    with default_setting(spark, *COMPRESSION):
        tables = run_concurrently(
            spark, (partial(job, spark, landing, warehouse) for job in jobs)
        )
    return {job.func.__name__: table for job, table in zip(jobs, tables, strict=True)}
