"""Streaming jobs that maintain report milestones and reconcile signatures with the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.change_log import (
    ORDER_BY_LOGGED_VALUE,
    get_exam_requests,
    is_integration,
    is_signature,
    filter_log_events,
)
from wardhouse.functions.times import EPOCH, timestamp_ntz_literal
from wardhouse.operators.joins import join_parent
from wardhouse.operators.ordered import min_before, with_window_measures, sum_before
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.scratch import materialize, release
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import COUNT, FLAG, ID, TEXT, TIME, columns
from wardhouse.streaming.arrivals import run_incremental_load
from wardhouse.warehouse.loads import (
    PreparedLoad,
    append_rows,
    merge_rows,
    stage_extract,
)
from wardhouse.warehouse.store import Table, TableSpec, resolve_warehouse
from wardhouse.warehouse.tables import id_range_partitioning

# One row per exam ID with events, even if the exam has not arrived yet or has been deleted.
REPORT_MILESTONES = TableSpec(
    "report_milestones",
    columns(
        cd_exame=ID,
        has_exam=FLAG,
        requested_at=TIME,
        integrated_at=TIME,
        first_signed_at=TIME,
    ),
    keys=("cd_exame",),
    update=("has_exam", "requested_at", "integrated_at", "first_signed_at"),
    partition_by=id_range_partitioning("cd_exame"),
)
MILESTONE_EVENTS = TableSpec(
    "report_milestone_events",
    columns(cd_exame=ID, dt_log=TIME, is_integration=FLAG, ds_after=TEXT),
    partition_by=REPORT_MILESTONES.partition_by,
)

# These tables are co-partitioned, so each matches partition depends on one times partition.
SIGNATURE_TIMES = TableSpec(
    "signature_times",
    columns(cd_laudo=ID, moment=TIME, is_logged=FLAG),
    keys=("cd_laudo", "moment", "is_logged"),
    partition_by=id_range_partitioning("cd_laudo"),
)
SIGNATURE_MATCHES = TableSpec(
    "signature_matches",
    columns(cd_laudo=ID, dt_assinado=TIME, logged_at=TIME, log_times=COUNT),
    keys=("cd_laudo", "dt_assinado"),
    update=("logged_at", "log_times"),
    partition_by=SIGNATURE_TIMES.partition_by,
)


def _read_rows_by_id(
    table: Table, ids: DataFrame, partition_ids: list[int]
) -> DataFrame:
    """Read the rows matching `ids`, which must be distinct, scanning only `partition_ids`."""
    rows = table.read(partition_ids)
    return join_parent(rows, ids, ids.columns[:1], spread_by=rows.columns)


def _recompute_milestones(
    table: Table, events_table: Table, ids: DataFrame, requests: DataFrame
) -> PreparedLoad:
    """Recompute the milestones for the given exam IDs from their full event history."""
    exams = materialize(
        ids.select("cd_exame").distinct().join(requests, "cd_exame", "left"), "due"
    )
    partition_ids = table.spec.partitions_of(exams)
    is_signed_after_request = isnotnull("ds_after") & (
        col("dt_log") > col("requested_at")
    )
    first_signature = F.min(
        when(is_signed_after_request, struct(*ORDER_BY_LOGGED_VALUE))
    )
    milestones = (
        _read_rows_by_id(events_table, exams, partition_ids)
        .groupBy(*exams.columns)
        .agg(
            F.min(when(col("is_integration"), col("dt_log"))).alias("integrated_at"),
            first_signature["dt_log"].alias("first_signed_at"),
        )
    )
    load = merge_rows(table, stage_extract(table, milestones, into=partition_ids))
    release(exams)
    return load


def stream_report_milestones(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    run: int = CURRENT_RUN,
) -> DataFrame:
    """Update integration and first-signature times from new log rows and return all milestones.

    Applies the production table's rules to the exams of `run`. The few relevant log rows are
    stored as events, so the audit log is never reread. An exam is recomputed from those events
    when it gets a new one, when it arrives after its events, or when its request time changes.
    """
    sources, warehouse = Sources(spark, landing, run), resolve_warehouse(
        spark, warehouse
    )
    table, events_table = (
        Table(spark, warehouse, spec) for spec in (REPORT_MILESTONES, MILESTONE_EVENTS)
    )
    requests = materialize_if_large(
        get_exam_requests(sources).withColumn("has_exam", lit(True)), "requests"
    )

    if table.version().partitions:
        stored_requests = table.read().select(
            "cd_exame", struct("has_exam", "requested_at").alias("was")
        )
        is_outdated = ~equal_null("was", struct("has_exam", "requested_at"))
        outdated = stored_requests.join(requests, "cd_exame", "left").filter(
            is_outdated
        )
        if (
            load := _recompute_milestones(table, events_table, outdated, requests)
        ).extracted:
            load.publish().discard_extract()

    def merge_batch(batch_df: DataFrame) -> PreparedLoad:
        partition_ids = events_table.spec.partitions_of(batch_df)
        append_rows(
            events_table,
            stage_extract(events_table, batch_df.distinct(), into=partition_ids),
        ).publish()
        return _recompute_milestones(table, events_table, batch_df, requests)

    log_events = filter_log_events(
        sources.stream("audit_log"), is_integration() | is_signature(), "cd_exame"
    )
    stream = log_events.select(
        "cd_exame",
        "dt_log",
        is_integration().alias("is_integration"),
        when(is_signature(), col("ds_after")).alias("ds_after"),
    )
    run_incremental_load(stream, table, merge_batch)
    release(requests)
    has_milestone = isnotnull(coalesce("integrated_at", "first_signed_at"))
    return table.read().filter(col("has_exam") & has_milestone).drop("has_exam")


def match_signatures(signature_times: DataFrame, within_seconds: int) -> DataFrame:
    """Return the count and earliest of the log times 0 to `within_seconds` after each signature.

    `signature_times` holds distinct `SIGNATURE_TIMES` rows. A range join would explode for reports
    that are re-sent repeatedly, so this keeps a running count of log times per report in reverse
    time order and takes the difference between the counts at each signature's window boundaries.
    """
    event_time = col("moment")
    is_logged = col("is_logged")
    side = col("side")
    window_end = event_time + make_dt_interval(secs=lit(within_seconds))
    # Tie-break order for equal timestamps: window end (-1), log event (0), window start (1).
    sides = when(is_logged, lit([0])).otherwise(lit([-1, 1]))
    reverse_time_key = timestamp_ntz_literal(EPOCH) - when(
        side < 0, window_end
    ).otherwise(event_time)
    windowed = with_window_measures(
        signature_times.withColumn("side", explode(sides)).withColumn(
            "backwards", reverse_time_key
        ),
        ["cd_laudo"],
        ["backwards", "side"],
        logged_since=sum_before(is_logged.cast("int")),
        next_logged=min_before(when(is_logged, event_time)),
    )
    return (
        windowed.filter(~is_logged)
        .groupBy("cd_laudo", event_time.alias("dt_assinado"))
        .agg(
            F.min("next_logged").alias("logged_at"),
            F.sum(side * col("logged_since")).alias("log_times"),
        )
        .withColumn("logged_at", when(col("log_times") > 0, col("logged_at")))
    )


def stream_signature_matching(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    within_seconds: int = 60,
) -> DataFrame:
    """Incrementally match signed reports to log events and return the result for every signature.

    A null `logged_at` means no matching log event has arrived yet. Either stream may arrive first.
    """
    sources = Sources(spark, landing)
    warehouse = resolve_warehouse(spark, warehouse)
    matches_table = Table(spark, warehouse, SIGNATURE_MATCHES)
    times_table = Table(spark, warehouse, SIGNATURE_TIMES)

    def merge_batch(batch_df: DataFrame) -> PreparedLoad:
        partition_ids = times_table.spec.partitions_of(batch_df)
        extract = stage_extract(
            times_table, batch_df.distinct(), check_keys=False, into=partition_ids
        )
        merge_rows(times_table, extract).publish().discard_extract()
        affected_times = _read_rows_by_id(
            times_table, batch_df.select("cd_laudo").distinct(), partition_ids
        )
        matches = match_signatures(affected_times, within_seconds)
        return merge_rows(
            matches_table, stage_extract(matches_table, matches, into=partition_ids)
        )

    signed_reports = sources.stream("laudos_assinados").dropna()
    log_events = filter_log_events(
        sources.stream("audit_log"), is_signature(), "cd_laudo"
    )
    stream = signed_reports.selectExpr(
        "cd_laudo", "dt_assinado AS moment", "false AS is_logged"
    ).unionByName(
        log_events.selectExpr("cd_laudo", "dt_log AS moment", "true AS is_logged")
    )
    run_incremental_load(stream, matches_table, merge_batch)
    return matches_table.read()
