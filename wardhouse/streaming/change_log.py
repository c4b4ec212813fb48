"""Activity counts and edit sessions, updated incrementally from the change log."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, struct

from wardhouse.extracts.change_log import is_signature, value_digest
from wardhouse.functions.times import hour_start, seconds_between, time_slot
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import BYTES, CODE, COUNT, FLAG, ID, TEXT, TIME, columns
from wardhouse.streaming.arrivals import next_arrival_number, run_incremental_load
from wardhouse.warehouse.loads import (
    PreparedLoad,
    append_rows,
    merge_aggregates,
    stage_extract,
)
from wardhouse.warehouse.store import Table, TableSpec, resolve_warehouse
from wardhouse.warehouse.tables import id_range_partitioning

ACTIVITY_KEY = ["hour_start", "ds_table", "ds_operation"]
EVENT_KEY = ["cd_key", "dt_log", "ds_table", "ds_operation", "ds_field", "ds_after"]
RECORD_KEY = ["ds_table", "cd_key"]

LOG_ACTIVITY = TableSpec(
    "log_activity",
    columns(
        hour_start=TIME,
        ds_table=TEXT,
        ds_operation=TEXT,
        received=COUNT,
        distinct_events=COUNT,
        signatures=COUNT,
    ),
)

# The events of every arrival, partitioned by quarter, with each value replaced by its digest.
SEEN_EVENTS = TableSpec(
    "log_events_seen",
    columns(
        cd_key=ID,
        dt_log=TIME,
        ds_table=TEXT,
        ds_operation=TEXT,
        ds_field=TEXT,
        ds_after=BYTES,
        copies=COUNT,
        arrival=CODE,
    ),
    partition_by="year(dt_log) * 10 + quarter(dt_log)",
)

EDIT_SESSIONS = TableSpec(
    "edit_sessions",
    columns(
        ds_table=TEXT,
        cd_key=ID,
        session_start=TIME,
        session_end=TIME,
        log_rows=COUNT,
        signed=FLAG,
    ),
    keys=(*RECORD_KEY, "session_start"),
    partition_by=id_range_partitioning("cd_key"),
)


def _sum_activity_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in counts.columns if name not in ACTIVITY_KEY
    )
    return counts.groupBy(*ACTIVITY_KEY).agg(*totals)


def stream_log_activity(
    spark: SparkSession, landing: Landing, warehouse: str | None = None
) -> DataFrame:
    """Add newly landed log rows to the counts per hour, table and operation, and return the counts.

    A redelivered row counts as `received` again but not as a distinct event, however late it
    arrives. Duplicates are detected against the events already seen in the same quarter.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    table = Table(spark, warehouse, LOG_ACTIVITY)
    seen_table = Table(spark, warehouse, SEEN_EVENTS)

    def merge(batch_df: DataFrame) -> PreparedLoad:
        arrival_number = next_arrival_number(table)
        event_counts = batch_df.groupBy(*EVENT_KEY).agg(
            count("*").alias("copies"), lit(arrival_number).alias("arrival")
        )
        quarters = SEEN_EVENTS.partitions_of(batch_df)
        event_load = append_rows(
            seen_table, stage_extract(seen_table, event_counts, into=quarters)
        ).publish()
        # Stored rows with this arrival number can only come from an interrupted attempt.
        prior_events = event_load.stored(event_load.extract).filter(
            col("arrival") < arrival_number
        )
        join_key = struct(*EVENT_KEY).alias("event")
        new_events = (
            event_load.incoming()
            .select("*", join_key)
            .join(prior_events.select(join_key), "event", "left_anti")
        )
        group_cols = [hour_start(col("dt_log")), "ds_table", "ds_operation"]
        counts = (
            event_load.incoming()
            .select(*group_cols, "copies", lit(0), lit(0))
            .union(
                new_events.select(
                    *group_cols, lit(0), lit(1), is_signature().cast("int")
                )
            )
        )
        return merge_aggregates(
            table, counts.toDF(*LOG_ACTIVITY.schema.names), _sum_activity_counts
        )

    audit_log = Sources(spark, landing).stream("audit_log").filter(isnotnull("dt_log"))
    run_incremental_load(audit_log.withColumn("ds_after", value_digest()), table, merge)
    return table.read()


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each record's sessions that overlap or are at most `gap_seconds` apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. A record's window thus sees one row per bucket, however many changes it has.
    """
    start = col("session_start")
    end = col("session_end")
    session_aggs = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum("log_rows").alias("log_rows"),
        bool_or("signed").alias("signed"),
    ]
    record_window = Window.partitionBy(*RECORD_KEY).orderBy(start)
    max_prior_end = F.max(end).over(
        record_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(*RECORD_KEY, time_slot(start, gap_seconds))
        .agg(*session_aggs)
        .withColumn("after_pause", seconds_between(max_prior_end, start) > gap_seconds)
        .withColumn("pauses", count_if("after_pause").over(record_window))
        .groupBy(*RECORD_KEY, "pauses")
        .agg(*session_aggs)
        .drop("pauses")
    )


def _merge_sessions_since(
    sessions: DataFrame, since: Column, gap_seconds: int
) -> DataFrame:
    """Apply `merge_sessions`, assuming that sessions starting before `since` are already merged.

    Sessions that ended more than the gap before `since` cannot change, so they skip the shuffle.
    """
    is_closed = seconds_between(col("session_end"), since) > gap_seconds
    merged = merge_sessions(sessions.filter(~is_closed), gap_seconds)
    return sessions.filter(is_closed).unionByName(merged)


def stream_edit_sessions(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Add newly landed log rows to each record's edit sessions, and return the sessions.

    Inactivity longer than the gap ends a session. A late row that bridges two sessions merges them.
    """
    table = Table(spark, resolve_warehouse(spark, warehouse), EDIT_SESSIONS)
    changes = (
        Sources(spark, landing)
        .stream("audit_log")
        .dropna(subset=[*RECORD_KEY, "dt_log"])
        .select(*RECORD_KEY, "dt_log", is_signature().alias("signed"))
    )
    session_exprs = (
        "*",
        "dt_log AS session_start",
        "dt_log AS session_end",
        "1 AS log_rows",
    )

    def merge(batch_df: DataFrame) -> PreparedLoad:
        (min_log_time,) = batch_df.agg(F.min("dt_log").cast("string")).first()
        since = lit(min_log_time).cast("timestamp_ntz")
        sessionize = partial(
            _merge_sessions_since, since=since, gap_seconds=60 * gap_minutes
        )
        return merge_aggregates(table, batch_df.selectExpr(*session_exprs), sessionize)

    run_incremental_load(changes, table, merge)
    return table.read()
