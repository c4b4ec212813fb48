"""Tests that incremental loads shuffle only the rows that need comparing, without losing data."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_results_equal,
    run_reference_query,
    create_df,
    append_to_landing,
    get_max_shuffle_rows,
    make_page_body,
    to_sorted_rows,
    ticket,
    write_landing,
)
from wardhouse.functions.digests import row_digest
from wardhouse.operators import increments
from wardhouse.operators.increments import (
    find_added_rows,
    prune_superseded_rows,
    reduce_duplicate_keys,
)
from wardhouse.operators.merge import keep_first
from wardhouse.sources.schemas import ID, columns
from wardhouse.streaming import stream_edit_sessions, stream_ticket_pages
from wardhouse.warehouse.loads import merge_aggregates
from wardhouse.warehouse.store import MAX_FILES_PER_TASK, Table, TableSpec

LOG_SCHEMA = "id long, at timestamp_ntz, value string"
START = datetime(2018, 11, 1)


def test_row_digest_distinguishes_nulls_column_boundaries_and_microseconds(spark):
    next_microsecond = START + timedelta(microseconds=1)
    text_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "-"),
        ("1:a", ""),
        (None, None),
    ]
    rows = [
        (*pair, timestamp)
        for pair in text_pairs
        for timestamp in (START, next_microsecond, None)
    ]
    df = create_df(spark, "a string, b string, at timestamp_ntz", rows * 2)
    assert df.select(row_digest(df.columns)).distinct().count() == len(rows)


def test_find_added_rows_compares_rows_only_for_changed_days(spark_at_scale):
    rows = [(n, START + timedelta(hours=n), "x") for n in range(2400)]
    existing = [*rows[:1200], (1, None, None), (2, START, None)]
    added = [*rows[1200:], rows[75], rows[75], (1, None, None), (2, START, "")]
    incoming = [*existing[:500], *existing[501:-1], *added]
    actual_df = find_added_rows(
        *(create_df(spark_at_scale, LOG_SCHEMA, side) for side in (incoming, existing)),
        "at",
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        create_df(spark_at_scale, LOG_SCHEMA, added)
    )
    assert 0 < get_max_shuffle_rows(actual_df) < 300


@pytest.mark.parametrize(
    "repeats, limit, reduced", [(5, "9k", 10), (0, "9k", 0), (5, "-1", 5005)]
)
def test_only_duplicate_keys_are_reduced_when_broadcastable(
    spark, repeats, limit, reduced
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    df = session.range(5000 + repeats).selectExpr(
        "nullif(id % 5000, 0) AS key", "-id AS rank"
    )
    reducer_input_counts = []

    def count_and_deduplicate(subset_df):
        reducer_input_counts.append(subset_df.count())
        return keep_first(subset_df, ["key"], ["rank"])

    expected = to_sorted_rows(keep_first(df, ["key"], ["rank"]))
    assert (
        to_sorted_rows(reduce_duplicate_keys(df, ["key"], count_and_deduplicate))
        == expected
    )
    assert sum(reducer_input_counts) == reduced


@pytest.mark.parametrize("parts, writers", [(2, 4), (MAX_FILES_PER_TASK + 1, 1)])
def test_stage_repartitions_only_when_writing_many_partitions(
    spark_at_scale, tmp_path, parts, writers
):
    spec = TableSpec("numbers", columns(id=ID), partition_by=f"id % {parts}")
    table = Table(spark_at_scale, str(tmp_path), spec)
    df = spark_at_scale.range(0, 400, 1, 4)
    staged_df = table.rows_in(table.stage(df, into=spec.partitions_of(df)))
    assert to_sorted_rows(staged_df) == to_sorted_rows(df)
    assert len(staged_df.inputFiles()) == parts * writers


def test_merge_aggregates_writes_only_affected_partitions_once(either_spark, tmp_path):
    spec = TableSpec("numbers", columns(id=ID), partition_by="id div 10")
    table = Table(either_spark, str(tmp_path), spec)
    for batch_df in (either_spark.range(15), either_spark.range(12, 25)):
        merge_aggregates(table, batch_df, DataFrame.distinct).publish()
    assert to_sorted_rows(table.read()) == to_sorted_rows(either_spark.range(25))
    written_partitions = sorted(
        folder.name for folder in tmp_path.glob("numbers/batch-*/part=*")
    )
    assert written_partitions == ["part=0", "part=1", "part=1", "part=2"]


@pytest.fixture
def staged(monkeypatch):
    """Capture the most recently staged DataFrame for each table, keyed by table name."""
    staged_by_table, original_stage = {}, Table.stage

    def capture_stage(table, rows, into=None):
        staged_by_table[table.spec.name] = rows
        return original_stage(table, rows, into)

    monkeypatch.setattr(Table, "stage", capture_stage)
    return staged_by_table


def test_sessions_unaffected_by_new_rows_are_not_shuffled(
    spark_at_scale, tmp_path, staged
):
    landing = write_landing(tmp_path / "landing")
    warehouse = str(tmp_path / "stored")
    base_time = datetime(2018, 11, 4)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    initial_events = [(key, START) for key in range(300)]
    initial_events += [
        (1, base_time + epsilon),
        (2, base_time),
        (3, base_time + epsilon),
        (3, base_time + 2 * gap),
    ]
    for batch in (
        initial_events,
        [(key, base_time + epsilon + gap) for key in (1, 2, 3)],
    ):
        log_rows = [
            dict(ds_table="exames", cd_key=key, dt_log=timestamp)
            for key, timestamp in batch
        ]
        append_to_landing(landing, "audit_log", log_rows)
        sessions_df = stream_edit_sessions(spark_at_scale, landing, warehouse)
        assert_results_equal(
            sessions_df, run_reference_query(landing, "stream_edit_sessions")
        )
    assert len(to_sorted_rows(staged["edit_sessions"])) == 304
    assert 0 < get_max_shuffle_rows(staged["edit_sessions"]) < 10


def test_new_run_upserts_tickets_without_shuffle(spark_at_scale, tmp_path, staged):
    landing = write_landing(tmp_path / "landing")
    warehouse = str(tmp_path / "stored")
    for run, ids in ((1, range(100)), (2, [*range(10, 120), 15])):
        # These tickets are synthetic test data.
        items = (
            ticket(f"ch{key}", titulo=f"{run}.{position}")
            for position, key in enumerate(ids)
        )
        append_to_landing(
            landing,
            "ticket_pages",
            [dict(fetch_id=run, run_no=run, body=make_page_body(*items))],
        )
        tickets_df = stream_ticket_pages(spark_at_scale, landing, warehouse)
    assert_results_equal(
        tickets_df, run_reference_query(landing, "stream_ticket_pages")
    )
    assert len(to_sorted_rows(staged["chamados_streamed"])) == 120
    assert get_max_shuffle_rows(staged["chamados_streamed"]) == 0


def test_pruning_keeps_all_top_ranked_rows(spark_at_scale, monkeypatch):
    top_ranked = [
        ("a", 1, 0),
        ("a", 1, 0),
        ("b", 1, 63),
        ("c", 1, 65),
        ("d", None, None),
        (None, 2, 1),
    ]
    superseded = [("a", 1, 1), ("a", 1, 64), ("b", 2, 63), ("d", 2, 0), (None, 3, 1)]
    df = create_df(
        spark_at_scale, "key string, page long, at int", top_ranked + superseded
    )

    def collect_retained_rows() -> list[tuple]:
        retained_df = prune_superseded_rows(df, ["key"], ["page", "at"], ["page"], "at")
        return sorted(to_sorted_rows(retained_df), key=repr)

    assert collect_retained_rows() == sorted(top_ranked, key=repr)
    monkeypatch.setattr(increments, "BITMAP_BYTES", 0)
    assert collect_retained_rows() == sorted(top_ranked + superseded, key=repr)


@pytest.mark.parametrize("partition_by, writers", [("id div 10", 4), ("id % 40", 1)])
def test_stage_skips_repartition_for_pre_grouped_input(
    spark_at_scale, tmp_path, partition_by, writers
):
    spec = TableSpec(
        "numbers", columns(id=ID), partition_by=partition_by, arrives_grouped=True
    )
    table = Table(spark_at_scale, str(tmp_path), spec)
    df = spark_at_scale.range(0, 400, 1, 4)
    staged_df = table.rows_in(table.stage(df, into=range(40)))
    assert to_sorted_rows(staged_df) == to_sorted_rows(df)
    task_ids = [
        path.rpartition("/")[2].split("-")[1] for path in staged_df.inputFiles()
    ]
    assert (len(task_ids), len(set(task_ids))) == (40, writers)
