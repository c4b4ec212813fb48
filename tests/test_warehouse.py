"""Test load semantics and the table store's guarantees under failures and concurrent loads."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import create_df, to_sorted_rows
from wardhouse.scratch import materialize, release, new_scratch_path, get_shared_folder
from wardhouse.sources.schemas import CODE, TEXT, columns
from wardhouse.warehouse.loads import (
    DuplicateKeyError,
    append_rows,
    full_refresh,
    merge_rows,
)
from wardhouse.warehouse.store import ConcurrentLoadError, Watermark, Table, TableSpec

SPEC = TableSpec(
    "visits",
    columns(site=CODE, id=CODE, patient=TEXT, status=TEXT),
    keys=("site", "id"),
    update=("patient",),
    partition_by="site",
)
EXISTING_ROWS = [(1, 1, "a", "booked"), (1, 2, "b", "booked"), (2, 1, "c", "booked")]
BATCH_ROWS = [(1, 1, None, "seen"), (1, 3, "d", "seen")]


@pytest.fixture
def batch(spark):
    return lambda rows: create_df(spark, SPEC.schema.toDDL(), rows)


@pytest.fixture(scope="module")
def filled_warehouse(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("filled")
    merge_rows(
        Table(spark, str(folder), SPEC),
        create_df(spark, SPEC.schema.toDDL(), EXISTING_ROWS),
    ).publish()
    return folder


@pytest.fixture
def table(spark, filled_warehouse, tmp_path):
    """Return a table preloaded with `EXISTING_ROWS`."""
    return Table(
        spark, str(shutil.copytree(filled_warehouse, tmp_path / "warehouse")), SPEC
    )


def test_upsert_sets_only_update_columns_including_nulls(table, batch):
    load = merge_rows(table, batch(BATCH_ROWS)).publish()
    assert load.extracted == {1: 2}
    assert to_sorted_rows(table.read()) == [
        (1, 1, None, "booked"),
        EXISTING_ROWS[1],
        BATCH_ROWS[1],
        EXISTING_ROWS[2],
    ]
    assert table.version().partitions[2] == load.before.partitions[2]


def test_insert_only_merge_appends_files_without_rewriting(spark, table, batch):
    table = Table(spark, str(Path(table.location).parent), replace(SPEC, update=()))
    load = merge_rows(table, batch(BATCH_ROWS)).publish()
    assert to_sorted_rows(table.read()) == sorted([*EXISTING_ROWS, BATCH_ROWS[1]])
    assert table.version().partitions[1][:1] == load.before.partitions[1]


@pytest.mark.parametrize(
    "on_empty, left_of_site_2", [("keep", EXISTING_ROWS[2:]), ("clear", [])]
)
def test_merge_overwrites_site_partitions(table, batch, on_empty, left_of_site_2):
    merge_rows(table, batch(BATCH_ROWS), replacing=[1, 2], on_empty=on_empty).publish()
    assert to_sorted_rows(table.read()) == BATCH_ROWS + left_of_site_2


@pytest.mark.parametrize(
    "rows, on_empty, result",
    [(BATCH_ROWS, "keep", BATCH_ROWS), ([], "keep", EXISTING_ROWS), ([], "clear", [])],
)
def test_full_refresh(table, batch, rows, on_empty, result):
    full_refresh(table, batch(rows), on_empty).publish()
    assert to_sorted_rows(table.read()) == result


def test_rejects_invalid_on_empty_option(table, batch):
    with pytest.raises(ValueError, match="on_empty"):
        full_refresh(table, batch([]), "claer")


def test_append_keeps_duplicates(spark, tmp_path, batch):
    table = Table(spark, str(tmp_path), TableSpec("log", SPEC.schema))
    for _ in range(2):
        append_rows(table, batch(EXISTING_ROWS[:1] * 2)).publish()
    assert to_sorted_rows(table.read()) == EXISTING_ROWS[:1] * 4


def test_merge_deduplicates_identical_rows(table, batch):
    assert merge_rows(table, batch(BATCH_ROWS * 2), replacing=[1]).extracted == {1: 2}


@pytest.mark.parametrize("row", [(1, 3, "other", "seen"), (1, None, "e", "seen")])
def test_merge_rejects_conflicting_or_null_keys(table, batch, row):
    with pytest.raises(DuplicateKeyError):
        merge_rows(table, batch([*BATCH_ROWS, row]))


def test_failed_write_leaves_table_unchanged(table, batch):
    failing_status = when(col("id") == 3, raise_error("source went away")).otherwise(
        "seen"
    )
    with pytest.raises(Exception, match="source went away"):
        full_refresh(
            table, batch(BATCH_ROWS).repartition(2).withColumn("status", failing_status)
        )
    assert to_sorted_rows(table.read()) == EXISTING_ROWS


def test_concurrent_loads_conflict_only_on_same_partition(table, batch):
    site_1_load = merge_rows(table, batch(BATCH_ROWS), replacing=[1])
    conflicting_load = merge_rows(table, batch(EXISTING_ROWS[:1]), replacing=[1])
    site_3_load = merge_rows(table, batch([(3, 1, "e", "seen")]))
    assert to_sorted_rows(table.read()) == EXISTING_ROWS
    site_1_load.publish(Watermark("one", 5))
    site_3_load.publish(Watermark("other", 7))
    with pytest.raises(ConcurrentLoadError):
        conflicting_load.publish()
    assert to_sorted_rows(table.read()) == [
        *BATCH_ROWS,
        EXISTING_ROWS[2],
        (3, 1, "e", "seen"),
    ]
    assert table.version().marks == {"one": 5, "other": 7}


def test_old_versions_stay_readable_until_superseded(table, batch):
    load = merge_rows(table, batch(BATCH_ROWS), replacing=[1]).publish()
    assert to_sorted_rows(table.rows_in(table.version(1).partitions)) == EXISTING_ROWS
    assert table.superseded(keep_versions=2) == []
    assert table.superseded(keep_versions=1) == [
        f"{table.location}/{load.before.partitions[1][0]}"
    ]


def test_finds_latest_of_many_versions(table):
    for version_no in range(2, 20):
        table.publish(table.version(), {})
        assert table.version().number == version_no


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_merge_keeps_first_row_per_key_in_sort_order(table, batch):
    merge_rows(
        table, batch([(1, 3, "z", "other"), *BATCH_ROWS]), [1], order=["patient"]
    ).publish()
    assert to_sorted_rows(table.read()) == BATCH_ROWS + EXISTING_ROWS[2:]


def test_upsert_rewrites_only_changed_partitions(table, batch):
    merge_rows(table, batch([(3, 1, None, "seen")])).publish()
    before = table.version().partitions
    updates_df = batch(
        [(1, 1, "a", "not updated"), (2, 1, None, "booked"), (3, 1, None, "seen")]
    )
    merge_rows(table, updates_df).publish().discard_extract()
    after = table.version().partitions
    assert [site for site in before if before[site] != after[site]] == [2]

    merge_rows(table, updates_df).publish().discard_extract()
    assert table.version().partitions == after
    assert table.superseded(keep_versions=1) == [f"{table.location}/{before[2][0]}"]


def test_release_deletes_only_scratch_tables(table, batch):
    scratch_df = materialize(batch(EXISTING_ROWS), "anything")
    warehouse_df = table.read()
    files = [Path(urlsplit(uri).path) for uri in scratch_df.inputFiles()]
    release(scratch_df.select("id"), warehouse_df)
    assert to_sorted_rows(scratch_df) == to_sorted_rows(warehouse_df) == EXISTING_ROWS
    release(scratch_df)
    assert files and not any(map(Path.exists, files))
