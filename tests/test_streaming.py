"""Streams end at the batch answer when rows land late, in pieces or twice, and after a stop."""

import random
import shutil
from datetime import date, datetime
from functools import partial

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_concurrently,
    assert_results_equal,
    run_reference_query,
    append_to_landing,
    make_page_body,
    to_sorted_rows,
    get_selected_params,
    ticket,
    write_landing,
)
from wardhouse import streaming
from wardhouse.streaming.arrivals import list_merged_arrivals
from wardhouse.streaming.change_log import EDIT_SESSIONS
from wardhouse.streaming.loads import STREAMED_TICKETS
from wardhouse.streaming.signatures import REPORT_MILESTONES, SIGNATURE_MATCHES
from wardhouse.warehouse.store import Table

STREAMED_TABLES = {
    "stream_site_visit_loads": ["atendimentos"],
    "stream_ledger_upserts": ["pagamentos"],
    "stream_ticket_pages": ["ticket_pages"],
    "stream_report_milestones": ["audit_log"],
    "stream_log_activity": ["audit_log"],
    "stream_edit_sessions": ["audit_log"],
    "stream_signature_matching": ["audit_log", "laudos_assinados"],
}
DUPLICATE_SENSITIVE_JOBS = ("stream_log_activity", "stream_edit_sessions")


class PowerCut(Exception):
    pass


def deliveries(name, rows):
    """Three batches that hold all the rows. The last also repeats some of the second."""
    if name == "atendimentos":
        first, second, third = (
            [row for row in rows if row["run_no"] == run] for run in (1, 2, 3)
        )
        return [first, second, second + third]
    rows = random.Random(0).sample(rows, len(rows))
    first, second, third = (rows[start::3] for start in range(3))
    return [first, second, third + second[:10]]


def run_with_a_stop(spark, job, folder, doomed):
    """Process the first batch, stop just before the second is published, then finish."""
    tables = generate_edge_case_tables()
    batches = {
        name: deliveries(name, tables.pop(name)) for name in STREAMED_TABLES[job]
    }
    landing = write_landing(folder / "landing", **tables)
    warehouse = str(folder / "warehouse")

    def deliver_and_run(number):
        for name, batch in batches.items():
            append_to_landing(landing, name, batch[number])
        return getattr(streaming, job)(spark, landing, warehouse)

    deliver_and_run(0)
    doomed.add(warehouse)
    with pytest.raises(PowerCut):
        deliver_and_run(1)
    doomed.remove(warehouse)
    # A task that was lost before its commit leaves a file like this one behind.
    received = next(folder.glob("warehouse/*/stream/inbox/arrival=2/part-*"))
    shutil.copy(received, received.with_name("part-of-a-lost-task.parquet"))
    # A retention job may take merged arrivals away, so they must never be read again.
    for merged in folder.glob("warehouse/*/stream/inbox/arrival=1/part-*"):
        merged.write_text("deliberately not Parquet")
    return deliver_and_run(2).toArrow(), landing


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    doomed, publish = set(), Table.publish

    def publish_unless_doomed(table, base, changes, *marks, **more):
        if marks and table.location.rpartition("/")[0] in doomed:
            raise PowerCut
        return publish(table, base, changes, *marks, **more)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", publish_unless_doomed)
        return run_concurrently(
            {
                job: partial(
                    run_with_a_stop, spark, job, tmp_path_factory.mktemp(job), doomed
                )
                for job in get_selected_params(request, "job")
            }
        )


@pytest.mark.parametrize("job", streaming.__all__)
def test_late_rows_repeats_and_a_stop(job, interrupted_runs, awkward):
    result, with_repeats = interrupted_runs[job].result()
    assert_results_equal(
        result,
        run_reference_query(
            with_repeats if job in DUPLICATE_SENSITIVE_JOBS else awkward, job
        ),
    )


def test_a_call_without_new_files_publishes_nothing(spark, awkward, tmp_path):
    for _ in range(2):
        streaming.stream_edit_sessions(spark, awkward, str(tmp_path))
    table = Table(spark, str(tmp_path), EDIT_SESSIONS)
    assert table.version().number == 1
    assert list_merged_arrivals(table) == [f"{table.location}/stream/inbox/arrival=1"]


def make_signature_event(key: int, hour: int) -> dict:
    when = {"cd_key": key, "dt_log": datetime(2022, 5, 1, hour)}
    return when | {
        "ds_table": "exames",
        "ds_field": "dt_assinado",
        "ds_after": f"{hour:02d}",
    }


def test_log_rows_wait_for_their_exam_and_follow_its_request_time(spark, tmp_path):
    requests = [
        (1, 1, "08:00:00"),
        (1, 3, "08:00:00"),
        (2, 1, "10:00:00"),
        (2, 2, "08:00:00"),
    ]
    rows = [
        dict(source_db="T", run_no=run, cd_exame=key, cd_atendimento=key, dt_hora=time)
        | {"dt_data": date(2022, 5, 1)}
        for run, key, time in requests
    ]
    log = [make_signature_event(key, hour) for key in (1, 2, 3) for hour in (9, 11)]
    landing = write_landing(
        tmp_path / "landing", atendimentos=rows, exames=rows, audit_log=log
    )

    def first_signed(run: int) -> list[tuple]:
        table = streaming.stream_report_milestones(
            spark, landing, str(tmp_path / "stored"), run
        )
        return to_sorted_rows(table.selectExpr("cd_exame", "hour(first_signed_at)"))

    assert first_signed(run=1) == [(1, 9), (3, 9)]
    assert first_signed(run=2) == [(1, 11), (2, 9)]


@pytest.mark.parametrize(
    "stream, spec",
    [
        (streaming.stream_edit_sessions, EDIT_SESSIONS),
        (streaming.stream_report_milestones, REPORT_MILESTONES),
        (streaming.stream_signature_matching, SIGNATURE_MATCHES),
        (streaming.stream_ticket_pages, STREAMED_TICKETS),
    ],
)
def test_an_arrival_rewrites_only_the_partitions_it_touches(
    spark, tmp_path, stream, spec
):
    landing = write_landing(tmp_path / "landing")
    warehouse = str(tmp_path / "stored")

    def arrive(*keys: int):
        append_to_landing(
            landing, "audit_log", [make_signature_event(key, 9) for key in keys]
        )
        signed = datetime(2022, 5, 1, 9)
        append_to_landing(
            landing,
            "laudos_assinados",
            [dict(cd_laudo=key, dt_assinado=signed) for key in keys],
        )
        body = make_page_body(*(ticket(f"ch{key:x}") for key in keys))
        append_to_landing(
            landing, "ticket_pages", [dict(fetch_id=keys[0], run_no=1, body=body)]
        )
        assert_results_equal(
            stream(spark, landing, warehouse),
            run_reference_query(landing, stream.__name__),
        )
        return Table(spark, warehouse, spec).version().partitions

    before = arrive(1, 2**23, 2**24)
    after = arrive(2**23 + 1)
    assert len(before) == len(after) == 3
    assert sum(before[part] != after[part] for part in before) == 1
