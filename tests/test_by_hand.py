"""Hand-computed expected results for each rule's boundary cases. All names are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import make_page_body, to_sorted_rows, ticket, write_landing
from wardhouse import history, quality, reports, streaming

MAY_1 = date(2022, 5, 1)
MAY_2 = date(2022, 5, 2)
JUNE_1 = date(2022, 6, 1)
# Room 1 is in site 7 (the vaccination clinic). Room 2's company is unregistered; room 3's is missing.
LOOKUP_ROWS = [
    ("empresas", 21, None, None),
    ("empresas", 22, None, None),
    ("salas", 1, None, 21),
    ("salas", 2, None, 22),
    ("salas", 3, None, 23),
    ("planos", 1, None, None),
    ("procedimentos", 1, None, 1),
    ("modalidades", 1, None, None),
    ("funcionarios", 1, "Bia", None),
    ("funcionarios", 2, "Caio", None),
]


def at(minutes: float = 0, **delta_kwargs) -> datetime:
    return datetime(2022, 5, 1, 8) + timedelta(minutes=minutes, **delta_kwargs)


def visit(visit_id: int, run: int = 2, **overrides) -> dict:
    defaults = dict.fromkeys(["cd_sala", "cd_medico", "cd_paciente", "nr_controle"], 1)
    return (
        defaults
        | dict(source_db="I", run_no=run, cd_atendimento=visit_id, dt_data=MAY_1)
        | overrides
    )


def exam(exam_id: int, run: int = 2, **overrides) -> dict:
    ids = dict(cd_exame=exam_id, cd_atendimento=exam_id, cd_procedimento=1, cd_plano=1)
    return ids | dict(source_db="I", run_no=run) | overrides


@pytest.fixture
def clinic(tmp_path):
    """Return a factory that writes a landing folder with one merge-mode site and the given tables."""
    lookup_columns = ("ds_tabela", "cd_item", "ds_item", "cd_pai")
    return lambda **tables: write_landing(
        tmp_path,
        site_registry=[
            dict(warehouse_id=7, source_db="I", source_id=21, clear_first=False)
        ],
        cadastros=[
            dict(zip(lookup_columns, row), source_db="I") for row in LOOKUP_ROWS
        ],
        medicos=[dict(source_db="I", cd_medico=1)],
        pacientes=[
            dict(source_db="I", run_no=r, cd_paciente=n) for r in (1, 2) for n in (1, 2)
        ],
        **tables,
    )


def test_load_funnel_reports_first_drop_reason_per_visit(spark, clinic):
    cases = [
        {},
        {"dt_data": JUNE_1},
        {"cd_sala": 9},
        {"cd_sala": 3},
        {"cd_paciente": 9},
    ]
    cases += [{"cd_sala": 2, "cd_medico": 9}, {"cd_medico": None, "cd_paciente": 9}]
    landing = clinic(
        atendimentos=[
            visit(visit_id, **overrides) for visit_id, overrides in enumerate(cases)
        ]
    )
    assert to_sorted_rows(quality.visit_load_funnel(spark, landing)) == [
        ("I", None, "no_room", 1, MAY_1),
        ("I", 21, "loaded", 2, JUNE_1),
        ("I", 21, "no_doctor", 1, MAY_1),
        ("I", 21, "no_patient", 1, MAY_1),
        ("I", 22, "unregistered", 1, MAY_1),
        ("I", 23, "no_company", 1, MAY_1),
    ]


def test_growth_in_one_month_does_not_hide_shrinkage_in_another(spark, clinic):
    days_by_run = {1: [MAY_1, MAY_1, MAY_2, JUNE_1], 2: [MAY_1, JUNE_1, JUNE_1, JUNE_1]}
    visits = [
        visit(n, run, dt_data=day)
        for run in days_by_run
        for n, day in enumerate(days_by_run[run])
    ]
    shrinkage_df = quality.extract_shrinkage(spark, clinic(atendimentos=visits))
    assert to_sorted_rows(shrinkage_df) == [(7, MAY_1, 3, 1, 2, 0.5)]


def test_merged_visit_drift_excludes_patient_changes(spark, clinic):
    visits = [visit(visit_id, run=1, ds_status=2) for visit_id in (1, 2, 3)]
    visits += [
        visit(1, ds_status=5, dt_data=MAY_2),
        visit(2, ds_status=2, cd_paciente=2),
        visit(4),
    ]
    assert to_sorted_rows(
        quality.warehouse_visit_drift(spark, clinic(atendimentos=visits))
    ) == [
        (7, 1, "stale", "ds_status,dt_data", "MARCADO", "ATENDIDO"),
        (7, 3, "gone", None, "MARCADO", None),
    ]


def test_ticket_backlog_covers_full_date_range(spark, clinic):
    date_ranges = [
        ("2022-12-30", "2023-01-02"),
        ("2022-12-30", None),
        ("2023-01-01", "2021-01-01"),
    ]
    tickets = [
        ticket(
            n,
            data_criacao=f"{start} 23:59:59",
            dataencerramento=end and f"{end} 00:00:00",
        )
        for n, (start, end) in enumerate(date_ranges)
    ]
    pages = [
        dict(fetch_id=1, run_no=2, body=make_page_body(*tickets, ticket("undated")))
    ]
    assert to_sorted_rows(
        reports.ticket_backlog_daily(spark, clinic(ticket_pages=pages))
    ) == [
        (None, date(2022, 12, 30), 2, 0, 2),
        (None, date(2022, 12, 31), 0, 0, 2),
        (None, date(2023, 1, 1), 1, 1, 2),
        (None, date(2023, 1, 2), 0, 1, 1),
    ]


def test_rebilling_requires_both_runs_and_distinguishes_null_from_zero(spark, clinic):
    exams = [exam(n, run=1, nr_vl_convenio=Decimal(80)) for n in (1, 2, 3, 4)]
    exams += [exam(1, cd_plano=2, nr_vl_particular=Decimal(95)), exam(5)]
    exams += [exams[1] | dict(run_no=2, nr_vl_co=Decimal(0)), exams[2] | dict(run_no=2)]
    assert to_sorted_rows(history.exam_rebilling(spark, clinic(exames=exams))) == [
        ("I", 1, "cd_plano,nr_vl_convenio,nr_vl_particular", 80, 95, 15),
        ("I", 2, "nr_vl_co", 80, 80, 0),
    ]


def test_each_dose_counts_once_for_booking_and_once_for_reception(spark, clinic):
    visits = [visit(1, cd_funcionario_marcacao=1, cd_funcionario_recepcao=2)]
    visits += [visit(2, cd_funcionario_marcacao=1), visit(3, nr_controle=None)]
    exams = [exam(1, nr_vl_particular=Decimal(50)), exam(2), exam(3)]
    doses_df = reports.vaccination_staff_production(
        spark, clinic(atendimentos=visits, exames=exams)
    )
    assert to_sorted_rows(doses_df) == [
        ("2022/05", "booking", "Bia", 2, 50, 1.0),
        ("2022/05", "reception", None, 1, 0, 0.5),
        ("2022/05", "reception", "Caio", 1, 50, 0.5),
    ]


def test_duplicate_payment_window_includes_three_days_but_not_four(spark, clinic):
    base_payment = dict(
        run_no=2, cd_empresa=1, cd_fornecedor=1, nr_realizado=Decimal(10)
    )
    rows = [
        base_payment
        | dict(
            cd_pagamento=payment_id,
            cd_lancamento=payment_id,
            dt_lancamento=date(2022, 5, day),
        )
        for payment_id, day in enumerate([10, 13, 17, 7], start=1)
    ]
    duplicates_df = quality.duplicate_payments(
        spark, clinic(pagamentos=rows, lancamentos=rows)
    )
    assert to_sorted_rows(
        duplicates_df.select("cd_pagamento", "twins", "first_twin")
    ) == [(2, 1, 1), (4, 1, 1)]


def test_return_visit_lookback_includes_day_30_but_not_day_31_or_same_day(
    spark, clinic
):
    visits = [
        visit(n, dt_data=MAY_1 + timedelta(days))
        for n, days in enumerate([0, 30, 30, 61])
    ]
    return_visits_df = reports.patient_return_visits(spark, clinic(atendimentos=visits))
    actual_df = return_visits_df.select(
        "visit_no", "days_since_previous", "visits_prior_30_days"
    )
    assert to_sorted_rows(actual_df) == [
        (1, None, 0),
        (2, 30, 1),
        (3, 0, 1),
        (4, 31, 0),
    ]


def test_adjacent_intervals_merge_but_do_not_count_as_overlapping(spark, clinic):
    visits = [
        visit(n, dt_hora_sala01=at(start), dt_hora_sala02=at(end))
        | dict(dt_hora_entrada=at(start), dt_hora_saida=at(end))
        for n, (start, end) in enumerate([(0, 10), (10, 20), (30, 45), (40, 50)])
    ]
    landing = clinic(atendimentos=visits)
    assert to_sorted_rows(reports.room_busy_time(spark, landing)) == [
        ("I", 1, MAY_1, 4, 45, 40, 2, 2)
    ]
    assert to_sorted_rows(reports.site_peak_occupancy(spark, landing)) == [
        (7, MAY_1, 4, 2, at(40))
    ]


def test_gap_of_exactly_thirty_minutes_extends_session(spark, clinic):
    after_gap = at(60, microseconds=1)
    log_rows = [
        dict(ds_table="exames", cd_key=1, dt_log=timestamp)
        for timestamp in (at(0), at(30), after_gap)
    ]
    assert to_sorted_rows(
        streaming.stream_edit_sessions(spark, clinic(audit_log=log_rows))
    ) == [
        ("exames", 1, at(0), at(30), 2, False),
        ("exames", 1, after_gap, after_gap, 1, False),
    ]


def test_signature_matches_log_rows_within_sixty_seconds_inclusive(spark, clinic):
    timestamps = [at(microseconds=-1), at(0), at(1), at(1, microseconds=1)]
    log_rows = [
        dict(cd_key=key, dt_log=timestamp, ds_field="dt_assinado", ds_after="signed")
        for key, timestamp in enumerate(timestamps)
    ]
    signed_reports = [dict(cd_laudo=key, dt_assinado=at(0)) for key in range(4)]
    landing = clinic(audit_log=log_rows, laudos_assinados=signed_reports)
    assert to_sorted_rows(
        streaming.stream_signature_matching(spark, landing).drop("dt_assinado")
    ) == [
        (0, None, 0),
        (1, at(0), 1),
        (2, at(1), 1),
        (3, None, 0),
    ]
