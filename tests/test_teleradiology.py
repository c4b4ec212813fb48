"""Test the teleradiology production rules on one hand-written study. All names are fictitious."""

from datetime import date, datetime

import pytest

from tests.support import write_landing
from wardhouse.extracts import teleradiology_production
from wardhouse.history import first_signature_as_of


def at(hour, minute=0):
    return datetime(2022, 12, 31, hour, minute)


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    source = {"source_db": "T", "run_no": 2}
    visit = source | {"cd_sala": 1, "cd_medico": 1, "cd_paciente": 1, "nr_controle": 5}
    visit |= {"dt_data": date(2022, 12, 31), "dt_hora": "10:00:00"}
    exam = source | {"cd_procedimento": 99, "dt_assinado": at(18)}
    insert_event = {"ds_table": "atendimentos", "ds_operation": "INSERT"}
    signatures = [
        (at(10), "a"),
        (at(10, 30), None),
        (at(11), "c"),
        (at(12), "b"),
        (at(13), "b"),
    ]
    return write_landing(
        tmp_path_factory.mktemp("study"),
        cadastros=[
            source | {"ds_tabela": "salas", "cd_item": 1, "cd_pai": 69},
            source | {"ds_tabela": "empresas", "cd_item": 69},
        ],
        medicos=[
            source | {"cd_medico": 1, "sn_clinico": True},
            source | {"cd_medico": 2},
        ],
        pacientes=[source | {"cd_paciente": 1, "ds_paciente": "Ana Lobo"}],
        atendimentos=[
            visit | {"cd_atendimento": 1},
            visit | {"cd_atendimento": 7, "cd_medico": 2},
            visit | {"cd_atendimento": 8, "dt_data": date(2023, 1, 1)},
        ],
        exames=[
            exam | {"cd_exame": exam_id, "cd_atendimento": visit_id}
            for exam_id, visit_id in [(2, 1), (3, 1), (7, 7), (8, 8)]
        ],
        laudos_assinados=[
            {"cd_laudo": 2, "dt_assinado": at(hour)} for hour in (11, 18)
        ],
        audit_log=[
            insert_event | {"cd_key": 1, "dt_log": at(8)},
            insert_event | {"cd_key": 2, "dt_log": at(9)},
            *(
                {
                    "cd_key": 2,
                    "ds_field": "dt_assinado",
                    "dt_log": logged_at,
                    "ds_after": value,
                }
                for logged_at, value in signatures
            ),
        ],
    )


@pytest.fixture(scope="module")
def production(spark, study):
    return teleradiology_production(spark, study).orderBy("cd_exame").collect()


def test_returns_one_row_per_exam_for_reporting_doctors_in_period(production):
    assert [(row.cd_exame, row.cd_empresa) for row in production] == [(2, 5), (3, 5)]


def test_integration_time_is_joined_on_exam_id(production):
    assert [row.dthora_integracao_tele for row in production] == [at(9), None]


def test_first_signature_uses_smallest_value_or_falls_back_to_latest(production):
    assert [row.dt_primeira_assinatura for row in production] == [at(12), at(18)]


def test_as_of_join_selects_earliest_signature(spark, study):
    row = first_signature_as_of(spark, study).filter("cd_exame = 2").first()
    assert tuple(row) == (2, at(10), at(11), "c", at(12), True)
