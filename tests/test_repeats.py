"""Test that rerunning a successful or failed load never restores stale rows or adds duplicates."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import create_df, to_sorted_rows, write_landing
from wardhouse.plans.helpdesk import HelpdeskLoader
from wardhouse.plans.ledger import build_ledger_loader
from wardhouse.plans.teleradiology import (
    LOG_ARCHIVE,
    BatchConflictError,
    archive_log_batch,
)
from wardhouse.sources import Sources
from wardhouse.sources.schemas import SCHEMAS
from wardhouse.warehouse import tables
from wardhouse.warehouse.store import Table

HELPDESK_TABLES = (tables.TICKETS, tables.CUSTOM_FIELDS)


def test_ledger_load_rewrites_only_changed_id_ranges(spark, tmp_path):
    lookups = ("fornecedores", "empresas", "contas", "contas_grupos")
    entry = dict.fromkeys(
        ["cd_lancamento", "cd_fornecedor", "cd_conta", "cd_empresa"], 1
    )
    amounts_by_run = {1: [5, 5, 5], 2: [5, 6, 5]}
    landing = write_landing(
        tmp_path / "landing",
        cadastros=[
            dict(source_db="A", ds_tabela=name, cd_item=1, cd_pai=1) for name in lookups
        ],
        lancamentos=[entry | {"run_no": run} for run in amounts_by_run],
        pagamentos=[
            entry
            | dict(
                run_no=run, cd_pagamento=partition << 22, nr_realizado=Decimal(amount)
            )
            for run in amounts_by_run
            for partition, amount in enumerate(amounts_by_run[run])
        ],
    )
    loader = build_ledger_loader(Sources(spark, landing), str(tmp_path / "warehouse"))
    first, second, rerun = (
        loader.load(run).table.version().partitions for run in (1, 2, 2)
    )
    assert [first[partition] == second[partition] for partition in range(3)] == [
        True,
        False,
        True,
    ]
    assert rerun == second and len(loader.table.superseded(keep_versions=1)) == 1


def test_tickets_and_custom_fields_are_committed_in_same_version(
    spark, awkward, tmp_path
):
    loader = HelpdeskLoader(Sources(spark, awkward), str(tmp_path))
    loader.load_all([1, 2])
    assert [table.version().number for table in loader.tables] == [2, 2, 2]
    for version_no in (1, 2):
        tickets_df, fields_df, _ = (
            t.rows_in(t.version(version_no).partitions) for t in loader.tables
        )
        assert (
            not fields_df.isEmpty()
            and fields_df.join(tickets_df, "idchamado", "left_anti").isEmpty()
        )


def test_log_batches_are_archived_exactly_once_in_any_order(spark, tmp_path):
    archive = Table(spark, str(tmp_path), LOG_ARCHIVE)

    def submit_batch(batch_no: int, *keys: int) -> None:
        rows = [(key, datetime(2022, 1, 1), "exames", None, None, None) for key in keys]
        archive_log_batch(
            archive, create_df(spark, SCHEMAS["audit_log"].toDDL(), rows), batch_no
        )

    submit_batch(2, 7, 7, 8)
    submit_batch(1, 5)
    submit_batch(2, 8, 7, 7)
    for conflicting_keys in [(7, 7, 8, 9), (9, 9, 8)]:
        with pytest.raises(BatchConflictError):
            submit_batch(2, *conflicting_keys)
    assert to_sorted_rows(archive.read().select("batch_no", "cd_key")) == [
        (1, 5),
        (2, 7),
        (2, 7),
        (2, 8),
    ]
