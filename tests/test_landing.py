"""Tests for landing sources individually and rejecting incomplete ones. The faults are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import make_page_body, ticket, write_landing
from wardhouse.cli import main
from wardhouse.plans.admission import IncompleteLandingError
from wardhouse.warehouse import tables
from wardhouse.warehouse.store import Table


def write_sources_for_run(folder: Path, run: int) -> str:
    """Write the source tables as of run 1 or 2. In run 2 the logs double and include duplicate rows."""
    source_tables = {
        name: [row for row in rows if row.get("run_no", run) <= run]
        for name, rows in generate_edge_case_tables().items()
    }
    for log_name in ("audit_log", "laudos_assinados"):
        source_tables[log_name] = (
            source_tables[log_name][::2]
            if run == 1
            else source_tables[log_name] + source_tables[log_name][:20]
        )
    source_tables["ticket_pages"] = [
        dict(
            fetch_id=n,
            account_id=1,
            run_no=n,
            page_no=1,
            body=make_page_body(ticket(f"t{n}")),
        )
        for n in range(1, run + 1)
    ]
    return write_landing(folder, **source_tables)


def test_refresh_rejects_landing_without_manifests(spark, awkward, tmp_path):
    with pytest.raises(IncompleteLandingError, match="no manifest"):
        main(["refresh", "--landing", awkward, "--warehouse", str(tmp_path)])
    assert not list(tmp_path.iterdir())
