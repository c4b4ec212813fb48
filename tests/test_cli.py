"""Tests for the command-line interface."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from wardhouse.catalog import JOBS
from wardhouse.cli import parse_job_arguments, main


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


@pytest.mark.parametrize(
    "job, setting, value",
    [
        ("open_payment_aging", "closing=2021-06-30", date(2021, 6, 30)),
        ("logged_values_as_of", "moment=2021-06-30T12:00", datetime(2021, 6, 30, 12)),
        ("referral_network_rank", "damping=0.5", 0.5),
        ("ticket_custom_field_pivot", "labels=Setor,Ramal", ("Setor", "Ramal")),
        ("append_change_log", "cutoffs=2021-01-01", (datetime(2021, 1, 1),)),
    ],
)
def test_job_arguments_are_parsed_to_declared_types(job, setting, value):
    assert list(parse_job_arguments(JOBS[job], [setting]).values()) == [value]
