"""Command-line interface for scheduled and manual runs. Exits with a non-zero status on failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from wardhouse.catalog import JOBS
from wardhouse.defaults import OPEN_END_DATE, PRODUCTION_START
from wardhouse.files import Folder
from wardhouse.plans.admission import AdmissionCheck, ManifestValidator, admit_all
from wardhouse.plans.database import refresh_database, refresh_database_site
from wardhouse.plans.extraction import LiveSources, land_run
from wardhouse.plans.refresh import (
    TABLES_WITH_RUNS,
    refresh_site,
    refresh_warehouse,
    stored_row_counts,
)
from wardhouse.session import build_session
from wardhouse.sources import Site, Sources
from wardhouse.sources.clinic_databases import ClinicDatabases
from wardhouse.sources.jdbc import Database
from wardhouse.sources.paged import UrlPageSource
from wardhouse.sources.schemas import columns
from wardhouse.streaming.arrivals import list_merged_arrivals
from wardhouse.streaming.cycle import run_cycle
from wardhouse.warehouse.loads import OnEmpty
from wardhouse.warehouse.store import Table, TableSpec
from wardhouse.warehouse.tables import TICKET_QUARANTINE, WAREHOUSE_TABLES

# String parsers for job options, by type annotation. Other types can only be set from Python.
PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str | None: str,
    OnEmpty: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: tuple(text.split(",")),
    Sequence[datetime]: lambda text: tuple(
        map(datetime.fromisoformat, text.split(","))
    ),
}


def _load_config(options: argparse.Namespace) -> dict:
    return json.loads(options.config.read_text(encoding="utf-8"))


def _build_live_sources(
    spark: SparkSession, options: argparse.Namespace
) -> LiveSources:
    config = _load_config(options)
    databases = {
        name: Database(**db_config) for name, db_config in config["databases"].items()
    }
    helpdesk_urls = {
        int(account): url for account, url in config.get("helpdesk", {}).items()
    }
    return LiveSources(
        sites=[Site(**site) for site in config["sites"]],
        databases=list(databases),
        reader=ClinicDatabases(
            spark, databases, options.chunks, config.get("renamed", {})
        ),
        helpdesk=UrlPageSource(helpdesk_urls) if helpdesk_urls else None,
        accounts=list(helpdesk_urls),
    )


def _build_landing_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    return Sources(spark, options.landing, tolerated=tuple(options.accept))


def _build_quality_gate(
    sources: Sources, options: argparse.Namespace
) -> AbstractContextManager[AdmissionCheck]:
    return nullcontext(admit_all) if options.unchecked else ManifestValidator(sources)


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract a run from the source databases and the helpdesk into the landing folder."""
    land_run(spark, options.landing, options.run, _build_live_sources(spark, options))


def cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land a run and update all streaming tables."""
    run_cycle(
        spark,
        options.landing,
        options.warehouse,
        options.run,
        _build_live_sources(spark, options),
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load all complete landings into the eight warehouse tables."""
    sources = _build_landing_sources(spark, options)
    period = {"start": options.start, "end": options.end}
    runs = None if options.run is None else [options.run]
    with _build_quality_gate(sources, options) as admission_check:
        refresh_warehouse(
            sources, options.warehouse, runs, admits=admission_check, **period
        )
        stored_row_counts(spark, options.warehouse).show()


def refresh_relational(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a run's complete sources into a relational warehouse."""
    sources = _build_landing_sources(spark, options)
    database = Database(**_load_config(options)["warehouse"])
    with _build_quality_gate(sources, options) as admission_check:
        refresh_database(
            sources, database, options.run, options.start, options.end, admission_check
        )


def refresh_one(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one site's run into a file or relational warehouse, leaving other sites unchanged."""
    site = Site(
        options.site, options.source, options.company, clear_first=not options.merge
    )
    sources = _build_landing_sources(spark, options)
    with _build_quality_gate(sources, options) as admission_check:
        admission_check(options.run, site.source_db)
    if options.config:
        database = Database(**_load_config(options)["warehouse"])
        refresh_database_site(sources, database, options.run, site, options.rewind)
    else:
        refresh_site(sources, options.warehouse, options.run, site, options.rewind)


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and preview its result or write it as Parquet. Reports default to the latest run."""
    job = JOBS[options.job]
    job_kwargs = parse_job_arguments(job, options.set)
    parameters = inspect.signature(job).parameters
    requires_single_run = "run" in parameters and parameters["run"].default is not None
    if requires_single_run and "run" not in job_kwargs:
        job_kwargs["run"] = max(
            Sources(spark, options.landing).runs(*TABLES_WITH_RUNS), default=0
        )
    if "previous_run" in parameters:
        job_kwargs.setdefault("previous_run", job_kwargs["run"] - 1)
    result = job(spark, options.landing, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List warehouse folders that no recent table version references. Nothing is deleted."""
    specs = {spec.name: spec for spec in (*WAREHOUSE_TABLES, TICKET_QUARANTINE)}
    for name in Folder(spark, options.warehouse).names():
        table = Table(
            spark, options.warehouse, specs.get(name, TableSpec(name, columns()))
        )
        for folder in table.superseded(options.keep_versions) + list_merged_arrivals(
            table
        ):
            print(folder)


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments using the job's type annotations."""
    parameters = inspect.signature(job).parameters.values()
    parsers = {
        param.name: PARSERS[param.annotation]
        for param in parameters
        if param.annotation in PARSERS
    }
    job_kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"cannot set {name!r}; {job.__name__} takes: {', '.join(parsers)}"
            )
        job_kwargs[name] = parsers[name](raw_value)
    return job_kwargs


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs.")

    def add_command(
        name: str, action: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    ingest_parsers = add_command("land", land, "landing"), add_command(
        "cycle", cycle, "landing", "warehouse"
    )
    for ingest_parser in ingest_parsers:
        ingest_parser.add_argument(
            "--config", type=Path, required=True, help="JSON naming the sources"
        )
        ingest_parser.add_argument(
            "--run", type=int, required=True, help="the number of this run"
        )
        ingest_parser.add_argument(
            "--chunks", type=int, default=8, help="connections per source table"
        )

    refresh_parser = add_command("refresh", refresh, "landing", "warehouse")
    database_parser = add_command("refresh-database", refresh_relational, "landing")
    database_parser.add_argument(
        "--config", type=Path, required=True, help="JSON naming the database"
    )
    for load_parser in (refresh_parser, database_parser):
        for name, default in {"start": PRODUCTION_START, "end": OPEN_END_DATE}.items():
            help_text = f"the {name} of teleradiology's visit dates"
            load_parser.add_argument(
                f"--{name}", type=date.fromisoformat, default=default, help=help_text
            )

    site_parser = add_command("refresh-site", refresh_one, "landing")
    for load_parser in (refresh_parser, database_parser, site_parser):
        load_parser.add_argument(
            "--run", type=int, required=load_parser is not refresh_parser
        )
        accept_kwargs = {"action": "append", "default": [], "metavar": "SOURCE"}
        load_parser.add_argument(
            "--accept",
            **accept_kwargs,
            help="load this source even if it is incomplete",
        )
        load_parser.add_argument(
            "--unchecked", action="store_true", help="for a folder without manifests"
        )

    target_group = site_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", metavar="FOLDER")
    target_group.add_argument(
        "--config", type=Path, help="JSON naming a relational warehouse"
    )
    site_parser.add_argument(
        "--rewind", action="store_true", help="load even over a later run"
    )
    site_parser.add_argument(
        "--site", type=int, required=True, help="the site's id in the warehouse"
    )
    site_parser.add_argument("--source", required=True, help="its source database")
    site_parser.add_argument(
        "--company", type=int, required=True, help="its company id in that source"
    )
    site_parser.add_argument(
        "--merge", action="store_true", help="merge into its rows, not replace them"
    )

    job_parser = add_command("run", run_job, "landing")
    job_parser.add_argument("job", choices=JOBS, metavar="JOB")
    job_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    job_parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )

    retention_parser = add_command("superseded", list_superseded, "warehouse")
    retention_parser.add_argument("--keep-versions", type=int, default=2)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:36}{_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
