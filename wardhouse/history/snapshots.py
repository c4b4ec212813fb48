"""Snapshot-based change data capture for sources that have no change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardhouse.defaults import CURRENT_RUN, PREVIOUS_RUN
from wardhouse.functions.amounts import TOTAL_TYPE, billed_amount
from wardhouse.operators.merge import changed_columns, join_old_and_new
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import CODE, EXAM_AMOUNTS, ID, SCHEMAS, TEXT, columns
from wardhouse.warehouse.store import Watermark, Table, TableSpec, resolve_warehouse

PATIENT_KEY = ["source_db", "cd_paciente"]
TRACKED_COLUMNS = ["ds_paciente", "dt_nascimento", "ds_cpf", "ds_civil", "ds_cidade"]

# Closed versions are immutable and partitioned separately, so a run rewrites only the open ones.
OPEN, CLOSED = 0, 1
PATIENT_HISTORY = TableSpec(
    "pacientes_history",
    columns(
        source_db=TEXT,
        cd_paciente=ID,
        from_run=CODE,
        to_run=CODE,
        **{name: SCHEMAS["pacientes"][name].dataType for name in TRACKED_COLUMNS},
    ),
    keys=(*PATIENT_KEY, "from_run"),
    partition_by=f"IF(to_run IS NULL, {OPEN}, {CLOSED})",
)


def visit_snapshot_changes(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    previous_run: int = PREVIOUS_RUN,
) -> DataFrame:
    """Return a change feed of the visits inserted, updated and deleted between two runs."""
    sources = Sources(spark, landing)
    visit_key = ["source_db", "cd_atendimento"]
    old, new = (
        sources.at(run_no).table("atendimentos").drop("run_no")
        for run_no in (previous_run, run)
    )
    kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return (
        join_old_and_new(old, new, visit_key)
        .filter(~equal_null("old", "new"))
        .select(
            *visit_key,
            kind.alias("change_kind"),
            changed_columns(set(old.columns) - set(visit_key)).alias("changed_columns"),
            col("old.ds_status").alias("old_status"),
            col("new.ds_status").alias("new_status"),
        )
    )


def exam_rebilling(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    previous_run: int = PREVIOUS_RUN,
) -> DataFrame:
    """Return exams whose plan or amounts changed between two runs, with the revenue impact.

    Sites loaded by full refresh apply these changes silently, altering previously reported totals.
    Sites loaded by merge never apply them.
    """
    sources = Sources(spark, landing)
    exam_key = ["source_db", "cd_exame"]
    billing_columns = ["cd_plano", *EXAM_AMOUNTS]
    old, new = (
        sources.at(run_no)
        .table("exames")
        .select(*exam_key, *billing_columns, billed_amount().alias("billed"))
        for run_no in (previous_run, run)
    )
    return (
        join_old_and_new(old, new, exam_key)
        .filter(col("old") != col("new"))
        .select(
            *exam_key,
            changed_columns(billing_columns).alias("changed_columns"),
            col("old.billed").alias("old_billed"),
            col("new.billed").alias("new_billed"),
            (col("new.billed") - col("old.billed"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
        )
    )


def compute_scd2_changes(
    open_versions: DataFrame, patients: DataFrame, run: int
) -> DataFrame:
    """Compare open versions with a run's snapshot; return unchanged, closed and new SCD2 rows."""
    snapshot = patients.withColumn("from_run", lit(run))

    def tracked_values(side: str) -> Column:
        return struct(*(f"{side}.{name}" for name in TRACKED_COLUMNS))

    def build_version(side: str, to_run: Column) -> Column:
        return when(isnotnull(side), col(side).withField("to_run", to_run))

    is_unchanged = (
        isnotnull("old")
        & isnotnull("new")
        & (tracked_values("old") == tracked_values("new"))
    )
    versions = array(
        build_version("old", when(~is_unchanged, run)),
        when(~is_unchanged, build_version("new", lit(None).cast("int"))),
    )
    return (
        join_old_and_new(open_versions.drop("to_run"), snapshot, PATIENT_KEY)
        .select(*PATIENT_KEY, explode(versions).alias("version"))
        .filter(isnotnull("version"))
        .select(*PATIENT_KEY, "version.*")
    )


def merge_patient_history(history: Table, patients: DataFrame, run: int) -> None:
    """Merge one run's patients into the history, unless it already has that run or a later one."""
    base_version = history.version()
    watermark = Watermark("history", run)
    if base_version.has_reached(watermark):
        return
    open_versions = history.rows_in(base_version.partitions, [OPEN])
    staged = history.stage(compute_scd2_changes(open_versions, patients, run))
    closed = base_version.partitions.get(CLOSED, ()) + staged.get(CLOSED, ())
    history.publish(
        base_version, {OPEN: staged.get(OPEN, ()), CLOSED: closed}, watermark
    )


def patient_dimension_history(
    spark: SparkSession, landing: Landing, warehouse: str | None = None
) -> DataFrame:
    """Merge every landed run into the SCD Type 2 patient history table and return its rows.

    A version is valid from `from_run` (inclusive) to `to_run` (exclusive; null while current).
    A change to name, birth date, tax ID, marital status or city creates a new version.
    """
    sources = Sources(spark, landing)
    history = Table(spark, resolve_warehouse(spark, warehouse), PATIENT_HISTORY)
    for run in sources.runs("pacientes"):
        merge_patient_history(history, sources.at(run).table("pacientes"), run)
    return history.read()
