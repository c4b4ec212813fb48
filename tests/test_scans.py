"""Test predicate pushdown, column pruning and partition pruning in Parquet scans."""

import re

from pyspark.sql import DataFrameWriter

from tests.support import assert_results_equal, run_reference_query, get_physical_plan
from wardhouse import extracts, reports, streaming
from wardhouse.extracts.exams import extract_exams
from wardhouse.sources import Site, Sources
from wardhouse.sources.landing import table_path
from wardhouse.sources.schemas import SCHEMAS


def find_file_scans(df, table):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return re.findall(rf"FileScan parquet .*/{table}\.parquet.*", get_physical_plan(df))


def test_production_pushes_down_source_run_and_date_filters(
    either_spark, awkward, monkeypatch
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    result_df = extracts.teleradiology_production(either_spark, awkward)
    visit_scans = [
        scan
        for df in (result_df, *written_dfs)
        for scan in find_file_scans(df, "atendimentos")
    ]
    assert len(visit_scans) == 1
    for expected_filter in (
        "EqualTo(run_no,2)",
        "EqualTo(source_db,T)",
        "Equal(dt_data,2019-01-01)",
    ):
        assert all(expected_filter in scan for scan in visit_scans)


def test_id_range_filter_is_pushed_down_to_large_audit_log(spark_at_scale, awkward):
    [insert_scan] = find_file_scans(
        extracts.teleradiology_production(spark_at_scale, awkward), "audit_log"
    )
    assert (
        "GreaterThanOrEqual(cd_key," in insert_scan
        and "LessThanOrEqual(cd_key," in insert_scan
    )


def test_integration_lookup_prunes_report_text_column(spark, awkward):
    insert_scan, signature_scan = find_file_scans(
        extracts.teleradiology_production(spark, awkward), "audit_log"
    )
    assert (
        "EqualTo(ds_operation,INSERT)" in insert_scan and "ds_after" not in insert_scan
    )
    assert "ds_field,dt_assinado" in signature_scan


def test_single_site_extract_pushes_down_source_filter(spark, awkward):
    exams_df = extract_exams(
        Sources(spark, awkward, run=2).with_sites([Site(2, "B", 2)])
    )
    for table in ("exames", "atendimentos", "estoques_controle"):
        [scan] = find_file_scans(exams_df, table)
        assert "EqualTo(source_db,B)" in scan


def test_report_prunes_unused_columns(spark, awkward):
    [scan] = find_file_scans(reports.visit_status_mix(spark, awkward), "atendimentos")
    read_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert read_columns == ["source_db", "run_no", "cd_sala", "ds_status", "dt_data"]


def test_supports_landing_partitioned_by_run_and_source(spark, awkward, tmp_path):
    sources = Sources(spark, awkward)
    landing = str(tmp_path)
    for name, schema in SCHEMAS.items():
        partition_cols = [
            column for column in ("run_no", "source_db") if column in schema.names
        ]
        sources.table(name).write.partitionBy(*partition_cols).parquet(
            table_path(landing, name)
        )

    [scan] = find_file_scans(extracts.vaccination_facts(spark, landing), "exames")
    assert re.search(r"PartitionFilters: \[.*run_no#\d+ = 2.*source_db#\d+ = I", scan)
    for job in (reports.exam_material_lots, streaming.stream_site_visit_loads):
        assert_results_equal(
            job(spark, landing), run_reference_query(awkward, job.__name__)
        )
