"""Compare queries with their reference SQL and check their plans for disallowed operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_results_equal, run_reference_query, get_physical_plan
from wardhouse.llm import queries

PYTHON_PLAN_NODE_PATTERN = "Python|Pandas|Arrow|ExistingRDD"


@pytest.mark.parametrize(
    "query", [queries.repeated_substring_removal, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    dataset_dir = data_dir / "sf0.001"
    assert_results_equal(
        query(spark, str(dataset_dir)), run_reference_query(dataset_dir, query.__name__)
    )


@pytest.mark.parametrize(
    "query", [queries.texts_without_repeated_lines, queries.document_licenses]
)
def test_plans_have_no_python_operators_or_non_equi_joins(
    spark, data_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    original_conf = spark.conf.getAll
    plans.append(get_physical_plan(query(spark, str(data_dir / "sf0.001"))))
    assert not re.search(
        f"{PYTHON_PLAN_NODE_PATTERN}|Cartesian|NestedLoop", "".join(plans)
    )
    assert spark.conf.getAll == original_conf
