"""Test that each job with an exact result matches its reference SQL and uses a scalable plan."""

import re
from functools import partial

import pytest

from tests.support import (
    run_concurrently,
    assert_results_equal,
    run_reference_query,
    get_physical_plan,
    get_selected_params,
    write_landing,
)
from wardhouse.catalog import JOBS
from wardhouse.plain_sql import has_plain_sql

EXACT_JOBS = [name for name in JOBS if has_plain_sql(name)]

# Matches joins without a join key, Python UDFs, and single-partition windows. The exact JSON parser
# UDF is exempt: it is a fallback that only receives the pages the fast parser cannot handle.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython(?! \[reread_exactly\()|"
    r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def run_selected_jobs(request, spark, landing):
    def run(name):
        result_df = JOBS[name](spark, str(landing))
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(result_df))
        return result_df.toArrow(), (
            run_reference_query(landing, name) if has_plain_sql(name) else None
        )

    return run_concurrently(
        {name: partial(run, name) for name in get_selected_params(request, "job")}
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward_data(request, spark_at_scale, awkward):
    return run_selected_jobs(request, spark_at_scale, awkward)


@pytest.fixture(scope="module")
def on_no_data(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_landing(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_on_sample_data(job, on_sample_data):
    actual, expected = on_sample_data[job].result()
    assert expected.num_rows > 0
    assert_results_equal(actual, expected)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_on_edge_cases_with_large_input_plans(job, on_awkward_data):
    actual, expected = on_awkward_data[job].result()
    assert expected.num_rows > 0
    assert_results_equal(actual, expected)


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(job, on_no_data):
    actual, expected = on_no_data[job].result()
    assert_results_equal(
        actual, actual.schema.empty_table() if expected is None else expected
    )
