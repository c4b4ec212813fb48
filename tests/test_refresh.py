"""Test interrupting, restarting, retrying and rerunning loads."""

import pytest

from tests.support import assert_results_equal, run_reference_query
from wardhouse import history, plans
from wardhouse.warehouse import tables
from wardhouse.warehouse.store import Table


@pytest.mark.parametrize(
    "job", [plans.append_change_log, history.patient_dimension_history]
)
def test_append_only_job_is_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward, str(tmp_path))
    assert_results_equal(
        job(spark, awkward, str(tmp_path)), run_reference_query(awkward, job.__name__)
    )
