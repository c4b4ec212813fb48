"""Tests that approximate aggregates and samples stay within their stated error bounds."""

import math
import statistics
from collections import Counter

import pytest

from tests.support import to_sorted_rows, run_sql
from wardhouse import reports
from wardhouse.plain_sql import load_plain_sql
from wardhouse.sources import Sources
from wardhouse.sources.schemas import SCHEMAS

SITE_VISITS_SQL = f"(SELECT * FROM ({load_plain_sql('site_visits')}) WHERE run_no = 2)"


@pytest.fixture(params=["sample", "awkward"])
def landing(request, data_dir, awkward):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_distinct_patients_within_tolerance(spark, landing):
    exact_sql = f"""
        SELECT 2 - grouping(cd_empresa) - grouping(month), cd_empresa, month, count(*),
            count(DISTINCT (source_db, cd_paciente))
        FROM (SELECT *, date_trunc('month', dt_data)::DATE AS month FROM {SITE_VISITS_SQL})
        WHERE month IS NOT NULL AND cd_paciente IS NOT NULL
        GROUP BY ROLLUP (cd_empresa, month)"""
    estimates = to_sorted_rows(reports.approx_distinct_patients(spark, landing))
    for estimate, expected in zip(
        estimates, to_sorted_rows(run_sql(landing, exact_sql)), strict=True
    ):
        assert estimate[:-1] == expected[:-1]
        assert estimate[-1] == pytest.approx(expected[-1], rel=0.03, abs=1)


def test_approx_wait_quantiles_within_rank_error(spark, landing):
    exact_sql = f"""
        SELECT cd_empresa, hour(dt_hora_entrada),
            list_sort(list(epoch(dt_hora_sala01 - dt_hora_entrada) / 60))
        FROM {SITE_VISITS_SQL} WHERE dt_hora_sala01 >= dt_hora_entrada GROUP BY 1, 2"""
    estimates = to_sorted_rows(reports.approx_wait_quantiles(spark, landing))
    for estimate, (*group_key, waits) in zip(
        estimates, to_sorted_rows(run_sql(landing, exact_sql)), strict=True
    ):
        assert estimate[:3] == (*group_key, len(waits))
        for quantile, minutes in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(waits)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(waits))
            assert waits[min_rank - 1] - 1e-9 <= minutes <= waits[max_rank - 1] + 1e-9


def test_approx_hot_log_keys_match_exact_counts(spark, landing):
    exact_sql = """
        SELECT cd_key, count(*) AS own, (sum(count(*)) OVER ())::BIGINT AS total
        FROM audit_log WHERE cd_key IS NOT NULL GROUP BY cd_key QUALIFY own * 1000 >= total"""
    hot_keys = to_sorted_rows(reports.approx_hot_log_keys(spark, landing))
    assert hot_keys and hot_keys == to_sorted_rows(run_sql(landing, exact_sql))


def test_review_sample_is_unbiased_five_percent_of_each_stratum(spark, data_dir):
    landing = str(data_dir / "sf0.1")
    population_sql = f"""
        SELECT cd_exame, cd_medico, date_trunc('month', dt_data)::DATE AS month,
            count(*) OVER (PARTITION BY cd_medico, month),
            row_number() OVER (PARTITION BY cd_medico, month ORDER BY cd_exame)
        FROM ({load_plain_sql("reported_exams")}) WHERE run_no = 2 AND dt_assinado IS NOT NULL"""
    ranks = {
        row[:-1]: row[-1] for row in to_sorted_rows(run_sql(landing, population_sql))
    }
    sample = to_sorted_rows(reports.peer_review_sample(spark, landing))
    assert len(set(sample)) == len(sample) >= 500
    assert Counter(row[1:] for row in sample) == {
        row[1:]: math.ceil(row[3] / 20) for row in ranks
    }
    assert 0.45 < statistics.mean((ranks[row] - 0.5) / row[3] for row in sample) < 0.55


def test_review_sample_depends_on_seed_but_not_partitioning(
    spark, spark_at_scale, awkward
):
    sources = Sources(spark_at_scale, awkward)
    repartitioned_tables = {
        name: sources.table(name).repartition(2) for name in SCHEMAS
    }
    sample = to_sorted_rows(reports.peer_review_sample(spark, awkward))
    assert (
        to_sorted_rows(reports.peer_review_sample(spark_at_scale, repartitioned_tables))
        == sample
    )
    assert to_sorted_rows(reports.peer_review_sample(spark, awkward, seed=2)) != sample
