"""Test model accuracy on held-out data and behaviour on edge-case and sparse inputs."""

from datetime import date, datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_concurrently,
    make_page_body,
    run_sql,
    ticket,
    write_landing,
)
from wardhouse import models
from wardhouse.defaults import TRAINING_CUTOFF
from wardhouse.plain_sql import load_plain_sql

PREDICTORS = (
    models.predict_cancellations,
    models.predict_report_turnaround,
    models.classify_tickets,
    models.forecast_site_demand,
    models.segment_patients,
)


def run_jobs(spark, landing, jobs=PREDICTORS):
    def run(job):
        return job(spark, str(landing)).toArrow().to_pandas()

    futures = run_concurrently({job: partial(run, job) for job in jobs})
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.1"


@pytest.fixture(scope="module")
def on_sample(spark, sample):
    return run_jobs(spark, sample)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward):
    return run_jobs(spark, awkward)


def write_sparse_landing(folder, with_history):
    """Write a sparsely populated visit, exam and ticket dated after the training cutoff.

    If `with_history` is set, also write one of each before the cutoff as training data.
    """
    visit_dates = {2: date(2022, 8, 1)} | (
        {1: date(2022, 1, 3)} if with_history else {}
    )
    visit = {
        "run_no": 2,
        "ds_status": 1,
        "dt_hora": "08:00:00",
        "nr_controle": 1,
        "cd_paciente": 1,
    }
    tickets = [ticket(2)]
    if with_history:
        tickets.append(
            ticket(1, categoria="Acesso", data_criacao="2022-01-03 08:00:00")
        )
    return write_landing(
        folder,
        atendimentos=[
            visit | {"source_db": source, "cd_atendimento": visit_id, "dt_data": day}
            for source in "AT"
            for visit_id, day in visit_dates.items()
        ],
        exames=[
            dict(source_db="T", run_no=2, cd_exame=visit_id, cd_atendimento=visit_id)
            | {"dt_assinado": datetime(day.year, day.month, day.day, 9)}
            for visit_id, day in visit_dates.items()
        ],
        ticket_pages=[{"fetch_id": 1, "run_no": 2, "body": make_page_body(*tickets)}],
    )


def test_cancellation_model_auc_and_calibration(on_sample):
    scored = on_sample(models.predict_cancellations)
    n_pos = scored.cancelled.sum()
    n_neg = (~scored.cancelled).sum()
    rank_sum = scored.probability.rank()[scored.cancelled].sum()
    assert (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) > 0.7
    assert scored.probability.mean() == pytest.approx(scored.cancelled.mean(), abs=0.02)


def test_cancellation_model_runs_in_session_with_observed_metrics(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    visits = [
        dict(source_db="A", run_no=2, cd_atendimento=visit_id, cd_sala=visit_id % 2)
        | {
            "ds_status": visit_id % 2,
            "dt_data": date(2022, 1 if visit_id < 20 else 8, 3),
        }
        for visit_id in range(22)
    ]
    scored_df = models.predict_cancellations(
        session, write_landing(tmp_path, atendimentos=visits)
    )
    not_cancelled, cancelled = scored_df.orderBy("cd_atendimento").collect()
    assert not_cancelled.probability < 0.5 < cancelled.probability


def test_turnaround_model_beats_median_baseline(on_sample):
    scored = on_sample(models.predict_report_turnaround)
    actual = np.log(scored.actual_minutes)
    predicted = np.log(scored.predicted_minutes)
    assert (predicted - actual).abs().mean() < 0.8 * (
        actual - actual.median()
    ).abs().mean()


def test_ticket_classifier_accuracy(on_sample):
    labelled = on_sample(models.classify_tickets).dropna(subset="categoria")
    assert (labelled.categoria == labelled.predicted_categoria).mean() > 0.78


def test_forecast_beats_prior_year_average_baseline(on_sample, sample):
    baseline_sql = f"""
        SELECT cd_empresa, count(*) FILTER (dt_data >= DATE '2023-01-02' - 364) / 364 AS flat
        FROM ({load_plain_sql("site_visits")})
        WHERE run_no = 2 AND dt_data < DATE '2023-01-02' GROUP BY cd_empresa"""
    site_baselines = run_sql(sample, baseline_sql).to_pandas()
    forecasts = on_sample(models.forecast_site_demand).merge(site_baselines)
    sse = (
        forecasts[["forecast_visits", "flat"]]
        .sub(forecasts.actual_visits, axis=0)
        .pow(2)
        .sum()
    )
    assert len(forecasts) == 28 * len(site_baselines)
    assert sse.forecast_visits < 0.9 * sse.flat


def test_segments_are_compact_and_ordered_by_billing(on_sample):
    patients = on_sample(models.segment_patients)
    billed = patients.billed.astype(float).clip(lower=0)
    features = np.log(
        np.column_stack([1 + billed, patients.visits, 1 + patients.days_since_last])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == patients.segment).mean() > 0.97
    assert ((features - centroids[patients.segment]) ** 2).sum() < 0.45 * (
        features**2
    ).sum()
    assert (
        centroids[0, 0] == centroids[:, 0].min()
        and centroids[4, 0] == centroids[:, 0].max()
    )


def test_segment_features_match_reference_query(on_awkward, awkward):
    activity_sql = """
        SELECT source_db, cd_paciente, count(DISTINCT cd_atendimento),
            DATE '2023-04-01' - max(dt_data),
            coalesce(sum(nr_vl_particular), 0) + coalesce(sum(nr_vl_convenio), 0)
        FROM atendimentos LEFT JOIN exames USING (source_db, run_no, cd_atendimento)
        WHERE run_no = 2 AND nr_controle IS NOT NULL AND cd_paciente IS NOT NULL
            AND dt_data <= DATE '2023-04-01'
        GROUP BY 1, 2"""
    patients = on_awkward(models.segment_patients).drop(columns="segment")
    expected = run_sql(awkward, activity_sql).to_pandas()
    assert sorted(patients.values.tolist()) == sorted(expected.values.tolist())


def test_edge_case_rows_get_valid_predictions(on_awkward):
    checks = [
        on_awkward(models.predict_cancellations).probability.between(0, 1),
        on_awkward(models.predict_report_turnaround).predicted_minutes.between(
            1e-9, 1e9
        ),
        on_awkward(models.classify_tickets).predicted_categoria.isin(
            ["Acesso", "Laudos"]
        ),
        on_awkward(models.forecast_site_demand).forecast_visits.between(0, 1e9),
    ]
    assert all(len(check) > 0 and check.all() for check in checks)


def test_post_booking_fields_do_not_leak_into_cancellation_scores(
    spark, on_awkward, tmp_path
):
    def override_post_booking_fields(visit):
        is_holdout = (visit["dt_data"] or date.min) >= TRAINING_CUTOFF
        is_scored = is_holdout and visit["ds_status"] is not None
        overrides = {
            "ds_status": 1,
            "cd_paciente": 5,
            "nr_controle": None,
            "dt_hora_entrada": None,
        }
        return visit | overrides if is_scored else visit

    visits = [
        override_post_booking_fields(visit)
        for visit in generate_edge_case_tables()["atendimentos"]
    ]
    landing = write_landing(tmp_path, atendimentos=visits)
    job = models.predict_cancellations
    join_keys = ["source_db", "cd_atendimento"]
    joined = pd.merge(
        on_awkward(job), run_jobs(spark, landing, [job])(job), "outer", on=join_keys
    )
    assert list(joined.probability_x) == pytest.approx(list(joined.probability_y))


@pytest.mark.parametrize(
    "with_history, probability, minutes, category",
    [(False, 0.5, 1440, None), (True, 1, 60, "Acesso")],
)
def test_models_handle_zero_or_one_training_example(
    spark, tmp_path, with_history, probability, minutes, category
):
    get_result = run_jobs(spark, write_sparse_landing(tmp_path, with_history))
    assert list(get_result(models.predict_cancellations).probability) == [probability]
    [predicted_minutes] = get_result(models.predict_report_turnaround).predicted_minutes
    assert predicted_minutes == pytest.approx(minutes)
    assert list(get_result(models.classify_tickets).predicted_categoria) == [category]
    assert list(get_result(models.segment_patients).segment) == [0, 0]


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    visit = {"source_db": "A", "run_no": 2, "nr_controle": 1}
    visits = [
        visit | {"cd_atendimento": i, "cd_paciente": i, "dt_data": date(2022, month, 1)}
        for i, month in enumerate([9, 9, 5, 1, 1])
    ]
    patients_df = models.segment_patients(
        spark, write_landing(tmp_path, atendimentos=visits)
    )
    assert [row.segment for row in patients_df.orderBy("cd_paciente").collect()] == [
        0,
        0,
        1,
        2,
        2,
    ]
