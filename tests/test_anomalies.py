"""Check that anomalies injected into simulated site data are flagged and normal days are not."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import write_landing
from wardhouse.models import (
    detect_partner_volume_anomalies,
    detect_site_volume_anomalies,
)

FIRST_MONDAY = date(2022, 1, 3)
NUM_DAYS = 279
WEEKDAY_PATTERN = [1.4, 1.2, 1.2, 1.1, 1.1, 0.5, 0.0]
DAILY_VISITS = {1: 80, 2: 3}
INJECTED_ANOMALIES = {
    (1, 100): "outage",
    (1, 126): "few_visits",
    (1, 150): "missing_exams",
    (1, 176): "missing_billing",
    (1, 200): "excess_visits",
}
SMALL_SITE_OUTAGE_START = 266


@pytest.fixture(scope="module")
def simulated_landing(tmp_path_factory):
    rng = np.random.default_rng(3)
    source = {"source_db": "A", "run_no": 2}
    visits, exams = [], []
    for site, baseline in DAILY_VISITS.items():
        for day in range(NUM_DAYS if site == 1 else SMALL_SITE_OUTAGE_START):
            anomaly = INJECTED_ANOMALIES.get((site, day))
            multiplier = {"outage": 0, "few_visits": 0.3, "excess_visits": 2}.get(
                anomaly, 1
            )
            for _ in range(
                rng.poisson(baseline * WEEKDAY_PATTERN[day % 7] * multiplier)
            ):
                visit = source | {"cd_atendimento": len(visits)}
                visit_date = FIRST_MONDAY + timedelta(days=day)
                visits.append(
                    visit | {"cd_sala": site, "dt_data": visit_date, "nr_controle": 1}
                )
                for _ in range(0 if anomaly == "missing_exams" else rng.integers(1, 3)):
                    is_billed = anomaly != "missing_billing"
                    price = Decimal(int(rng.lognormal(5, 1))) if is_billed else None
                    exams.append(
                        visit | {"cd_exame": len(exams), "nr_vl_convenio": price}
                    )
    return write_landing(
        tmp_path_factory.mktemp("simulated"),
        site_registry=[
            source | {"warehouse_id": site, "source_id": site} for site in DAILY_VISITS
        ],
        cadastros=[
            source | {"ds_tabela": lookup_table, "cd_item": site, "cd_pai": site}
            for lookup_table in ("salas", "empresas")
            for site in DAILY_VISITS
        ],
        atendimentos=visits,
        exames=exams,
    )


def test_detects_and_classifies_injected_anomalies(spark, simulated_landing):
    as_of = FIRST_MONDAY + timedelta(NUM_DAYS)
    daily_rows = detect_site_volume_anomalies(
        spark, simulated_landing, as_of=as_of
    ).collect()
    detected = {
        (row.cd_empresa, (row.dt_data - FIRST_MONDAY).days): row.anomaly
        for row in daily_rows
        if row.anomaly
    }
    outage_days = {
        day for site, day in detected if site == 2 and day >= SMALL_SITE_OUTAGE_START
    }
    assert len(daily_rows) == 2 * NUM_DAYS
    assert INJECTED_ANOMALIES.items() <= detected.items()
    assert outage_days >= set(range(SMALL_SITE_OUTAGE_START + 4, NUM_DAYS))
    assert len(detected) - len(INJECTED_ANOMALIES) - len(outage_days) <= 2


def test_edge_case_input_returns_one_row_per_site_and_day(spark, awkward):
    daily_pdf = detect_site_volume_anomalies(spark, awkward).toArrow().to_pandas()
    assert (
        len(daily_pdf) > 0 and not daily_pdf.duplicated(["cd_empresa", "dt_data"]).any()
    )
    assert not np.isinf(daily_pdf.select_dtypes(float)).any(axis=None)


def test_extract_truncated_at_all_sites_is_flagged_until_sites_close(
    spark, simulated_landing
):
    as_of = FIRST_MONDAY + timedelta(NUM_DAYS + 400)
    daily_df = detect_site_volume_anomalies(spark, simulated_landing, as_of=as_of)
    missing_days = (
        daily_df.where("cd_empresa = 1").orderBy("dt_data").collect()[NUM_DAYS:]
    )
    assert {row.anomaly for row in missing_days[1:30]} == {"outage"}
    assert [row.status for row in missing_days] == ["open"] * 364 + ["closed"] * 36
    assert missing_days[-1].anomaly is None


def test_requires_as_of_when_run_date_is_unknown(spark, awkward):
    with pytest.raises(ValueError, match="as_of"):
        detect_site_volume_anomalies(spark, awkward, run=3)


def test_partner_daily_volume_is_summed_across_desks(spark, tmp_path):
    totals = {"nr_atendimentos": 50, "nr_exames": 70, "nr_vl_faturado": Decimal(7_000)}
    desk_rows = [
        totals | {"cd_empresa": 30, "dt_data": FIRST_MONDAY + timedelta(day)}
        for day in range(70)
        for _ in range({50: 0, 60: 1}.get(day, 4))
    ]
    landing_dir = write_landing(
        tmp_path, fechamentos=[*desk_rows, totals, {"cd_empresa": 30}]
    )
    daily_df = detect_partner_volume_anomalies(
        spark, landing_dir, FIRST_MONDAY + timedelta(71)
    )
    actual = [
        (row.visits, row.anomaly) for row in daily_df.orderBy("dt_data").collect()
    ]
    expected_anomalies = {50: (0, "outage"), 60: (50, "few_visits"), 70: (0, "outage")}
    assert actual == [expected_anomalies.get(day, (200, None)) for day in range(71)]
