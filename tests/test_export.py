"""Tests for the pseudonymized export for external analysts. The secrets are dummy values."""

import hmac
from collections import Counter

import pytest

from tests.support import run_reference_query, to_sorted_rows
from wardhouse.plans import pseudonymized_exam_export


def expected_token(patient_key: str | None, secret: bytes) -> str | None:
    if patient_key is None:
        return None
    source_db, patient_id = patient_key.encode().split(b":")
    return hmac.digest(
        hmac.digest(secret, source_db, "sha256"), patient_id, "sha256"
    ).hex()


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_export_tokenizes_patients_with_hmac_and_suppresses_small_groups(
    spark_at_scale, data_dir, awkward, data
):
    landing = awkward if data == "awkward" else str(data_dir / "sf0.01")
    export_df = pseudonymized_exam_export(spark_at_scale, landing, secret="sesame")
    reference_rows = to_sorted_rows(run_reference_query(landing, "exported_exams"))
    expected = Counter(
        (expected_token(patient_key, b"sesame"), *rest)
        for patient_key, *rest in reference_rows
    )
    assert Counter(to_sorted_rows(export_df)) == expected
    assert data == "awkward" or {row[-1] for row in reference_rows} == {True, False}


def test_exports_without_a_secret_cannot_be_linked(spark, awkward):
    def export_tokens() -> set:
        export_df = pseudonymized_exam_export(spark, awkward, min_patients=1)
        return set(to_sorted_rows(export_df.select("patient_token").dropna()))

    first_tokens = export_tokens()
    assert first_tokens and first_tokens.isdisjoint(export_tokens())
