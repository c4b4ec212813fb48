"""Tests for rule-based patient matching. All names and tax numbers are synthetic."""

import math
from datetime import date

from tests.support import get_max_partition_fraction, to_sorted_rows, write_landing
from wardhouse.identity import patient_identity_clusters, similar_patient_names

BIRTH_DATE = date(1980, 5, 17)


def patient(source_db, patient_id, name, born=BIRTH_DATE, tax_number=None):
    record = {"source_db": source_db, "run_no": 2, "cd_paciente": patient_id}
    return record | {"ds_paciente": name, "dt_nascimento": born, "ds_cpf": tax_number}


def test_tax_number_and_name_matches_cluster_transitively(spark, tmp_path):
    patients = [
        patient("B", 1, "Ana Lobo", tax_number="123.456.789-01"),
        patient("A", 9, "Ana Sá", tax_number="12345678901"),
        patient("C", 2, " ANA  SA", tax_number="98765432100"),
        patient("C", 3, None, born=None, tax_number="987.654.321-00"),
        patient("A", 1, "Ana Lobo", born=None, tax_number="000.000.000-00"),
        patient("A", 2, "Ana Lobo", born=None, tax_number="000.000.000-00"),
    ]
    clusters_df = patient_identity_clusters(
        spark, write_landing(tmp_path, pacientes=patients)
    )
    assert to_sorted_rows(clusters_df) == [
        ("A", 1, "A", 1, 1, 1),
        ("A", 2, "A", 2, 1, 1),
        *(
            (*patient_key, "A", 9, 4, 3)
            for patient_key in [("A", 9), ("B", 1), ("C", 2), ("C", 3)]
        ),
    ]


def test_pairs_for_skewed_name_are_spread_across_partitions(either_spark, tmp_path):
    patients = [patient("A", patient_id, "Sem Nome") for patient_id in range(3_000)]
    patients.append(patient("B", 1, "Sem Nomes"))
    pairs_df = similar_patient_names(
        either_spark, write_landing(tmp_path, pacientes=patients)
    )
    assert to_sorted_rows(pairs_df.groupBy("distance").count()) == [
        (0, math.comb(3_000, 2)),
        (1, 3_000),
    ]
    assert get_max_partition_fraction(pairs_df) < 0.6
