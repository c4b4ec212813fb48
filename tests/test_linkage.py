"""Tests that probabilistic linkage finds injected duplicates. Names and tax numbers are synthetic."""

import random
from datetime import date, timedelta
from itertools import combinations

from tests.support import (
    get_max_shuffle_rows,
    get_max_partition_fraction,
    to_sorted_rows,
    write_landing,
)
from wardhouse.identity import link_partner_patients, probabilistic_patient_linkage
from wardhouse.operators.joins import join_many_to_many

NUM_PEOPLE = 3_000


def generate_similar_patients():
    """Return ground-truth labels and patients, where each B record resembles the A record with its ID."""
    rng = random.Random(5)

    def generate_person():
        name_parts = ["".join(rng.choices("AEIOUBCDLMRST", k=6)) for _ in range(3)]
        march_first = date(rng.randrange(1940, 2020, 2), 3, 1)
        return {
            "ds_paciente": " ".join(name_parts),
            "dt_nascimento": march_first + timedelta(rng.randrange(300)),
            "ds_cpf": f"{rng.randrange(10**11):011d}",
            "ds_sexo": rng.choice("FM"),
            "ds_cidade": f"Vila {rng.randrange(40)}",
        }

    def inject_entry_error(record):
        name = record["ds_paciente"]
        birth_date = record["dt_nascimento"]
        errors = [{"ds_paciente": name[:4] + name[5:]}, {"dt_nascimento": None}]
        return record | rng.choice(
            [*errors, {"dt_nascimento": birth_date.replace(year=birth_date.year + 1)}]
        )

    def generate_similar_non_match(record):
        shared_fields = {key: record[key] for key in ("ds_paciente", "dt_nascimento")}
        return inject_entry_error(
            generate_person()
            | shared_fields
            | {"ds_sexo": "M" if record["ds_sexo"] == "F" else "F"}
        )

    generators = {
        "linked by rule": lambda record: (
            inject_entry_error(record) if rng.random() < 0.3 else record
        ),
        "same person": lambda record: inject_entry_error(record) | {"ds_cpf": None},
        "other person": generate_similar_non_match,
    }
    labels = ["linked by rule"] * 600 + ["same person"] * 60 + ["other person"] * 60
    people = [generate_person() for _ in range(NUM_PEOPLE)]
    sources = {
        "A": people,
        "B": [generators[label](record) for label, record in zip(labels, people)],
    }
    return labels, [
        record | {"source_db": source, "run_no": 2, "cd_paciente": patient_id}
        for source, records in sources.items()
        for patient_id, record in enumerate(records)
    ]


def test_duplicates_score_high_and_similar_non_matches_score_low(spark, tmp_path):
    labels, patients = generate_similar_patients()
    landing = write_landing(tmp_path, pacientes=patients)
    pairs = probabilistic_patient_linkage(spark, landing).orderBy("patient_a").collect()
    unlinked_ids = [
        patient_id
        for patient_id, label in enumerate(labels)
        if label != "linked by rule"
    ]
    assert [pair[:4] for pair in pairs] == [
        ("A", patient_id, "B", patient_id) for patient_id in unlinked_ids
    ]
    for pair in pairs:
        assert (pair.match_probability > 0.5) == (
            labels[pair.patient_a] == "same person"
        )


def test_edge_case_data_yields_each_unlinked_pair_once(spark, awkward):
    pairs = probabilistic_patient_linkage(spark, awkward).collect()
    assert len({pair[:4] for pair in pairs}) == len(pairs) > 0
    for pair in pairs:
        assert pair[:2] < pair[2:4] and 0 <= pair.match_probability <= 1
        assert (
            pair.tax_match != "equal"
            and (pair.name_match, pair.birth_match) != ("equal",) * 2
        )


def test_null_birth_date_records_pair_with_dated_and_undated_name_matches(
    either_spark, tmp_path
):
    records = [
        (date(1950, 5, 5), "12345678901", "F", "Anápolis"),
        (date(1988, 8, 8), "55544433322", "M", "Goiás"),
        (None, "12345678902", "F", "Anápolis"),
        (None, "92345678902", None, None),
        (None, None, "F", "Anápolis"),
        (None, None, "F", "Anápolis"),
        (None, None, "M", "Catalão"),
    ]
    patients = [
        dict(zip(("dt_nascimento", "ds_cpf", "ds_sexo", "ds_cidade"), record))
        | dict(
            source_db="A", run_no=2, cd_paciente=patient_id, ds_paciente="Ariel Dias"
        )
        for patient_id, record in enumerate(records)
    ]
    pairs_df = probabilistic_patient_linkage(
        either_spark, write_landing(tmp_path, pacientes=patients)
    )
    dated_undated_pairs = [
        (dated_id, undated_id) for dated_id in (0, 1) for undated_id in (2, 3, 4, 6)
    ]
    assert to_sorted_rows(pairs_df.select("patient_a", "patient_b")) == [
        *dated_undated_pairs,
        (2, 3),
        (2, 4),
        (4, 5),
    ]


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    left_df = spark.range(60).selectExpr("IF(id < 50, 0, id) AS name", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    pairs_df = join_many_to_many(left_df, right_df, ["name"], tile=5)
    assert to_sorted_rows(pairs_df) == to_sorted_rows(left_df.join(right_df, "name"))
    assert get_max_partition_fraction(pairs_df) < 0.3


def test_partner_records_are_scored_with_their_own_weights(spark, tmp_path):
    labels, patients = generate_similar_patients()
    records = [
        record | {"cd_paciente": patient_id}
        for patient_id, record in enumerate(patients)
    ]
    pairs_df = link_partner_patients(
        spark, write_landing(tmp_path, pacientes_parceiros=records)
    )
    matches_df = pairs_df.filter("match_probability > 0.5").select(
        "patient_a", "patient_b"
    )
    duplicate_ids = [
        patient_id for patient_id, label in enumerate(labels) if label == "same person"
    ]
    assert to_sorted_rows(matches_df) == [
        (patient_id, NUM_PEOPLE + patient_id) for patient_id in duplicate_ids
    ]


def test_partner_blocking_tolerates_name_changes_and_two_entry_errors(
    either_spark, tmp_path
):
    def make_record(name, birth_date=None, tax_number=None, sex=None, city=None):
        birth_date = birth_date and date.fromisoformat(birth_date)
        return dict(
            ds_paciente=name,
            dt_nascimento=birth_date,
            ds_cpf=tax_number,
            ds_sexo=sex,
            ds_cidade=city,
        )

    demographics = dict(sex="F", city="Anápolis")
    similar_pairs = [
        (
            make_record("Ana Borges Lima", "1950-01-01"),
            make_record("Ana Lima", "1950-01-01"),
        ),
        (make_record("Bruno Castro Melo", "1951-02-02"), make_record("Bruno C. Melo")),
        (
            make_record("Carla Nunes", "1952-03-03"),
            make_record("Carla Pacheco", "1952-03-03"),
        ),
        (
            make_record("Davi Esteves Rocha", "1953-04-04"),
            make_record("Dvai Rocha", "1953-04-04"),
        ),
        (
            make_record("Elisa Faria Sales", "1954-12-28"),
            make_record("Elisa Faria Toledo", "1955-01-09"),
        ),
        (make_record("Fabio Gomes", "1956-05-05"), make_record("Fabbio Gomes")),
        (make_record("Gilda Horta"), make_record("Gilda Hortta", "1957-06-06")),
        (make_record("Hugo Ivo", "1958-07-29"), make_record("Hugo Iwo", "1958-08-02")),
        (
            make_record("Iara Jardim Vaz", "1959-08-08", **demographics),
            make_record("Iara Vaz", "1995-08-08", **demographics),
        ),
        (
            make_record("Joel Krause", tax_number="12345678901"),
            make_record(None, tax_number="12345678902"),
        ),
        (
            make_record(None, "1961-09-09", **demographics),
            make_record(None, "1961-09-09", **demographics),
        ),
        (
            make_record("Lia Matos", "1962-10-10", "22233344455"),
            make_record("Zoe Uchoa", tax_number="98765432100"),
        ),
    ]
    other_records = [
        make_record("Lia Matos", "1962-10-10", "98765432109"),
        make_record("Ana Queiroz Lima", "2001-11-11", city="Catalão"),
    ]
    records = [*(record for pair in similar_pairs for record in pair), *other_records]
    patients = [
        record | {"cd_paciente": patient_id}
        for patient_id, record in enumerate(records)
    ]
    landing = write_landing(tmp_path, pacientes_parceiros=patients)
    pairs_df = link_partner_patients(either_spark, landing).select(
        "patient_a", "patient_b"
    )
    assert to_sorted_rows(pairs_df) == [
        (2 * i, 2 * i + 1) for i in range(len(similar_pairs))
    ]


def test_large_block_emits_each_pair_once_without_shuffling_pairs(spark, tmp_path):
    rng = random.Random(3)
    shared_fields = dict(
        dt_nascimento=date(1970, 3, 4), ds_sexo="F", ds_cidade="Anápolis"
    )
    names = (
        f"Ana {''.join(rng.choices('BCDFGHJKLMNP', k=12))} Lima" for _ in range(200)
    )
    records = [
        shared_fields | dict(cd_paciente=n, ds_paciente=name)
        for n, name in enumerate(names)
    ]
    pairs_df = link_partner_patients(
        spark, write_landing(tmp_path, pacientes_parceiros=records)
    )
    actual = sorted(pair[:2] for pair in pairs_df.collect())
    assert actual == list(combinations(range(200), 2))
    assert 0 < get_max_shuffle_rows(pairs_df) < len(actual) / 4


def test_clusters_are_paired_when_any_members_share_a_block(spark, tmp_path):
    column_names = ("ds_paciente", "dt_nascimento", "ds_cpf", "ds_cidade")
    records = [
        ("Ana Borges Lima", date(1950, 1, 1), "10000000012", "Goiás"),
        ("Ana Borges Lima", date(1950, 1, 1), "55544433322", "Catalão"),
        ("Ana Queiroz Lima", date(1980, 2, 2), None, "Catalão"),
        ("Ana Lima Toledo", date(1990, 3, 3), None, "Anápolis"),
        ("Ana Lima Toledo", date(1990, 3, 3), None, "Catalão"),
        ("Joel Krause", date(2000, 4, 4), "55544433322", None),
        ("Zoe Uchoa", date(2010, 5, 5), "55544433321", None),
        ("Lia Matos", None, None, "Goiás"),
        ("Lia Matos", None, None, "Goiás"),
    ]
    patients = [
        dict(zip(column_names, record), cd_paciente=n)
        for n, record in enumerate(records)
    ]
    pairs_df = link_partner_patients(
        spark, write_landing(tmp_path, pacientes_parceiros=patients)
    )
    expected = [(0, 2), (0, 3), (0, 5), (0, 6), (2, 3), (5, 6), (7, 8)]
    assert to_sorted_rows(pairs_df.select("patient_a", "patient_b")) == expected
