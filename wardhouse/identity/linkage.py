"""Fellegi-Sunter (1969) record linkage for patient pairs that deterministic rules do not resolve.

Each field of a pair compares as `equal`, `close`, `different` or unknown. A level's weight is
log2(m / u), where m and u are its probabilities among matches and non-matches. Both are estimated
from the data: m from pairs linked by a deterministic rule, and u from random pairs.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_, eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    date_format,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    min_by,
    overlay,
    posexplode,
    shiftright,
    struct,
    substring_index,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from wardhouse.defaults import CURRENT_RUN, PLACEHOLDER_BIRTH_DATE
from wardhouse.functions.codes import decode
from wardhouse.functions.text import empty_as_null
from wardhouse.identity.patients import RECORD_KEY, with_match_keys
from wardhouse.operators.joins import join_many_to_many, join_parent
from wardhouse.operators.merge import keep_first, nulls_last, union_all
from wardhouse.operators.ordered import with_window_measures, lag_value
from wardhouse.operators.similarity import MAX_EDITS, find_similar_strings
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources

logger = logging.getLogger(__name__)

COMPARISON_FIELDS = ("name", "birth", "tax", "sex", "city")
COMPARISON_LEVELS = ("equal", "close", "different")

# The fields that must be equal for each deterministic rule to match two records.
TRAINING_RULES = {"same_tax": ["tax"], "same_name_and_birth": ["name", "birth"]}
RANDOM_PAIR_KIND = "random"

# Additive smoothing, so that a comparison level unseen in training still has a finite weight.
SMOOTHING = 0.5


class MatchModel(NamedTuple):
    """The prior log2 odds of a match, and the match weight per field and comparison level."""

    prior: float
    weights: dict[str, dict[str, float]]


def prepare_linkage_records(patients: DataFrame) -> DataFrame:
    """Normalize each record's `COMPARISON_FIELDS`. Placeholder birth dates become null."""
    birth_date = col("dt_nascimento")
    sex = upper(trim("ds_sexo"))
    return with_match_keys(patients, "ds_sexo", "ds_cidade").select(
        *RECORD_KEY,
        "name",
        when(
            birth_date > PLACEHOLDER_BIRTH_DATE, date_format(birth_date, "yyyyMMdd")
        ).alias("birth"),
        "tax",
        when(sex.isin("F", "M"), sex).alias("sex"),
        empty_as_null(upper(trim("ds_cidade"))).alias("city"),
    )


def _record_struct() -> Column:
    return struct(*RECORD_KEY, *COMPARISON_FIELDS)


def _swap_day_month(birth: Column) -> Column:
    """Swap the day and month of a `yyyyMMdd` date string."""
    return concat(birth.substr(1, 4), birth.substr(7, 2), birth.substr(5, 2))


def _compare_fields() -> dict[str, Column]:
    """Return each field's comparison level for records `a` and `b`; null if either is missing."""
    a, b = col("a"), col("b")
    is_close = {
        "name": levenshtein(a["name"], b["name"], MAX_EDITS) > 0,
        "birth": (levenshtein(a["birth"], b["birth"], 1) > 0)
        | (_swap_day_month(a["birth"]) == b["birth"]),
        "tax": levenshtein(a["tax"], b["tax"], MAX_EDITS) > 0,
    }
    return {
        f"{field}_match": when(a[field] == b[field], "equal")
        .when(is_close.get(field, lit(False)), "close")
        .when(a[field] != b[field], "different")
        for field in COMPARISON_FIELDS
    }


def _pair_adjacent_records(
    records: DataFrame, keys: Sequence[str], kind: str
) -> DataFrame:
    """Pair each record `b` with its predecessor `a`, in random order within each `keys` group."""
    records = records.dropna(subset=keys).withColumn("b", _record_struct())
    lagged = with_window_measures(
        records, keys, ["lot", *RECORD_KEY], a=lag_value(col("b"))
    )
    return lagged.filter(isnotnull("a")).select(lit(kind).alias("kind"), "a", "b")


def train_match_model(records: DataFrame) -> MatchModel:
    """Estimate match weights from training pairs whose count is linear in the number of records.

    A rule's pairs are uninformative for the fields that the rule requires to be equal. Only the
    count per comparison pattern is collected to the driver, and there are few patterns.
    """
    hashed = records.withColumn("lot", xxhash64(*RECORD_KEY))
    random_pairs = _pair_adjacent_records(
        hashed.withColumn("pile", shiftright("lot", 61)), ["pile"], RANDOM_PAIR_KIND
    )
    pairs = union_all(
        [
            random_pairs,
            *(
                _pair_adjacent_records(hashed, keys, rule)
                for rule, keys in TRAINING_RULES.items()
            ),
        ]
    )
    comparisons = _compare_fields()
    patterns = (
        pairs.withColumns(comparisons).groupBy("kind", *comparisons).count().collect()
    )

    def estimate_probs(field: str, kinds: list[str]) -> dict[str, float]:
        counts = Counter()
        for pattern in patterns:
            if pattern.kind in kinds and pattern[f"{field}_match"]:
                counts[pattern[f"{field}_match"]] += pattern["count"]
        total = counts.total() + SMOOTHING * len(COMPARISON_LEVELS)
        return {
            level: (counts[level] + SMOOTHING) / total for level in COMPARISON_LEVELS
        }

    weights = {}
    for field in COMPARISON_FIELDS:
        m_probs = estimate_probs(
            field, [rule for rule, keys in TRAINING_RULES.items() if field not in keys]
        )
        u_probs = estimate_probs(field, [RANDOM_PAIR_KIND])
        weights[field] = {
            level: math.log2(m_probs[level] / u_probs[level])
            for level in COMPARISON_LEVELS
        }

    match_count = max(
        sum(p["count"] for p in patterns if p.kind == rule) for rule in TRAINING_RULES
    )
    non_match_count = math.comb(records.count(), 2) - match_count
    return MatchModel(
        math.log2((match_count + SMOOTHING) / (non_match_count + SMOOTHING)), weights
    )


def undecided_pairs(records: DataFrame) -> DataFrame:
    """Return pairs `a`, `b` that nearly match on name and birth date and share no tax ID.

    Records with the same name and birth date already match, so they are deduplicated to one
    representative with the smallest tax ID (nulls last). A near match has a typo in the name, a
    typo in the birth date, or a missing birth date.
    """
    named = records.filter(isnotnull("name")).withColumn("record", _record_struct())
    order_by = [*nulls_last("tax"), *RECORD_KEY]
    representatives = keep_first(
        named.filter(isnotnull("birth")), ["name", "birth"], order_by
    )
    representatives = materialize(
        representatives.select("name", "birth", "record"), "people"
    )

    name_typos = (
        find_similar_strings(representatives, "birth", "name")
        .join(representatives.toDF("text_a", "birth", "a"), ["text_a", "birth"])
        .join(representatives.toDF("text_b", "birth", "b"), ["text_b", "birth"])
    )

    shared_names = (
        representatives.groupBy("name").count().filter("count > 1").select("name")
    )
    same_name_records = join_parent(
        representatives, shared_names, ["name"], "left_semi", spread_by=["birth"]
    )

    # At most ten representatives share a name and a birth date with one digit masked.
    birth = col("birth")
    masked = (overlay(birth, lit("_"), pos) for pos in range(1, 9))
    variants = same_name_records.select(
        "name", explode(array(*masked, least(birth, _swap_day_month(birth)))), "record"
    )
    date_typos = (
        variants.toDF("name", "variant", "a")
        .join(variants.toDF("name", "variant", "b"), ["name", "variant"])
        .filter(col("a") < col("b"))
    )

    missing_dates = _pair_undated_records(named.filter(birth.isNull()), representatives)
    return _filter_unresolved_pairs(name_typos, date_typos, missing_dates)


def _filter_unresolved_pairs(*candidates: DataFrame) -> DataFrame:
    """Union the candidate pairs that share no tax ID, with the smaller record of each as `a`."""
    ordered_pair = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    pairs = union_all(df.select(*ordered_pair) for df in candidates)
    return pairs.filter(isnull("a.tax") | ~equal_null("a.tax", "b.tax"))


def _pair_undated_records(undated: DataFrame, representatives: DataFrame) -> DataFrame:
    """Pair records lacking a birth date with same-name representatives and similar undated records.

    Undated records that are equal in all fields are paired only with the first of them, which
    represents the rest. Other undated records are similar if they share a name and either sex and
    city or one of three tax ID segments. IDs differing in at most two digits always share one.
    """
    undated = undated.select(
        struct(*COMPARISON_FIELDS).alias("profile"), col("record").alias("b")
    )
    profiles = materialize(
        undated.groupBy("profile").agg(F.min("b").alias("a")), "profiles"
    )
    duplicates = join_parent(undated, profiles, ["profile"], spread_by=["b"])
    dated_records = representatives.select("name", col("record").alias("b"))
    dated_pairs = join_many_to_many(
        profiles.select("a.name", "a"), dated_records, ["name"]
    )

    tax_segments = (
        concat(lit(f"{pos}:"), col("a.tax").substr(pos, 4)) for pos in (1, 5, 9)
    )
    blocking_key = explode(
        array_compact(array(concat("a.sex", "a.city"), *tax_segments))
    )
    blocks = profiles.select("a.name", blocking_key.alias("trait"), "a")
    similar = join_many_to_many(
        blocks, blocks.withColumnRenamed("a", "b"), ["name", "trait"]
    )
    undated_pairs = (
        duplicates.select("a", "b")
        .union(similar.select("a", "b"))
        .filter("a < b")
        .distinct()
    )
    return undated_pairs.union(dated_pairs.select("a", "b"))


def look_alike_pairs(records: DataFrame) -> DataFrame:
    """Extend `undecided_pairs` with pairs that have shortened or changed names, or two errors.

    Two records are candidates if they agree on one set of `_selective_blocking_fields` or on all
    but one digit of a tax ID, or if they have similar names and share one of their
    `_secondary_blocking_keys`. Names are similar if they share a variant or differ by a typo.
    Groups have the same representatives as in `undecided_pairs`, but any member can yield a pair.

    Nearly all pairs are representatives that share a block directly. These outnumber the records,
    so each is generated once and never shuffled. Only the remaining pairs need deduplication.
    """
    a, b = col("a"), col("b")
    is_incomplete = isnull("name") | isnull("birth")
    group_key = struct(
        "name",
        "birth",
        when(is_incomplete, struct(*COMPARISON_FIELDS)).alias("profile"),
    )
    grouped = records.withColumns({"group": group_key, "b": _record_struct()})
    representative = min_by("b", struct(isnull("tax"), "tax", *RECORD_KEY))
    representatives = materialize(
        grouped.groupBy("group").agg(representative.alias("a")), "speakers"
    )
    members = join_parent(grouped, representatives, ["group"], spread_by=RECORD_KEY)
    members = materialize(members.select("a", "b"), "group-members")

    any_selective_key = coalesce(
        b["tax"],
        *(_blocking_key(*rule) for rule in _selective_blocking_fields(b).items()),
    )
    candidates = (
        undecided_pairs(records),
        _pair_via_member_blocks(representatives, members),
        _pair_by_similar_tax_id(members),
        _pair_by_name_typo(members),
        members.filter(isnull(b["name"]) & isnotnull(any_selective_key)),
    )
    extra_pairs = union_all(pairs.select("a", "b") for pairs in candidates)
    # Exact duplicates share all blocks with their representative, but are not in the block index.
    is_duplicate = reduce(
        and_, (a[field].eqNullSafe(b[field]) for field in COMPARISON_FIELDS)
    )
    extra_pairs = _filter_unresolved_pairs(
        extra_pairs.filter(
            (a != b) & (is_duplicate | isnull(_first_shared_block(a, b)))
        )
    )
    return _filter_unresolved_pairs(_pair_within_blocks(representatives)).union(
        extra_pairs.distinct()
    )


def _blocking_key(label: str, values: Iterable[Column]) -> Column:
    """Concatenate the label and values into a blocking key; null if any value is null."""
    parts = (part for value in values for part in (lit("|"), value.cast("string")))
    return concat(lit(label), *parts)


def _first_name(record: Column) -> Column:
    return substring_index(record["name"], " ", 1)


def _last_name(record: Column) -> Column:
    return substring_index(record["name"], " ", -1)


def _selective_blocking_fields(record: Column) -> dict[str, list[Column]]:
    """Return the field combinations that are selective enough to block on by themselves."""
    return {
        "birth, first name": [record["birth"], _first_name(record)],
        "birth, last name": [record["birth"], _last_name(record)],
        "birth, sex, city": [record["birth"], record["sex"], record["city"]],
    }


def _name_variants(record: Column) -> list[Column]:
    """Return the last and second name tokens, to tolerate a changed middle or last name."""
    second_token = substring_index(substring_index(record["name"], " ", 2), " ", -1)
    return [_last_name(record), when(second_token != _last_name(record), second_token)]


def _secondary_blocking_keys(
    record: Column, include_catch_all: Column
) -> dict[str, Column]:
    """Return keys for the city, two overlapping birth-year buckets and the catch-all block `all`.

    Births in the same or adjacent years share a bucket. A record without a birth date could be
    any age, so it probes the catch-all block, under which every record is indexed.
    """
    year = record["birth"].substr(1, 4).try_cast("int")
    return {
        "city": record["city"],
        "even": shiftright(year, 1),
        "odd": shiftright(year + 1, 1),
        "all": when(include_catch_all, ""),
    }


def _blocking_keys(record: Column, include_catch_all: Column) -> Column:
    """Return the selective keys, then a key per name variant and secondary key; null if unknown."""
    name_keys = (
        _blocking_key(label, [_first_name(record), variant, secondary_key])
        for variant in _name_variants(record)
        for label, secondary_key in _secondary_blocking_keys(
            record, include_catch_all
        ).items()
    )
    return array(
        *(_blocking_key(*rule) for rule in _selective_blocking_fields(record).items()),
        *name_keys,
    )


def _first_shared_block(a: Column, b: Column) -> Column:
    """Return the index of the first of the `_blocking_keys` of `a` shared by `b`; null if none."""

    def first_true_index(conditions: Iterable[Column]) -> Column:
        return coalesce(
            *(when(condition, index) for index, condition in enumerate(conditions))
        )

    selective_fields = list(
        zip(
            _selective_blocking_fields(a).values(),
            _selective_blocking_fields(b).values(),
        )
    )
    secondary_keys = _secondary_blocking_keys(
        a, isnull(a["birth"]) | isnull(b["birth"])
    ).values()
    selective_index = first_true_index(
        reduce(and_, map(eq, *values)) for values in selective_fields
    )
    variant_index = first_true_index(
        token.isin(_name_variants(b)) for token in _name_variants(a)
    )
    secondary_index = first_true_index(
        map(eq, secondary_keys, _secondary_blocking_keys(b, lit(True)).values())
    )
    name_key_index = (
        len(selective_fields) + variant_index * len(secondary_keys) + secondary_index
    )
    return coalesce(
        selective_index, when(_first_name(a) == _first_name(b), name_key_index)
    )


def _build_block_index(representatives: DataFrame) -> DataFrame:
    """Build an inverted index from each blocking key (`block`) to its representatives (`b`)."""
    block = explode(_blocking_keys(col("a"), lit(True)))
    return (
        representatives.select(block, "a").toDF("block", "b").filter(isnotnull("block"))
    )


def _pair_within_blocks(representatives: DataFrame) -> DataFrame:
    """Pair representatives that share a block, once each, from the probe's first shared block.

    If exactly one record lacks a birth date, it is the probe. Otherwise the smaller record is.
    """
    a, b = col("a"), col("b")
    is_undated = isnull(a["birth"])
    probes = representatives.select(
        posexplode(_blocking_keys(a, is_undated)).alias("at", "block"), "a"
    )
    is_probe = when(is_undated == isnull(b["birth"]), a < b).otherwise(is_undated)
    pairs = join_many_to_many(
        probes.filter(isnotnull("block")),
        _build_block_index(representatives),
        ["block"],
    )
    return pairs.filter(when(is_probe, _first_shared_block(a, b)).eqNullSafe(col("at")))


def _pair_via_member_blocks(
    representatives: DataFrame, members: DataFrame
) -> DataFrame:
    """Pair representatives on blocking keys that one of them has only through a group member.

    Group members share a name and birth date, so these keys always include the city.
    """
    representative_keys, member_keys = (
        _blocking_keys(col(side), lit(True)) for side in "ab"
    )
    block = explode(array_compact(array_except(member_keys, representative_keys)))
    member_blocks = (
        members.filter("a != b").select(block.alias("block"), "a").distinct()
    )
    member_blocks = materialize(member_blocks, "member-blocks")
    city_blocks = _build_block_index(representatives).filter(
        col("block").contains("city|")
    )
    return join_many_to_many(member_blocks, city_blocks.union(member_blocks), ["block"])


def _pair_by_similar_tax_id(members: DataFrame) -> DataFrame:
    """Pair the representatives of members whose tax IDs are equal or differ in one digit."""
    tax_records = members.select("b.tax", "a").filter(isnotnull("tax")).distinct()
    tax_records = materialize(tax_records, "tax-holders")

    # At most ten tax IDs share a variant with one digit masked.
    masked = (overlay("tax", lit("_"), pos) for pos in range(1, 12))
    variants = (
        tax_records.select("tax").distinct().select("tax", explode(array(*masked)))
    )
    ids_by_variant = (
        variants.toDF("tax", "variant").groupBy("variant").agg(collect_list("tax"))
    )
    similar_ids = (
        ids_by_variant.toDF("variant", "numbers")
        .select("numbers", explode("numbers").alias("tax"))
        .select("tax", explode("numbers").alias("near"))
    )
    similar_ids = materialize(similar_ids.filter("tax < near"), "near-tax-numbers")

    fuzzy_probes = join_parent(
        tax_records, similar_ids, ["tax"], spread_by=["a"]
    ).select("near", "a")
    return join_many_to_many(
        tax_records.union(fuzzy_probes), tax_records.toDF("tax", "b"), ["tax"]
    )


def _pair_by_name_typo(members: DataFrame) -> DataFrame:
    """Pair the representatives of members that share a secondary key and differ by a name typo."""
    members = members.select("b.name", "a", "b")
    names = members.select(lit(0).alias("block"), "name").dropna().distinct()
    typos = materialize(find_similar_strings(names, "block", "name"), "name-typos")
    symmetric_typos = typos.select("text_a", "text_b").union(
        typos.select("text_b", "text_a")
    )
    typo_names = materialize(
        symmetric_typos.select("text_a").distinct().toDF("name"), "mistyped-names"
    )
    typo_members = join_parent(
        members, typo_names, ["name"], "left_semi", spread_by=["b"]
    )
    typo_members = materialize(typo_members, "name-bearers")

    def build_secondary_index(side: str, include_catch_all: Column) -> DataFrame:
        keys = _secondary_blocking_keys(col("b"), include_catch_all)
        block = explode(
            array_compact(
                array(*(_blocking_key(label, [keys[label]]) for label in keys))
            )
        )
        entries = typo_members.select("name", block, "a").toDF(
            f"text_{side}", "place", side
        )
        return materialize(entries.distinct(), "placed-names")

    probes = join_many_to_many(
        build_secondary_index("a", isnull("b.birth")), symmetric_typos, ["text_a"]
    )
    probes = materialize(probes.drop("text_a"), "sought-names")
    return join_many_to_many(
        probes, build_secondary_index("b", lit(True)), ["text_b", "place"]
    )


def score_pairs(pairs: DataFrame, model: MatchModel) -> DataFrame:
    """Return each pair's ids, comparison levels, total match weight and match probability."""
    comparisons = _compare_fields()
    match_weight = sum(
        zeroifnull(decode(col(f"{field}_match"), model.weights[field]))
        for field in COMPARISON_FIELDS
    )
    odds_against = F.pow(2.0, -(col("match_weight") + model.prior))
    return (
        pairs.withColumns(comparisons)
        .select(
            col("a.source_db").alias("source_a"),
            col("a.cd_paciente").alias("patient_a"),
            col("b.source_db").alias("source_b"),
            col("b.cd_paciente").alias("patient_b"),
            *comparisons,
            match_weight.alias("match_weight"),
        )
        .withColumn("match_probability", 1 / (1 + odds_against))
    )


def probabilistic_patient_linkage(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Score possible duplicate patient records for manual review by the registry desk."""
    return _score_candidates(
        Sources(spark, landing, run).table("pacientes"), undecided_pairs
    )


def link_partner_patients(spark: SparkSession, landing: Landing) -> DataFrame:
    """Score possible duplicates among the partner hospitals' patient records."""
    patients = Sources(spark, landing).table("pacientes_parceiros")
    pairs = _score_candidates(
        patients.withColumn("source_db", lit("partners")), look_alike_pairs
    )
    return pairs.drop("source_a", "source_b")


def _score_candidates(
    patients: DataFrame, generate_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    records = materialize_if_large(
        prepare_linkage_records(patients), "comparable-records"
    )
    model = train_match_model(records)
    logger.info("learned %s", model)
    return score_pairs(generate_pairs(records), model)
