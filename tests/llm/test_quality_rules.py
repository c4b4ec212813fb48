from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_overlapping_sequences,
    generate_text,
    with_conflicting_columns,
    words,
)
from wardhouse.llm import quality_rules as quality

CLEAN_TEXT = generate_text(0, 80)
# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": generate_text(2, 30) + " " + generate_text(2, 30),
    "odd_word_length": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "few_letters": " ".join(map(str, range(1000, 1040))) + " " + CLEAN_TEXT,
    "shouting": CLEAN_TEXT.upper(),
    "broken_encoding": CLEAN_TEXT.replace("e", "\N{REPLACEMENT CHARACTER}"),
    "bullet_list": "\n".join("• " + generate_text(line, 12) for line in range(6)),
    "trailing_off": "\n".join(generate_text(line, 12) + ".." for line in range(6)),
    "repeated_lines": CLEAN_TEXT + "\nShare this.\nShare this.",
    "few_sentences": CLEAN_TEXT.rstrip("."),
}
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        CLEAN_TEXT,
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT.upper().replace(" ", "## "),
    ]
    metrics_path = tmp_path_factory.mktemp("quality") / "ledger"
    return quality.write_quality_metrics(
        create_documents_df(spark, enumerate(texts)), str(metrics_path)
    )


def test_base_metrics_match_reference(spark):
    overlapping_texts = [
        " ".join(tokens).replace("w0é", "\n")
        for tokens in generate_overlapping_sequences(1, 40, 5, 12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *overlapping_texts,
        "a\r\na\n a\na\n\n\n",
        "x " * 200_000,
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (None, CLEAN_TEXT)]
    metrics_df = quality.evaluate_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = Counter((doc_id, *reference_base_metrics(text)) for doc_id, text in rows)
    assert to_multiset(metrics_df, "doc_id", *BASE_COLUMNS) == expected


def test_each_rule_sets_its_own_failure_bit(ledger):
    failure_bits = [
        bits for _, bits in sorted(to_multiset(ledger, "doc_id", "failure_bits"))
    ]
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    assert failure_bits == [0, *(2**i for i in range(len(LOW_QUALITY_TEXTS))), 0b101000]


def test_base_thresholds_are_exclusive(spark):
    repeated_half = generate_text(3, 15) + " " + generate_text(3, 15)
    texts = [
        generate_text(1, 50),
        f"{repeated_half} {generate_text(4, 30)}",
        f"{repeated_half} {generate_text(4, 29)}",
        None,
    ]
    decisions_df = quality.apply_policy(
        quality.evaluate_rules(create_documents_df(spark, enumerate(texts)))
    )
    assert sorted(to_multiset(decisions_df, "doc_id", "kept", "deciding_rule")) == [
        (0, True, None),
        (1, True, None),
        (2, False, "repeated_phrases"),
        (3, False, "too_few_words"),
    ]


def test_policy_versions_apply_to_stored_failure_bits(ledger):
    assert "text" not in ledger.columns
    kept_counts = [
        quality.apply_policy(ledger, p).filter("kept").count() for p in quality.POLICIES
    ]
    assert kept_counts == [11, 3, 1]


def test_ablations_match_reevaluation_with_one_rule_toggled(ledger):
    rows = ledger.select("failure_bits", "n_words").collect()
    expected = {}
    for policy in quality.POLICIES:
        for rule, rule_mask in quality.RULE_BITMASKS.items():
            toggled_mask = quality.Policy(
                "switched", tuple(set(policy.rules) ^ {rule})
            ).mask
            flipped_word_counts = [
                n
                for bits, n in rows
                if bool(bits & policy.mask) != bool(bits & toggled_mask)
            ]
            n_failed = sum(bool(bits & rule_mask) for bits, _ in rows)
            n_kept = sum(not bits & policy.mask for bits, _ in rows)
            is_enforced = rule in policy.rules
            expected[
                policy.version,
                rule,
                is_enforced,
                n_failed,
                n_kept,
                len(flipped_word_counts),
                sum(flipped_word_counts),
            ] = 1
    assert to_multiset(quality.compute_rule_ablations(ledger)) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = quality.write_quality_metrics(create_documents_df(spark, []))
    assert (
        quality.apply_policy(empty_df).collect()
        == quality.compute_rule_ablations(empty_df).collect()
        == []
    )
