"""Rule-based quality filtering with failures recorded in a bitmask.

Texts are scanned once to build a metrics table with each document's text metrics and one bit per
failed rule. A policy is a named set of enforced rules, so applying another policy version or
running a rule ablation only needs bitwise operations on that table and never rescans the text.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from wardhouse.llm.batches import vectorize, with_computed_columns
from wardhouse.llm.corpus import stored

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(char.encode() for char in ("-", "*", "•"))
ELLIPSES = tuple(ellipsis.encode() for ellipsis in ("...", "…"))
SENTENCE_TERMINATORS = tuple(char.encode() for char in (".", "!", "?", '"', "”", "。"))
NGRAM_SIZE = 3


class TextMetrics(NamedTuple):
    """Text metrics used by the rules. Lines are split on line feeds; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_upper_words: int
    n_letterless_words: int
    n_broken_chars: int
    n_lines: int
    n_dup_line_words: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_sentence_lines: int


# Maps each rule to its failure condition. A rule's position determines its bit in persisted
# bitmasks, so new rules must be appended. Most thresholds follow Rae et al. (2021), appendix A.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines OR 100 * n_dup_line_words > 20 * n_words",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
}
RULE_BITMASKS = {name: 1 << position for position, name in enumerate(RULES)}


class Policy(NamedTuple):
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITMASKS[name] for name in set(self.rules))

    def extended(self, version: str, *rules: str) -> "Policy":
        return Policy(version, (*self.rules, *rules))

    def violations(self) -> Column:
        """Return `failure_bits` masked to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_phrases"))
# Repeated lines are left to line deduplication, which cleans a document instead of dropping it.
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "odd_word_length",
    "many_symbols",
    "few_letters",
    "shouting",
    "broken_encoding",
    "bullet_list",
    "trailing_off",
)
STRICT_POLICY = STANDARD_POLICY.extended("strict-1", "repeated_lines", "few_sentences")
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Add the `TextMetrics` columns and `failure_bits` for each full `text`, without a shuffle.

    Rows are evaluated independently, so duplicate rows get identical results and empty input yields
    empty output. A null or empty text has all-zero metrics and fails only `too_few_words`. Other
    columns pass through, nulls included, unless their names collide with an output column.
    """
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    metrics = with_computed_columns(documents, ["text"], vectorize(measure), schema)
    bits = (
        when(expr(condition), RULE_BITMASKS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn(
        "failure_bits", reduce(Column.bitwiseOR, bits).cast("long")
    )


def write_quality_metrics(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write `doc_id`, the text metrics and `failure_bits`, and return the written table.

    `path` must not already exist. If omitted, the table lasts for the lifetime of the application.
    """
    metrics = evaluate_rules(documents.select("doc_id", "text")).drop("text")
    if path is None:
        return stored(metrics, "quality-ledger")
    metrics.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `policy`, the `kept` flag, and `deciding_rule` if exactly one rule rejects the row."""
    sole_violation_cases = (
        when(policy.violations() == bit, name) for name, bit in RULE_BITMASKS.items()
    )
    verdicts = metrics.withColumns(
        {"policy": lit(policy.version), "kept": policy.keeps()}
    )
    return verdicts.withColumn("deciding_rule", coalesce(*sole_violation_cases))


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each `rule` in each `policy`. Empty input yields empty output.

    Reports whether the rule is `enforced`, how many documents fail it (`n_failed`), how many pass
    the policy (`n_kept`), and how many documents and words would change verdict if it were toggled
    (`n_flipped`, `words_flipped`). The metrics are pre-aggregated by `failure_bits`.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            *map(lit, (policy.version, name, name in policy.rules, policy.mask, bit))
        )
        for policy in policies
        for name, bit in RULE_BITMASKS.items()
    ]
    ablation_columns = inline(array(*ablations)).alias(
        "policy", "rule", "enforced", "mask", "bit"
    )

    def passes(mask: Column) -> Column:
        return col("failure_bits").bitwiseAND(mask) == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_flipped = passes(col("mask")) != passes(col("mask").bitwiseXOR(col("bit")))
    return (
        bitmask_counts.select("*", ablation_columns)
        .groupBy("policy", "rule", "enforced")
        .agg(
            sum_if("documents", ~passes(col("bit"))).alias("n_failed"),
            sum_if("documents", passes(col("mask"))).alias("n_kept"),
            sum_if("documents", is_flipped).alias("n_flipped"),
            sum_if("words", is_flipped).alias("words_flipped"),
        )
    )


def measure(text: bytes) -> TextMetrics:
    words = text.split()
    word_counts = [
        (word.decode(errors="replace"), count) for word, count in Counter(words).items()
    ]
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    trimmed_lines = [line.strip() for line in line_counts.elements()]
    return TextMetrics(
        n_words=len(words),
        word_chars=sum(len(word) * count for word, count in word_counts),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(trimmed_lines) - len(line_counts),
        n_repeat_words=_count_repeated_ngram_words(words),
        n_upper_words=sum(count for word, count in word_counts if word.isupper()),
        n_letterless_words=sum(
            count
            for word, count in word_counts
            if not word[0].isalpha() and not any(map(str.isalpha, word))
        ),
        n_broken_chars=text.count("\N{REPLACEMENT CHARACTER}".encode()),
        n_lines=len(trimmed_lines),
        n_dup_line_words=sum(
            len(line.split()) * (count - 1)
            for line, count in line_counts.items()
            if count > 1
        ),
        n_bullet_lines=sum(line.startswith(BULLETS) for line in trimmed_lines),
        n_ellipsis_lines=sum(line.endswith(ELLIPSES) for line in trimmed_lines),
        n_sentence_lines=sum(
            line.endswith(SENTENCE_TERMINATORS) for line in trimmed_lines
        ),
    )


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    """Count the words covered by any repeated n-gram, including its first occurrence."""
    ngrams = list(zip(*(words[offset:] for offset in range(NGRAM_SIZE))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeats = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) - 1
    return int(np.count_nonzero(np.convolve(repeats, np.ones(NGRAM_SIZE, np.int64))))
