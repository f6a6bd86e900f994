"""Evaluate quality rules and record the results in a bitmask ledger.

Texts are scanned once: every rule is evaluated, and its result is stored as one bit alongside the
underlying metrics. A policy is a mask over those bits, so changing the policy or running a rule
ablation only requires the ledger.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_and,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from parcelmill.llm.columns import (
    WORD_PATTERN,
    index_range,
    let,
    null_to_empty,
    pack,
    unpack,
    extract_words,
)
from parcelmill.sources.parquet import read_parquet, write_parquet


@dataclass(frozen=True)
class QualityRule:
    """A quality check whose failure condition, `fails`, is a SQL predicate on the text metrics.

    `bit` must remain stable because persisted ledgers depend on it.
    """

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 20 * n_words"),
    QualityRule(
        3, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(4, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(5, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(6, "mostly_repeated_lines", "100 * dup_line_chars > 50 * line_chars"),
    QualityRule(7, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(9, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned rule set. A document is kept if it passes every rule."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (rule.mask for rule in self.rules), 0)

    def failures(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = FilterPolicy("v1", RULES[:2])
STANDARD_POLICY = FilterPolicy("v2", RULES[:7])
STRICT_POLICY = FilterPolicy("v3", RULES)

_PHRASE_WORDS = 3


def build_ledger(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add `failure_bits` and the following full-text metrics, all as long columns.

    - `n_words` and `word_chars` (their total code points). Words are split on ASCII whitespace.
    - `n_symbols` (any of `#*$%&|<>`), `n_letters` and `n_capitals`.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once.
    - `n_lines` and `line_chars`: the count and total length of lines containing a word. Of these,
      `n_dup_lines` (totalling `dup_line_chars`) duplicate an earlier line, `n_bullet_lines` start
      with a bullet and `n_ellipsis_lines` end with an ellipsis.

    Null or empty text has 0 for every metric and fails only `too_short`. Rows are evaluated
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    # The generator blocks predicate pushdown, which would recompute the metrics.
    metrics_df = pack(docs, inline(array(_compute_text_metrics(null_to_empty("text")))))
    failure_masks = [when(expr(rule.fails), rule.mask).otherwise(0) for rule in rules]
    failure_bits = sum(failure_masks, lit(0).cast("long"))
    metric_cols = {name: col(name) for name in metrics_df.columns[len(docs.columns) :]}
    return unpack(metrics_df, {"failure_bits": failure_bits, **metric_cols})


def store_ledger(
    docs: DataFrame, path: str, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Write the ledger to Parquet, with `doc_id` but without `text`, and read it back."""
    ledger = build_ledger(docs.select("doc_id", "text"), rules).drop("text")
    write_parquet(ledger, path)
    return read_parquet(docs.sparkSession, path, ledger.schema)


def apply_policy(
    ledger: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag, the `policy` version and the names of the `failed_rules`."""
    rule_names = [when(_has_bits(rule.mask), rule.name) for rule in policy.rules]
    failed_rules = array_compact(array(*rule_names)).cast("array<string>")
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[FilterPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute ablation statistics per `policy` and `rule`. An empty ledger yields no rows.

    - `n_failed`: documents that fail the rule.
    - `n_sole` and `sole_words`: documents that fail only this rule, and their total word count.
    - `n_kept` and `n_kept_without`: documents the policy keeps with and without the rule.
    - `always_with`: bitmask of the other rules that fail whenever this one does.
    """
    counts_by_mask = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            policy.failures().alias("failures"),
            policy.failures().bitwiseAND(~rule.mask).alias("others"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failures = col("failures")
    other_failures = col("others")
    fails_rule = failures != other_failures

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    ablation_df = counts_by_mask.select("documents", "words", inline(array(*ablations)))
    return ablation_df.groupBy("policy", "rule").agg(
        sum_if("documents", fails_rule).alias("n_failed"),
        sum_if("documents", fails_rule & (other_failures == 0)).alias("n_sole"),
        sum_if("words", fails_rule & (other_failures == 0)).alias("sole_words"),
        sum_if("documents", failures == 0).alias("n_kept"),
        sum_if("documents", other_failures == 0).alias("n_kept_without"),
        bit_and(when(fails_rule, other_failures)).alias("always_with"),
    )


def _has_bits(mask: int) -> Column:
    return col("failure_bits").bitwiseAND(mask) != 0


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    def sum_lengths(strings: Column) -> Column:
        return length(array_join(strings, ""))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_in_ellipsis(line: Column) -> Column:
            return rtrim(line).endswith("...") | rtrim(line).endswith("…")

        metrics = {
            "n_words": size(tokens),
            "word_chars": sum_lengths(tokens),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_letters": length(text) - count_chars(r"^\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "line_chars": sum_lengths(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": sum_lengths(lines) - sum_lengths(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": size(F.filter(lines, ends_in_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, using a per-row array sort.

    Each n-gram's hash and start index are packed into one long, which sorts much faster than a
    string. Only n-grams with a duplicate hash are then compared in full.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(_PHRASE_WORDS)]

    def encode_entry(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def decode_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(_PHRASE_WORDS))

        return aggregate(
            transform(starts, get_span_length), lit(0), lambda acc, x: acc + x
        )

    entries = transform(index_range(size(tokens) - _PHRASE_WORDS + 1), encode_entry)
    candidates = _filter_duplicate_entries(entries, lambda entry: shiftright(entry, 32))
    duplicates = _filter_duplicate_entries(
        transform(candidates, decode_entry), lambda entry: entry["phrase"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate key. Sorting the entries must order them by that key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                *[key(get(sorted_entries, index + offset)) for offset in (-1, 1)]
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_adjacent_duplicates)
