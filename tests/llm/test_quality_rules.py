"""Test ledger metrics against brute-force counts, and policies and ablations on known cases."""

import random

import pytest

from parcelmill.llm import queries
from parcelmill.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityRule,
    compute_ablations,
    apply_policy,
    build_ledger,
    store_ledger,
)
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    make_df,
    make_edge_case_df,
    prose,
    read_table_rows,
    random_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = [f"word{first}{second}" for first in "abcdefghij" for second in "abcdefghij"]
SINGLE_VIOLATION_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:74] + WORDS[:26]),
    "symbols": " ".join(WORDS) + "#" * 21,
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "shouting": " ".join(WORDS).upper(),
    "some_repeated_lines": "\nHome\n".join(WORDS),
    "bullet_list": "\n".join(f"- {word}" for word in WORDS),
    "teasers": "...\n".join(WORDS),
}
BORDERLINE_PASSING_TEXTS = [
    " ".join(WORDS[:50]),
    " ".join(WORDS[:75] + WORDS[:25]),
    " ".join(WORDS) + "#" * 20,
    prose(1),
]


def test_metrics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = [
        *random_words(0, 3),
        "a",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    texts += ["a a a", "a a a a", "a b c a b c", "ab c d a bc d", "x\n \nx\n \nx\r"]
    ledger_df = build_ledger(make_df(spark, list(enumerate(texts))))
    expected = [
        (doc_id, *brute_force.quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(ledger_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_each_rule_sets_its_bit_and_policies_apply_rule_subsets(spark, tmp_path):
    texts = [*SINGLE_VIOLATION_TEXTS.values(), *BORDERLINE_PASSING_TEXTS]
    ledger_df = store_ledger(
        make_df(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    masks = {rule.name: rule.mask for rule in RULES}
    expected = [([name], masks[name]) for name in SINGLE_VIOLATION_TEXTS] + [
        ([], 0)
    ] * len(BORDERLINE_PASSING_TEXTS)
    rows = apply_policy(ledger_df, STRICT_POLICY).sort("doc_id").collect()
    assert [(row.failed_rules, row.failure_bits) for row in rows] == expected
    pass_counts = [
        apply_policy(ledger_df, policy).filter("kept").count()
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ]
    assert pass_counts == [11, 7, 4]


def test_ablations_report_marginal_impact_of_each_rule(spark):
    rows = [
        (0b000, 100),
        (0b001, 10),
        (0b001, 20),
        (0b011, 30),
        (0b110, 200),
        (0b100, 300),
    ]
    report_df = compute_ablations(
        make_df(spark, rows, "failure_bits long, n_words long"),
        [BASE_POLICY, STANDARD_POLICY],
    )
    assert_same_rows(
        report_df.filter("n_failed > 0"),
        [
            ("v1", "too_short", 3, 2, 30, 2, 4, 0),
            ("v1", "repeated_phrases", 2, 1, 200, 2, 3, 0),
            ("v2", "too_short", 3, 2, 30, 1, 3, 0),
            ("v2", "repeated_phrases", 2, 0, 0, 1, 1, 0),
            ("v2", "symbols", 2, 1, 300, 1, 2, 0),
        ],
    )
    overlap_df = compute_ablations(
        make_df(spark, rows[3:4], "failure_bits long, n_words long"), [BASE_POLICY]
    )
    assert sorted(row.always_with for row in overlap_df.collect()) == [0b01, 0b10]


def test_edge_case_metrics_match_brute_force(spark):
    ledger_df = build_ledger(make_edge_case_df(spark))
    rows = assert_preserves_edge_case_rows(
        ledger_df, ledger_df.columns[ledger_df.columns.index("failure_bits") :]
    )
    for row in rows:
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force.quality_metrics(row.text)
    assert {row.failure_bits for row in rows if not row.n_words} == {1}


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = build_ledger(make_df(spark, []))
    assert ledger_df.isEmpty() and compute_ablations(ledger_df).isEmpty()


def test_policy_filter_does_not_recompute_metrics(spark):
    plan = physical_plan(apply_policy(build_ledger(make_df(spark, []))).filter("kept"))
    assert plan.count("regexp_extract_all") == 1


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(make_df(spark, []), [*RULES, QualityRule(0, "again", "true")])


def test_query_matches_brute_force_metrics_and_labels(spark, sample_dir):
    rows = sorted(queries.quality_ledger(spark, sample_dir).collect())
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert [row[:6] for row in rows] == [
        (i, *brute_force.quality_metrics(t)) for i, t in documents
    ]
    label_by_id = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        if row.doc_id in label_by_id:
            assert row.kept == (label_by_id[row.doc_id] == 1 and not row.base_failed)

    ablations = (
        queries.quality_rule_ablations(spark, sample_dir)
        .filter("policy = 'v2'")
        .collect()
    )
    assert {ablation.rule: ablation.n_kept_without for ablation in ablations} == {
        rule.name: sum(set(row.failed_rules) <= {rule.name} for row in rows)
        for rule in STANDARD_POLICY.rules
    }
