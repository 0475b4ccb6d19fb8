"""Tests for the quality rule cascade."""

import time

from jazida.definitions import render_definition_sql
from jazida.llm.quality_rules import (
    RULES,
    Rule,
    TextMetrics,
    evaluate_documents,
    keep_good_documents,
    order_rules,
)
from jazida.llm.queries import quality_verdicts
from tests.compare import assert_matches_sql
from tests.llm.texts import EDGE_CASE_STRINGS, make_corpus, sort_rows, prose

VALID_TEXT = prose(80, seed=0)

# Synthetic low-quality texts; each violates exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(49, 1),
    "repeated_words": f"{prose(30, 2)} {prose(30, 2)}",
    "repeated_lines": "".join(f"{prose(20, i)}\nmenu\nmenu\n" for i in range(4)),
    "symbols": VALID_TEXT.replace(" ", "# "),
    "word_length": VALID_TEXT.replace(" ", "unbelievably "),
    "few_letters": " ".join([VALID_TEXT, *map(str, range(1_000, 1_030))]),
    "shouting": VALID_TEXT.upper(),
}


def test_each_low_quality_text_fails_only_its_target_rule():
    for name, text in LOW_QUALITY_TEXTS.items():
        assert [rule.name for rule in RULES if rule.rejects(TextMetrics(text))] == [
            name
        ]


def test_text_metrics():
    metrics = TextMetrics("é b c d\té b c d #|\n \n \nx\nx\nx\r\n")
    assert (metrics.n_words, metrics.word_chars, metrics.n_symbols) == (10, 15, 2)
    assert (metrics.n_dup_lines, metrics.n_repeat_words) == (1, 6)
    assert TextMetrics("a a a a").n_repeat_words == 4


def test_edge_case_long_and_duplicate_rows(spark):
    valid_rows = [
        (None, VALID_TEXT),
        (7, VALID_TEXT),
        (7, VALID_TEXT),
        (8, prose(150_000, 3)),
    ]
    invalid_rows = list(
        enumerate([*EDGE_CASE_STRINGS, *LOW_QUALITY_TEXTS.values()], start=10)
    )
    docs = make_corpus(spark, valid_rows + invalid_rows)
    assert sort_rows(keep_good_documents(docs).collect()) == sort_rows(
        make_corpus(spark, valid_rows).collect()
    )
    rejected = evaluate_documents(docs).dropna().orderBy("doc_id").collect()
    assert [row.rejected_by for row in rejected[len(EDGE_CASE_STRINGS) :]] == list(
        LOW_QUALITY_TEXTS
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name, delay_seconds, rejected_values):
        return Rule(
            name,
            lambda metrics: time.sleep(delay_seconds)
            or int(metrics.content) in rejected_values,
        )

    rules = [
        make_rule("idle", 0.001, range(0)),
        make_rule("broad but dear", 0.06, range(9)),
        make_rule("shadowed", 0.008, range(5)),
        make_rule("narrow", 0.008, range(6, 8)),
        make_rule("best", 0.002, range(6)),
    ]
    cascade = order_rules(make_corpus(spark, map(str, range(10))), rules)
    assert [r.name for r in cascade] == [
        "best",
        "narrow",
        "broad but dear",
        "idle",
        "shadowed",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [Rule("all", lambda metrics: True), Rule("broken", lambda metrics: 1 / 0)]
    result = evaluate_documents(make_corpus(spark, ["x"]), rules, sample_documents=0)
    assert result.collect() == [(0, "all")]


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert evaluate_documents(docs).isEmpty() and keep_good_documents(docs).isEmpty()


def test_report_matches_sql_definition_and_labels(spark, medium_dir):
    report = quality_verdicts(spark, medium_dir)
    assert_matches_sql(report, medium_dir, render_definition_sql("quality_verdicts"))
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labelled = report.filter("n_words >= 50").join(labels, "doc_id").collect()
    assert sum(row.kept == row.quality for row in labelled) >= 0.99 * len(labelled) > 0
