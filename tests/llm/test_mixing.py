"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest

from jazida.llm.mixing import sample_copy_counts, mix_sources, compute_source_rates
from jazida.llm.queries import source_mix
from tests.llm.texts import (
    EDGE_CASE_STRINGS,
    assert_native,
    make_corpus,
    sort_rows,
    prose,
    words_of,
)


def reference_mixing_targets(sizes: dict, weight_pattern=(5, 2, 1)) -> dict:
    """Compute targets by repeatedly capping at 3x the source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_pattern[i % len(weight_pattern)] for i, name in enumerate(names)
    }
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def test_targets_are_capped_and_excess_is_redistributed(spark, either_size):
    rng = random.Random(3)
    names = [None, "", "Z", "a", "é", "￿", "😀", *(f"s{i}" for i in range(20))]
    sizes = {name: rng.choice([0, 1, 5, 40, 40, 300, 2_000]) for name in names}
    docs = make_corpus(
        spark, [(0, "w " * size, None, name) for name, size in sizes.items()]
    )
    rates = compute_source_rates(docs, (5, 2, 1)).collect()
    assert {row.source: row.target for row in rates} == pytest.approx(
        reference_mixing_targets(sizes)
    )
    assert max(row.rate for row in rates) == 3


def test_copy_counts_are_stochastically_rounded_and_approximate_target(spark):
    sources = ["hot"] * 6 + ["rare", "left out", None, None]
    docs = make_corpus(
        spark, [(i, prose(5 + i % 7, i), "en", sources[i % 10]) for i in range(6_000)]
    )
    weights = {"hot": 2, "rare": 1, None: 1}
    sampled = sample_copy_counts(docs, weights).collect()
    for source in set(sources):
        rows = [row for row in sampled if row.row.source == source]
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} == (
            {int(rate), int(rate) + 1} if rate else {0}
        )
        assert sum(r.size * r.copies for r in rows) == pytest.approx(
            rows[0].target, rel=0.03
        )
    mixed = mix_sources(docs.repartition(7), weights)
    assert Counter(mixed.collect()) == {
        row.row: row.copies for row in sampled if row.copies
    }
    assert sort_rows(mix_sources(docs, weights, seed=1).collect()) != sort_rows(
        mixed.collect()
    )
    assert_native(mixed)


def test_single_source_preserves_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_STRINGS),
        (None, prose(200_000, 1)),
        (9, "twice"),
        (9, "twice"),
    ]
    docs = make_corpus(spark, rows)
    assert sort_rows(mix_sources(docs, [1]).collect()) == sort_rows(docs.collect())
    assert all(
        row.size == len(words_of(row.row.text))
        for row in sample_copy_counts(docs, [1]).collect()
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    assert mix_sources(make_corpus(spark, texts), (5, 2, 1)).isEmpty()


def test_excess_budget_upsamples_each_source_to_its_cap(spark):
    docs = make_corpus(spark, [(0, "a b", None, "x"), (1, "c", None, "y")])
    assert [
        row.copies for row in sample_copy_counts(docs, (5, 2), budget=10).collect()
    ] == [3, 3]


def test_sample_corpus_report_respects_caps_and_budget(spark, medium_dir):
    rows = source_mix(spark, medium_dir).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1_000
    assert all(row.taken <= 3 * row.size for row in rows)
    assert sum(r.taken for r in rows) == pytest.approx(
        sum(r.size for r in rows), rel=0.1
    )
