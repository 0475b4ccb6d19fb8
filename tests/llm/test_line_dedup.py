"""Tests for near-duplicate line removal, validated against brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from jazida.llm import line_dedup
from jazida.llm.corpus import read_documents
from jazida.llm.line_dedup import drop_similar_lines
from jazida.llm.queries import deduplicated_lines
from tests.llm.texts import (
    EDGE_CASE_STRINGS,
    assert_native,
    make_corpus,
    replace_random_words,
    sort_rows,
    get_executed_plan,
    prose,
    words_of,
)


def brute_force_line_dedup(docs, threshold=0.8):
    min_jaccard = Fraction(str(threshold))
    seen_word_sets = set()
    results = {}

    def is_similar(words, other):
        return (1 + min_jaccard) * len(words & other) >= min_jaccard * (
            len(words) + len(other)
        )

    def is_new(line):
        words = frozenset(words_of(line))
        candidates = (other for other in seen_word_sets if not words.isdisjoint(other))
        matched = words in seen_word_sets or any(
            is_similar(words, other) for other in candidates
        )
        seen_word_sets.add(words)
        return not (words and matched)

    for row in docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect():
        if not words_of(row.text):
            yield row
            continue
        if row[:2] not in results:
            results[row[:2]] = "\n".join(filter(is_new, row.text.split("\n")))
        if words_of(text := results[row[:2]]):
            yield (row.asDict() | {"text": text, "n_chars": len(text)}).values()


@pytest.mark.parametrize(("threshold", "hot_count"), [(0.8, 10**6), (0.55, 1)])
def test_lines_near_similarity_threshold(spark, monkeypatch, threshold, hot_count):
    monkeypatch.setattr(line_dedup, "MIN_HOT_COUNT", hot_count)
    rng = random.Random(1)
    base_lines = [
        prose(size, size, vocabulary=4 * size)
        for size in (1, 2, 4, 5, 9, 10, 20, 70, 400)
    ]

    def make_variant():
        words = rng.choice(base_lines).split()
        sampled_words = [word for word in words if rng.random() < 0.5 + threshold / 2]
        suffix = prose(rng.randint(0, len(words) // 6 + 1), rng.random(), vocabulary=90)
        return " ".join(sampled_words + suffix.split())

    docs = make_corpus(
        spark, ["\n".join(make_variant() for _ in range(8)) for _ in range(80)]
    )
    result = drop_similar_lines(docs, threshold)
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_line_dedup(docs, threshold)
    )
    assert_native(result)


def test_subset_lines_at_length_filter_boundary(spark):
    sizes = [
        (n, round(0.8 * n) + offset) for n in range(2, 90) for offset in (-1, 0, 1)
    ]
    texts = [
        "\n".join(" ".join(f"w{case}x{i}" for i in range(size)) for size in pair)
        for case, pair in enumerate([*sizes, *map(reversed, sizes)])
    ]
    docs = make_corpus(spark, texts, clashing=False)
    assert sort_rows(drop_similar_lines(docs).collect()) == sort_rows(
        brute_force_line_dedup(docs)
    )


def test_edge_case_long_and_duplicate_rows_with_skew(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(line_dedup, "MIN_HOT_COUNT", 1)
    frequent_line = prose(30, 1)
    long_line = prose(30_000, 2, vocabulary=10**6)
    rows = [
        *enumerate(EDGE_CASE_STRINGS),
        *(
            (
                10 + i,
                f"{replace_random_words(frequent_line, i % 4, i)}\n\n{frequent_line}\r\nown{i}",
            )
            for i in range(300)
        ),
        (400, long_line),
        (401, f"{replace_random_words(long_line, 900, 1)}\nlast"),
        (402, "a b c d\nd\tc b a a\n \na b c d e\nb c d e\nc d e\n"),
        (403, "\n".join(["again"] * 20_000)),
        *[(404, "repeated row\nrow repeated")] * 2,
        (404, "repeated row\nother text"),
        (None, "last\nno id"),
    ]
    docs = make_corpus(spark, rows)
    deduplicated = drop_similar_lines(docs).collect()
    assert sort_rows(deduplicated) == sort_rows(brute_force_line_dedup(docs))
    assert [row.text for row in deduplicated if row.doc_id == 402] == [
        "a b c d\n \nc d e\n"
    ]


def test_variants_matching_only_the_original_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    verify, pair_counts = line_dedup._verified, []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("a.set_hash", "b.set_hash").distinct().count())
        return verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    original = prose(200, 1, vocabulary=10**6)
    variants = [replace_random_words(original, 14, seed) for seed in range(400)]
    deduplicated = drop_similar_lines(
        make_corpus(spark, [original, *variants], clashing=False)
    ).collect()
    assert [row.text for row in deduplicated] == [original]
    assert sum(pair_counts) < 50 * len(variants)


def test_rank_lookup_table_is_not_materialized_per_row(spark):
    counts = spark.createDataFrame([(3, 8)], "bucket bigint, count bigint")
    ranked = line_dedup._rank_words(
        line_dedup._explode_lines(make_corpus(spark, ["a"])), counts, bits=8
    )
    assert "AS flips" not in get_executed_plan(ranked)


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    result = drop_similar_lines(docs)
    assert result.isEmpty() and result.dtypes == docs.dtypes


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_line_dedup(read_documents(spark, small_dir))
    assert sort_rows(deduplicated_lines(spark, small_dir).collect()) == sort_rows(
        expected
    )
