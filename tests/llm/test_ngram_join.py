"""Tests for the n-gram Jaccard join, validated against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from jazida.llm import ngram_join
from jazida.llm.minhash import Banding, band_hashes, build_ngram_sets
from jazida.llm.ngram_join import drop_near_duplicates, find_duplicate_clusters
from jazida.llm.queries import near_duplicate_clusters
from tests.llm.texts import (
    EDGE_CASE_STRINGS,
    make_corpus,
    replace_random_words,
    sort_rows,
    prose,
    sample_documents,
    words_of,
)


def brute_force_clusters(rows):
    def build_ngrams(words):
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [build_ngrams(words_of(text)) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(ngram_sets), 2):
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right)):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), members, degree in zip(rows, clusters, degrees):
        yield doc_id, min(
            {rows[member][0] for member in members} - {None}, default=None
        ), degree


def make_edge_case_rows():
    frequent_text = prose(150, 1)
    long_text = prose(60_000, 2)
    chain_words = prose(400, 3).split()
    texts = [
        *EDGE_CASE_STRINGS * 2,
        *(replace_random_words(frequent_text, i % 5, i) for i in range(60)),
        *(" ".join(chain_words[i : i + 94]) for i in range(0, 300, 10)),
        long_text,
        replace_random_words(long_text, 200, 1),
        f"{long_text[: len(long_text) // 2]} {prose(30_000, 4)}",
        "two words",
        "two\n words ",
    ]
    id_edge_cases = [
        (None, frequent_text),
        (None, "no id"),
        *[(300, prose(9, 5))] * 2,
        (300, prose(9, 6)),
    ]
    return [*enumerate(texts), *id_edge_cases]


def test_banding_meets_target_recall_with_fewest_bands():
    bands, rows = Banding.for_recall(0.8, 0.9999, 128)
    assert bands * rows <= 128
    assert (1 - 0.8**rows) ** bands <= 0.0001 < (1 - 0.8**rows) ** (bands - 1)
    assert Banding.for_recall(1, 0.99, 16) == (1, 16)
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.9999, 16)


def test_band_collisions_match_binomial_mean_and_variance():
    word_lists = [prose(104, seed, vocabulary=10**6).split() for seed in range(500)]
    pairs = pa.array(
        " ".join(part) for words in word_lists for part in (words[:94], words[10:])
    )
    hashes = band_hashes(build_ngram_sets(pairs, 5), Banding(24, 5))
    collisions = (hashes[::2] == hashes[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.8**5, rel=0.05)
    assert np.var(collisions) == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.25)


def test_edge_case_long_and_duplicate_rows_with_small_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 7)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 50_000)
    rows = make_edge_case_rows()
    actual = find_duplicate_clusters(make_corpus(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))


def test_clusters_are_connected_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 1)
    rows = list(enumerate(text for _, text in make_edge_case_rows()))
    deduplicated = (
        drop_near_duplicates(make_corpus(spark, rows)).select("doc_id").collect()
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[1] for row in brute_force_clusters(rows)}
    )


def test_keeps_one_row_per_cluster(spark):
    text = prose(200, 1)
    expected = [(0, None), (1, None), (2, text), (5, prose(9, 2)), (None, "no id")]
    duplicates = [
        (3, replace_random_words(text, 2, 1)),
        (4, text),
        (None, text),
        (5, prose(9, 2)),
    ]
    deduplicated = drop_near_duplicates(
        make_corpus(spark, duplicates + expected)
    ).collect()
    assert sort_rows(deduplicated) == sort_rows(make_corpus(spark, expected).collect())


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert (
        find_duplicate_clusters(docs).isEmpty() and drop_near_duplicates(docs).isEmpty()
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents(medium_dir)]
    actual = near_duplicate_clusters(spark, medium_dir).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))
