"""Tests for substring deduplication, validated against brute-force sliding-window counts."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from jazida.definitions import render_definition_sql
from jazida.llm import substring_dedup
from jazida.llm.queries import repeated_passages
from jazida.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_matches_sql
from tests.llm.texts import EDGE_CASE_STRINGS, make_corpus, sort_rows, prose, words_of


def brute_force_substring_dedup(rows, window):
    def build_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in build_ngrams(words_of(text))
    )
    for doc_id, text in rows:
        words = words_of(text)
        starts = [i for i, ngram in enumerate(build_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, remaining_words, len(words), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_matches_reference(spark, rows, window, **options):
    result = remove_repeated_passages(
        make_corpus(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, words_of(r.text), r.n_words, list(map(tuple, r.removed)))
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize("passes", [1, 3])
def test_dense_repeats_from_small_vocabulary(spark, passes):
    rows = [(i, prose(i * 3, i, vocabulary=5)) for i in range(60)]
    assert_matches_reference(spark, rows, 6, passes=passes)


def test_edge_case_long_and_duplicate_rows_with_skew(spark):
    frequent_passage = prose(35, 1)
    short_passage = prose(34, 2)
    rows = [
        *enumerate(EDGE_CASE_STRINGS),
        *(
            (10 + i, f"{prose(9, 10 + i)} {frequent_passage} u{i} {short_passage} v{i}")
            for i in range(90)
        ),
        (
            None,
            f"{prose(100_000, 3)} {frequent_passage.replace(' ', chr(10))} {prose(100_000, 4)}",
        ),
        (None, prose(40, 5)),
        *[(200, prose(40, 6))] * 2,
        (200, prose(40, 7)),
        (201, "ha " * 36),
        (202, "ho " * 35),
    ]
    assert_matches_reference(spark, rows, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_corpus(spark, [" one\n\na b  c\ttwo  three\n", "a b c", None])
    texts = (
        remove_repeated_passages(docs, window=3)
        .orderBy("doc_id")
        .select("text")
        .collect()
    )
    assert [row.text for row in texts] == [" one\n\ntwo  three\n", "", None]


def test_duplicates_within_a_chunk_get_distinct_shuffle_keys():
    _, (hashes, checksums, _, is_duplicate) = substring_dedup._hash_shard_windows(
        pa.array(["a b c"] * 500), 3, 0, 1
    )
    assert len(set(zip(hashes, checksums))) == 500 and is_duplicate.all()


def test_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_report_matches_sql_definition(spark, small_dir):
    report = repeated_passages(spark, small_dir)
    assert_matches_sql(report, small_dir, render_definition_sql("repeated_passages"))
