"""Tests for invertible fingerprints, validated against exact paragraph set differences."""

import random

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_digest

from jazida.llm.fingerprints import (
    WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.texts import (
    EDGE_CASE_STRINGS,
    assert_native,
    make_corpus,
    get_executed_plan,
    words_of,
)

OLD, NEW = "old", "new"


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text) -> set[int]:
    lines = filter(words_of, (text or "").split("\n"))
    return {
        int.from_bytes(xxh64_digest(line.encode(), seed=42), signed=True)
        for line in lines
    }


def test_peeling_recovers_every_differing_paragraph(spark):
    rng = random.Random(0)
    pairs = [
        *((old, new) for old in EDGE_CASE_STRINGS for new in (None, "\x00")),
        *(
            [make_paragraphs(rng.choices(range(n), k=n)) for _ in (OLD, NEW)]
            for n in range(1, 120)
        ),
        (make_paragraphs(range(3_000)), make_paragraphs(range(2_000, 6_000))),
        (make_paragraphs(range(50_000)), make_paragraphs(range(1, 50_002))),
    ]
    versions = spark.createDataFrame(pairs, f"{OLD} string, {NEW} string")
    diff_df = versions.select(compare_versions(col(OLD), col(NEW)))
    results = [row[0] for row in diff_df.collect()]
    for (old, new), result in zip(
        (map(digests, pair) for pair in pairs), results, strict=True
    ):
        assert (result.removed, result.added) == (sorted(old - new), sorted(new - old))
        assert result.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert results[-2].width > 1_000 and results[-1].width == WIDTH
    assert_native(diff_df)
    assert "Exchange" not in get_executed_plan(diff_df)


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        (make_paragraphs(range(500)), make_paragraphs(range(2, 501))),
        (make_paragraphs(range(50)), make_paragraphs(range(50, 100))),
    ]
    versions = spark.createDataFrame(pairs, f"{OLD} string, {NEW} string")
    old = fingerprint(col(OLD))
    new = fingerprint(col(NEW))
    others = [new, fingerprint(col(NEW), 2 * WIDTH), lit(None).cast("string")]
    similar, disjoint = versions.select(
        *(compare_fingerprints(old, other) for other in others)
    ).collect()
    assert set(similar[0].removed) == digests(make_paragraphs([0, 1]))
    assert similar[0].likeness == pytest.approx(498 / 501)
    assert {*similar[1:], *disjoint} == {None}


def test_fingerprint_depends_only_on_paragraph_set(spark):
    rows = [
        *enumerate(EDGE_CASE_STRINGS[:3]),
        *[(5, "a\nb")] * 2,
        (None, "b\n\na\nb"),
        (6, "a\nc"),
    ]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(make_corpus(spark, rows)).collect()
    ]
    assert fingerprints[:3] == ["0" * 96 * WIDTH] * 3
    assert fingerprints[3] == fingerprints[4] == fingerprints[5] != fingerprints[6]


def test_empty_corpus(spark):
    assert fingerprint_documents(make_corpus(spark, [])).isEmpty()
