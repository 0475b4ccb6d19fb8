"""Tests for PII detection. All names, numbers and addresses are fictitious."""

import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from jazida.llm import semi_crf
from jazida.llm.pii import find_personal_data, fit_to_corpus
from jazida.llm.pii_examples import generate_examples
from jazida.llm.pii_patterns import PATTERN_KINDS
from jazida.llm.queries import personal_data_spans
from jazida.llm.semi_crf import OUTSIDE, Lattice, Weights
from jazida.llm.spans import summarize_spans
from tests.llm.texts import (
    EDGE_CASE_STRINGS,
    make_corpus,
    sort_rows,
    prose,
    sample_documents,
)


def reference_pii_summary(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(match):
        values = [
            digit << position % 2
            for position, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            14 <= len(values) <= 19 and sum(v // 10 + v % 10 for v in values) % 10 == 0
        )

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches_by_kind = [
        list(filter(is_valid, re.finditer(pattern, text or "")))
        for pattern, is_valid in detectors
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    serialized = ",".join(
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    return *map(len, matches_by_kind), sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    return fit_to_corpus(make_corpus(spark, [*EDGE_CASE_STRINGS, prose(3_000, 1)]))


def enumerate_segmentations(lattice, start=0):
    """Yield every segmentation of the tokens from ``start`` as a list of (start, end, label)."""
    if start == lattice.tokens:
        yield []
        return
    entities = [
        (a, b, label)
        for a, b in lattice.spans.tolist()
        if a == start
        for label in (1, 2)
    ]
    for segment in [(start, start + 1, OUTSIDE), *entities]:
        yield from (
            [segment, *rest] for rest in enumerate_segmentations(lattice, segment[1])
        )


def score(weights, lattice, segments):
    features = dict(zip(map(tuple, lattice.spans.tolist()), lattice.features))
    path = [OUTSIDE, *(label for _, _, label in segments), OUTSIDE]
    emission_score = sum(
        weights.features[features[a, b], label].sum()
        for a, b, label in segments
        if label
    )
    return emission_score + sum(
        weights.transitions[transition] for transition in pairwise(path)
    )


@pytest.mark.parametrize("seed", range(4))
def test_viterbi_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = np.array([(0, 1), (0, 3), (1, 2), (1, 5), (2, 3), (3, 5), (4, 5)])
    lattice = Lattice(5, spans, rng.integers(6, size=(len(spans), 2)))
    weights, direction = (
        Weights(rng.normal(size=(6, 3)), rng.normal(size=(3, 3))) for _ in range(2)
    )
    segmentations = list(enumerate_segmentations(lattice))
    best = max(segmentations, key=lambda segments: score(weights, lattice, segments))
    entities = {(a, b): label for a, b, label in best if label}
    assert semi_crf.viterbi_decode(weights, lattice) == entities

    def log_likelihood(step_size):
        perturbed = Weights(
            *(param + step_size * delta for param, delta in zip(weights, direction))
        )
        log_partition = np.logaddexp.reduce(
            [score(perturbed, lattice, segments) for segments in segmentations]
        )
        return score(perturbed, lattice, best) - log_partition

    derivative = sum(
        map(
            np.vdot,
            semi_crf.compute_gradient(weights, [(lattice, entities)]),
            direction,
        )
    )
    assert derivative == pytest.approx(
        (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5, rel=1e-5
    )


def test_model_detects_pii_missed_by_patterns_without_false_positives(spark, model):
    cases = {
        "😀 Please call (415) 555-0132 today.": [("phone", "(415) 555-0132")],
        "o documento 529.982.247-25 foi visto": [("national_id", "529.982.247-25")],
        "o documento 529.982.247-26 foi visto": [],
        "We met Dr. Joana Exemplo at noon": [("name", "Joana Exemplo")],
        "She was born on 1984-03-12 and lives at 221 Maple Street now": [
            ("birth_date", "1984-03-12"),
            ("address", "221 Maple Street"),
        ],
        "Released on 1984-03-12 under the Apache License, Version 2.0.": [],
        "write to ana@example.org, 10.0.0.7": [
            ("email", "ana@example.org"),
            ("ip", "10.0.0.7"),
        ],
        "two cards 4111111111111111 4111111111111111 here": [
            ("card", "4111111111111111")
        ]
        * 2,
    }
    rows = find_personal_data(make_corpus(spark, list(cases)), model).collect()
    for (text, expected), row in zip(cases.items(), rows, strict=True):
        assert [
            (span.kind, text[span.start : span.end]) for span in row.spans
        ] == expected


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("We met Dr. Maria da Silva at noon", [("name", "Maria da Silva")]),
        ("Mr. John F. Smith", [("name", "John F. Smith")]),
        ("mora na Rua da Paz, 100 desde ontem", [("address", "Rua da Paz, 100")]),
        ("Name: JOANA EXEMPLO", [("name", "JOANA EXEMPLO")]),
        ("signed by Jan van der Muster today", [("name", "Jan van der Muster")]),
        (
            "Sra. Ana Rita da Silva dos Santos",
            [("name", "Ana Rita da Silva dos Santos")],
        ),
        ("We met Dr. Joana Exemplo in Lisbon", [("name", "Joana Exemplo")]),
        ("THE SOFTWARE IS PROVIDED AS IS, see Appendix B. Terms of Use", []),
    ],
)
def test_spans_include_name_particles_initials_and_uppercase_names(model, text, wanted):
    assert [
        (span.kind, text[span.start : span.end]) for span in model.spans(text)
    ] == wanted


def test_accuracy_on_examples_with_unseen_vocabulary(model):
    examples = list(
        generate_examples(prose(500, 9, vocabulary=10**5).split(), 600, seed=9)
    )
    assert sum(
        list(model.spans(text)) == spans for text, spans in examples
    ) >= 0.97 * len(examples)


def test_patterns_on_edge_case_long_and_duplicate_rows(spark, model):
    rng = random.Random(1)
    fragments = [
        *"@.-_ (é",
        "a@b.c",
        "+1",
        "255.",
        "256",
        "0007.",
        "4111",
        "1111",
        "4111111111111111",
    ]
    texts = [
        *EDGE_CASE_STRINGS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(150)),
    ]
    duplicates = [(500, "1.2.3.4.5.6.7.8")] * 2
    rows = [*enumerate(texts), (None, f"{prose(200_000, 2)} a@b.c"), *duplicates]
    summary = summarize_spans(
        find_personal_data(make_corpus(spark, rows), model), PATTERN_KINDS
    )
    expected = [(doc_id, *reference_pii_summary(text)) for doc_id, text in rows]
    assert sort_rows(row[:-1] for row in summary.collect()) == sort_rows(expected)


def test_long_character_runs_scan_in_linear_time(spark, model):
    (row,) = find_personal_data(
        make_corpus(spark, [f"{'a' * 10**6}@ {'1' * 10**6}."]), model
    ).collect()
    assert row.spans == []


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert find_personal_data(docs, fit_to_corpus(docs, examples=100)).isEmpty()


def test_sample_corpus_report_does_not_flag_clean_documents(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents(medium_dir)}
    rows = personal_data_spans(spark, medium_dir).collect()
    expected = [
        (doc_id, *reference_pii_summary(text)) for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:-1] for row in rows) == sort_rows(expected)
    assert all(
        re.search("[0-9]{3}|@", texts[row.doc_id]) or row.n_ip
        for row in rows
        if row.spans
    )
