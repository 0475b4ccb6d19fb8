"""Tests for the GRU-based language identifier."""

import numpy as np
import pytest

from jazida.llm import gru
from jazida.llm.language_id import fit_language_model, identify_languages
from jazida.llm.queries import document_languages
from tests.llm.texts import make_corpus, prose, sample_documents


def greek(n_words: int, seed: int) -> str:
    return prose(n_words, seed).translate(str.maketrans("aeioumnrst", "αειουμνρστ"))


@pytest.fixture(scope="module")
def training_rows():
    labelled = [
        (i, generator(30, i), generator.__name__)
        for i in range(20)
        for generator in (prose, greek)
    ]
    return [
        *labelled,
        (None, None, "empty"),
        (90, "123", "digits"),
        (91, prose(9, 1), None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(make_corpus(spark, training_rows), steps=25)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 0] = gru.PADDING

    def loss(perturbed_network):
        true_label_probs = gru.predict_position_probabilities(
            perturbed_network, symbols
        )[:, labels, range(4)]
        return -np.log(true_label_probs[symbols != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradient(network, symbols, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_edge_case_and_duplicate_rows(spark, model):
    unidentifiable = [(0, None), (1, ""), (2, " 12 😀 ...")]
    identifiable = [(None, greek(3, 50)), (3, prose(3, 51)), (3, prose(3, 51))]
    rows = identify_languages(
        make_corpus(spark, unidentifiable + identifiable), model
    ).collect()
    assert model.languages == ["greek", "prose"]
    assert rows[:3] == [(i, "und", 0.0) for i in range(3)]
    assert [row[:2] for row in rows[3:]] == [
        (None, "greek"),
        (3, "prose"),
        (3, "prose"),
    ]
    assert all(0.5 < row.score <= 1 for row in rows[3:])


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{prose(10_000, 1)} {greek(60_000, 2)} {prose(10_000, 3)}"
    (row,) = identify_languages(make_corpus(spark, [text]), model).collect()
    greek_fraction = len(greek(60_000, 2).encode()) / len(text.encode())
    assert row.lang_pred == "greek" and row.score == pytest.approx(
        greek_fraction, abs=0.05
    )


def test_training_ignores_order_and_ids(spark, training_rows, model):
    renumbered = [(7, *row[1:]) for row in reversed(training_rows)]
    retrained = fit_language_model(make_corpus(spark, renumbered), steps=25)
    assert all(map(np.array_equal, retrained.network, model.network))


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(make_corpus(spark, []))
    assert identify_languages(make_corpus(spark, []), untrained).isEmpty()
    assert identify_languages(make_corpus(spark, ["a"]), untrained).collect() == [
        (0, "und", 0)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents(medium_dir)}
    held_out = document_languages(spark, medium_dir).filter("held_out").collect()
    assert 200 < len(held_out) < 300
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
