"""Language identification with a byte-level recurrent network.

Each text is split into consecutive windows that cover it entirely. The network predicts language
probabilities for every byte, and these are mean-pooled per document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    sequence,
    substring,
    xxhash64,
)

from jazida.llm import gru
from jazida.llm.corpus import uniform
from jazida.llm.tasks import map_chunks

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Windows per batch: large enough to amortize NumPy overhead, small enough to fit in the CPU cache.
_BATCH_WINDOWS = 1_024


class LanguageModel(NamedTuple):
    """The language labels and their classifier, which is None if no languages were learned."""

    languages: list[str]
    network: gru.Network | None


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 30_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a deterministic sample of at most ``max_windows`` windows, drawn from all parts of
    all texts with an equal quota per language. The defaults suit a handful of languages; increase
    ``hidden_size`` and ``steps`` for dozens.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample_windows(labelled_df, max_windows, seed)
    if not sample:
        return LanguageModel([], None)
    window_languages, windows = zip(*sample)
    languages, labels = np.unique(
        np.array(window_languages, dtype=object), return_inverse=True
    )
    symbols, _ = _split_into_windows(windows)
    return LanguageModel(
        list(languages), gru.train(symbols.T, labels, hidden_size, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and its probability ``score``.

    Predictions depend only on the text, so duplicate rows get identical results. Ties resolve to
    the first language in code point order. The result is ``und`` with a score of 0 if the text is
    null or has no letters, or if the model has no languages.
    """

    def predict_batch(batch: pa.Array) -> tuple[None, list]:
        texts = batch.to_pylist()
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and model.languages:
            probabilities = _mean_pool_probabilities(
                model.network, [texts[i].encode() for i in valid_indices]
            )
            predictions[valid_indices] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_indices] = probabilities.max(axis=1)
        return None, [predictions, scores]

    return map_chunks(docs, predict_batch, "lang_pred string, score double")


def _mean_pool_probabilities(network: gru.Network, texts: list[bytes]) -> np.ndarray:
    """Average the per-byte language probabilities for each text."""
    windows, text_indices = _split_into_windows(texts)
    totals = np.zeros((len(texts), len(network.bias)))
    for start in range(0, len(windows), _BATCH_WINDOWS):
        batch = slice(start, start + _BATCH_WINDOWS)
        symbols = np.ascontiguousarray(windows[batch].T, np.intp)
        np.add.at(
            totals,
            text_indices[batch],
            gru.predict_position_probabilities(network, symbols).sum(axis=0).T,
        )
    return totals / totals.sum(axis=1, keepdims=True)


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty texts into padded windows, returned with each window's source text index."""
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // WINDOW_BYTES)
    window_lengths = np.full(window_counts.sum(), WINDOW_BYTES)
    window_lengths[np.cumsum(window_counts) - 1] = (
        lengths - (window_counts - 1) * WINDOW_BYTES
    )
    windows = np.full((len(window_lengths), WINDOW_BYTES), gru.PADDING, np.uint16)
    windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = np.frombuffer(
        b"".join(texts), np.uint8
    )
    return windows, np.repeat(np.arange(len(texts)), window_counts)


def _sample_windows(
    labelled_df: DataFrame, max_windows: int, seed: int
) -> list[tuple[str, bytes]]:
    texts_df = labelled_df.select(
        "lang", col("text").cast("binary"), xxhash64("text").alias("key")
    )
    counts_df = texts_df.groupBy("lang").agg(F.sum(ceil(length("text") / WINDOW_BYTES)))
    counts_by_lang = dict(counts_df.take(max_windows + 1))
    if len(counts_by_lang) > max_windows:
        raise ValueError("max_windows must be at least the number of languages")
    if not counts_by_lang:
        return []
    quota = max_windows // len(counts_by_lang)
    fractions = [2 * quota / window_count for window_count in counts_by_lang.values()]
    fraction = map_from_arrays(lit(list(counts_by_lang)), lit(fractions))[col("lang")]
    start = explode(sequence(lit(1), length("text"), lit(WINDOW_BYTES))).alias("start")
    offsets_df = texts_df.withColumn("share", fraction).select("*", start)
    candidates_df = offsets_df.withColumn(
        "draw", uniform(lit(seed), "key", "start")
    ).filter("draw < share")
    windows_df = candidates_df.select(
        "lang", "draw", substring("text", "start", WINDOW_BYTES).alias("bytes")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "bytes")
    )
    sampled_df = (
        windows_df.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= quota)
    )
    return sorted((row.lang, bytes(row.bytes)) for row in sampled_df.collect())
