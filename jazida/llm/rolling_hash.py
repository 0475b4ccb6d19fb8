"""Rabin-Karp rolling hashes over sliding word windows in a chunk of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

# Must be odd to be invertible modulo 2**64, the implicit modulus of NumPy's uint64 arithmetic.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class WindowHashes(NamedTuple):
    """Each window's text index, starting word offset in that text and hashes, in text order."""

    text: np.ndarray
    start: np.ndarray
    hashes: list[np.ndarray]


def hash_windows(
    texts: pa.Array, window_size: int, lanes: int = 1, keep_short: bool = False
) -> WindowHashes:
    """Compute ``lanes`` (1 or 2) independent 64-bit hashes per window of ``window_size`` words.

    With ``keep_short``, a shorter text yields a single window if it has at least one word.
    """
    word_hashes, lengths = _hash_words(texts)
    window_counts = np.maximum(
        lengths - window_size + 1, np.minimum(lengths, 1) if keep_short else 0
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    flat_starts = starts + (np.cumsum(lengths) - lengths)[text_indices]
    flat_ends = flat_starts + np.minimum(lengths, window_size)[text_indices]
    powers, inverse_powers = (
        np.full(len(word_hashes), n, np.uint64).cumprod() for n in (_BASE, _INVERSE)
    )

    def compute_rolling_hashes(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )
        return (prefix_sums[flat_ends] - prefix_sums[flat_starts]) * inverse_powers[
            flat_starts
        ]

    return WindowHashes(
        text_indices,
        starts,
        [compute_rolling_hashes(word_hashes[:, lane]) for lane in range(lanes)],
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two 64-bit hashes per word and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxh3_128_digest, words.dictionary.to_numpy(zero_copy_only=False))
    )
    hashes = (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .take(words.indices.to_numpy(), axis=0)
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes, np.bincount(text_indices, minlength=len(texts))
