"""MinHash LSH banding of word n-gram sets, and exact Jaccard similarity for candidate pairs."""

from itertools import pairwise
from math import ceil, log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jazida.llm.rolling_hash import hash_windows

# N-grams per batch when computing intersection sizes; a batch uses 8 MB for 1,024 sets.
_NGRAM_BATCH_SIZE = 2_048


class Banding(NamedTuple):
    """LSH layout of ``bands`` times ``rows`` hashes. Sets that match on a whole band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            match_prob = threshold**rows
            if 1 - (1 - match_prob) ** (max_hashes // rows) >= recall:
                return cls(
                    (
                        1
                        if match_prob == 1
                        else ceil(log(1 - recall) / log1p(-match_prob))
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach the recall {recall} at {threshold}"
        )


def build_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct n-gram hashes. A text under ``n`` words forms a single n-gram."""
    text_indices, _, (hashes,) = hash_windows(texts, n, keep_short=True)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    sorted_ngrams = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [
        np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])
        for ngrams in sorted_ngrams
    ]


def band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Compute one hash per set and band. All sets must be non-empty."""
    ngrams = np.concatenate(sets)
    values = (ngrams ^ (ngrams >> np.uint64(32))).astype(np.uint32) | np.uint32(1)
    offsets = np.cumsum([0, *map(len, sets[:-1])])
    # Multiplying by an odd number permutes the odd 32-bit values, which are already random.
    factors = np.random.default_rng(0).integers(
        2**32, size=banding, dtype=np.uint32
    ) | np.uint32(1)
    hashes = np.zeros((banding.bands, len(sets)), np.uint64)
    permuted = np.empty_like(values)
    for band, band_factors in zip(hashes, factors):
        for factor in band_factors:
            band += np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), offsets
            )
            band *= np.uint64(0x9E3779B97F4A7C15)
    return hashes.T.view(np.int64)


def jaccard_matrix(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the sets indexed by ``left`` and ``right``."""
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    is_duplicate = np.append(False, np.diff(ngrams[order]) == 0)
    # Only shared n-grams matter. Each is a column of a binary incidence matrix, built in batches.
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    batch_offsets = np.flatnonzero(np.diff(columns // _NGRAM_BATCH_SIZE, prepend=-1))
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise([*batch_offsets, len(columns)]):
        batch_columns = columns[start:end] % _NGRAM_BATCH_SIZE
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], batch_columns] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
