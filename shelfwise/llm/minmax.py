"""Shingle sets, min-max hash signatures (Ji et al., 2013), and exact Jaccard clustering."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfwise.llm import batches
from shelfwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    sequence_sums,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. With the default bands, which need 96 permutations, the probability that
    a pair shares no bucket is 6 in 100,000 at exactly 80% similarity and 3 in 10 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 6
    seed: int = 0


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus the set offsets.

    A text shorter than ``shingle_words`` yields a single shingle; a text with no words yields none.
    """
    words = batches.split_words(texts)
    n_words = np.diff(words.offsets)
    pad_indices = np.repeat(words.offsets[1:], shingle_words)
    padded = np.insert(
        batches.hash_strings(words.distinct)[words.indexes], pad_indices, 0
    )
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        hashes = (hashes ^ hashes >> 29) * np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[i : i + len(hashes)]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    shingles = mix64(hashes[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def minmax_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return each non-empty set's minimum under every permutation, followed by its maximums.

    Two sets agree on either value with probability equal to their Jaccard similarity, so each
    permutation gives two unbiased samples. Their slight negative correlation lowers the variance.
    """
    values = shingles.astype(np.uint32)
    coefficients = mix64(np.arange(2 * n_permutations) + (seed << 32) + 1).astype(
        np.uint32
    )
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(coefficients.reshape(-1, 2)):
        np.add(
            np.multiply(values, multiplier | 1, out=permuted), increment, out=permuted
        )
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, -1).T


def lsh_band_keys(
    shingles: np.ndarray, starts: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return one bucket key per set and band. A permutation's min and max use different bands."""
    n_values = similarity.bands * similarity.band_size
    signatures = minmax_signatures(
        shingles, starts, (n_values + 1) // 2, similarity.seed
    )
    bands = signatures[:, :n_values].reshape(-1, similarity.bands, similarity.band_size)
    keys = mix64(np.arange(similarity.bands))
    for i in range(similarity.band_size):
        keys = mix64(keys + bands[:, :, i])
    return keys.view(np.int64)


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Assign sets that match, directly or transitively, the minimum of their ``labels``.

    Sets that already share a label are not compared, so a group of duplicates takes one pass.
    Sets that share too few shingles with all other sets combined to match are skipped too.
    """
    sizes, labels = np.diff(offsets), labels.copy()
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    n_shared = sequence_sums(is_shared, offsets)
    starts = lengths_to_offsets(n_shared)
    in_current = np.zeros(len(doc_freqs), dtype=bool)

    def meets_threshold(
        overlap: np.ndarray, current: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= percent * (sizes[current] + sizes[others] - overlap)

    candidates = np.flatnonzero((n_shared > 0) & (100 * n_shared >= percent * sizes))
    for next_index, current in enumerate(candidates, start=1):
        others = candidates[next_index:][
            labels[candidates[next_index:]] != labels[current]
        ]
        others = others[
            meets_threshold(
                np.minimum(n_shared[current], n_shared[others]), current, others
            )
        ]
        if len(others):
            current_ids = shingle_ids[starts[current] : starts[current + 1]]
            in_current[current_ids] = True
            hits = in_current[
                shingle_ids[concat_ranges(starts[others], n_shared[others])]
            ]
            in_current[current_ids] = False
            overlap = sequence_sums(hits, lengths_to_offsets(n_shared[others]))
            merged = np.append(
                labels[others[meets_threshold(overlap, current, others)]],
                labels[current],
            )
            labels[np.isin(labels, merged)] = merged.min()
    return labels
