"""Learned binary codes for vectors, and per-shard multi-index hashing for Hamming search."""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from shelfwise.llm.batches import lengths_to_offsets, concat_ranges

_ITQ_ITERATIONS = 30
_MAX_SUBSTRING_BITS = 16


def learn_projection(unit_vectors: np.ndarray, num_bits: int, seed: int) -> np.ndarray:
    """Learn a projection for binary codes by iterative quantization (Gong and Lazebnik, 2011).

    The principal axes are rotated until the vectors lie near the vertices of a hypercube. If there
    are more bits than dimensions, several rotations are learned from different initializations.
    The data is not centred, so that Hamming distance estimates the angle between the original
    vectors.
    """
    rng = np.random.default_rng(seed)
    axes = np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, ::-1]
    projections = []
    for bit_offset in range(0, num_bits, len(axes)):
        components = axes[:, : num_bits - bit_offset]
        projected = unit_vectors @ components
        rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
        for _ in range(_ITQ_ITERATIONS):
            u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vh
        projections.append(components @ rotation)
    return np.hstack(projections)


def to_binary_codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Pack the signs of each projected vector into a row of 64-bit words."""
    return np.packbits(vectors @ projection > 0, axis=1).view(np.uint64)


def split_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Split each code into ``width``-bit integer substrings, zero-padding the last one."""
    bits = np.unpackbits(codes.view(np.uint8), axis=1)
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % width)))
    return bits.reshape(len(codes), -1, width) @ (1 << np.arange(width, dtype=np.int32))


class MultiIndex(NamedTuple):
    """One hash table per substring (Norouzi, Punjani and Fleet, 2012), stored in two flat arrays.

    The codes whose substring ``t`` is ``s`` are ``rows[starts[k]:starts[k + 1]]``, where ``k`` is
    ``t << width | s``.
    """

    codes: np.ndarray
    width: int
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, codes: np.ndarray) -> "MultiIndex":
        """Build the index, choosing a substring width that averages one or two codes per bucket."""
        width = min(max(len(codes).bit_length() - 1, 4), _MAX_SUBSTRING_BITS)
        substrings = split_codes(codes, width)
        n_tables = substrings.shape[1]
        keys = (substrings | np.arange(n_tables) << width).ravel()
        starts = lengths_to_offsets(np.bincount(keys, minlength=n_tables << width))
        rows = np.argsort(keys, kind="stable") // n_tables
        return cls(codes, width, starts.astype(np.int32), rows.astype(np.int32))


class MultiIndexProbe:
    """An incremental radius search for one query code that never probes a bucket twice.

    Two codes within distance ``r = m * q + a`` of each other, split into ``m`` substrings, differ
    by at most ``q`` bits in one of the first ``a + 1`` substrings or by less than ``q`` in another.
    Each radius increment therefore probes one table, for the buckets one bit flip further away.
    """

    _shells: dict[tuple[int, int], np.ndarray] = {}

    def __init__(self, index: MultiIndex, query_code: np.ndarray):
        self._index = index
        self._code = query_code
        self._radius = -1
        substrings = split_codes(query_code[None], index.width)[0]
        self._keys = substrings | np.arange(len(substrings)) << index.width
        self._is_met = np.zeros(len(index.codes), dtype=bool)
        self._rows = self._distances = np.zeros(0, np.int64)

    def within(self, radius: int) -> np.ndarray:
        """Return the row indices of all codes within the Hamming ``radius``."""
        if radius > self._radius and len(self._rows) < len(self._index.codes):
            self._widen(radius)
        return self._rows[self._distances <= radius]

    def _widen(self, radius: int) -> None:
        codes, width, starts, rows = self._index
        flip_counts, table_ids = np.divmod(
            np.arange(self._radius + 1, radius + 1), len(self._keys)
        )
        probe_keys = (
            (
                self._keys[table_ids[flip_counts == n], None] ^ self._shell(width, n)
            ).ravel()
            for n in range(flip_counts[0], flip_counts[-1] + 1)
        )
        buckets = np.concatenate(list(probe_keys))
        was_visited = self._is_met.copy()
        bucket_starts = starts[buckets]
        self._is_met[
            rows[concat_ranges(bucket_starts, starts[buckets + 1] - bucket_starts)]
        ] = True
        new_rows = np.flatnonzero(self._is_met != was_visited)
        distances = np.bitwise_count(codes[new_rows] ^ self._code).sum(
            axis=1, dtype=np.int64
        )
        self._rows = np.append(self._rows, new_rows)
        self._distances = np.append(self._distances, distances)
        self._radius = radius

    def _shell(self, width: int, num_flips: int) -> np.ndarray:
        """Return all ``width``-bit masks with exactly ``num_flips`` bits set."""
        if (width, num_flips) not in self._shells:
            masks = map(
                sum, combinations([1 << bit for bit in range(width)], num_flips)
            )
            self._shells[width, num_flips] = np.fromiter(masks, np.int64)
        return self._shells[width, num_flips]
