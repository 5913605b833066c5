"""Cached encoding of distinct words, for tokenizers whose tokens never cross known boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)

# Flat token ids and their offsets.
EncodedBatch = tuple[np.ndarray, np.ndarray]

REMEMBERED_BYTES = 32 << 20


class FragmentEncoder:
    """Splits texts into fragments and encodes them, keeping token ids in a size-bounded cache.

    ``boundary_mask_fn`` marks the bytes before which a split cannot change the tokenization.
    """

    def __init__(
        self,
        boundary_mask_fn: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.LargeBinaryArray], EncodedBatch],
    ):
        self._may_cut_before = boundary_mask_fn
        self._encode = encode
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = to_bytes(texts)
        is_boundary = np.append(self._may_cut_before(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_bytes(data, boundaries).dictionary_encode()

        slots = self._slots(fragments.dictionary)
        starts = self._offsets[slots]
        stops = self._offsets[slots + 1]
        fragment_indices = fragments.indices.to_numpy()
        lengths = (stops - starts)[fragment_indices]
        ids = self._ids[concat_ranges(starts[fragment_indices], lengths)]
        self._forget_latest()
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _slots(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return the cache slot of each fragment, encoding and caching any misses."""
        matches = pc.index_in(self._known, distinct_fragments).fill_null(-1).to_numpy()
        slots = np.full(len(distinct_fragments), -1)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._known) + np.arange(len(misses))
            ids, offsets = self._encode(distinct_fragments.take(misses))
            self._known = pa.concat_arrays(
                [self._known, distinct_fragments.take(misses)]
            )
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        return slots

    def _forget_latest(self) -> None:
        """Evict the newest entries until the cache fits; the oldest tend to be the most frequent."""
        while self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
            self._offsets = self._offsets[: len(self._known) + 1]
            self._ids = self._ids[: self._offsets[-1]]
