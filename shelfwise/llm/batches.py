"""Arrow and NumPy helpers for vectorized processing of text batches.

Sequences are stored as a flat array plus ``offsets``: sequence ``i`` is
``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sequence_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers and return the sorted keys with their stable sort indices.

    Packing each key's position into its low bits and sorting is several times faster than
    ``argsort``. Keys that don't fit have their low bits truncated, and a second sort of the nearly
    sorted result corrects the order.
    """
    position_bits = len(keys).bit_length()
    truncated_bits = max(0, int(keys.max(initial=0)).bit_length() + position_bits - 64)
    packed = keys.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= position_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64(2**position_bits - 1)).view(np.int64)
    if not truncated_bits:
        packed >>= position_bits
        return packed, order
    nearly_sorted = keys[order]
    correction = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[correction], order[correction]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integers."""
    if keys.max(initial=0) < 1 << 16:
        # NumPy uses radix sort for 16-bit keys.
        return np.argsort(keys.astype(np.uint16), kind="stable")
    return sort_with_indices(keys)[1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split texts into slices of about ``BATCH_BYTES`` to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``BATCH_BYTES`` in its ``text`` column."""
    return (batch[rows] for batch in batches for rows in slice_texts(batch["text"]))


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedBatch(NamedTuple):
    """The words in a batch of texts, dictionary-encoded as indices into its distinct words."""

    distinct: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)
