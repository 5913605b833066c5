"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores its minimum and the deltas from it, packed as
one 16-byte bit plane per bit at the width that fits a given percentile of the deltas. The high bits
of the few larger deltas go to an exception list. Two offset arrays locate each block's bit planes
and exceptions, so any block can be decoded independently.
"""

from math import ceil
from typing import NamedTuple

import numpy as np

from shelfwise.llm.batches import lengths_to_offsets, parent_indices

BLOCK_SIZE = 128
PERCENTILE = 90
_PLANE_BYTES = BLOCK_SIZE // 8


class EncodedBlocks(NamedTuple):
    """PFOR-encoded values. Bit widths are the differences between consecutive ``block_starts``."""

    minima: np.ndarray
    block_starts: np.ndarray
    planes: np.ndarray
    exception_starts: np.ndarray
    exception_slots: np.ndarray
    exception_highs: np.ndarray


# Serialized dtype of each ``EncodedBlocks`` field.
FIELD_TYPES = dict(
    zip(EncodedBlocks._fields, ("<u4", "<u4", "u1", "<u4", "u1", "<u4"), strict=True)
)


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> EncodedBlocks:
    """Encode the values, padding the last block with copies of the last value."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    bit_widths = np.frexp(
        np.sort(deltas, axis=1)[:, ceil(BLOCK_SIZE * percentile / 100) - 1]
    )[1]

    planes = np.empty((len(blocks), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(delta_bytes & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )

    high_bits = (deltas >> bit_widths.astype(np.uint32)[:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits > 0)
    fields = (
        minima,
        lengths_to_offsets(bit_widths),
        planes[np.arange(planes.shape[1]) < bit_widths[:, None]].ravel(),
        lengths_to_offsets(
            np.bincount(exception_indices // BLOCK_SIZE, minlength=len(blocks))
        ),
        exception_indices % BLOCK_SIZE,
        high_bits[exception_indices],
    )
    return EncodedBlocks(
        *(field.astype(dtype) for field, dtype in zip(fields, FIELD_TYPES.values()))
    )


def decode(encoded: EncodedBlocks, start: int, stop: int) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    stop_block = ceil(stop / BLOCK_SIZE)
    plane_offsets = encoded.block_starts[start_block : stop_block + 1]
    bit_widths = np.diff(plane_offsets)
    planes = np.zeros(
        (len(bit_widths), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8
    )
    stored_planes = encoded.planes.reshape(-1, _PLANE_BYTES)[
        plane_offsets[0] : plane_offsets[-1]
    ]
    planes[np.arange(planes.shape[1]) < bit_widths[:, None]] = stored_planes

    deltas = np.zeros((len(bit_widths), BLOCK_SIZE), np.uint32)
    for low_bit in range(0, planes.shape[1], 8):
        delta_bytes = np.zeros(deltas.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, planes.shape[1])):
            delta_bytes |= np.unpackbits(planes[:, bit]) * (1 << bit - low_bit)
        deltas |= delta_bytes.reshape(deltas.shape).astype(np.uint32) << low_bit

    exception_offsets = encoded.exception_starts[start_block : stop_block + 1]
    exceptions = slice(exception_offsets[0], exception_offsets[-1])
    block_indices = parent_indices(exception_offsets)
    deltas[block_indices, encoded.exception_slots[exceptions]] |= (
        encoded.exception_highs[exceptions] << bit_widths[block_indices]
    )
    deltas += encoded.minima[start_block:stop_block, None]
    return deltas.ravel()[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]
