"""Pack token-level records into binary payloads to avoid Spark's per-row shuffle overhead.

Each task sorts its records by target partition and emits one row per partition, with the record
columns serialized in ``parcel``. A record then costs a few bytes, and Spark still does the shuffle.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from shelfwise.llm.batches import run_start_mask, stable_argsort

Columns = Sequence[np.ndarray]

PAYLOAD_SCHEMA = "part int, sender bigint, parcel binary"

# Per-column header: NumPy type code, value count, bytes stored per value, delta-encoding flag.
_HEADER_FORMAT = "<cIB?"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Byte planes at least this long are flushed as separate zstd blocks to get their own entropy coding.
_LONG_PLANE_THRESHOLD = 256


def pack(columns: Columns) -> bytes:
    """Compress numeric columns, which may differ in length, one byte plane at a time."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header, body = [bytes([len(columns)])], []
    for column in columns:
        values = np.ascontiguousarray(column).view(f"<u{column.itemsize}")
        is_long = len(values) >= _LONG_PLANE_THRESHOLD
        is_delta_encoded = is_long and bool((values[1:] >= values[:-1]).all())
        if is_delta_encoded:
            values = np.diff(values, prepend=values.dtype.type(0))
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header.append(
            struct.pack(
                _HEADER_FORMAT,
                column.dtype.char.encode(),
                len(values),
                byte_width,
                is_delta_encoded,
            )
        )
        for plane in values.view(np.uint8).reshape(-1, column.itemsize).T[:byte_width]:
            body.append(compressor.compress(np.ascontiguousarray(plane)))
            if is_long:
                body.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*header, *body, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decode a payload produced by ``pack`` back into its columns."""
    body_start = 1 + payload[0] * _HEADER_BYTES
    body = zstandard.ZstdDecompressor().decompressobj().decompress(payload[body_start:])
    planes = np.frombuffer(body, np.uint8)
    columns = []
    for type_code, length, byte_width, is_delta_encoded in struct.iter_unpack(
        _HEADER_FORMAT, payload[1:body_start]
    ):
        dtype = np.dtype(type_code.decode())
        values = np.zeros(length, f"<u{dtype.itemsize}")
        for byte in range(byte_width):
            values.view(np.uint8)[byte :: dtype.itemsize], planes = (
                planes[:length],
                planes[length:],
            )
        columns.append(
            (values.cumsum(dtype=values.dtype) if is_delta_encoded else values).view(
                dtype
            )
        )
    return columns


def unpack_all(rows: pa.Table, with_senders: bool = False) -> list[np.ndarray]:
    """Unpack and concatenate one or more payload rows, optionally appending a sender column."""
    unpacked = [unpack(payload) for payload in rows["parcel"].to_pylist()]
    columns = [np.concatenate(chunks) for chunks in zip(*unpacked, strict=True)]
    if with_senders:
        columns.append(
            np.repeat(
                rows["sender"].to_numpy(), [len(records[0]) for records in unpacked]
            )
        )
    return columns


def split_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(partition_id, record_indices)`` pairs in ascending partition order."""
    order = stable_argsort(partition_ids)
    run_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    return zip(
        partition_ids[order[run_starts]].tolist(), np.split(order, run_starts[1:])
    )


def build_payload_rows(
    partition_ids: Sequence[int], senders: Sequence[int], payloads: Sequence[bytes]
) -> pa.Table:
    """Build an Arrow table matching ``PAYLOAD_SCHEMA``."""
    columns = [pa.array(partition_ids, pa.int32()), pa.array(senders, pa.int64())]
    return pa.table(
        [*columns, pa.array(payloads, pa.binary())], ["part", "sender", "parcel"]
    )


def deal(partition_ids: np.ndarray, columns: Columns, sender: int = 0) -> pa.Table:
    """Pack records into one payload row per target partition, preserving order within each."""
    payloads = {
        part: pack([c[indices] for c in columns])
        for part, indices in split_by_partition(partition_ids)
    }
    return build_payload_rows(
        list(payloads), [sender] * len(payloads), list(payloads.values())
    )
