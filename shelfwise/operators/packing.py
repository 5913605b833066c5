"""Pack rows into compressed Arrow payloads, which shuffle far fewer bytes than Spark rows."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfwise.functions.vectors import from_byte_planes, plane_bytes, to_byte_planes

# Target uncompressed sizes of the chunk a task packs or unpacks at a time, and of one payload.
LOT_BYTES = 16 << 20
_PAYLOAD_BYTES = 2 << 20


def pack_rows(
    df: DataFrame,
    columns: Sequence[Column | str],
    destinations: Column,
    vector: str | None = None,
) -> DataFrame:
    """Pack each row's ``columns`` into a compressed payload for each of its ``destinations``.

    Returns ``destination`` and the binary payload column ``parcel``. ``vector`` optionally names
    a column of equal-length numeric arrays, which is split into byte planes to compress better.
    """
    routed_df = df.select(*columns, destinations.alias("_destinations"))
    return routed_df.mapInArrow(
        partial(_pack_batches, vector), "destination bigint, parcel binary"
    )


def unpack_rows(
    payloads: Iterable[pa.Buffer], vector: str | None = None
) -> Iterator[pa.Table]:
    """Deserialize payloads and yield the original rows in tables of about ``LOT_BYTES``."""
    for chunk in _coalesce_batches(
        batch for payload in payloads for batch in pa.ipc.open_stream(payload)
    ):
        if vector:
            chunk = chunk.drop_columns(vector).append_column(
                vector, from_byte_planes(chunk[vector])
            )
        yield chunk


def pack_weights(df: DataFrame) -> DataFrame:
    """Pack each ``id`` and its ``weights`` into a payload for every ``tile`` in its ``routes``.

    A tile holds all its payloads in memory and has no room for a decompressed copy, so only the
    ids and exponents are compressed. The mantissa bytes compress poorly and are read zero-copy.
    """
    n_planes = 3 if dict(df.dtypes)["weights"] == "array<float>" else 7
    mantissa_schema = ", ".join(f"digits_{i} binary" for i in range(n_planes))
    routed_df = df.selectExpr("id", "weights", "routes AS _destinations")
    return routed_df.mapInArrow(
        _pack_weight_batches, f"tile int, parcel binary, {mantissa_schema}"
    )


def unpack_weights(payloads: pa.Table) -> pa.Table:
    """Losslessly unpack one tile's payloads into ``id`` and byte-plane-encoded ``weights``."""
    tables = [
        _unpack_weight_payloads(batch) for batch in filter(len, payloads.to_batches())
    ]
    return pa.concat_tables(tables) if tables else pa.table({"id": [], "weights": []})


def _pack_weight_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile, table in _split_by_destination("weights", batches):
        *mantissa_planes, exponents = table["weights"].combine_chunks().flatten()
        payload = _serialize_compressed(
            pa.table({"id": table["id"], "exponents": exponents})
        )
        uncompressed = {
            f"digits_{i}": [plane_bytes(plane).tobytes()]
            for i, plane in enumerate(mantissa_planes)
        }
        yield pa.record_batch(
            {"tile": pa.array([tile], pa.int32()), "parcel": [payload], **uncompressed}
        )


def _unpack_weight_payloads(payloads: pa.RecordBatch) -> pa.Table:
    streams = (
        pa.ipc.open_stream(payload.as_buffer()) for payload in payloads["parcel"]
    )
    table = pa.concat_tables(stream.read_all() for stream in streams)
    exponents = table["exponents"].combine_chunks()
    mantissa_planes = [
        pa.Array.from_buffers(
            exponents.type, len(table), [None, _contiguous_buffer(column)]
        )
        for column in payloads.columns[2:]
    ]
    field_names = [str(i) for i in range(len(mantissa_planes) + 1)]
    weights = pa.StructArray.from_arrays([*mantissa_planes, exponents], field_names)
    return pa.table({"id": table["id"].combine_chunks(), "weights": weights})


def _contiguous_buffer(binary_array: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of the array's values, which Arrow already stores contiguously."""
    _, offsets_buffer, values_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, "i8" if pa.types.is_large_binary(binary_array.type) else "i4"
    )
    return values_buffer.slice(offsets[binary_array.offset])


def _pack_batches(
    vector: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for destination, table in _split_by_destination(vector, batches):
        yield pa.record_batch(
            {"destination": [destination], "parcel": [_serialize_compressed(table)]}
        )


def _split_by_destination(
    vector: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.int64, pa.Table]]:
    """Group rows by destination and yield one ``(destination, table)`` pair per payload."""
    for chunk in _coalesce_batches(batches):
        destinations = (
            pc.list_flatten(chunk["_destinations"]).to_numpy().astype(np.int64)
        )
        sort_order = np.argsort(destinations, kind="stable")
        row_indices = pc.list_parent_indices(chunk["_destinations"]).to_numpy()[
            sort_order
        ]
        chunk = chunk.drop_columns("_destinations")
        destinations = destinations[sort_order]
        if vector:
            chunk = chunk.drop_columns(vector).append_column(
                vector, to_byte_planes(chunk[vector])
            )
        is_payload_start = np.diff(destinations, prepend=destinations[:1]) != 0
        is_payload_start[:: max(1, len(chunk) * _PAYLOAD_BYTES // chunk.nbytes)] = True
        for start, stop in pairwise(
            [*np.flatnonzero(is_payload_start), len(row_indices)]
        ):
            yield destinations[start], chunk.take(row_indices[start:stop])


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= LOT_BYTES:
            chunk = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield chunk
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
