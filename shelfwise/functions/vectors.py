"""Helpers for fixed-length vectors in Arrow lists, NumPy matrices and column expressions."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per non-null list."""
    values = pc.list_flatten(vectors).to_numpy()
    n_rows = len(vectors) - vectors.null_count
    return values.reshape(n_rows, len(values) // max(n_rows, 1))


class ChunkedMatrix:
    """Matrix view of a column of equal-length lists, indexable by row without a full copy.

    The column may also be encoded as byte planes, in which case only the selected rows are decoded.
    """

    def __init__(self, vectors: pa.ChunkedArray, columns: slice = slice(None)):
        is_encoded = pa.types.is_struct(vectors.type)
        self._chunks = [
            (
                _BytePlaneMatrix(chunk, columns)
                if is_encoded
                else to_matrix(chunk)[:, columns]
            )
            for chunk in filter(len, vectors.chunks)
        ]
        self._starts = np.cumsum([0, *(chunk.shape[0] for chunk in self._chunks)])

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        """Return the given rows in double precision."""
        result = np.empty((len(rows), self._chunks[0].shape[1] if self._chunks else 0))
        order = np.argsort(rows)
        bounds = np.searchsorted(rows[order], self._starts)
        for i in np.flatnonzero(np.diff(bounds)):
            positions = order[bounds[i] : bounds[i + 1]]
            result[positions] = self._chunks[i][rows[positions] - self._starts[i]]
        return result


def to_vectors(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, inserting nulls where ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def to_byte_planes(vectors: pa.ChunkedArray) -> pa.StructArray:
    """Encode vectors as byte planes, where plane ``i`` holds byte ``i`` of every element.

    The encoding is lossless. Exponents compress well once they are separated from the mantissas.
    """
    matrix = to_matrix(vectors)
    matrix = np.ascontiguousarray(
        matrix, "<f4" if matrix.dtype == np.float32 else "<f8"
    )
    dtype = pa.binary(matrix.shape[1])
    as_bytes = matrix.view(np.uint8)
    n_planes = matrix.itemsize
    planes = [pa.py_buffer(as_bytes[:, i::n_planes].copy()) for i in range(n_planes)]
    fields = [
        pa.Array.from_buffers(dtype, len(matrix), [None, plane]) for plane in planes
    ]
    return pa.StructArray.from_arrays(fields, [str(i) for i in range(n_planes)])


def from_byte_planes(planes: pa.ChunkedArray) -> pa.ListArray:
    """Decode vectors encoded by ``to_byte_planes``."""
    return to_vectors(_BytePlaneMatrix(planes.combine_chunks())[:])


def plane_bytes(plane: pa.FixedSizeBinaryArray) -> np.ndarray:
    """Return a zero-copy view of a byte plane as a matrix with one row per vector."""
    width = plane.type.byte_width
    as_bytes = np.frombuffer(
        plane.buffers()[1], np.uint8, len(plane) * width, plane.offset * width
    )
    return as_bytes.reshape(len(plane), width)


class _BytePlaneMatrix:
    """Matrix view of byte planes that decodes rows on access."""

    def __init__(self, planes: pa.StructArray, columns: slice = slice(None)):
        self._planes = [plane_bytes(plane)[:, columns] for plane in planes.flatten()]
        self.shape = self._planes[0].shape

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        as_bytes = np.stack([plane[rows] for plane in self._planes], axis=-1)
        return np.ascontiguousarray(as_bytes).view(f"<f{len(self._planes)}")[..., 0]


def stack_columns(table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Stack the named numeric columns into a matrix."""
    return np.column_stack([table[name].to_numpy() for name in names])


def dot(left: str, right: str, size: int) -> Column:
    """Compute the double-precision dot product of two array columns; 0 if either is null.

    Both arrays must have ``size`` elements. This runs once per rating, so the sum is unrolled:
    Spark generates code for plain arithmetic, but interprets ``zip_with`` and ``aggregate`` element
    by element, at several times the cost. The ``forall`` keeps the sum out of the whole-stage
    codegen method, which would otherwise grow too large for the JVM to optimize.
    """
    terms = (f"double({left}[{i}]) * {right}[{i}]" for i in range(size))
    sum_sql = (
        " + ".join(f"({' + '.join(group)})" for group in batched(terms, 10)) or "0D"
    )
    return expr(
        f"if(forall(array({left}, {right}), v -> v IS NOT NULL), {sum_sql}, 0D)"
    )


def l2_norm(vector: str, size: int) -> Column:
    """Compute the Euclidean norm of an array column with ``size`` elements."""
    return sqrt(dot(vector, vector, size))
