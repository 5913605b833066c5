"""Tests for pairwise distance sums within a single tile. All points are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions.vectors import to_matrix, to_vectors
from shelfwise.segmentation.features import Z_SCORE_COLUMNS
from shelfwise.segmentation.silhouette import _symmetric_distance_sums


@pytest.mark.parametrize("sizes", [[4], [2, 3, 4]])
def test_distance_sums_match_brute_force_with_bounded_memory(sizes):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 3))
    weights = rng.integers(1, 5, 1500)
    slots = rng.integers(sizes, size=(1500, len(sizes))) + np.cumsum([0, *sizes[:-1]])
    columns = {"tile": [0] * 1500, "weight": weights, "slots": to_vectors(slots)}
    tile = pa.table(columns | dict(zip(Z_SCORE_COLUMNS, points.T)))

    tracemalloc.start()
    result = _symmetric_distance_sums(tile, tile[:0], sum(sizes))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    membership_weights = (slots[:, :, None] == np.arange(sum(sizes))).any(
        axis=1
    ) * weights[:, None]
    expected = np.linalg.norm(points[:, None] - points, axis=2) @ membership_weights
    actual = to_matrix(result.sort_by(Z_SCORE_COLUMNS[0])["sums"])
    assert actual == pytest.approx(expected[np.argsort(points[:, 0])], rel=1e-8)
    assert peak_bytes < 2e6
