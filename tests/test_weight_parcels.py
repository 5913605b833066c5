"""Test packing weights for the shuffle to rating blocks, using synthetic ratings and weights."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import expr

from shelfwise.functions.vectors import ChunkedMatrix, to_vectors
from shelfwise.operators.packing import pack_weights, unpack_weights
from shelfwise.recommender import blocks
from shelfwise.scratch import checkpoint, materialize
from tests.test_training_footprint import generate_random_ratings


@pytest.fixture(scope="module")
def skewed(spark):
    skewed_cols = {
        "isbn": expr("if(seq % 3 = 0, '0', isbn)"),
        "user_id": expr("seq % 2 * user_id"),
    }
    return materialize(
        generate_random_ratings(spark, 600, 20, 20).withColumns(skewed_cols)
    )


def build_packed_weights(
    spark, weights: np.ndarray, routes: list[list[int]]
) -> pa.Table:
    table = pa.table(
        {"id": range(len(routes)), "routes": routes, "weights": to_vectors(weights)}
    )
    return pack_weights(spark.createDataFrame(table).repartition(3)).toArrow()


def run_unpacked_and_packed(build_df) -> tuple[list, list]:
    """Collect ``build_df()`` unpacked (the small-input path), then packed (the large-input path)."""
    unpacked_rows = sorted(build_df().collect())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "_LEAST_BYTES_TO_PACK", 0)
        return unpacked_rows, sorted(build_df().collect())


@pytest.mark.parametrize(
    "dtype, width", [(np.float32, 101), (np.float64, 3), (np.float64, 1)]
)
def test_packing_round_trip_is_bit_exact_for_each_tile(spark, dtype, width):
    weights = np.random.default_rng(0).normal(size=(60, width)).astype(dtype)
    limits = np.finfo(dtype)
    weights[:6, 0] = (
        -0.0,
        np.nan,
        np.inf,
        -np.inf,
        limits.max,
        limits.smallest_subnormal,
    )
    routes = [[0, 2]] * 6 + [[0], [], [2, 1, 0]] * 18
    packed = build_packed_weights(spark, weights, routes)
    for tile in range(4):
        batches = packed.filter(pc.field("tile") == tile).combine_chunks().to_batches(2)
        unpacked = unpack_weights(pa.Table.from_batches(batches, packed.schema))
        expected_ids = [i for i, tiles in enumerate(routes) if tile in tiles]
        assert sorted(unpacked["id"].to_pylist()) == expected_ids
        actual_weights = ChunkedMatrix(unpacked["weights"])[
            np.argsort(unpacked["id"].to_pylist())
        ]
        assert actual_weights.astype(dtype).tobytes() == weights[expected_ids].tobytes()


def test_unpacking_does_not_copy_weights(spark):
    weights = np.random.default_rng(0).normal(size=(20_000, 101)).astype(np.float32)
    packed = build_packed_weights(spark, weights, [[0]] * len(weights))
    bytes_before = pa.total_allocated_bytes()
    unpacked = unpack_weights(packed)
    assert len(unpacked) == len(weights)
    assert pa.total_allocated_bytes() - bytes_before < 0.3 * weights.nbytes
