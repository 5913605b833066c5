"""Test peak disk and memory usage during training, using synthetic ratings."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwise.functions.vectors import to_vectors
from shelfwise.recommender import blocks
from shelfwise.scratch import checkpoint


def generate_random_ratings(spark, n_rows, n_users, n_books):
    return spark.range(n_rows).selectExpr(
        "id AS seq",
        f"pmod(xxhash64(id, 1), {n_users}) AS user_id",
        f"string(pmod(xxhash64(id, 2), {n_books})) AS isbn",
        "1 + pmod(xxhash64(id, 3), 10) AS rating",
    )


def build_large_block() -> tuple[pa.Table, np.ndarray]:
    """Build a block of 110,000 ratings for 2,001 IDs, plus weights for 2,001 partner IDs."""
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 10_000, *[50] * 2000])
    list_values = {
        "partners": rng.integers(2001, size=110_000),
        "ratings": rng.random(110_000),
    }
    columns = {"id": np.arange(2001), "shards": [1] * 2001, "routes": [[0]] * 2001}
    for name, values in list_values.items():
        columns[name] = columns[f"test_{name}"] = pa.ListArray.from_arrays(
            offsets, values
        )
    return pa.table(columns), rng.normal(size=(2001, 101)).astype(np.float32)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_vectors_sent(func) -> int:
    """Count the weight vectors sent to blocks while ``func`` runs."""
    counts = []
    original_combine_tiles = blocks.combine_tiles

    def combine_tiles_spy(block_df, weights_df, *args):
        counts.append(weights_df.count())
        return original_combine_tiles(block_df, weights_df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "combine_tiles", combine_tiles_spy)
        func()
    return sum(counts)


def test_more_ratings_for_same_ids_do_not_increase_block_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    ratings = generate_random_ratings(spark, 250_000 * cores, 3000, 3000)
    assert blocks.RatingBlocks(ratings).n_blocks == cores
    monkeypatch.setattr(blocks, "block_bytes", lambda _: 4 << 20)
    assert blocks.RatingBlocks(ratings).n_blocks > 3 * cores


def test_predict_block_does_not_allocate_vector_per_rating():
    block, weights = build_large_block()
    weights_table = pa.table(
        {"id": block["id"], "partner": block["id"], "weights": to_vectors(weights)}
    )
    scored, peak_bytes = measure_peak_memory(
        lambda: blocks._predict_block(block, weights_table, 0.5)
    )
    id_weights, partner_weights = weights[
        [-1, block["partners"][-1].as_py()[-1]]
    ].astype(float)
    expected = (
        0.5 + id_weights[0] + partner_weights[0] + id_weights[1:] @ partner_weights[1:]
    )
    assert scored["score"][-1].as_py() == pytest.approx(expected)
    assert len(scored) == 220_000 and peak_bytes < 25e6


def test_bias_only_model_needs_fewer_blocks_than_factor_model(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    ratings = generate_random_ratings(spark, 5000 * cores, 5000, 5000)
    monkeypatch.setattr(blocks, "block_bytes", lambda _: 1 << 20)
    assert blocks.RatingBlocks(ratings, weight_bytes=8).n_blocks == cores
    assert blocks.RatingBlocks(ratings).n_blocks > cores


def test_blocks_at_task_memory_limit_get_separate_partitions(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(blocks, "block_bytes", lambda _: 100_000)
    ratings = generate_random_ratings(spark, 1200 * cores, 120 * cores, 120 * cores)
    user_side = blocks.RatingBlocks(ratings).side("user_id")
    tile_partitions = (
        user_side.rows.select("tile", spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert (
        len({row.task for row in tile_partitions}) == len(tile_partitions) > 4 * cores
    )
