"""Euclidean silhouette scores (Rousseeuw, 1987), measuring how well segments are separated.

MLlib's evaluator uses squared distances, which gives different scores. Unsquared distances require
the sum of distances from every point to each cluster. These sums are computed in tiles of bounded
size, reusing the same distances across clusterings, and point pairs are never materialized as rows.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
    try_divide,
    zeroifnull,
)

from shelfwise.functions.centres import distance_factors, squared_distances
from shelfwise.functions.vectors import stack_columns, to_matrix, to_vectors
from shelfwise.operators.joins import union_by_name
from shelfwise.operators.tiles import (
    hash_block_id,
    combine_tiles,
    choose_num_blocks,
    repartition_by_tile,
    tiles_in_column,
    tiles_in_row,
)
from shelfwise.scratch import materialize
from shelfwise.segmentation.features import Z_SCORE_COLUMNS, aggregate_by_grid_cell
from shelfwise.segmentation.kmeans import Centroids, nearest_cluster
from shelfwise.session import create_local_df

TILE_SIDE = 65_536
_MIN_POINTS_PER_BLOCK = 512
_DISTANCE_BATCH_SIZE = 1 << 18
_HOMOGENEOUS_CHUNK_SIZE = 256
_INITIAL_CELL_WIDTH = 0.125
_POINT_COLUMNS = (*Z_SCORE_COLUMNS, "weight", "slots")
_DISTANCE_SUMS_SCHEMA = "".join(f"{col_name} double, " for col_name in Z_SCORE_COLUMNS)
_DISTANCE_SUMS_SCHEMA += "weight bigint, slots array<int>, sums array<double>"
_RESULT_SCHEMA = "k int, cluster int, n_users bigint, silhouette double, overall double"


def exact_silhouettes(
    points: DataFrame, clusterings: Sequence[Centroids], tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each cluster's size and mean ``silhouette``, and its clustering's ``overall`` mean.

    ``clusterings`` are sets of centroids, each with a different ``k``. The cost is quadratic in the
    number of rows from ``deduplicate_points``; beyond a few million, use ``estimated_silhouettes``.
    """
    slot_index = _ClusterSlotIndex(points, clusterings)
    sums_df = _pairwise_distance_sums(slot_index.points, slot_index.count, tile_side)
    (silhouettes,) = slot_index.means(
        sums_df, slot_index.silhouette(col("sums"), col("sums"))
    )
    return slot_index.report(silhouettes)


def estimated_silhouettes(
    points: DataFrame, clusterings: Sequence[Centroids], tolerance: float = 0.01
) -> DataFrame:
    """Approximate ``exact_silhouettes`` in linear time, with an error of at most ``tolerance``.

    Distances are computed to grid cells instead of individual points. A point's mean distance to a
    cell's members is at least the distance d to their mean and at most sqrt(d^2 + their variance).
    This bounds every silhouette, and the grid is refined until the bounds are tight enough.
    """
    slot_index = _ClusterSlotIndex(points, clusterings)
    # Each cell appears twice as a target: the first half of the sums holds the lower distance
    # bounds, and the second half the upper bounds.
    upper_bound_slots = transform("slots", lambda slot: slot + slot_index.count)
    min_sums, max_sums = (
        F.slice("sums", start, slot_index.count) for start in (1, 1 + slot_index.count)
    )
    min_score = slot_index.silhouette(max_sums, min_sums)
    max_score = slot_index.silhouette(min_sums, max_sums)
    cell_width = _INITIAL_CELL_WIDTH
    while True:
        cells = materialize(
            aggregate_by_grid_cell(slot_index.points, cell_width, within=["slots"])
        )
        targets = [
            cells.withColumn("variance", lit(0.0)),
            cells.withColumn("slots", upper_bound_slots),
        ]
        sums_df = _distance_sums(
            slot_index.points, union_by_name(targets), 2 * slot_index.count, TILE_SIDE
        )
        lower_bounds, upper_bounds = slot_index.means(sums_df, min_score, max_score)
        if (
            np.all(upper_bounds - lower_bounds <= 2 * tolerance)
            or cells.filter("n_points > 1").isEmpty()
        ):
            return slot_index.report((lower_bounds + upper_bounds) / 2)
        cell_width /= 2


class _ClusterSlotIndex:
    """Assigns each cluster of each clustering a global index (*slot*), and each point its ``slots``."""

    def __init__(self, points: DataFrame, clusterings: Sequence[Centroids]):
        offsets = list(accumulate(map(len, clusterings), initial=0))
        self.count = offsets[-1]
        self._spans = [range(*bounds) for bounds in pairwise(offsets)]
        labels = [
            nearest_cluster(c)["cluster"] + offset
            for c, offset in zip(clusterings, offsets)
        ]
        self.points = points.withColumn("slots", array(*labels).cast("array<int>"))
        members = self.points.select(explode("slots").alias("slot"), "weight")
        size_by_slot = dict(members.groupBy("slot").sum("weight").collect())
        self._sizes = np.array(
            [size_by_slot.get(slot, 0) for slot in range(self.count)], np.int64
        )

    def silhouette(self, intra_sums: Column, inter_sums: Column) -> Column:
        """Compute a point's silhouette in its ``slot`` from its distance sums to every slot."""
        sizes, slot = lit(self._sizes), col("slot")
        intra_dist = try_divide(intra_sums[slot], sizes[slot] - 1)
        nearest_dist = array_min(
            transform("rivals", lambda other: inter_sums[other] / sizes[other])
        )
        return zeroifnull(
            try_divide(nearest_dist - intra_dist, greatest(intra_dist, nearest_dist))
        )

    def means(self, points: DataFrame, *silhouettes: Column) -> np.ndarray:
        """Return the per-slot mean of each ``silhouette`` expression, weighted by reader count."""
        other_slots = [
            (
                slot,
                [other for other in slot_range if other != slot and self._sizes[other]],
            )
            for slot_range in self._spans
            for slot in slot_range
        ]
        other_slots = create_local_df(
            points.sparkSession, other_slots, "slot int, rivals array<int>"
        )
        members = points.withColumn("slot", explode("slots")).join(
            broadcast(other_slots), "slot"
        )
        mean_exprs = [
            F.sum(col("weight") * score) / F.sum("weight") for score in silhouettes
        ]
        means = np.zeros((len(silhouettes), self.count))
        for slot, *values in members.groupBy("slot").agg(*mean_exprs).collect():
            means[:, slot] = values
        return means

    def report(self, silhouettes: np.ndarray) -> DataFrame:
        """Build the result DataFrame from one silhouette score per slot."""
        rows = []
        for slot_range in self._spans:
            sizes, means = self._sizes[slot_range], silhouettes[slot_range]
            overall = sizes @ means / max(sizes.sum(), 1)
            rows += [
                (len(slot_range), c, sizes[c], means[c], overall)
                for c in np.flatnonzero(sizes)
            ]
        return create_local_df(self.points.sparkSession, rows, _RESULT_SCHEMA)


def _pairwise_distance_sums(
    points: DataFrame, n_slots: int, tile_side: int
) -> DataFrame:
    """Compute ``_distance_sums`` among the points, using symmetry to process each block pair once."""
    n_points = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.isqrt(2 * n_cores), n_points // _MIN_POINTS_PER_BLOCK
    )
    n_blocks = max(1, math.ceil(n_points / tile_side), blocks_for_parallelism)
    block = hash_block_id(n_blocks, *Z_SCORE_COLUMNS)
    other_block = col("other")
    row = greatest(block, other_block)
    column = least(block, other_block)
    tile_id = (row * (row + 1) / 2 + column).cast("int")
    replicated_df = points.withColumn(
        "other", explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
    )
    lower_df, higher_df = (
        repartition_by_tile(
            replicated_df.filter(condition).select(
                tile_id.alias("tile"), *_POINT_COLUMNS
            ),
            n_blocks * (n_blocks + 1) // 2,
        )
        for condition in (block <= other_block, block > other_block)
    )
    sums_df = combine_tiles(
        lower_df,
        higher_df,
        lambda a, b: _symmetric_distance_sums(a, b, n_slots),
        _DISTANCE_SUMS_SCHEMA,
    )
    return sums_df if n_blocks == 1 else _merge_partial_sums(sums_df, n_slots)


def _distance_sums(
    points: DataFrame, targets: DataFrame, n_slots: int, tile_side: int
) -> DataFrame:
    """Add ``sums``: each point's weighted sum of distances to the targets in each slot."""
    n_row_blocks = choose_num_blocks(
        points.sparkSession, points.count(), tile_side, _MIN_POINTS_PER_BLOCK
    )
    n_col_blocks = max(1, math.ceil(targets.count() / tile_side))
    point_tiles = explode(
        tiles_in_row(hash_block_id(n_row_blocks, *Z_SCORE_COLUMNS), n_col_blocks)
    ).alias("tile")
    target_tiles = explode(
        tiles_in_column(
            hash_block_id(n_col_blocks, *Z_SCORE_COLUMNS), n_row_blocks, n_col_blocks
        )
    ).alias("tile")
    sums_df = combine_tiles(
        repartition_by_tile(
            points.select(point_tiles, *_POINT_COLUMNS), n_row_blocks * n_col_blocks
        ),
        repartition_by_tile(
            targets.select(target_tiles, *_POINT_COLUMNS, "variance"),
            n_row_blocks * n_col_blocks,
        ),
        lambda left, right: _one_way_distance_sums(left, right, n_slots),
        _DISTANCE_SUMS_SCHEMA,
    )
    return sums_df if n_col_blocks == 1 else _merge_partial_sums(sums_df, n_slots)


def _merge_partial_sums(partial_sums: DataFrame, n_slots: int) -> DataFrame:
    totals = array(*[F.sum(col("sums")[slot]) for slot in range(n_slots)])
    return partial_sums.groupBy(*_POINT_COLUMNS).agg(totals.alias("sums"))


def _slot_weights(points: pa.Table, n_slots: int) -> np.ndarray:
    weights = np.zeros((len(points), n_slots))
    np.put_along_axis(
        weights, to_matrix(points["slots"]), stack_columns(points, ["weight"]), 1
    )
    return weights


def _chunk_slices(start: int, stop: int) -> list[slice]:
    chunk_size = math.isqrt(_DISTANCE_BATCH_SIZE)
    return [
        slice(offset, min(offset + chunk_size, stop))
        for offset in range(start, stop, chunk_size)
    ]


def _distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    squared = squared_distances(points, targets)
    return np.sqrt(squared, out=squared)


def _one_way_distance_sums(
    points: pa.Table, targets: pa.Table, n_slots: int
) -> pa.Table:
    # A fourth coordinate, 0 for the points, adds each target's variance to its squared distances.
    point_coords = np.column_stack(
        [stack_columns(points, Z_SCORE_COLUMNS), np.zeros(len(points))]
    )
    target_coords = np.column_stack(
        [
            stack_columns(targets, Z_SCORE_COLUMNS),
            np.sqrt(targets["variance"].to_numpy()),
        ]
    )
    weights = _slot_weights(targets, n_slots)
    sums = np.zeros((len(point_coords), n_slots))
    for i, j in product(
        _chunk_slices(0, len(point_coords)), _chunk_slices(0, len(target_coords))
    ):
        sums[i] += _distances(point_coords[i], target_coords[j]) @ weights[j]
    return points.select(_POINT_COLUMNS).append_column("sums", to_vectors(sums))


def _symmetric_distance_sums(
    lower_block: pa.Table, higher_block: pa.Table, n_slots: int
) -> pa.Table:
    """Compute distance sums between two blocks, or within one block for a diagonal tile."""
    combined = pa.concat_tables(
        [_sort_by_slots(lower_block), _sort_by_slots(higher_block)]
    )
    slots = to_matrix(combined["slots"])
    tile_id = combined["tile"][0].as_py()
    left_chunks = _homogeneous_chunk_slices(slots, 0, len(lower_block))
    right_chunks = _homogeneous_chunk_slices(slots, len(lower_block), len(combined))
    if math.isqrt(8 * tile_id + 9) ** 2 == 8 * tile_id + 9:
        chunk_pairs = combinations_with_replacement(left_chunks, 2)
    else:
        chunk_pairs = product(left_chunks, right_chunks)
    points = stack_columns(combined, Z_SCORE_COLUMNS)
    weights = combined["weight"].to_numpy().astype(np.float64)
    left_factors, right_factors = distance_factors(points, points)
    # All points in a chunk have the same slots, so one sum can be reused for every clustering.
    slot_groups, group_ids = np.unique(slots, axis=0, return_inverse=True)
    sums = np.zeros((len(slot_groups), len(combined)))
    buffer = np.empty(_HOMOGENEOUS_CHUNK_SIZE**2)
    for i, j in chunk_pairs:
        shape = i.stop - i.start, j.stop - j.start
        distances = np.matmul(
            left_factors[i],
            right_factors[j].T,
            out=buffer[: math.prod(shape)].reshape(shape),
        )
        np.sqrt(np.abs(distances, out=distances), out=distances)
        sums[group_ids[j.start], i] += distances @ weights[j]
        if i != j:
            sums[group_ids[i.start], j] += weights[i] @ distances
    slot_mask = np.zeros((len(slot_groups), n_slots))
    np.put_along_axis(slot_mask, slot_groups, 1, axis=1)
    return combined.select(_POINT_COLUMNS).append_column(
        "sums", to_vectors(sums.T @ slot_mask)
    )


def _sort_by_slots(points: pa.Table) -> pa.Table:
    return (
        points.take(np.lexsort(to_matrix(points["slots"]).T)) if len(points) else points
    )


def _homogeneous_chunk_slices(slots: np.ndarray, start: int, stop: int) -> list[slice]:
    """Split points into chunks with equal slots, sized so a pair's distances fit in CPU cache."""
    boundaries = (
        start + 1 + np.flatnonzero(np.diff(slots[start:stop], axis=0).any(axis=1))
    )
    return [
        slice(offset, min(offset + _HOMOGENEOUS_CHUNK_SIZE, run_end))
        for run_start, run_end in pairwise([start, *boundaries.tolist(), stop])
        for offset in range(run_start, run_end, _HOMOGENEOUS_CHUNK_SIZE)
    ]
