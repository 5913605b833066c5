"""Candidate centroids from k-means|| (Bahmani et al., 2012), shared across all k and restarts.

Each round samples points with probability proportional to their weight times their squared distance
to the nearest existing candidate. A final pass weights each candidate by the number of readers
nearest to it. Sampling depends only on the points and the seed, and uses the same method at every
data size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from shelfwise.functions.centres import assign_nearest_centre, weighted_sums
from shelfwise.functions.vectors import stack_columns
from shelfwise.segmentation.features import Z_SCORE_COLUMNS

_SAMPLING_ROUNDS = 2
_SAMPLES_PER_CLUSTER = 50
_CELL_SCHEMA = "cell bigint, weight double, " + ", ".join(
    f"{col_name} double" for col_name in Z_SCORE_COLUMNS
)


def sample_weighted_candidates(
    points: DataFrame, max_clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidates and return the mean and total weight of the points nearest to each."""
    candidates = np.empty((0, len(Z_SCORE_COLUMNS)))
    for round_idx in range(_SAMPLING_ROUNDS):
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        uniform = (
            shiftrightunsigned(
                xxhash64(lit(seed), lit(round_idx), *Z_SCORE_COLUMNS), 11
            )
            + 1
        ) / 2**53
        sample_key = try_divide(
            -log(uniform), col("weight") * _min_squared_distance(candidates)
        )
        sorted_df = points.select(sample_key.alias("wait"), *Z_SCORE_COLUMNS).orderBy(
            asc_nulls_last("wait"), *Z_SCORE_COLUMNS
        )
        sampled_rows = sorted_df.take(_SAMPLES_PER_CLUSTER * max_clusters)
        candidates = np.vstack(
            [candidates, *(row[1:] for row in sampled_rows if row.wait is not None)]
        )

    grouped_sums = points.mapInArrow(
        partial(_compute_cell_sums, candidates), _CELL_SCHEMA
    ).groupBy("cell")
    mean_exprs = [
        (F.sum(col_name) / F.sum("weight")).alias(col_name)
        for col_name in Z_SCORE_COLUMNS
    ]
    cell_stats = (
        grouped_sums.agg(F.sum("weight").alias("weight"), *mean_exprs)
        .toArrow()
        .sort_by("cell")
    )
    return stack_columns(cell_stats, Z_SCORE_COLUMNS), cell_stats["weight"].to_numpy()


def _min_squared_distance(candidates: np.ndarray) -> Column:
    """Return each point's squared distance to its nearest candidate, or 1 if there are none."""

    @arrow_udf("double")
    def squared_distance_udf(*coordinates: pa.Array) -> pa.Array:
        points = np.column_stack(coordinates)
        offsets = points - candidates[assign_nearest_centre(points, candidates)]
        return pa.array(np.sum(offsets**2, axis=1))

    return squared_distance_udf(*Z_SCORE_COLUMNS) if len(candidates) else lit(1)


def _compute_cell_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = stack_columns(batch, Z_SCORE_COLUMNS)
        cell_ids, labels = np.unique(
            assign_nearest_centre(points, centroids), return_inverse=True
        )
        values = np.column_stack([np.ones(len(points)), points])
        sums = weighted_sums(values, batch["weight"].to_numpy(), labels, len(cell_ids))
        yield pa.record_batch([cell_ids, *sums.T], ["cell", "weight", *Z_SCORE_COLUMNS])
