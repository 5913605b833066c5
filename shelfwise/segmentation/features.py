"""Compute three rating features per reader and standardize them into points for clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    xxhash64,
)

from shelfwise.operators.tiles import choose_num_blocks
from shelfwise.scratch import checkpoint, materialize

FEATURES = ("n_rated", "avg_rating", "rating_std")
Z_SCORE_COLUMNS = ("z_rated", "z_avg", "z_std")
MIN_RATED = 5

# Floating-point sums depend on row order, so readers with identical ratings can differ slightly.
_STDDEV_EPSILON = 1e-12
_POINT_DECIMALS = 11
_POINTS_PER_TASK = 1_000_000
_FEWEST_POINTS = 1_000


def compute_reader_features(ratings: DataFrame) -> DataFrame:
    """Compute each reader's rating count, mean and stddev, including zeros. Supports streaming."""
    return (
        ratings.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("isbn").alias("n_rated"),
            avg("rating").alias("avg_rating"),
            stddev_samp("rating").alias("rating_std"),
        )
    )


def filter_eligible_readers(
    features: DataFrame, min_rated: int = MIN_RATED
) -> DataFrame:
    """Keep readers with enough ratings to be segmented, filling a null ``rating_std`` with 0."""
    is_eligible = (col("n_rated") >= min_rated) & col("avg_rating").isNotNull()
    return features.filter(is_eligible).fillna({"rating_std": 0.0})


def standardize(features: DataFrame) -> DataFrame:
    """Add each feature's z-score using the population stddev, or 0 if the feature is constant."""
    features = materialize(features)
    return features.withColumns(build_z_score_exprs(features))


def build_z_score_exprs(features: DataFrame) -> dict[str, Column]:
    """Map each z-score column name to its expression, using the mean and stddev of ``features``."""
    moments = features.agg(*[struct(avg(name), stddev_pop(name)) for name in FEATURES])
    z_scores = (
        _z_score(name, *stats) for name, stats in zip(FEATURES, moments.first())
    )
    return dict(zip(Z_SCORE_COLUMNS, z_scores))


def _z_score(name: str, mean: float | None, stddev: float | None) -> Column:
    if mean is None or stddev <= _STDDEV_EPSILON * max(1.0, abs(mean)):
        return lit(0.0)
    return (col(name) - mean) / stddev


def build_reader_points(ratings: DataFrame, min_rated: int = MIN_RATED) -> DataFrame:
    """Return every eligible reader with their features and z-scores."""
    return standardize(
        filter_eligible_readers(compute_reader_features(ratings), min_rated)
    )


def deduplicate_points(readers: DataFrame) -> DataFrame:
    """Return the distinct points with their reader count as ``weight``, checkpointed for reuse.

    Most readers have a few ratings on a small scale, so the number of distinct points grows far
    more slowly than the number of readers.
    """
    n_partitions = choose_num_blocks(
        readers.sparkSession, readers.count(), _POINTS_PER_TASK, _FEWEST_POINTS
    )
    rounded_cols = [
        F.round(name, _POINT_DECIMALS).alias(name) for name in Z_SCORE_COLUMNS
    ]
    points = readers.groupBy(*rounded_cols).agg(count("*").alias("weight"))
    return checkpoint(points.repartition(n_partitions, xxhash64(*Z_SCORE_COLUMNS)))


def aggregate_by_grid_cell(
    points: DataFrame, cell_width: float, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate weighted points by grid cell: mean point, ``weight``, ``variance``, ``n_points``.

    Cells are ``cell_width`` wide near the origin and widen further out, where readers are sparse.
    """
    weight = col("weight")
    cell_keys = [
        floor(asinh(name) / cell_width).alias(f"{name}_cell")
        for name in Z_SCORE_COLUMNS
    ]
    means = [F.sum(weight * col(name)) / F.sum(weight) for name in Z_SCORE_COLUMNS]
    mean_square = F.sum(
        weight * sum(col(name) ** 2 for name in Z_SCORE_COLUMNS)
    ) / F.sum(weight)
    cells = points.groupBy(*within, *cell_keys).agg(
        *[mean.alias(name) for mean, name in zip(means, Z_SCORE_COLUMNS)],
        F.sum(weight).alias("weight"),
        greatest(mean_square - sum(mean**2 for mean in means), lit(0.0)).alias(
            "variance"
        ),
        count("*").alias("n_points"),
    )
    return cells.select(*within, *Z_SCORE_COLUMNS, "weight", "variance", "n_points")
