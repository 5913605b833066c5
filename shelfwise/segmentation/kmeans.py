"""K-means for many values of k and many initializations at once.

Choosing the number of segments takes 9 values of k times 10 initializations. MLlib would scan the
points for every iteration of each of those 90 fits. Here all fits share one scan per iteration.
They are initialized with centroids fitted to a few hundred weighted candidates, so they converge in
few iterations.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, sqrt, xxhash64

from shelfwise.functions.centres import fit_centres, squared_distances, weighted_sums
from shelfwise.functions.vectors import stack_columns
from shelfwise.segmentation.features import Z_SCORE_COLUMNS
from shelfwise.segmentation.seeding import sample_weighted_candidates

Centroids = Sequence[Sequence[float]] | np.ndarray

MAX_ITERATIONS = 300
_TOLERANCE = 1e-4
_TRIALS_PER_INIT = 3
_SUM_COLUMNS = ("weight", "square", *Z_SCORE_COLUMNS)


@dataclass(frozen=True)
class Clustering:
    """The centroid, reader count and inertia (sum of squared distances) of each cluster.

    The membership ``checksums`` detect whether any point changed cluster, without storing labels.
    """

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    checksums: np.ndarray

    @property
    def n_users(self) -> int:
        return int(self.sizes.sum())

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())


def nearest_cluster(centroids: Centroids) -> Column:
    """Return a struct of each row's nearest ``cluster`` and its squared distance, ``square``."""
    struct_exprs = []
    for cluster_id, centroid in enumerate(centroids):
        offsets = [
            f"({name} - {float(value)!r}D)"
            for name, value in zip(Z_SCORE_COLUMNS, centroid)
        ]
        sq_distance = " + ".join(f"{offset} * {offset}" for offset in offsets)
        struct_exprs.append(f"struct({sq_distance} AS square, {cluster_id} AS cluster)")
    return expr(f"array_min(array({', '.join(struct_exprs)}))")


def assign_clusters(readers: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's ``cluster`` id and ``distance``. Ties go to the lowest id."""
    nearest = nearest_cluster(centroids)
    return readers.withColumns(
        {"cluster": nearest["cluster"], "distance": sqrt(nearest["square"])}
    )


def fit_kmeans(
    points: DataFrame, k_values: Iterable[int], starts: int = 10, seed: int = 42
) -> dict[int, Clustering]:
    """Return the best of ``starts`` fits for each feasible k over ``deduplicate_points`` output."""
    k_values = list(k_values)
    candidates, weights = sample_weighted_candidates(points, max(k_values), seed)
    inits = [
        _init_centroids(candidates, weights, k, np.random.default_rng([seed, k, start]))
        for k in k_values
        if k <= len(candidates)
        for start in range(starts)
    ]
    unique_inits = {centroids.tobytes(): centroids for centroids in inits}

    best_by_k: dict[int, Clustering] = {}
    fits = run_lloyd_iterations(points, list(unique_inits.values()), _TOLERANCE)
    for fit in sorted(
        fits, key=lambda fit: (len(fit.sizes), not fit.sizes.all(), fit.inertia)
    ):
        best_by_k.setdefault(len(fit.sizes), fit)
    return best_by_k


def _init_centroids(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best of a few fits to the candidates, sorted so equal solutions deduplicate."""
    trials = (fit_centres(candidates, weights, k, rng) for _ in range(_TRIALS_PER_INIT))
    centroids = min(
        trials,
        key=lambda trial: squared_distances(trial, candidates).min(axis=0) @ weights,
    )
    return centroids[np.lexsort(centroids.T[::-1])]


def run_lloyd_iterations(
    points: DataFrame,
    starts: Sequence[Centroids],
    tolerance: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm over ``deduplicate_points`` output from each set of initial centroids.

    A fit converges when no point changes cluster, or when the centroid update reduces its inertia
    by less than the relative ``tolerance``. The centroid of an empty cluster is left unchanged.
    """
    hashed_points = points.select(
        *Z_SCORE_COLUMNS, "weight", xxhash64(*Z_SCORE_COLUMNS).alias("tag")
    )
    active_fits = {
        fit_id: np.array(centroids, dtype=float)
        for fit_id, centroids in enumerate(starts)
    }
    results: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        if not active_fits:
            break
        totals = _compute_cluster_totals(hashed_points, active_fits)
        for fit_id, centroids in list(active_fits.items()):
            previous = results.get(fit_id)
            updated = _update_centroids(
                centroids, totals.filter(pc.field("fit") == fit_id)
            )
            results[fit_id], active_fits[fit_id] = updated, updated.centres
            labels_unchanged = previous is not None and np.array_equal(
                previous.checksums, updated.checksums
            )
            improvement = updated.sizes @ np.sum(
                (updated.centres - centroids) ** 2, axis=1
            )
            if labels_unchanged or improvement < tolerance * updated.inertia:
                del active_fits[fit_id]
    return [results[fit_id] for fit_id in range(len(starts))]


def _compute_cluster_totals(
    hashed_points: DataFrame, fits: dict[int, np.ndarray]
) -> pa.Table:
    """Aggregate the points assigned to each ``fit`` and ``cluster``, in one scan for all fits."""

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = (
                _compute_batch_totals(batch, fit_id, centroids)
                for fit_id, centroids in fits.items()
            )
            yield from pa.concat_tables(totals).combine_chunks().to_batches()

    schema = "fit bigint, cluster bigint, tag bigint, " + ", ".join(
        f"{s} double" for s in _SUM_COLUMNS
    )
    return (
        hashed_points.mapInArrow(compute_partial_totals, schema)
        .groupBy("fit", "cluster")
        .agg(
            bit_xor("tag").alias("tag"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
        .toArrow()
    )


def _compute_batch_totals(
    batch: pa.RecordBatch, fit_id: int, centroids: np.ndarray
) -> pa.Table:
    """Return each cluster's checksum, weight, and weighted sums of squared distances and offsets."""
    points = stack_columns(batch, Z_SCORE_COLUMNS)
    k = len(centroids)
    # Sum term by term, as in ``nearest_cluster``: a matrix product would break exact ties arbitrarily.
    sq_distances = sum(
        (points[:, [dim]] - centroids[:, dim]) ** 2
        for dim in range(len(Z_SCORE_COLUMNS))
    )
    labels = sq_distances.argmin(axis=1)
    offsets = points - centroids[labels]
    values = np.column_stack(
        [np.ones(len(points)), np.sum(offsets**2, axis=1), offsets]
    )
    sums = weighted_sums(values, batch["weight"].to_numpy(), labels, k)
    checksums = np.zeros(k, np.int64)
    np.bitwise_xor.at(checksums, labels, batch["tag"].to_numpy())
    columns = [np.full(k, fit_id), np.arange(k), checksums, *sums.T]
    return pa.table(columns, ["fit", "cluster", "tag", *_SUM_COLUMNS])


def _update_centroids(centroids: np.ndarray, totals: pa.Table) -> Clustering:
    """Return the clustering with each centroid updated to the weighted mean of its points."""
    sums = np.zeros((len(centroids), len(_SUM_COLUMNS)))
    checksums = np.zeros(len(centroids), np.int64)
    cluster_ids = totals["cluster"].to_numpy()
    sums[cluster_ids], checksums[cluster_ids] = (
        stack_columns(totals, _SUM_COLUMNS),
        totals["tag"].to_numpy(),
    )
    sizes = sums[:, 0]
    sq_distance_sums = sums[:, 1]
    offset_sums = sums[:, 2:]
    shifts = offset_sums / np.maximum(sizes, 1)[:, None]
    inertias = np.maximum(sq_distance_sums - sizes * np.sum(shifts**2, axis=1), 0.0)
    return Clustering(centroids + shifts, sizes.astype(np.int64), inertias, checksums)
