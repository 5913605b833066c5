"""K-means helpers: distance computation and centre initialization from a small weighted sample."""

import numpy as np

_MAX_DISTANCES_PER_BATCH = 1 << 22


def distance_factors(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return augmented matrices such that ``left @ right.T`` gives pairwise squared distances."""
    ones = np.ones(max(len(points), len(others)))
    left = np.column_stack(
        [-2 * points, np.sum(points**2, axis=1), ones[: len(points)]]
    )
    return left, np.column_stack(
        [others, ones[: len(others)], np.sum(others**2, axis=1)]
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the ``points`` by ``others`` squared distance matrix with a single matrix product."""
    left, right = distance_factors(points, others)
    sq_distances = left @ right.T
    return np.abs(sq_distances, out=sq_distances)


def assign_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    sq_norms = np.sum(centres**2, axis=1)
    doubled = 2 * centres.T
    batches = np.array_split(
        points, 1 + len(points) * len(centres) // _MAX_DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [(sq_norms - batch @ doubled).argmin(axis=1) for batch in batches]
    )


def weighted_sums(
    values: np.ndarray, weights: np.ndarray, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Compute the weighted sum of the rows of ``values``, grouped by label."""
    return np.column_stack(
        [np.bincount(labels, weights * column, n_labels) for column in values.T]
    )


def fit_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_iterations: int = 100,
) -> np.ndarray:
    """Fit centres with greedy k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd's algorithm."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = squared_distances(points[centre_indices], points)[0]
    while len(centre_indices) < k:
        scores = weights * min_distances + np.finfo(float).tiny
        candidates = rng.choice(
            len(points), size=2 + int(np.log(k)), p=scores / scores.sum()
        )
        new_distances = np.minimum(
            min_distances, squared_distances(points[candidates], points)
        )
        best = (new_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_distances = new_distances[best]

    centres, labels = points[centre_indices], None
    for _ in range(max_iterations):
        labels, previous_labels = assign_nearest_centre(points, centres), labels
        if np.array_equal(labels, previous_labels):
            break
        sizes = np.bincount(labels, weights, k)[:, None]
        np.divide(
            weighted_sums(points, weights, labels, k),
            sizes,
            out=centres,
            where=sizes > 0,
        )
    return centres
