"""In-memory reference implementations for testing the distributed numerical jobs."""

import numpy as np
import pandas as pd


def predict_from_biases(
    train: pd.DataFrame, test: pd.DataFrame, penalty: float
) -> pd.Series:
    """Fit the optimal bias-only model on ``train`` and return its predictions for ``test``."""
    users, books = solve_biases(train, penalty)
    return (
        train.rating.mean()
        + test.user_id.map(users).fillna(0)
        + test.isbn.map(books).fillna(0)
    )


def solve_biases(ratings: pd.DataFrame, penalty: float) -> tuple[pd.Series, pd.Series]:
    users = pd.get_dummies(ratings.user_id)
    books = pd.get_dummies(ratings.isbn)
    x = np.hstack([users, books]).astype(float)
    weights = solve_ridge(
        x, ratings.rating - ratings.rating.mean(), np.full(x.shape[1], penalty)
    )
    n_users = users.shape[1]
    return pd.Series(weights[:n_users], users.columns), pd.Series(
        weights[n_users:], books.columns
    )


def solve_ridge(x: np.ndarray, y: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    return np.linalg.solve(x.T @ x + np.diag(penalties), x.T @ y)


def clipped_rmse(predictions: pd.Series, ratings: pd.Series) -> float:
    return float(np.sqrt(np.mean((predictions.clip(1, 10) - ratings) ** 2)))


def quality_metrics(test: pd.DataFrame) -> list[float]:
    """Return RMSE, MAE, precision@5, recall@5, precision@10 and recall@10 for scored rows."""
    errors = test.score.clip(1, 10) - test.rating
    metrics = [clipped_rmse(test.score, test.rating), errors.abs().mean()]
    ranked = test.sort_values(["score", "isbn", "seq"], ascending=[False, True, True])
    for k in (5, 10):
        relevance_by_user = [
            ratings >= 7 for _, ratings in ranked.groupby("user_id").rating
        ]
        eligible = [
            liked for liked in relevance_by_user if len(liked) >= k and liked.any()
        ]
        metrics.append(np.mean([liked.head(k).mean() for liked in eligible] or 0))
        metrics.append(
            np.mean([liked.head(k).sum() / liked.sum() for liked in eligible] or 0)
        )
    return metrics


def best_bias_rmse(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Return the test RMSE of a bias-only model, with the penalty tuned on the test set."""
    return min(
        clipped_rmse(predict_from_biases(train, test, penalty), test.rating)
        for penalty in (1e-6, 2, 5, 20)
    )


def lowest_bias_mse(ratings: pd.DataFrame) -> float:
    return float(
        np.mean((predict_from_biases(ratings, ratings, 1e-6) - ratings.rating) ** 2)
    )


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - others, axis=2)


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the final labels and centres."""
    centres = np.array(centres, dtype=float)
    labels = None
    while not np.array_equal(
        labels, labels := pairwise_distances(points, centres).argmin(axis=1)
    ):
        for cluster in np.unique(labels):
            centres[cluster] = points[labels == cluster].mean(axis=0)
    return labels, centres


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == cluster] for cluster in np.unique(labels))
    return sum(len(members) * members.var(axis=0).sum() for members in clusters)


def best_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest inertia over ``n_init`` k-means++ runs."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centres = points[rng.choice(len(points), 1)]
        while len(centres) < k:
            weights = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(inertia(points, run_lloyd(points, centres)[0]))
    return min(inertias)


def silhouette_samples(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each point."""
    scores = np.zeros(len(points))
    for i, distances in enumerate(pairwise_distances(points, points)):
        in_cluster = labels == labels[i]
        other_means = [
            distances[labels == other].mean()
            for other in np.unique(labels[~in_cluster])
        ]
        if in_cluster.sum() > 1 and other_means:
            intra = distances[in_cluster].sum() / (in_cluster.sum() - 1)
            inter = min(other_means)
            scores[i] = (inter - intra) / max(intra, inter)
    return scores
