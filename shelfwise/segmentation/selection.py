"""Model selection: compare clusterings across values of k to choose the number of segments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.segmentation.kmeans import Clustering, nearest_cluster
from shelfwise.segmentation.silhouette import estimated_silhouettes, exact_silhouettes
from shelfwise.session import create_local_df

ELBOW_K_RANGE = range(2, 11)
SILHOUETTE_K_RANGE = range(2, 7)

# A k is an elbow candidate if its distance below the chord is at least this fraction of the maximum.
_ELBOW_THRESHOLD_RATIO = 0.9


def inertia_curve(spark: SparkSession, models: Mapping[int, Clustering]) -> DataFrame:
    """Return the inertia for each number of segments ``k``."""
    rows = [(k, model.n_users, model.inertia) for k, model in models.items()]
    return create_local_df(spark, rows, "k int, n_users bigint, inertia double")


def silhouette_curve(
    points: DataFrame, models: Mapping[int, Clustering], exact: bool = True
) -> DataFrame:
    """Return the inertia and mean ``silhouette`` for each ``k``.

    If ``exact`` is false, the last column is ``estimated_silhouette``, accurate to within 0.01.
    """
    silhouette_fn = exact_silhouettes if exact else estimated_silhouettes
    cluster_scores = (
        silhouette_fn(points, [model.centres for model in models.values()]).collect()
        if models
        else []
    )
    score_by_k = {row.k: row.overall for row in cluster_scores}
    rows = [
        (k, model.n_users, model.inertia, score_by_k[k]) for k, model in models.items()
    ]
    score_col = "silhouette" if exact else "estimated_silhouette"
    schema = f"k int, n_users bigint, inertia double, {score_col} double"
    return create_local_df(points.sparkSession, rows, schema)


def assign_clusters_per_k(
    readers: DataFrame, models: Mapping[int, Clustering]
) -> DataFrame:
    """Return each reader's cluster under every model, in columns named ``cluster_of_<k>``."""
    labels = [
        nearest_cluster(model.centres)["cluster"].alias(f"cluster_of_{k}")
        for k, model in models.items()
    ]
    return readers.select("user_id", *labels)


def select_best_k(curve: DataFrame) -> DataFrame:
    """Flag the ``k`` with the highest silhouette among a ``silhouette_curve``'s elbow candidates.

    ``sag`` is the distance of the inertia below the chord joining the curve's endpoints, as a
    fraction of the total decrease in inertia. Elbows are rarely sharp, so the silhouette score
    decides among the points furthest below the chord.
    """
    points = sorted(curve.collect())
    score_col = curve.columns[-1]
    chord_gaps = [0.0] * len(points)
    if len(points) > 2 and points[0].inertia > points[-1].inertia:
        first, last = points[0], points[-1]
        chord_gaps = [
            (first.inertia - point.inertia) / (first.inertia - last.inertia)
            - (point.k - first.k) / (last.k - first.k)
            for point in points
        ]
    elbow_points = [
        point
        for point, gap in zip(points, chord_gaps)
        if gap >= _ELBOW_THRESHOLD_RATIO * max(chord_gaps)
    ]
    best_point = max(elbow_points, key=lambda point: point[score_col], default=None)
    return create_local_df(
        curve.sparkSession,
        [
            (*point, gap, point in elbow_points, point is best_point)
            for point, gap in zip(points, chord_gaps)
        ],
        f"{curve.schema.toDDL()}, sag double, at_elbow boolean, is_chosen boolean",
    )
