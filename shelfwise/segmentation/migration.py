"""Track how new ratings move readers between segments, with the centroids held fixed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, zeroifnull

from shelfwise.scratch import materialize
from shelfwise.segmentation.features import (
    filter_eligible_readers,
    compute_reader_features,
    build_z_score_exprs,
)
from shelfwise.segmentation.kmeans import Centroids, nearest_cluster
from shelfwise.sources.schemas import RATING_FIELDS


def compute_segment_migration(
    ratings: DataFrame, new_ratings: DataFrame, centroids: Centroids
) -> DataFrame:
    """Return ``n_delivered``, ``cluster_before`` and ``cluster_after`` for each eligible reader.

    The output covers readers who are eligible once ``new_ratings`` are added. Both assignments use
    the z-score statistics of the previously eligible readers; if there were none, the result is
    empty. ``cluster_before`` is null for a newly eligible reader.
    """
    before_df = materialize(filter_eligible_readers(compute_reader_features(ratings)))
    all_ratings = ratings.select(*RATING_FIELDS).union(
        new_ratings.select(*RATING_FIELDS)
    )
    after_df = filter_eligible_readers(compute_reader_features(all_ratings)).filter(
        lit(not before_df.isEmpty())
    )
    z_score_exprs = build_z_score_exprs(before_df)

    def assign_clusters(readers: DataFrame, output_col: str) -> DataFrame:
        return readers.withColumns(z_score_exprs).select(
            "user_id", nearest_cluster(centroids)["cluster"].alias(output_col)
        )

    n_delivered = zeroifnull("count").alias("n_delivered")
    return (
        assign_clusters(after_df, "cluster_after")
        .join(new_ratings.groupBy("user_id").count(), "user_id", "left")
        .join(assign_clusters(before_df, "cluster_before"), "user_id", "left")
        .select("user_id", n_delivered, "cluster_before", "cluster_after")
    )
