"""Evaluation metrics. The input is rating rows with a ``score`` column, from any model."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    isnan,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfwise.operators.joins import lookup_join, materialize_unless_small
from shelfwise.operators.popularity import popularity_scores
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.scratch import materialize
from shelfwise.session import run_concurrently, create_local_df

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
RELEVANCE_THRESHOLD = 7.0
CUTOFFS = (5, 10)


def _clipped_error() -> Column:
    """Return the error of the score after clipping it to the rating scale, preserving NaN.

    Spark orders NaN above all numbers, so it would otherwise be clipped to the highest rating.
    """
    clipped = least(greatest("score", lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return when(isnan("score"), col("score")).otherwise(clipped) - col("rating")


def compute_rating_errors(scored: DataFrame) -> DataFrame:
    """Return one row with RMSE and MAE, after clipping the scores to the rating scale."""
    error = _clipped_error()
    return scored.agg(
        count("*").alias("n_rows"),
        sqrt(avg(error**2)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    )


def compute_holdout_errors(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute unclipped MSE on train rows, and clipped RMSE and MAE on ``held_out`` rows."""
    held_out = col("held_out")
    test_error = when(held_out, _clipped_error())
    return scored.groupBy(*group_cols).agg(
        count_if(~held_out).alias("train_rows"),
        count_if(held_out).alias("test_rows"),
        avg(when(~held_out, (col("score") - col("rating")) ** 2)).alias("train_mse"),
        sqrt(avg(test_error**2)).alias("test_rmse"),
        avg(F.abs(test_error)).alias("test_mae"),
    )


def compute_error_sums(scored: pa.Table) -> np.ndarray:
    """Compute one task's row counts and partial error sums for ``errors_from_sums``."""
    held_out, score, rating = (
        scored[name].to_numpy() for name in ("held_out", "score", "rating")
    )
    train = score[~held_out] - rating[~held_out]
    test = score[held_out].clip(LOWEST_RATING, HIGHEST_RATING) - rating[held_out]
    return np.array(
        [len(train), len(test), train @ train, test @ test, np.abs(test).sum()]
    )


def errors_from_sums(sums: DataFrame) -> DataFrame:
    """Aggregate the partial sums in ``errors`` into the metrics of ``compute_holdout_errors``."""
    n_train, n_test, train_sse, test_sse, test_sae = (
        F.sum(col("errors")[i]) for i in range(5)
    )
    return sums.agg(
        zeroifnull(n_train).cast("long").alias("train_rows"),
        zeroifnull(n_test).cast("long").alias("test_rows"),
        try_divide(train_sse, n_train).alias("train_mse"),
        sqrt(try_divide(test_sse, n_test)).alias("test_rmse"),
        try_divide(test_sae, n_test).alias("test_mae"),
    )


def rank_by_score(scored: DataFrame, n: int = 10) -> DataFrame:
    """Return each reader's top ``n`` rows by score, with their rank."""
    return top_n_per_group(scored, "user_id", [desc("score"), "isbn", "seq"], n)


def compute_ranking_metrics(
    scored: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute per-reader precision and recall at each cutoff ``k``, ranking only their own rows.

    Ratings of at least ``threshold`` are relevant. Readers with fewer than ``k`` rows or with no
    relevant ratings are omitted for that ``k``.
    """
    is_relevant = col("rating") >= threshold
    rank = col("rank")
    k = col("k")
    totals = scored.groupBy("user_id").agg(
        count("*").alias("n_test"), count_if(is_relevant).alias("n_relevant")
    )
    hits_by_cutoff = [
        struct(
            lit(cutoff).alias("k"),
            count_if(is_relevant & (rank <= cutoff)).alias("hits"),
        )
        for cutoff in cutoffs
    ]
    top_ranked = rank_by_score(scored, max(cutoffs))
    hits = top_ranked.groupBy("user_id").agg(array(*hits_by_cutoff).alias("by_cutoff"))
    return (
        totals.join(hits, "user_id")
        .select("user_id", "n_test", "n_relevant", inline("by_cutoff"))
        .filter("n_test >= k AND n_relevant > 0")
        .select("user_id", k, "n_test", "n_relevant", "hits")
        .withColumn("precision_at_k", col("hits") / k)
        .withColumn("recall_at_k", col("hits") / col("n_relevant"))
    )


def compute_mean_ranking_metrics(
    scored: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return the eligible reader count and mean precision and recall (0 if none) per cutoff."""

    def compute_means_at_k(cutoff: int) -> Column:
        matches_cutoff = col("k") == cutoff
        return struct(
            lit(cutoff).alias("k"),
            count_if(matches_cutoff).alias("n_users"),
            *[
                zeroifnull(avg(when(matches_cutoff, col(name)))).alias(name)
                for name in ("precision_at_k", "recall_at_k")
            ],
        )

    per_user = compute_ranking_metrics(scored, cutoffs, threshold)
    return per_user.agg(array(*map(compute_means_at_k, cutoffs)).alias("means")).select(
        inline("means")
    )


def compute_quality_metrics(scored: DataFrame) -> DataFrame:
    """Return RMSE, MAE, and precision and recall at 5 and 10, as ``metric`` and ``value`` rows."""
    spark = scored.sparkSession
    scored = materialize(scored.select("seq", "user_id", "isbn", "rating", "score"))
    errors, ranking_metrics = run_concurrently(
        spark,
        compute_rating_errors(scored).first,
        compute_mean_ranking_metrics(scored).collect,
    )
    metrics = [("RMSE", errors.rmse), ("MAE", errors.mae)]
    for row in ranking_metrics:
        metrics.append((f"Precision@{row.k}", row.precision_at_k))
        metrics.append((f"Recall@{row.k}", row.recall_at_k))
    return create_local_df(spark, metrics, "metric string, value double").coalesce(1)


def score_by_popularity(test: DataFrame, train: DataFrame) -> DataFrame:
    """Score ``test`` by book popularity in ``train`` as a baseline. Rarely rated books score 0."""
    scores = popularity_scores(train).selectExpr("isbn", "popularity_score AS score")
    return lookup_join(test, materialize_unless_small(scores), "isbn").fillna(
        {"score": 0.0}
    )
