"""Queries that use the model stored in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from shelfwise.operators.catalog import with_details
from shelfwise.operators.cleaning import filter_ratings_with_ids
from shelfwise.operators.indexing import id_coverage
from shelfwise.operators.popularity import popularity_scores
from shelfwise.operators.profiling import count_ratings_by
from shelfwise.plans.recommender import recommend_to_reader
from shelfwise.queries.inputs import read_core_ratings, read_explicit_ratings
from shelfwise.queries.outputs import output_path
from shelfwise.recommender import evaluation, serving, similarity
from shelfwise.recommender import model as models
from shelfwise.recommender.backtest import backtest
from shelfwise.recommender.fold_in import fold_in_users
from shelfwise.recommender.retrieval import Recommender
from shelfwise.recommender.shortlists import recommend_from_shortlists
from shelfwise.scratch import materialize
from shelfwise.sources.csv_files import publish_report
from shelfwise.sources.publishing import publish_table
from shelfwise.sources.tables import read_table, repartition_small_scan


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then summarize all parameters of the reloaded copy."""
    path = output_path(spark, data_dir, "save_model")
    models.save_model(models.read_model(spark, data_dir), path)
    return models.load_model(spark, path).parameter_summary()


def mapping_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core ratings whose user or book is missing from the model."""
    factor_dfs = [
        read_table(spark, data_dir, name) for name in ("user_factors", "book_factors")
    ]
    return id_coverage(read_core_ratings(spark, data_dir), *factor_dfs)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every row of the ratings table with a non-null user ID and ISBN."""
    pairs_df = filter_ratings_with_ids(read_table(spark, data_dir, "ratings")).drop(
        "rating"
    )
    return models.read_model(spark, data_dir).score(
        repartition_small_scan(pairs_df, "seq")
    )


def rank_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten core ratings by predicted score."""
    ranked_df = evaluation.rank_by_score(_score_core_ratings(spark, data_dir))
    return ranked_df.select("user_id", "rank", "seq", "isbn", "rating", "score")


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and MAE on the core ratings."""
    return evaluation.compute_rating_errors(_score_core_ratings(spark, data_dir))


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user precision@k and recall@k on the core ratings."""
    return evaluation.compute_ranking_metrics(
        materialize(_score_core_ratings(spark, data_dir))
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model's RMSE, MAE, and precision and recall at 5 and 10 on the core ratings."""
    metrics_df = evaluation.compute_quality_metrics(
        _score_core_ratings(spark, data_dir)
    )
    publish_report(metrics_df, output_path(spark, data_dir, "metrics_report"))
    return metrics_df


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model against the popularity baseline on each user's latest core ratings."""
    return backtest(
        models.read_model(spark, data_dir),
        materialize(read_core_ratings(spark, data_dir)),
    )


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each book in the model, by cosine similarity."""
    return similarity.find_similar_books(read_table(spark, data_dir, "book_factors"))


def recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unseen books, with book details, to the model's most active user."""
    ratings_df = read_table(spark, data_dir, "ratings")
    books_df = read_table(spark, data_dir, "books")
    model = models.read_model(spark, data_dir)
    rating_counts_df = count_ratings_by(read_core_ratings(spark, data_dir), "user_id")
    known_users_df = model.users.select("user_id").join(
        rating_counts_df, "user_id", "left"
    )
    top_user = known_users_df.orderBy(desc_nulls_last("n_ratings"), "user_id").first()
    if top_user is None:
        return with_details(Recommender(model, ratings_df).for_all(), books_df)
    output_dir = output_path(spark, data_dir, "recommend_for_user")
    return recommend_to_reader(
        data_dir, ratings_df, books_df, top_user.user_id, output_dir
    )


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top unseen books per request, with details, and publish requests from unknown users."""
    model = models.read_model(spark, data_dir)
    requests_df = serving.deduplicate_requests(
        read_table(spark, data_dir, "rec_requests")
    )
    unknown_user_requests_df = serving.filter_unknown_user_requests(requests_df, model)
    publish_table(
        unknown_user_requests_df, output_path(spark, data_dir, "recommend_for_requests")
    )
    recs_df = serving.serve_requests(
        requests_df, Recommender(model, read_core_ratings(spark, data_dir))
    )
    return with_details(recs_df, read_table(spark, data_dir, "books"))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests from the model, falling back to popularity for cold-start users."""
    return serving.serve_with_fallback(
        serving.deduplicate_requests(read_table(spark, data_dir, "rec_requests")),
        Recommender(
            models.read_model(spark, data_dir), read_explicit_ratings(spark, data_dir)
        ),
        popularity_scores(read_core_ratings(spark, data_dir)),
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact top ten unseen books for every user in the model."""
    return Recommender(
        models.read_model(spark, data_dir), read_core_ratings(spark, data_dir)
    ).for_all()


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten unseen books for every known user by scoring only a candidate shortlist."""
    model = models.read_model(spark, data_dir)
    return recommend_from_shortlists(model, read_core_ratings(spark, data_dir))


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold new users into the model, save the updated model and return a report on their fit."""
    ratings_df = read_table(spark, data_dir, "ratings")
    fold_in_result = fold_in_users(models.read_model(spark, data_dir), ratings_df)
    models.save_model(
        fold_in_result.model, output_path(spark, data_dir, "fold_in_new_users")
    )
    return fold_in_result.report


def _score_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.read_model(spark, data_dir).score(read_core_ratings(spark, data_dir))
