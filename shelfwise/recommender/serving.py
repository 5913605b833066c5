"""Serve recommendation requests, given as rows of ``request_id``, ``user_id`` and ``top_n``.

Recommendations are computed once per user, and each request gets the first ``top_n`` of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, sequence, struct

from shelfwise.operators.joins import lookup_join, materialize_unless_small
from shelfwise.operators.popularity import popular_unseen
from shelfwise.recommender.model import FactorModel
from shelfwise.recommender.retrieval import DEFAULT_TOP_N, Recommender
from shelfwise.scratch import materialize
from shelfwise.session import run_concurrently


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate retried requests by ``request_id`` and fill in the default ``top_n``."""
    return requests.dropDuplicates(["request_id"]).fillna({"top_n": DEFAULT_TOP_N})


def filter_unknown_user_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return the requests whose ``user_id`` is null or unknown to the model."""
    return lookup_join(requests, model.users, "user_id", "anti")


def serve_requests(requests: DataFrame, recommender: Recommender) -> DataFrame:
    """Return the model's ranked books for each deduplicated request. Unknown users get no rows."""
    return _join_requests_by_rank(requests, recommender.for_readers(requests))


def serve_with_fallback(
    requests: DataFrame, recommender: Recommender, popularity: DataFrame
) -> DataFrame:
    """Serve known users from the model and the rest from ``popularity``, labelled by ``source``."""
    cold_start_requests = filter_unknown_user_requests(requests, recommender.model)
    model_recs, popular_recs = run_concurrently(
        requests.sparkSession,
        lambda: recommender.for_readers(requests),
        lambda: popular_unseen(cold_start_requests, popularity, recommender.seen),
    )
    recs = model_recs.selectExpr(
        "user_id", "'model' AS source", "rank", "isbn", "score"
    ).union(
        popular_recs.selectExpr(
            "user_id", "'popularity'", "rank", "isbn", "popularity_score"
        )
    )
    return _join_requests_by_rank(requests, recs)


def _join_requests_by_rank(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """Explode requests by rank and join on (user, rank), so cost scales with the output size."""
    # Struct keys make the joins null-safe: a null user matches the recommendations for null users.
    user_key = struct("user_id").alias("asker")
    rank_key = struct("user_id", "rank").alias("place")
    recs = materialize(recs)
    rec_counts = materialize_unless_small(
        recs.groupBy(user_key).agg(F.max("rank").alias("length"))
    )
    requests_with_counts = lookup_join(
        requests.filter("top_n > 0").select("*", user_key), rec_counts, "asker", "inner"
    )
    ranks = explode(sequence(lit(1), least("top_n", "length"))).alias("rank")
    request_ranks = materialize(
        requests_with_counts.select("*", ranks).drop("asker", "top_n", "length")
    )
    keyed_recs = recs.select(rank_key, "*").drop("user_id", "rank")
    output_columns = dict.fromkeys([*requests.drop("top_n").columns, *recs.columns])
    return lookup_join(
        request_ranks.select("*", rank_key), keyed_recs, "place", "inner"
    ).select(*output_columns)
