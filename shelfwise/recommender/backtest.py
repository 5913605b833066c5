"""Backtesting of top-N recommendations against each reader's most recent ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfwise.operators.joins import (
    lookup_join,
    materialize_unless_small,
    union_by_name,
)
from shelfwise.operators.numbering import with_rank_in_group
from shelfwise.operators.popularity import popular_unseen, popularity_scores
from shelfwise.recommender.evaluation import CUTOFFS, RELEVANCE_THRESHOLD
from shelfwise.recommender.model import FactorModel
from shelfwise.recommender.retrieval import Recommender
from shelfwise.scratch import materialize

_HOLDOUT_DIVISOR = 5


def backtest(
    model: FactorModel, ratings: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Evaluate the model and the popularity baseline on each reader's latest 20% of ratings.

    A reader's *targets* are the held-out books that meet the relevance threshold and that they had
    not rated before. Returns one row per ``recommender`` and cutoff ``k``, aggregated over the
    model's readers that have at least one target.
    """
    join_keys = ["user_id", "isbn"]
    counts = materialize_unless_small(ratings.groupBy("user_id").count())
    ranked = lookup_join(
        with_rank_in_group(ratings, "user_id", [desc("seq")]), counts, "user_id"
    )
    is_held_out = col("rank") <= greatest(
        lit(1), floor(col("count") / _HOLDOUT_DIVISOR)
    )
    split = materialize(
        ranked.select(*join_keys, "rating", is_held_out.alias("hidden"))
    )
    history = split.filter("NOT hidden")

    is_target = bool_and("hidden") & (F.max("rating") >= RELEVANCE_THRESHOLD)
    relevant = (
        split.groupBy(join_keys).agg(is_target.alias("is_target")).filter("is_target")
    )
    targets = materialize(lookup_join(relevant, model.users, "user_id", "semi"))
    readers = materialize(targets.groupBy("user_id").agg(count("*").alias("n_targets")))
    requests = readers.withColumn("top_n", lit(max(cutoffs)))
    n_users = readers.count()
    recs_by_name = {
        "model": Recommender(model, history).for_readers(requests),
        "popularity": popular_unseen(requests, popularity_scores(history), history),
    }

    def compute_metrics_at_k(k: int) -> Column:
        in_top_k = col("rank") <= k
        recall_per_hit = when(in_top_k, 1 / col("n_targets"))
        return struct(
            lit(k).alias("k"),
            lit(n_users).cast("bigint").alias("n_users"),
            count_distinct(when(in_top_k, col("isbn"))).alias("n_books"),
            (count(recall_per_hit) / (k * max(n_users, 1))).alias("precision_at_k"),
            (zeroifnull(F.sum(recall_per_hit)) / max(n_users, 1)).alias("recall_at_k"),
        )

    targets = lookup_join(targets, readers, "user_id", "inner")
    return union_by_name(
        recs.join(targets, join_keys, "left")
        .agg(array(*map(compute_metrics_at_k, cutoffs)).alias("by_cutoff"))
        .select(lit(name).alias("recommender"), inline("by_cutoff"))
        for name, recs in recs_by_name.items()
    )
