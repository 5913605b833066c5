"""Fold-in of new readers into an existing model, without retraining it."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, avg, col, count, sqrt

from shelfwise.functions.ridge import Penalty
from shelfwise.functions.vectors import l2_norm
from shelfwise.operators.cleaning import filter_explicit_ratings
from shelfwise.operators.joins import HotKeys, lookup_join
from shelfwise.recommender.blocks import ModelShape, RatingBlocks
from shelfwise.recommender.model import FactorModel
from shelfwise.scratch import checkpoint, materialize
from shelfwise.session import bind_to_session

# Book weights are shuffled only once, so small blocks add little overhead and keep task memory low.
_ROWS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class FoldInResult:
    """The model with the new readers added, and a report with fit metrics for each new reader."""

    model: FactorModel
    report: DataFrame


def fold_in_users(
    model: FactorModel,
    ratings: DataFrame,
    penalty: float = 0.1,
    rows_per_block: int | None = None,
) -> FoldInResult:
    """Fit weights for readers not in the model, using their explicit ratings of known books.

    Each reader's weights minimize their mean squared error plus ``penalty`` times the squared
    weights. Existing weights are left unchanged.
    """
    explicit = filter_explicit_ratings(ratings)
    hot_keys = HotKeys(explicit)
    new_user_ratings = lookup_join(explicit, model.users, "user_id", "anti", hot_keys)
    train = materialize(
        lookup_join(new_user_ratings, model.books, "isbn", "semi", hot_keys)
    )
    side = RatingBlocks(train, rows_per_block=rows_per_block or _ROWS_PER_BLOCK).side(
        "user_id"
    )

    book_weights = array_prepend("factors", col("bias"))
    books = model.books.select(col("isbn").alias("id"), book_weights.alias("weights"))
    per_rating_penalty = Penalty(
        fixed=0.0, bias_per_rating=penalty, factor_per_rating=penalty
    )
    fitted = side.refit(
        side.partner_routes().join(books, "id"),
        model.global_bias,
        [ModelShape(1 + model.n_factors, per_rating_penalty)],
        precision="double",
    ).filter("shards > 0")
    factors_expr = f"slice(weights, 2, {model.n_factors}) AS factors"
    new_users = bind_to_session(
        checkpoint(
            fitted.selectExpr("id AS user_id", "weights[0] AS bias", factors_expr)
        ),
        ratings.sparkSession,
    )

    squared_error = F.pow(col("score") - col("rating"), 2)
    fit_metrics = (
        replace(model, users=new_users)
        .score(train)
        .groupBy("user_id")
        .agg(count("*").alias("n_ratings"), sqrt(avg(squared_error)).alias("fit_rmse"))
    )
    weight_stats = new_users.select(
        "user_id",
        (col("bias") + model.global_bias).alias("expected_rating"),
        l2_norm("factors", model.n_factors).alias("factor_norm"),
    )
    report = fit_metrics.join(weight_stats, "user_id").select(
        "user_id", "n_ratings", "expected_rating", "factor_norm", "fit_rmse"
    )
    cast_users = new_users.withColumns(
        {name: col(name).cast(dtype) for name, dtype in model.users.dtypes}
    )
    return FoldInResult(
        replace(model, users=model.users.unionByName(cast_users)), report
    )
