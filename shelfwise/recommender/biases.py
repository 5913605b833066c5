"""The bias-only model: a global mean plus one bias per reader and one per book."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelfwise.functions.ridge import Penalty
from shelfwise.operators.profiling import count_ratings_by
from shelfwise.recommender.blocks import ModelShape, RatingBlocks
from shelfwise.scratch import RollingCheckpoints, checkpoint, materialize
from shelfwise.session import bind_to_session, run_concurrently

_BIAS_BYTES = 8


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases. ``users`` and ``books`` hold each id with its ``n_ratings`` and ``bias``."""

    users: DataFrame
    books: DataFrame
    global_mean: float


def fit_biases(
    ratings: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-7,
    rows_per_block: int | None = None,
) -> BiasModel:
    """Minimize the sum of squared errors plus ``penalty`` times the squared biases.

    The reader biases have a closed-form solution given the book biases, which reduces the problem
    to one linear system in the book biases. Every bias is within ``tolerance`` of its optimum.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the biases are not unique")
    ratings = materialize(ratings.select("seq", "user_id", "isbn", "rating"))
    system = _BookBiasSystem(ratings, penalty, rows_per_block)
    books = system.solve(
        count_ratings_by(ratings, "isbn").toDF("id", "n_ratings"), tolerance
    )
    users = _extract_biases(system.best_users(books, col("bias"))).toDF(
        "user_id", "bias"
    )
    return BiasModel(
        count_ratings_by(ratings, "user_id").join(checkpoint(users), "user_id"),
        bind_to_session(
            books.selectExpr("id AS isbn", "n_ratings", "bias"), ratings.sparkSession
        ),
        system.mean,
    )


def _extract_biases(weights: DataFrame) -> DataFrame:
    return weights.filter("shards > 0").selectExpr("id", "weights[0] AS best")


class _BookBiasSystem:
    """Linear system for the book biases. Ratings stay in their blocks; only biases are shuffled."""

    def __init__(self, ratings: DataFrame, penalty: float, rows_per_block: int | None):
        blocks = RatingBlocks(
            ratings, rows_per_block=rows_per_block, weight_bytes=_BIAS_BYTES
        )
        self.mean = blocks.train_mean
        self._penalty = penalty
        self._users, self._books = run_concurrently(
            ratings.sparkSession,
            partial(blocks.side, "user_id"),
            partial(blocks.side, "isbn"),
        )
        self._routes = checkpoint(self._users.partner_routes())
        self._shapes = [
            ModelShape(1, Penalty(penalty, bias_per_rating=0, factor_per_rating=0))
        ]

    def best_users(self, books: DataFrame, bias: Column) -> DataFrame:
        """Return the optimal reader weights table for the given book biases."""
        book_weights = self._routes.join(
            books.select("id", array(bias).alias("weights")), "id"
        )
        return self._users.refit(book_weights, self.mean, self._shapes, "double")

    def _after_one_pass(self, books: DataFrame, bias: Column) -> DataFrame:
        """Run one ALS pass from the given book biases and add the refitted ones as ``best``."""
        users = self.best_users(books, bias)
        refitted = self._books.refit(users, self.mean, self._shapes, "double")
        return materialize(_extract_biases(refitted).join(books, "id"))

    def solve(self, counts: DataFrame, tolerance: float) -> DataFrame:
        """Solve by preconditioned conjugate gradients, which needs far fewer passes than ALS.

        An ALS pass is an affine map, so the matrix-vector product with a search direction follows
        from evaluating the pass at that direction and at zero. The matrix is diagonally dominant
        by a margin of the penalty, so the error in any bias is at most the largest absolute
        residual divided by the penalty.
        """
        residual = col("residual")
        direction = col("direction")
        diagonal = col("n_ratings") + self._penalty
        matvec = diagonal * (direction - (col("best") - col("at_zero")))
        books = self._after_one_pass(counts, lit(0.0)).withColumnRenamed(
            "best", "at_zero"
        )
        books = books.withColumns(
            {
                "bias": lit(0.0),
                "residual": diagonal * col("at_zero"),
                "direction": lit(0.0),
            }
        )
        checkpoints = RollingCheckpoints(counts.sparkSession)
        prev_sq_norm = float("inf")
        while True:
            sq_norm, max_norm = books.agg(
                F.sum(residual**2 / diagonal), F.max(F.abs(residual))
            ).first()
            if not (max_norm or 0.0) > tolerance * self._penalty:
                return books
            books = books.withColumn(
                "direction", residual / diagonal + direction * sq_norm / prev_sq_norm
            )
            with checkpoints.step():
                books = self._after_one_pass(books, direction)
            step = sq_norm / books.agg(F.sum(direction * matvec)).first()[0]
            books = books.withColumns(
                {
                    "bias": col("bias") + step * direction,
                    "residual": residual - step * matvec,
                }
            ).drop("best")
            prev_sq_norm = sq_norm
