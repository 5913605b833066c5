"""Matrix factorization model: scoring and persistence."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_prepend,
    assert_true,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    zeroifnull,
)

from shelfwise.operators.joins import union_by_name
from shelfwise.recommender.pair_scores import score_pairs
from shelfwise.session import run_concurrently, create_local_df
from shelfwise.sources.publishing import current_version, new_version
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.sources.tables import read_table, table_path
from shelfwise.storage import glob_paths

_NON_FINITE_MESSAGE = (
    "The model has weights that are not finite; a rating may be too large to learn from"
)


@dataclass(frozen=True)
class FactorModel:
    """Predicts a rating as the global, user and book biases plus the dot product of the factors.

    ``users`` has one row of ``user_id``, ``bias`` and ``factors`` per known user. ``books`` has
    the same layout, keyed by ``isbn``.
    """

    users: DataFrame
    books: DataFrame
    global_bias: float
    n_factors: int
    name: str = "factor_model"

    def __post_init__(self):
        if not math.isfinite(self.global_bias):
            raise ValueError(_NON_FINITE_MESSAGE)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``score``, ``user_known`` and ``book_known``. Unknown terms are 0."""
        return score_pairs(
            pairs, self.users, self.books, self.global_bias, self.n_factors
        )

    def parameter_summary(self) -> DataFrame:
        """Return the count, sum of squares, min and max for each of the five parameter groups."""
        components = {
            "user_factors": self.users.select(explode("factors").alias("value")),
            "book_factors": self.books.select(explode("factors").alias("value")),
            "user_bias": self.users.selectExpr("bias AS value"),
            "book_bias": self.books.selectExpr("bias AS value"),
        }
        base_rows = [
            ("global_bias", self.global_bias),
            *[(name, None) for name in components],
        ]
        values = union_by_name(
            [
                create_local_df(
                    self.users.sparkSession, base_rows, "component string, value double"
                ),
                *[
                    df.withColumn("component", lit(name))
                    for name, df in components.items()
                ],
            ]
        )
        return values.groupBy("component").agg(
            count("value").alias("n_values"),
            zeroifnull(F.sum(col("value") * col("value"))).alias("sum_squares"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )


def require_finite(weights: DataFrame) -> DataFrame:
    """Return ``weights`` with a lazy assertion that every bias and factor is finite."""
    values = array_prepend("factors", col("bias"))
    is_finite = greatest(array_max(values), -array_min(values)) < math.inf
    return weights.filter(isnull(assert_true(is_finite, _NON_FINITE_MESSAGE)))


def read_model(spark: SparkSession, model_dir: str) -> FactorModel:
    """Read the ``user_factors``, ``book_factors`` and ``model_info`` tables from ``model_dir``."""
    info = read_table(spark, model_dir, "model_info").first()
    return FactorModel(
        users=read_table(spark, model_dir, "user_factors"),
        books=read_table(spark, model_dir, "book_factors"),
        global_bias=info.global_bias,
        n_factors=info.n_factors,
        name=info.model_name,
    )


def write_model(model: FactorModel, model_dir: str) -> None:
    """Write the three tables that ``read_model`` reads."""
    spark = model.users.sparkSession
    info_rows = [(model.name, model.n_factors, model.global_bias)]
    info_df = create_local_df(spark, info_rows, TABLE_SCHEMAS["model_info"])
    run_concurrently(
        spark,
        lambda: require_finite(model.users).write.parquet(
            table_path(model_dir, "user_factors")
        ),
        lambda: require_finite(model.books).write.parquet(
            table_path(model_dir, "book_factors")
        ),
        lambda: info_df.write.parquet(table_path(model_dir, "model_info")),
    )


def save_model(model: FactorModel, path: str) -> None:
    """Publish the model atomically, replacing any previous version."""
    with new_version(model.users.sparkSession, path) as version_dir:
        write_model(model, version_dir)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest published version, or read ``path`` directly if it holds the model tables."""
    is_unversioned = glob_paths(spark, table_path(path, "model_info"))
    return read_model(spark, path if is_unversioned else current_version(spark, path))
