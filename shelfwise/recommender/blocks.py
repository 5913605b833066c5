"""Block partitioning of ratings for alternating least squares (ALS).

With the book weights fixed, each reader's optimal weights are the solution of a small ridge
regression, and vice versa. The ratings are therefore checkpointed twice, partitioned into blocks by
reader and by book, and are never shuffled again. A refit shuffles only weights: each vector is sent
once to every block that needs it. To limit this replication there is one block per core, and more
only if the blocks would exceed a task's memory. Each such block runs in its own task, which can
sort the incoming vectors without spilling. Unless the blocks are small, the vectors are packed into
losslessly compressed batches for the shuffle.

A skewed id with more ratings than a block should hold is split into shards in different blocks.
Each shard is reduced to its normal equations, which Spark sums, so the solution is still exact.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shelfwise.functions.ridge import (
    Penalty,
    fill_weights,
    group_equations,
    solve_equations,
)
from shelfwise.functions.vectors import ChunkedMatrix, to_matrix, to_vectors
from shelfwise.operators.joins import (
    lookup_join,
    materialize_unless_small,
    union_by_name,
)
from shelfwise.operators.packing import pack_weights, unpack_weights
from shelfwise.operators.tiles import (
    hash_block_id,
    combine_tiles,
    choose_num_blocks,
    choose_num_tasks,
)
from shelfwise.recommender.evaluation import compute_error_sums
from shelfwise.scratch import checkpoint
from shelfwise.session import get_non_adaptive_session, bind_to_session

# Task memory used per rating and per id in a block, excluding the weights.
_BYTES_PER_RATING = 48
_BYTES_PER_ID = 64
_MIN_BLOCK_BYTES = 256 << 20
# A bias and 100 factors in single precision.
_DEFAULT_WEIGHT_BYTES = 404
_PREDICTION_BATCH_SIZE = 4096
# Packing adds a Python step to every task, which isn't worth it if a block receives less than this.
_LEAST_BYTES_TO_PACK = 16 << 20
# A split id is needed in most blocks, so its routes are chunked into rows of at most this length.
ROUTES_PER_ROW = 1024
_MIN_BLOCK_ROWS = 4_000
_MIN_ROWS_TO_SHARD = 200_000
# A shard shares its block with other ids, so it is sized to only this fraction of a block.
_SHARD_FRACTION = 0.25
_PARTNER_KEY = {"user_id": "isbn", "isbn": "user_id"}
_NUMPY_DTYPES = {"float": np.float32, "double": np.float64}


def block_bytes(spark: SparkSession) -> int:
    """Return a block's memory budget: a quarter of a task's memory, subject to a minimum."""
    memory = spark.conf.get("spark.executor.pyspark.memory", None)
    memory = memory or spark.conf.get("spark.executor.memory", "1g")
    number, unit = re.match(r"(\d+)([kmgt]?)", memory.lower()).groups()
    executor_bytes = int(number) << 10 * (1 + "kmgt".index(unit or "m"))
    cores = (
        spark.conf.get("spark.executor.cores", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(_MIN_BLOCK_BYTES, executor_bytes // (4 * int(cores)))


class ModelShape(NamedTuple):
    """A model's number of weights per id and its regularization penalty."""

    width: int
    penalty: Penalty


@dataclass(frozen=True)
class Side:
    """Ratings partitioned into blocks by reader or by book.

    ``rows`` has one row per id and block (``tile``), with arrays of the id's train and test ratings
    in that block. A *weights table* has one row per ``id`` with its ``weights`` (bias, then
    factors), its number of ``shards``, and its ``routes``: the other side's blocks that hold its
    ratings. A split id's routes are stored in extra rows with the same weights and 0 ``shards``.
    """

    rows: DataFrame
    split_ids: DataFrame | None
    n_blocks: int
    n_tasks: int
    in_parcels: bool = False

    def partner_routes(self) -> DataFrame:
        """Return the other side's ``id`` and ``routes``, used to initialize its weights table."""
        id_tiles = self.rows.selectExpr(
            "tile", "explode(concat(partners, test_partners)) AS id"
        )
        return _build_routing_table(id_tiles)

    def without_test_routes(self) -> "Side":
        """Return a copy that routes weights only to the blocks that need them for training."""
        rows = self.rows.drop("routes").withColumnRenamed("train_routes", "routes")
        return replace(self, rows=rows)

    def refit(
        self,
        partners: DataFrame,
        global_bias: float,
        shapes: Sequence[ModelShape],
        precision: str = "float",
        with_errors: bool = False,
    ) -> DataFrame:
        """Solve for this side's weights table, holding the other side's weights fixed.

        Multiple models share one scan and one shuffle by concatenating their weights. For a single
        model, ``with_errors`` makes each block also score the ratings of its unsplit ids while the
        weights are in memory. One row per block then holds the result of ``compute_error_sums`` in
        the ``errors`` column.
        """
        use_packing = self.in_parcels

        def fit_block(rows: pa.Table, weights: pa.Table) -> pa.Table:
            weights = unpack_weights(weights) if use_packing else weights
            fitted = _solve_block(rows, weights, global_bias, shapes, precision)
            return (
                _with_error_sums(fitted, rows, weights, global_bias)
                if with_errors
                else fitted
            )

        if use_packing:
            routed_weights = pack_weights(partners)
        else:
            routed_weights = partners.selectExpr(
                "explode(routes) AS tile", "id", "weights"
            )
        vector_type = f"array<{precision}>"
        errors_field = ", errors array<double>" if with_errors else ""
        unused_cols = [] if with_errors else ["test_partners", "test_ratings"]
        solved = combine_tiles(
            self.rows.drop("train_routes", *unused_cols),
            routed_weights.repartitionById(self.n_tasks, "tile"),
            fit_block,
            f"id {dict(self.rows.dtypes)['id']}, shards int, routes array<int>, "
            f"weights {vector_type}, equations array<double>{errors_field}",
        )
        if self.split_ids is None:
            return solved.drop("equations")

        @arrow_udf("array<double>")
        def solve(equations: pa.Array) -> pa.Array:
            return to_vectors(
                _solve_normal_equations(to_matrix(equations), shapes, precision)
            )

        solved = checkpoint(solved)
        equations_sum = vector_to_array(Summarizer.sum(array_to_vector("equations")))
        summed = (
            solved.filter("shards > 1")
            .groupBy("id")
            .agg(equations_sum.alias("equations"))
        )
        split_weights = summed.select(
            "id", solve("equations").cast(vector_type).alias("weights")
        )
        unsplit_rows = solved.filter("shards = 1").drop("equations")
        split_rows = self.split_ids.join(split_weights.hint("merge"), "id")
        return union_by_name([unsplit_rows, split_rows.repartition("id", "routes")])

    def predict(
        self, own: DataFrame, partners: DataFrame, global_bias: float
    ) -> DataFrame:
        """Return ``rating``, ``held_out`` and ``score`` per rating, shuffling only the weights."""
        return self._with_weights(
            own,
            partners,
            lambda rows, weights: _predict_block(rows, weights, global_bias),
            "rating double, held_out boolean, score double",
        )

    def errors(
        self, own: DataFrame, partners: DataFrame, global_bias: float
    ) -> DataFrame:
        """Return each block's error sums over the given partners' ratings, as ``errors``."""

        def compute_block_errors(rows: pa.Table, weights: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "errors": [
                        compute_error_sums(_predict_block(rows, weights, global_bias))
                    ]
                }
            )

        return self._with_weights(
            own, partners, compute_block_errors, "errors array<double>"
        )

    def _with_weights(
        self, own: DataFrame, partners: DataFrame, block_fn: Callable, schema: str
    ) -> DataFrame:
        block_ids = transform(
            sequence(lit(0), col("shards") - 1),
            lambda shard: _block(self.n_blocks, "id", shard),
        )
        weights = [
            own.filter("shards > 0").select(
                explode(block_ids).alias("tile"), "id", "weights"
            ),
            partners.selectExpr("explode(routes) AS tile", "id AS partner", "weights"),
        ]
        routed_weights = union_by_name(weights).repartitionById(self.n_tasks, "tile")
        return combine_tiles(
            self.rows.drop("routes", "train_routes"), routed_weights, block_fn, schema
        )


class RatingBlocks:
    """Assigns every rating to one reader block and one book block.

    ``ratings`` is read several times and should be materialized. ``held_out`` rows are stored in
    separate arrays: their ids get weights and they can be scored, but they are not used in fitting.
    Without ``rows_per_block``, blocks are as large as memory allows with ``weight_bytes`` per id.
    """

    def __init__(
        self,
        ratings: DataFrame,
        held_out: Column | None = None,
        rows_per_block: int | None = None,
        weight_bytes: int = _DEFAULT_WEIGHT_BYTES,
    ):
        spark = ratings.sparkSession
        held_out = lit(False) if held_out is None else held_out
        rating = col("rating").cast("double")
        rows = ratings.select(
            "seq", *_PARTNER_KEY, rating.alias("rating"), held_out.alias("held_out")
        )

        counts = {key: rows.groupBy(key).count() for key in _PARTNER_KEY}
        histogram = _build_degree_histogram(counts)
        totals = rows.selectExpr(
            "count(*) AS n", "avg(rating) FILTER (WHERE NOT held_out) AS mean"
        )
        totals = totals.first()
        self.train_mean: float = totals.mean or 0.0
        if rows_per_block:
            self.n_blocks = choose_num_blocks(
                spark, totals.n, rows_per_block, _MIN_BLOCK_ROWS
            )
            self.n_tasks = choose_num_tasks(spark, self.n_blocks)
        else:
            self.n_blocks = self.n_tasks = _estimate_min_blocks(
                spark, totals.n, histogram, weight_bytes
            )
            rows_per_block = max(_MIN_ROWS_TO_SHARD, totals.n // self.n_blocks)
        self._in_parcels = (
            totals.n / self.n_blocks * weight_bytes >= _LEAST_BYTES_TO_PACK
        )
        self._has_split_ids = {
            key: any(row.most > rows_per_block for row in histogram if row.key == key)
            for key in _PARTNER_KEY
        }

        for key in _PARTNER_KEY:
            shards = lit(1)
            if self._has_split_ids[key]:
                skewed_ids = counts[key].filter(col("count") > rows_per_block)
                rows = lookup_join(rows, materialize_unless_small(skewed_ids), key)
                required_shards = ceil(
                    col("count") / (rows_per_block * _SHARD_FRACTION)
                ).cast("int")
                shards = least(coalesce(required_shards, shards), lit(self.n_blocks))
            block = _block(self.n_blocks, key, hash_block_id(shards, "seq"))
            rows = rows.withColumns(
                {f"{key}_shards": shards, f"{key}_block": block}
            ).drop("count")
        self._placed = rows

    def side(self, key: str) -> Side:
        """Checkpoint the ratings in blocks by 'user_id' or 'isbn'. Every array fits in a block."""
        rows = self._placed.selectExpr(
            f"{key}_block AS tile",
            f"{key} AS id",
            f"{key}_shards AS shards",
            f"{_PARTNER_KEY[key]}_block AS route",
            f"{_PARTNER_KEY[key]} AS partner",
            "rating",
            "held_out",
        )
        rows = bind_to_session(rows, get_non_adaptive_session(rows.sparkSession))
        rows = rows.repartitionById(self.n_tasks, "tile")
        rating_struct = struct("partner", "rating")
        held_out = col("held_out")
        grouped = rows.groupBy("tile", "id", "shards").agg(
            collect_set("route").alias("routes"),
            collect_set(when(~held_out, col("route"))).alias("train_routes"),
            # Sort so that the floating-point sums, and therefore the model, are deterministic.
            sort_array(collect_list(when(~held_out, rating_struct))).alias("train"),
            collect_list(when(held_out, rating_struct)).alias("test"),
        )
        blocked = checkpoint(
            grouped.selectExpr(
                "* EXCEPT (train, test)",
                "train.partner AS partners",
                "train.rating AS ratings",
                "test.partner AS test_partners",
                "test.rating AS test_ratings",
            ).sortWithinPartitions("tile")
        )
        if not self._has_split_ids[key]:
            return Side(blocked, None, self.n_blocks, self.n_tasks, self._in_parcels)
        shards = blocked.filter("shards > 1")
        routing_table = _build_routing_table(
            shards.selectExpr("id", "explode(routes) AS tile")
        )
        split_ids = shards.selectExpr("id", "shards", "array() AS routes").distinct()
        split_ids = split_ids.unionByName(routing_table.withColumn("shards", lit(0)))
        return Side(
            blocked,
            checkpoint(split_ids),
            self.n_blocks,
            self.n_tasks,
            self._in_parcels,
        )


def _build_degree_histogram(counts: dict[str, DataFrame]) -> list[Row]:
    """Return a histogram of ratings per id for each side, with power-of-two buckets."""
    degrees = union_by_name(
        df.select(lit(key).alias("key"), "count") for key, df in counts.items()
    )
    aggs = (
        count("*").alias("ids"),
        avg("count").alias("mean"),
        F.max("count").alias("most"),
    )
    return degrees.groupBy("key", floor(log2("count"))).agg(*aggs).collect()


def _estimate_min_blocks(
    spark: SparkSession, n_ratings: int, census: list[Row], weight_bytes: int
) -> int:
    """Estimate the block count at which each fits in memory with its own and incoming weights.

    ``census`` is the histogram from ``_build_degree_histogram``. An id with n ratings is absent
    from a given one of b blocks with probability (1 - 1 / b) ** n.
    """

    def estimate_block_bytes(key: str, blocks: int) -> float:
        n_own = sum(row.ids for row in census if row.key == key) / blocks
        n_incoming = sum(
            row.ids * (1 - (1 - 1 / blocks) ** row.mean)
            for row in census
            if row.key != key
        )
        id_bytes = (n_own + n_incoming) * (weight_bytes + _BYTES_PER_ID)
        return id_bytes + n_ratings / blocks * _BYTES_PER_RATING

    max_bytes = block_bytes(spark)
    cores = spark.sparkContext.defaultParallelism
    blocks = max(1, min(cores, n_ratings // _MIN_BLOCK_ROWS))
    while any(estimate_block_bytes(key, blocks) > max_bytes for key in _PARTNER_KEY):
        blocks = cores * math.ceil(1.1 * blocks / cores)
    return blocks


def _build_routing_table(id_tiles: DataFrame) -> DataFrame:
    """Collect the tiles that need each ``id`` into ``routes`` arrays of bounded length."""
    chunk_id = floor(col("tile") / ROUTES_PER_ROW)
    routes = sort_array(collect_set("tile")).alias("routes")
    return id_tiles.groupBy("id", chunk_id).agg(routes).select("id", "routes")


def _block(n_blocks: int, key: str, shard: Column) -> Column:
    """Return the block id for a shard. An id's shards are assigned to consecutive blocks."""
    return (hash_block_id(n_blocks, key) + shard) % n_blocks


def _solve_block(
    rows: pa.Table,
    partners: pa.Table,
    global_bias: float,
    shapes: Sequence[ModelShape],
    precision: str = "float",
) -> pa.Table:
    """Compute weights for the block's unsplit ids and normal equations for split ids' shards."""
    partner_idx = pc.index_in(
        pc.list_flatten(rows["partners"]), partners["id"]
    ).to_numpy()
    ratings = pc.list_flatten(rows["ratings"]).to_numpy()
    sizes = pc.list_value_length(rows["ratings"]).to_numpy()
    is_shard = rows["shards"].to_numpy() > 1
    starts = np.cumsum(sizes) - sizes

    def get_observations(
        fixed: ChunkedMatrix, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = fixed[partner_idx[indices]]
        targets = ratings[indices] - global_bias - features[:, 0]
        features[:, 0] = 1
        return features, targets

    ends = np.cumsum([shape.width for shape in shapes])
    equations = []
    weights = np.zeros((len(rows), ends[-1]), _NUMPY_DTYPES[precision])
    for end, (width, penalty) in zip(ends, shapes):
        model_cols = slice(end - width, end)
        get_batch = partial(
            get_observations, ChunkedMatrix(partners["weights"], model_cols)
        )
        fill_weights(
            weights[:, model_cols],
            get_batch,
            starts,
            np.where(is_shard, 0, sizes),
            penalty,
        )
        shards = zip(starts[is_shard], sizes[is_shard])
        shard_equations = [
            group_equations(get_batch, *shard, width) for shard in shards
        ]
        equations.append(np.reshape(shard_equations, (-1, width * (width + 1))))
    return pa.table(
        {
            "id": rows["id"],
            "shards": rows["shards"],
            "routes": rows["routes"].cast(pa.list_(pa.int32())),
            "weights": to_vectors(weights),
            "equations": to_vectors(np.hstack(equations), is_shard),
        }
    )


def _solve_normal_equations(
    equations: np.ndarray, shapes: Sequence[ModelShape], precision: str
) -> np.ndarray:
    per_model = _split_columns(equations, [width * (width + 1) for width, _ in shapes])
    weights = [
        solve_equations(
            flat.reshape(-1, width, width + 1), penalty, _NUMPY_DTYPES[precision]
        )
        for flat, (width, penalty) in zip(per_model, shapes)
    ]
    return np.hstack(weights)


def _split_columns(matrix: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    return np.hsplit(matrix, np.cumsum(widths)[:-1])


def _with_error_sums(
    own: pa.Table, rows: pa.Table, partners: pa.Table, global_bias: float
) -> pa.Table:
    """Add ``errors`` to a solved block: the sums over all unsplit ids, stored on the first one."""
    is_unsplit = own["shards"].to_numpy() == 1
    unsplit = pa.table(
        {"id": pc.if_else(is_unsplit, own["id"], None), "weights": own["weights"]}
    )
    scored = _predict_ratings(rows, unsplit, partners, global_bias)
    is_first = is_unsplit & (is_unsplit.cumsum() == 1)
    return own.append_column(
        "errors", to_vectors(compute_error_sums(scored)[None], is_first)
    )


def _predict_block(rows: pa.Table, weights: pa.Table, global_bias: float) -> pa.Table:
    """Score the ratings whose ``id`` and ``partner`` are both present in ``weights``."""
    partner_weights = pa.table(
        {"id": weights["partner"], "weights": weights["weights"]}
    )
    return _predict_ratings(rows, weights, partner_weights, global_bias)


def _predict_ratings(
    rows: pa.Table, weights: pa.Table, partner_weights: pa.Table, global_bias: float
) -> pa.Table:
    """Score the ratings whose id is in ``weights`` and whose partner is in ``partner_weights``."""
    own_matrix = ChunkedMatrix(weights["weights"])
    partner_matrix = ChunkedMatrix(partner_weights["weights"])
    weight_idx = pc.index_in(rows["id"], weights["id"]).fill_null(-1).to_numpy()

    def predict(
        partners: pa.ChunkedArray, ratings: pa.ChunkedArray, held_out: bool
    ) -> pa.Table:
        own_idx = np.repeat(weight_idx, pc.list_value_length(partners).to_numpy())
        partner_idx = (
            pc.index_in(pc.list_flatten(partners), partner_weights["id"])
            .fill_null(-1)
            .to_numpy()
        )
        has_weights = (own_idx >= 0) & (partner_idx >= 0)
        own_idx = own_idx[has_weights]
        partner_idx = partner_idx[has_weights]
        scores = np.empty(len(own_idx))
        for start in range(0, len(scores), _PREDICTION_BATCH_SIZE):
            batch = slice(start, start + _PREDICTION_BATCH_SIZE)
            own = own_matrix[own_idx[batch]]
            partner = partner_matrix[partner_idx[batch]]
            dot_products = np.einsum("ij,ij->i", own[:, 1:], partner[:, 1:])
            scores[batch] = dot_products + own[:, 0] + partner[:, 0] + global_bias
        return pa.table(
            {
                "rating": pc.list_flatten(ratings).filter(has_weights),
                "held_out": np.full(len(scores), held_out),
                "score": scores,
            }
        )

    train = predict(rows["partners"], rows["ratings"], held_out=False)
    test = predict(rows["test_partners"], rows["test_ratings"], held_out=True)
    return pa.concat_tables([train, test])
