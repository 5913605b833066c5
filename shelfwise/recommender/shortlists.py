"""Approximate top-N unseen books for every user, using a candidate shortlist per user cluster.

A user's ranking depends only on the direction of (1, factors), so users are clustered by that
direction. For each cluster, books are ranked by an *optimistic score*: the score at the centroid
plus a margin for the spread of users around their centroids. Each user is scored against the
top-ranked books of one cluster. The shortlists are then tripled in size until the recommendations
barely change, so they grow automatically when the model has little cluster structure.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, min_by, pmod, xxhash64

from shelfwise.functions.centres import assign_nearest_centre, weighted_sums
from shelfwise.functions.vectors import to_matrix, to_vectors
from shelfwise.operators.joins import lookup_join, materialize_unless_small
from shelfwise.operators.tiles import hash_block_id, repartition_by_tile
from shelfwise.recommender.model import FactorModel
from shelfwise.recommender.pools import best_in_pools
from shelfwise.recommender.retrieval import DEFAULT_TOP_N, Recommender, rank_found
from shelfwise.scratch import checkpoint, materialize

_STDDEV_MARGIN = 2.0
_LLOYD_ITERATIONS = 3
_SHORTLIST_GROWTH_FACTOR = 3
_BOOKS_PER_BLOCK = 4096
_CLUSTER_BATCH_SIZE = 256


class _UserClusters(NamedTuple):
    centres: np.ndarray
    scatter: np.ndarray

    def band(self, start: float, stop: float, books: pa.Table) -> pa.Table:
        """Rank a random block of books by optimistic score and return a slice per cluster.

        ``start`` and ``stop`` are fractions of the block. The ``pool`` column is the cluster id.
        """
        books = books.drop("tile").sort_by("isbn")
        vectors = np.column_stack(
            [books["bias"].to_numpy(), to_matrix(books["factors"])]
        )
        variance = np.maximum(np.einsum("ij,ij->i", vectors @ self.scatter, vectors), 0)
        margin = _STDDEV_MARGIN * np.sqrt(variance)
        rank_slice = slice(math.ceil(start * len(books)), math.ceil(stop * len(books)))
        centroid_batches = np.array_split(
            self.centres, 1 + len(self.centres) // _CLUSTER_BATCH_SIZE
        )
        rankings = (
            np.argsort(-margin - batch @ vectors.T, kind="stable")
            for batch in centroid_batches
        )
        book_idx = np.vstack([order[:, rank_slice].copy() for order in rankings])
        cluster_ids = np.arange(len(book_idx), dtype=np.int32).repeat(book_idx.shape[1])
        return books.take(book_idx.ravel()).append_column("pool", pa.array(cluster_ids))


def recommend_from_shortlists(
    model: FactorModel,
    seen: DataFrame,
    n: int = DEFAULT_TOP_N,
    recall: float = 0.97,
    seed: int = 42,
) -> DataFrame:
    """Approximate ``Recommender.for_all``, with about ``recall`` of the rows in the exact top N.

    The search stops once tripling the shortlists retains at least that fraction of all rows.
    Scores are exact, and users with fewer than ``n`` results fall back to the exact search.
    """
    seen = materialize(seen.select("user_id", "isbn"))
    n_users = model.users.count()
    n_books = model.books.count()
    if not n_users or not n_books:
        return Recommender(model, seen).for_all(n)
    clusters = _fit_user_clusters(model.users, math.ceil(math.sqrt(n_users) / 2), seed)

    @arrow_udf("int")
    def assign_cluster(factors: pa.Array) -> pa.Array:
        return pa.array(
            assign_nearest_centre(_l2_normalize(factors), clusters.centres), pa.int32()
        )

    users = checkpoint(
        model.users.withColumns({"pool": assign_cluster("factors"), "top_n": lit(n)})
    )
    assignments = materialize_unless_small(users.select("user_id", "pool"))
    seen_pairs = materialize(
        lookup_join(seen, assignments, "user_id", "inner").distinct()
    )
    n_blocks = math.ceil(n_books / _BOOKS_PER_BLOCK)
    book_blocks = repartition_by_tile(
        model.books.withColumn("tile", hash_block_id(n_blocks, "isbn")), n_blocks
    )

    def search(
        start: float, stop: float, thresholds: DataFrame | None = None
    ) -> DataFrame:
        shortlisted = book_blocks.groupBy("tile").applyInArrow(
            lambda books: clusters.band(start, stop, books),
            f"{model.books.schema.toDDL()}, pool int",
        )
        return best_in_pools(
            users,
            checkpoint(shortlisted),
            seen_pairs,
            model.global_bias,
            bars=thresholds,
        )

    fraction = min(1.0, math.sqrt(n / n_books))
    recs = materialize(rank_found(search(0, fraction), n))
    while fraction < 1:
        thresholds = recs.filter(col("rank") == n).selectExpr("user_id", "score AS bar")
        candidates = materialize(
            search(
                fraction,
                fraction * _SHORTLIST_GROWTH_FACTOR,
                thresholds.join(assignments, "user_id"),
            )
        )
        recs = materialize(rank_found(recs.drop("rank").unionByName(candidates), n))
        fraction *= _SHORTLIST_GROWTH_FACTOR
        n_rows = recs.count()
        if n_rows - _count_new_in_top_n(candidates, recs, n) >= recall * n_rows:
            break

    complete_users = recs.filter(col("rank") == n).select("user_id")
    incomplete_users = users.select("user_id", "top_n").join(
        complete_users, "user_id", "anti"
    )
    if fraction >= 1 or incomplete_users.isEmpty():
        return recs.drop("top_n")
    exact_recs = Recommender(model, seen).for_readers(incomplete_users)
    return (
        recs.drop("top_n")
        .join(complete_users, "user_id", "semi")
        .unionByName(exact_recs)
    )


def _count_new_in_top_n(candidates: DataFrame, recs: DataFrame, n: int) -> int:
    """Count the newly merged candidates in the top N by comparing them to each user's n-th row."""
    cutoffs = recs.filter(col("rank") == n).selectExpr(
        "user_id", "score AS bar", "isbn AS last"
    )
    is_in_top_n = "bar IS NULL OR score > bar OR (score = bar AND isbn <= last)"
    return candidates.join(cutoffs, "user_id", "left").filter(is_in_top_n).count()


def _fit_user_clusters(users: DataFrame, n_clusters: int, seed: int) -> _UserClusters:
    """Run Lloyd's algorithm over all users, seeding each cluster with one user chosen by hash."""
    user_hash = xxhash64(lit(seed), "user_id")
    cluster_id = pmod(user_hash, lit(n_clusters)).alias("taste")
    seed_users = users.groupBy(cluster_id).agg(min_by("factors", user_hash))
    centroids = _l2_normalize(seed_users.toArrow().sort_by("taste")[1])
    for _ in range(_LLOYD_ITERATIONS):
        partial_sums = users.select("factors").mapInArrow(
            partial(_compute_cluster_sums, centroids), "row int, sums array<double>"
        )
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums")))
        totals = partial_sums.groupBy("row").agg(vector_sum).toArrow().sort_by("row")
        sums = to_matrix(totals[1])
        is_scatter = totals["row"].to_numpy() < 0
        means = sums[:, 1:] / sums[:, :1]
        centroids = means[~is_scatter]
        scatter = means[is_scatter]
    return _UserClusters(centroids, scatter)


def _compute_cluster_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield [count, *sums] of each cluster's unit vectors; negative rows hold the scatter matrix."""
    for batch in batches:
        directions = _l2_normalize(batch["factors"])
        cluster_ids, labels = np.unique(
            assign_nearest_centre(directions, centroids), return_inverse=True
        )
        offsets = directions - centroids[cluster_ids[labels]]
        n_dims = centroids.shape[1]
        counts = np.append(np.full(n_dims, len(batch)), np.bincount(labels))
        sums = np.vstack(
            [
                offsets.T @ offsets,
                weighted_sums(directions, 1, labels, len(cluster_ids)),
            ]
        )
        row_ids = np.append(np.arange(-n_dims, 0), cluster_ids).astype(np.int32)
        yield pa.record_batch(
            {"row": row_ids, "sums": to_vectors(np.column_stack([counts, sums]))}
        )


def _l2_normalize(factors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = np.column_stack([np.ones(len(factors)), to_matrix(factors)])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
