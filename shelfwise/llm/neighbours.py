"""Approximate nearest-neighbour search by cosine, using multi-index hashing of learned codes.

Vectors are hash-partitioned by id into bounded shards, so clusters and duplicate vectors cause no
skew. Each shard has its own multi-index, and every query block is searched against every shard
group. In a group's first shard, a query widens its Hamming radius until it has a few candidates.
After that, its k-th best cosine gives a probabilistic bound on the Hamming distance of any better
vector. All candidates within that radius are reranked using their float vectors, so the radius
shrinks from shard to shard.
"""

from dataclasses import dataclass
from functools import partial
from math import acos, ceil, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from shelfwise.functions.vectors import to_matrix
from shelfwise.llm.frames import group_by_partition_id, apply_in_arrow, materialize
from shelfwise.llm.hamming import (
    MultiIndex,
    MultiIndexProbe,
    to_binary_codes,
    learn_projection,
)
from shelfwise.llm.parcels import pack, unpack_all
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.tiles import hash_block_id, tiles_in_column, tiles_in_row

COMPONENTS_PER_SHARD = 1 << 20
COMPONENTS_PER_BLOCK = 1 << 22
SHARDS_PER_GROUP = 8

_INITIAL_CANDIDATES_PER_RESULT = 4
_RADIUS_STEPS = 16
_SMALL_QUERY_COUNT = 64
_SHARD_SCHEMA = "part int, width bigint, parcel binary"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index: one row per shard, with its ids, vectors, codes and substring tables."""

    shards: DataFrame
    n_shards: int
    projection: np.ndarray

    def search(self, queries: DataFrame, k: int = 5, margin: float = 2.0) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine
        similarity. Ties go to the smaller id, and a query never matches its own id. The search
        radius extends ``margin`` standard deviations beyond the k-th neighbour's expected Hamming
        distance. Queries are validated and deduplicated like the vectors in ``build_index``.
        """
        spark = queries.sparkSession
        dimensions = len(self.projection)
        valid_queries = materialize(
            _deduplicate_by_id(
                _filter_valid_embeddings(queries).filter(size("vector") == dimensions)
            )
        )
        n_queries = valid_queries.count()
        cores = spark.sparkContext.defaultParallelism
        n_shard_groups = ceil(self.n_shards / SHARDS_PER_GROUP)
        n_parallel_blocks = min(
            ceil(cores / n_shard_groups), n_queries // _SMALL_QUERY_COUNT
        )
        n_blocks = max(
            1, n_parallel_blocks, ceil(n_queries * dimensions / COMPONENTS_PER_BLOCK)
        )
        n_tiles = n_blocks * n_shard_groups

        query_tiles = tiles_in_row(
            hash_block_id(n_blocks, "vec_id", lit(1)), n_shard_groups
        )
        shard_tiles = tiles_in_column(
            col("part") % n_shard_groups, n_blocks, n_shard_groups
        )
        blocks = group_by_partition_id(
            valid_queries.withColumn("tile", explode(query_tiles)), n_tiles, "tile"
        )
        shards = group_by_partition_id(
            self.shards.withColumn("tile", explode(shard_tiles)), n_tiles, "tile"
        )
        candidates = blocks.cogroup(shards).applyInArrow(
            partial(_search_tile, self.projection, k, margin), _RESULT_SCHEMA
        )
        ranked = top_n_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def build_index(
    embeddings: DataFrame, bits: int = 256, max_sample: int = 8192, seed: int = 0
) -> VectorIndex:
    """Index (``vec_id``, ``embedding``) rows, learning the codes from up to ``max_sample`` rows.

    A row is dropped if its id is null or its vector is null, zero, contains a null or non-finite
    component, or is not of the most common length. Duplicate ids keep the lexicographically
    smallest vector.
    """
    if bits <= 0 or bits % 64:
        raise ValueError("bits must be a multiple of 64")
    vectors = _filter_valid_embeddings(embeddings)
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.filter(size("vector") == dimensions)

    sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(max(n_rows, 1)))
    sampled_rows = (
        vectors.filter(sample_key < max_sample)
        .orderBy(sample_key, "vec_id")
        .limit(max_sample)
        .toArrow()
    )
    sample = to_matrix(sampled_rows["vector"]).astype(float).reshape(-1, dimensions)
    projection = learn_projection(sample / _norms(sample)[:, None], bits, seed)

    n_shards = max(1, ceil(n_rows * dimensions / COMPONENTS_PER_SHARD))
    sharded = vectors.withColumn("part", hash_block_id(n_shards, "vec_id"))
    deduplicated = _deduplicate_by_id(sharded.repartitionById(n_shards, "part"), "part")
    shards = apply_in_arrow(
        deduplicated.groupBy("part"),
        partial(_build_shard_index, projection),
        _SHARD_SCHEMA,
    )
    return VectorIndex(materialize(shards), n_shards, projection)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(
        isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < float("inf"))
    )


def _deduplicate_by_id(vectors: DataFrame, *extra_keys: str) -> DataFrame:
    return vectors.groupBy(*extra_keys, "vec_id").agg(F.min("vector").alias("vector"))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _build_shard_index(projection: np.ndarray, rows: pa.Table) -> pa.Table:
    vectors = to_matrix(rows["vector"])
    codes, width, *tables = MultiIndex.build(to_binary_codes(vectors, projection))
    payload = pack([rows["vec_id"].to_numpy(), vectors.ravel(), codes.ravel(), *tables])
    return pa.table({"part": rows["part"][:1], "width": [width], "parcel": [payload]})


class _Query(NamedTuple):
    vec_id: int
    vector: np.ndarray
    code: np.ndarray


class _TopK(NamedTuple):
    """A query's running top-k results, nearest first."""

    ids: np.ndarray
    scores: np.ndarray


_EMPTY_TOP_K = _TopK(np.zeros(0, np.int64), np.zeros(0))


def _search_tile(
    projection: np.ndarray,
    k: int,
    margin: float,
    block: pa.Table,
    shard_group: pa.Table,
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    vectors = to_matrix(block["vector"]).astype(float).reshape(-1, len(projection))
    queries = list(
        map(_Query, query_ids, vectors, to_binary_codes(vectors, projection))
    )
    results = [_EMPTY_TOP_K] * len(queries)
    for row in np.argsort(shard_group["part"].to_numpy()):
        results = list(
            map(
                _Searcher(shard_group.slice(row, 1), k, margin).improve,
                queries,
                results,
            )
        )
    result_query_ids = query_ids.repeat([len(top_k.ids) for top_k in results])
    result_columns = map(np.concatenate, zip(_EMPTY_TOP_K, *results))
    return pa.table(
        [result_query_ids, *result_columns], ["query_id", "vec_id", "score"]
    )


class _Searcher:
    def __init__(self, shard: pa.Table, k: int, margin: float):
        self.ids, vectors, codes, *tables = unpack_all(shard)
        self.vectors = vectors.reshape(len(self.ids), -1).astype(float)
        self.norms = _norms(self.vectors)
        self.index = MultiIndex(
            codes.reshape(len(self.ids), -1), shard["width"][0].as_py(), *tables
        )
        self.k, self.margin = k, margin

    def improve(self, query: _Query, previous: _TopK) -> _TopK:
        """Search this shard and merge its matches with the top-k from ``previous`` shards."""
        probe = MultiIndexProbe(self.index, query.code)
        bits = 64 * len(query.code)
        radius = -1
        top_k = previous
        if len(previous.ids) < self.k:
            radius = 0
            target_candidates = _INITIAL_CANDIDATES_PER_RESULT * self.k
            while radius < bits and len(probe.within(radius)) <= target_candidates:
                radius += bits // _RADIUS_STEPS
            top_k = self._rerank(query, probe.within(radius), previous)
        if len(top_k.ids):
            flip_prob = acos(max(-1.0, min(1.0, top_k.scores[-1]))) / pi
            radius_bound = ceil(
                bits * flip_prob
                + self.margin * sqrt(bits * flip_prob * (1 - flip_prob))
            )
            if radius_bound > radius:
                top_k = self._rerank(query, probe.within(radius_bound), previous)
        return top_k

    def _rerank(self, query: _Query, rows: np.ndarray, previous: _TopK) -> _TopK:
        """Score ``rows`` by exact cosine similarity and merge them with the ``previous`` top-k.

        Uses row-wise sums instead of a matrix product so that identical vectors tie exactly.
        """
        rows = rows[self.ids[rows] != query.vec_id]
        dot_products = (self.vectors[rows] * query.vector).sum(axis=1)
        cosines = dot_products / (self.norms[rows] * _norms(query.vector[None]))
        ids = np.append(previous.ids, self.ids[rows])
        scores = np.append(previous.scores, cosines)
        top_indices = np.lexsort((ids, -scores))[: self.k]
        return _TopK(ids[top_indices], scores[top_indices])
