"""Near-duplicate detection using min-max hash LSH, with matches verified on full shingle sets.

Any two texts that share a bucket are either compared or already known to be connected, without
materializing candidate pairs:

1. Collapse texts with identical shingle sets into one node.
2. Among nodes that share a bucket, prune those with too many exclusive shingles to match any other
   node. This clears hot buckets caused by boilerplate text in linear time.
3. Compare each node, in small blocks, with the most central node it shares a bucket with and with
   the other nodes assigned to that centre. This resolves near-duplicate groups in linear time.
4. Resolve buckets that still contain unconnected nodes exactly, in bounded tiles. Nodes in the
   largest component are compared only with nodes outside it, not with each other.

Tasks emit one edge per node, and the connected components of those edges are the duplicate groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwise.llm import batches, frames
from shelfwise.llm.components import connected_components
from shelfwise.llm.frames import (
    skew_safe_join,
    apply_in_arrow,
    materialize,
    materialize_with_cleanup,
)
from shelfwise.llm.minmax import (
    SimilarityConfig,
    lsh_band_keys,
    cluster_similar_sets,
    build_shingle_sets,
)
from shelfwise.llm.own_shingles import count_exclusive_shingles

# Target load per block, where a node's load is its shingle count plus a fixed overhead.
# The small size applies while the block count stays low.
SMALL_BLOCK = 100_000
LARGE_BLOCK = 1_500_000

_BASE_LOAD_PER_NODE = 1000
_SMALL_BLOCK_COUNT = 16
_SKETCH_SCHEMA = (
    "row_key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, digest binary, "
    "buckets array<bigint>"
)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the row to keep.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``,
    ``kept`` and ``row_key``. ``component_id`` is the smallest ``doc_id`` in the group (nulls last),
    and exactly one row with that id is kept. Null texts and texts with no words never match.
    ``row_key`` identifies the row for ``frames.drop_flagged_duplicates``.
    """
    texts = docs.select(frames.row_key(), frames.text_or_empty().alias("text"))
    sketches = texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    # Hashing a long is one-to-one, so row ids stay unique but are in no particular order.
    sketches = materialize(
        sketches.withColumn("row", xxhash64(monotonically_increasing_id()))
    )
    rows = materialize_with_cleanup(
        docs.sparkSession, partial(_assign_groups, texts, sketches, similarity)
    )

    doc_id = col("row_key.doc_id")
    first_row = F.min(
        struct(doc_id.isNull(), doc_id, "row_key.text_hash", "row")
    ).alias("first")
    groups = (
        rows.groupBy("group")
        .agg(first_row, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return skew_safe_join(rows, materialize(groups), "group").select(
        doc_id,
        "n_shingles",
        coalesce("first.doc_id", doc_id).alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    return frames.drop_flagged_duplicates(
        docs, find_near_duplicates(docs, similarity).filter("group_size > 1")
    )


def _compute_sketches(
    similarity: SimilarityConfig, doc_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(doc_batches):
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        bucket_keys = lsh_band_keys(shingles, offsets[:-1][sizes > 0], similarity)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop]) if start < stop else None
            for start, stop in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "buckets": batches.to_lists(
                    bucket_keys.ravel(),
                    batches.lengths_to_offsets(sizes > 0) * similarity.bands,
                ),
            }
        )


def _assign_groups(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each row with a ``group``: the root node of its connected component."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("row").alias("node"), F.count("*").alias("size")
    )
    rows = skew_safe_join(
        sketches, materialize(digest_groups.filter("size > 1").drop("size")), "digest"
    )
    rows = rows.withColumn("node", coalesce("node", "row"))
    nodes = rows.filter("node = row")
    edges = materialize_with_cleanup(
        texts.sparkSession, partial(_find_verified_edges, texts, nodes, similarity)
    )
    with_roots = skew_safe_join(rows, connected_components(edges), "node")
    return with_roots.select(
        "row_key", "row", "n_shingles", coalesce("root", "node").alias("group")
    )


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = materialize_with_cleanup(
        texts.sparkSession, partial(_find_candidates, nodes)
    )
    candidate_keys = skew_safe_join(
        nodes, candidates.select("node"), "node", "semi"
    ).select("row_key", "node")
    node_texts = skew_safe_join(
        texts, materialize(candidate_keys), "row_key", "inner"
    ).select("node", "text")
    node_texts = materialize(node_texts.distinct())
    candidates = materialize(
        _filter_by_shingle_overlap(candidates, node_texts, similarity)
    )

    def find_roots(assignments: DataFrame) -> DataFrame:
        assignments = materialize(assignments)
        tasks = skew_safe_join(node_texts, assignments, "node", "inner").groupBy("task")
        return materialize(
            apply_in_arrow(
                tasks,
                partial(_find_local_components, similarity),
                "node long, root long",
            )
        )

    block_roots = find_roots(_assign_blocks_by_centre(candidates))
    tile_roots = find_roots(
        _tile_unresolved_buckets(
            materialize(skew_safe_join(candidates, block_roots, "node", "inner"))
        )
    )
    return block_roots.union(tile_roots).filter("node != root").toDF("a", "b")


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", explode("buckets")).drop("buckets")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``, with their ``load`` and those buckets' total size."""
    load = (col("n_shingles") + _BASE_LOAD_PER_NODE).alias("load")
    members = _explode_buckets(nodes.select("node", "buckets", load))
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    return (
        skew_safe_join(members, shared_buckets, "bucket", "inner")
        .groupBy("node", "load")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _filter_by_shingle_overlap(
    candidates: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates that share enough shingles with all the others combined to match."""
    total_load = frames.total(candidates, "load")
    exclusive_counts = materialize(
        count_exclusive_shingles(node_texts, similarity.shingle_words, total_load)
    )
    n_shingles = col("load") - _BASE_LOAD_PER_NODE
    can_match = (
        100 * (n_shingles - zeroifnull("own")) >= similarity.percent * n_shingles
    )
    return (
        skew_safe_join(candidates, exclusive_counts, "node")
        .filter(can_match)
        .drop("own")
    )


def _assign_blocks_by_centre(candidates: DataFrame) -> DataFrame:
    """Assign each node to one of its centre's blocks, and replicate the centre to all of them.

    Centre replicas are flagged with ``is_guest``.
    """
    members = _explode_buckets(candidates)
    bucket_centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("best")
    )
    node_centres = skew_safe_join(
        members, materialize(bucket_centres), "bucket", "inner"
    ).groupBy("node", "load")
    node_centres = materialize(node_centres.agg(F.max("best").node.alias("centre")))
    n_blocks = ceil(F.sum("load") / SMALL_BLOCK).alias("blocks")
    block_counts = materialize(node_centres.groupBy("centre").agg(n_blocks))
    assigned_nodes = skew_safe_join(
        node_centres, block_counts, "centre", "inner"
    ).withColumns({"block": pmod("node", "blocks"), "is_guest": lit(False)})
    centre_replicas = block_counts.withColumns(
        {
            "node": col("centre"),
            "block": _explode_range(col("blocks")),
            "is_guest": lit(True),
        }
    )
    output_exprs = [
        "node",
        "node AS label",
        "xxhash64(centre, block) AS task",
        "is_guest",
    ]
    return assigned_nodes.selectExpr(output_exprs).union(
        centre_replicas.selectExpr(output_exprs)
    )


def _tile_unresolved_buckets(nodes_with_roots: DataFrame) -> DataFrame:
    """Split buckets that span several components into comparison tiles.

    Buckets are grouped by ``host``, the root of their largest component. Each node outside that
    component is compared with every node in the host's unresolved buckets.
    """
    members = _explode_buckets(nodes_with_roots)
    root_counts = members.groupBy("bucket", "root").count()
    majority_root = F.max(struct("count", "root")).root.alias("host")
    unresolved_buckets = (
        root_counts.groupBy("bucket")
        .agg(majority_root, F.count("*").alias("roots"))
        .filter("roots > 1")
    )
    unresolved_nodes = skew_safe_join(
        members, materialize(unresolved_buckets), "bucket", "inner"
    )
    unresolved_nodes = materialize(
        unresolved_nodes.select("host", "node", "root", "load").distinct()
    )

    def count_blocks(condition: Column) -> Column:
        load = F.sum(when(condition, col("load")))
        n_small_blocks = least(ceil(load / SMALL_BLOCK), lit(_SMALL_BLOCK_COUNT))
        return greatest(n_small_blocks, ceil(load / LARGE_BLOCK))

    # Outer blocks (nodes outside the largest component) are numbered first and pair with all
    # blocks. Inner blocks pair only with outer blocks.
    is_outer = col("root") != col("host")
    block_counts = unresolved_nodes.groupBy("host").agg(
        count_blocks(is_outer).alias("outer"), count_blocks(~is_outer).alias("inner")
    )
    n_outer, n_inner = col("outer"), col("inner")
    block = when(is_outer, pmod("node", n_outer)).otherwise(
        n_outer + pmod("node", n_inner)
    )
    assignments = skew_safe_join(
        unresolved_nodes, materialize(block_counts), "host", "inner"
    ).withColumns(
        {
            "block": block,
            "other": _explode_range(
                when(is_outer, n_outer + n_inner).otherwise(n_outer)
            ),
        }
    )
    task = xxhash64("host", least("block", "other"), greatest("block", "other")).alias(
        "task"
    )
    return assignments.filter("block != other").select(
        "node", col("root").alias("label"), task, lit(False).alias("is_guest")
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _find_local_components(similarity: SimilarityConfig, task: pa.Table) -> pa.Table:
    """Return the root of each label in the task. A centre replica is the root of its component."""
    is_replica = task["is_guest"].to_numpy()
    node_ids, labels = np.unique(task["label"].to_numpy(), return_inverse=True)
    shingle_sets = build_shingle_sets(
        task["text"].combine_chunks(), similarity.shingle_words
    )
    components = cluster_similar_sets(*shingle_sets, labels, similarity.percent)
    roots = node_ids.copy()
    roots[components[is_replica]] = node_ids[labels[is_replica]]
    labels, first_indices = np.unique(labels[~is_replica], return_index=True)
    return pa.table(
        {
            "node": node_ids[labels],
            "root": roots[components[~is_replica][first_indices]],
        }
    )
