"""Count each text's exclusive shingles: those that occur in no other text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import batches
from shelfwise.llm.frames import (
    group_by_partition_id,
    apply_in_arrow,
    choose_num_partitions,
)
from shelfwise.llm.minmax import build_shingle_sets
from shelfwise.llm.parcels import PAYLOAD_SCHEMA, deal, unpack_all

SHINGLES_PER_PARTITION = 2_000_000


def count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, n_shingles: int
) -> DataFrame:
    """Return the exclusive shingle count (``own``) of each ``node`` whose ``text`` has any.

    ``n_shingles`` estimates the total across all texts and only determines the partition count.
    """
    parts = choose_num_partitions(
        texts.sparkSession, n_shingles, SHINGLES_PER_PARTITION
    )
    shingles = texts.mapInArrow(
        partial(_partition_shingles, shingle_words, parts), PAYLOAD_SCHEMA
    )
    owners = apply_in_arrow(
        group_by_partition_id(shingles, parts),
        partial(_partition_exclusive_owners, parts),
        PAYLOAD_SCHEMA,
    )
    return apply_in_arrow(
        group_by_partition_id(owners, parts), _count_per_node, "node bigint, own bigint"
    )


def _partition_shingles(
    shingle_words: int, parts: int, node_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's distinct shingles by hash.

    Each record holds the shingle, one node that contains it, and whether it is unique in the batch.
    """
    for batch in batches.rebatch_by_text_size(node_batches):
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        first_indices, is_unique = _first_occurrences(shingles)
        owners = batch["node"].to_numpy()[
            batches.parent_indices(offsets)[first_indices]
        ]
        records = [shingles[first_indices], owners, is_unique]
        yield from deal(
            shingles[first_indices] % np.uint64(parts), records
        ).to_batches()


def _partition_exclusive_owners(parts: int, payload_rows: pa.Table) -> pa.Table:
    """Emit the owning node of each exclusive shingle, partitioned by node."""
    shingles, owners, is_unique_in_batch = unpack_all(payload_rows)
    first_indices, is_unique = _first_occurrences(shingles)
    nodes = owners[first_indices[is_unique & is_unique_in_batch[first_indices]]]
    return deal(nodes % parts, [nodes])


def _count_per_node(payload_rows: pa.Table) -> pa.Table:
    nodes, counts = np.unique(*unpack_all(payload_rows), return_counts=True)
    return pa.table({"node": nodes, "own": counts})


def _first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct value's first index, ascending, and whether it occurs exactly once."""
    order = batches.stable_argsort(values)
    run_starts = np.flatnonzero(batches.run_start_mask(values[order]))
    counts = np.zeros(len(values), np.int64)
    counts[order[run_starts]] = np.diff(run_starts, append=len(values))
    first_indices = np.flatnonzero(counts)
    return first_indices, counts[first_indices] == 1
