"""Co-locate repeated text in the same task without shuffling every suffix.

Every window of ``length`` bytes has an anchor (its minimizer): the shorter substring with the
smallest hash. Equal windows have equal anchors, so a window whose anchor occurs once in the corpus
is unique and is dropped. All other windows are partitioned by the position of their anchor's first
occurrence. Adjacent windows of a duplicate map to adjacent positions, so they are shuffled together
as one long passage.

The more frequent an anchor, the narrower the range of first positions assigned to one task, which
bounds the task's load. Anchors that would still cause skew are ``salted`` across many tasks. Hashes
are only used for routing: a collision shuffles some extra text but never changes the result.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    substr,
    transform,
    xxhash64,
)

from shelfwise.llm import batches, frames
from shelfwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from shelfwise.llm.frames import (
    group_by_partition_id,
    apply_in_arrow,
    choose_num_partitions,
)
from shelfwise.llm.parcels import (
    PAYLOAD_SCHEMA,
    deal,
    pack,
    build_payload_rows,
    split_by_partition,
    unpack_all,
)

CHUNK_BYTES = 4 << 20
SEGMENT_BYTES = 256 << 10
COPIES_PER_TASK = 4096
# Replaces a null ``doc_id`` so that it sorts last.
NULL_DOC_SENTINEL = 2**63 - 1

_GROUP_BITS = 20
_HASH_BITS = 40
_CACHE_BYTES = 24 << 10
_HASH_MULTIPLIERS = mix64(np.arange(1, 65)) | np.uint64(1)


class Passages(NamedTuple):
    """A columnar batch of document slices: document keys, start offsets and concatenated bytes.

    ``shelves`` holds each passage's bucket id within its partition. Passages in different buckets
    share no window, so buckets can be indexed independently.
    """

    docs: np.ndarray
    text_hashes: np.ndarray
    shelves: np.ndarray
    salted: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    def cut(
        self, indices: np.ndarray, relative_starts: np.ndarray, lengths: np.ndarray
    ) -> "Passages":
        """Slice ``lengths`` bytes from the passages at ``indices``, from ``relative_starts`` on."""
        data = self.data[
            concat_ranges(
                lengths_to_offsets(self.lengths)[indices] + relative_starts, lengths
            )
        ]
        metadata = (
            column[indices]
            for column in (self.docs, self.text_hashes, self.shelves, self.salted)
        )
        return Passages(
            *metadata, self.starts[indices] + relative_starts, lengths, data
        )

    def deal(self, group_hashes: np.ndarray, parts: int) -> pa.Table:
        """Build payload rows that route equal ``group_hashes`` to the same partition and bucket."""
        bucketed = self._replace(shelves=(group_hashes >> 56).astype(np.uint8))
        offsets = lengths_to_offsets(self.lengths)
        payloads = {}
        for partition_id, rows in split_by_partition(group_hashes % np.uint64(parts)):
            data = self.data[concat_ranges(offsets[rows], self.lengths[rows])]
            payloads[partition_id] = pack(
                [*(column[rows] for column in bucketed[:-1]), data]
            )
        return build_payload_rows(
            list(payloads), [0] * len(payloads), list(payloads.values())
        )


def find_shared_passages(docs: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return ``Passages`` payloads covering each repeated window once, and the partition count."""
    total_bytes = frames.total(docs, octet_length("text"))
    parts = choose_num_partitions(docs.sparkSession, total_bytes, CHUNK_BYTES)
    chunk_id = pmod(xxhash64("doc", "text_hash", "start"), lit(parts)).cast("int")
    segments = _split_into_segments(docs, length).withColumn("part", chunk_id)
    chunks = frames.repartition_by_partition_id(segments, parts).distinct()
    anchor_counts = apply_in_arrow(
        chunks.groupBy("part"), partial(_count_anchors, length, parts), PAYLOAD_SCHEMA
    )
    repeated_anchors = group_by_partition_id(anchor_counts, parts).applyInArrow(
        _find_repeated_anchors, PAYLOAD_SCHEMA
    )
    cogrouped = chunks.groupBy("part").cogroup(
        group_by_partition_id(repeated_anchors, parts)
    )
    return (
        cogrouped.applyInArrow(
            partial(_extract_passages, length, parts, COPIES_PER_TASK), PAYLOAD_SCHEMA
        ),
        parts,
    )


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes in ``data``."""
    hashes, hashed_length = data.astype(np.uint64), 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * _HASH_MULTIPLIERS[hashed_length.bit_length()]
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes * _HASH_MULTIPLIERS[0]


def _split_into_segments(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded segments that overlap so each window lies in exactly one."""
    text = col("text").cast("binary")
    starts = sequence(lit(0), F.length(text) - length, lit(SEGMENT_BYTES))
    segment_size = lit(SEGMENT_BYTES + length - 1)
    segments = frames.let(
        text,
        lambda data: transform(
            starts, lambda offset: substr(data, offset + 1, segment_size)
        ),
    )
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_DOC_SENTINEL)).alias("doc")
    segmented = docs.filter(octet_length("text") >= length).select(
        doc_id, xxhash64("text").alias("text_hash"), segments.alias("pieces")
    )
    exploded = segmented.select(
        "doc", "text_hash", posexplode_outer("pieces").alias("number", "data")
    )
    start = col("number").cast("long") * SEGMENT_BYTES
    return exploded.select("doc", "text_hash", start.alias("start"), "data")


class _AnchoredWindows(NamedTuple):
    """A chunk's windows, run-length encoded by anchor: start position, window count and anchor."""

    segments: Passages
    positions: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def _compute_anchors(chunk: pa.Table, length: int) -> _AnchoredWindows:
    sort_keys = ["doc", "text_hash", "start"]
    chunk = chunk.sort_by([(key, "ascending") for key in sort_keys])
    data, offsets = batches.to_bytes(chunk["data"])
    sizes = np.diff(offsets)
    anchor_length = max(1, length * 3 // 5)
    runs = []
    for rows in batches.slice_by_size(sizes, _CACHE_BYTES):
        bounds = offsets[rows.start : rows.stop + 1]
        min_hashes = substring_hashes(data[bounds[0] : bounds[-1]], anchor_length)
        covered_length = anchor_length
        while covered_length < length:
            step = min(covered_length - anchor_length + 1, length - covered_length)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_length = covered_length + step
        segment_starts = bounds[:-1] - bounds[0]
        window_stops = bounds[1:] - bounds[0] - length + 1
        is_run_start = np.append(run_start_mask(min_hashes), True)
        is_run_start[segment_starts] = is_run_start[window_stops] = True
        run_starts = np.flatnonzero(is_run_start)
        valid_runs = np.flatnonzero(
            run_starts
            < window_stops[np.searchsorted(segment_starts, run_starts, "right") - 1]
        )
        runs.append(
            (
                bounds[0] + run_starts[valid_runs],
                np.diff(run_starts)[valid_runs],
                min_hashes[run_starts[valid_runs]],
            )
        )
    *doc_keys, starts = (chunk[key].to_numpy() for key in sort_keys)
    segments = Passages(
        *doc_keys, *np.zeros((2, len(chunk)), np.uint8), starts, sizes, data
    )
    return _AnchoredWindows(segments, *map(np.concatenate, zip(*runs, strict=True)))


def _group_equal_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the values and the offsets of each run of equal values in it."""
    order = batches.stable_argsort(values)
    return order, np.append(np.flatnonzero(run_start_mask(values[order])), len(values))


def _count_anchors(length: int, parts: int, chunk: pa.Table) -> pa.Table:
    """Emit one (hash, first position, count) record per distinct anchor in the chunk.

    In periodic text a single anchor can span arbitrarily many windows, so a run counts as one extra
    occurrence per ``length`` windows.
    """
    _, positions, n_windows, anchors = _compute_anchors(chunk, length)
    order, offsets = _group_equal_values(anchors)
    counts = np.zeros(len(anchors), np.int64)
    first_indices = np.minimum.reduceat(order, offsets[:-1])
    counts[first_indices] = np.add.reduceat(
        1 + n_windows[order] // length, offsets[:-1]
    )
    first_indices = np.flatnonzero(counts)
    hashes = mix64(anchors[first_indices])
    records = [
        hashes & np.uint64(2**_HASH_BITS - 1),
        positions[first_indices],
        counts[first_indices],
    ]
    return deal(
        (hashes >> 32) * np.uint64(parts) >> 32, records, chunk["part"][0].as_py()
    )


def _find_repeated_anchors(anchor_counts: pa.Table) -> pa.Table:
    """Send each chunk its repeated anchors: local position, global first position, total count."""
    hashes, positions, counts, chunk_ids = unpack_all(anchor_counts, with_senders=True)
    order, offsets = _group_equal_values(hashes)
    group_ids = batches.parent_indices(offsets)
    total_counts = np.add.reduceat(counts[order], offsets[:-1])
    first_positions = np.minimum.reduceat(
        (chunk_ids << 32 | positions)[order], offsets[:-1]
    )
    is_repeated = total_counts[group_ids] > 1
    record_indices = order[is_repeated]
    group_ids = group_ids[is_repeated]
    return deal(
        chunk_ids[record_indices],
        [
            positions[record_indices],
            first_positions[group_ids],
            total_counts[group_ids],
        ],
    )


def _extract_passages(
    length: int,
    parts: int,
    copies_per_task: int,
    chunk: pa.Table,
    repeated_anchors: pa.Table,
) -> pa.Table:
    if not len(repeated_anchors):
        return build_payload_rows([], [], [])
    segments, positions, n_windows, anchors = _compute_anchors(chunk, length)
    repeated_positions, first_positions, total_counts = unpack_all(repeated_anchors)
    repeated_hashes = anchors[np.searchsorted(positions, repeated_positions)]
    record_indices = (
        pc.index_in(anchors, pa.array(repeated_hashes)).fill_null(-1).to_numpy()
    )
    matched_runs = np.flatnonzero(record_indices >= 0)
    positions = positions[matched_runs]
    n_windows = n_windows[matched_runs]
    record_indices = record_indices[matched_runs]

    # Round counts up to a power of 16 so that adjacent anchors usually get the same value.
    count_bits = (
        (np.frexp(total_counts[record_indices] - 1)[1].astype(np.int64) + 3) // 4 * 4
    )
    n_salts = np.maximum((1 << count_bits) // copies_per_task, 1)
    range_bits = _GROUP_BITS - np.minimum(count_bits, copies_per_task.bit_length() - 1)
    range_hashes = mix64(
        (first_positions[record_indices] >> range_bits) * 64 + count_bits
    )
    group_hashes = mix64(
        range_hashes + (chunk["part"][0].as_py() % n_salts).astype(np.uint64)
    )

    is_run_start = run_start_mask(group_hashes)
    is_run_start[1:] |= positions[1:] != (positions + n_windows)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    offsets = lengths_to_offsets(segments.lengths)
    segment_indices = np.searchsorted(offsets, positions[run_starts], "right") - 1
    sizes = np.add.reduceat(n_windows, run_starts) + length - 1
    passages = segments.cut(
        segment_indices, positions[run_starts] - offsets[segment_indices], sizes
    )
    passages = passages._replace(salted=(n_salts[run_starts] > 1).astype(np.uint8))
    return passages.deal(group_hashes[run_starts], parts)
