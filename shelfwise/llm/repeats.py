"""Find and remove passages repeated across documents using enhanced suffix arrays.

The ``passages`` module co-locates candidate text, with a bounded amount per task. Each task indexes
its distinct passages and scans the index for maximal repeats and all their occurrences. Texts are
treated as UTF-8 bytes, and a repeat never crosses a document boundary.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    substr,
    zip_with,
)

from shelfwise.llm import batches, frames
from shelfwise.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from shelfwise.llm.frames import (
    skew_safe_join,
    group_by_partition_id,
    apply_in_arrow,
    materialize,
    materialize_with_cleanup,
)
from shelfwise.llm.parcels import PAYLOAD_SCHEMA, pack, unpack, unpack_all
from shelfwise.llm.passages import (
    NULL_DOC_SENTINEL,
    Passages,
    find_shared_passages,
    substring_hashes,
)
from shelfwise.llm.suffix_array import SuffixArray

MIN_LENGTH = 50

# Suffix sorting is random access, so it is several times faster when the index fits in CPU cache.
_INDEX_BYTES = 48 << 10
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc", "text_hash", "start", "end", "repeat_id")]
    + [("undecided", pa.binary())]
)
_MATCH_DDL = (
    "doc long, text_hash long, start long, `end` long, repeat_id long, undecided binary"
)


def maximal_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return all occurrences (``repeat_id``, ``doc_id``, ``start``, ``end``) of maximal repeats.

    A repeat has at least ``min_length`` bytes and occurs at least twice, in one or more documents.
    ``repeat_id`` is a hash of its bytes, and ``end`` is exclusive. Repeats are only maximal within
    the passages indexed by one task. A repeat that is very long or frequent, or contains a more
    frequent one, is therefore split into fragments that overlap by ``min_length - 1`` bytes. Every
    repeated window is still covered.
    """
    occurrences = _find_repeats(docs, min_length, list_groups=True).distinct()
    return occurrences.select("repeat_id", _nullable_doc_id(), "start", "end")


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the ``removed`` ranges (``start``,
    exclusive ``end``) and the ``kept`` bytes, which may end mid-character. Substrings are matched
    against the original input. Rows with the same id are not deduplicated against each other, and a
    null id sorts last.
    """
    removed_ranges = materialize_with_cleanup(
        docs.sparkSession, lambda: _merge_spans(_find_repeats(docs, min_length, False))
    )
    texts = frames.select_id_and_text(docs).select(
        frames.row_key(), col("text").cast("binary")
    )
    joined = skew_safe_join(
        texts,
        removed_ranges,
        "row_key",
        size=frames.total(removed_ranges, size("removed")),
    )
    joined = joined.withColumn("removed", coalesce("removed", array()))
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    return joined.select(
        "row_key.doc_id",
        n_bytes,
        "removed",
        _remove_byte_ranges(col("text"), col("removed")),
    )


def _nullable_doc_id() -> Column:
    return nullif(col("doc"), lit(NULL_DOC_SENTINEL)).alias("doc_id")


def _find_repeats(docs: DataFrame, min_length: int, list_groups: bool) -> DataFrame:
    """Return all maximal repeat occurrences if ``list_groups``, else only spans in later documents.

    Salted text is co-located with only some of its duplicates. Each task therefore emits the salted
    windows it found in no earlier document, and those are repartitioned by window hash for a
    second, much smaller pass.
    """
    passages, parts = find_shared_passages(docs, min_length)
    scan = partial(_scan_partition, min_length, list_groups)
    first_pass = materialize(
        apply_in_arrow(group_by_partition_id(passages, parts), scan, _MATCH_DDL)
    )
    undecided = first_pass.select("undecided").dropna()
    windows = undecided.mapInArrow(
        partial(_partition_windows, min_length, parts), PAYLOAD_SCHEMA
    )
    second_pass = apply_in_arrow(
        group_by_partition_id(windows, parts), scan, _MATCH_DDL
    )
    return first_pass.union(second_pass).filter(isnull("undecided")).drop("undecided")


class _Repeat(NamedTuple):
    starts: np.ndarray
    length: int


class _RepeatIndex:
    """An index of the maximal repeats in a set of passages.

    Passages are dictionary-encoded so that duplicates are indexed once. ``kinds`` holds each
    passage's dictionary id.
    """

    def __init__(self, passages: Passages, min_length: int):
        encoded = batches.from_bytes(
            passages.data, lengths_to_offsets(passages.lengths)
        ).dictionary_encode()
        self.passages = passages
        self.min_length = min_length
        self.kinds = encoded.indices.to_numpy()
        self.data, self.offsets = batches.to_bytes(encoded.dictionary)
        self.kind_at = parent_indices(self.offsets)
        self.copies = np.bincount(self.kinds)

    def repeats(self) -> Iterator[_Repeat]:
        """Yield the left-diverse LCP intervals, then whole passages that occur more than once."""
        suffix_array = SuffixArray.build(self.data, self.offsets)
        for first, stop, length in suffix_array.maximal_repeats(self.min_length):
            yield _Repeat(suffix_array.starts[first:stop], length)
        for dict_id in np.flatnonzero(self.copies > 1):
            yield _Repeat(
                self.offsets[dict_id : dict_id + 1],
                self.offsets[dict_id + 1] - self.offsets[dict_id],
            )

    def has_earlier_copy(self) -> np.ndarray:
        """Return a mask of the passage windows that also occur in an earlier document."""
        min_doc_ids = np.full(len(self.copies), NULL_DOC_SENTINEL)
        np.minimum.at(min_doc_ids, self.kinds, self.passages.docs)
        doc_id_by_position = min_doc_ids[self.kind_at]
        covered_until = np.zeros(len(self.data), np.int64)
        for starts, length in self.repeats():
            doc_ids = doc_id_by_position[starts]
            later_starts = starts[doc_ids > doc_ids.min()]
            covered_until[later_starts] = np.maximum(
                covered_until[later_starts], later_starts + length - self.min_length + 1
            )
        is_covered = np.maximum.accumulate(covered_until) > np.arange(
            len(covered_until)
        )
        n_windows = self.passages.lengths - self.min_length + 1
        is_later_copy = np.repeat(
            self.passages.docs > min_doc_ids[self.kinds], n_windows
        )
        return (
            is_covered[concat_ranges(self.offsets[self.kinds], n_windows)]
            | is_later_copy
        )

    def occurrences(self) -> Iterator[pa.Table]:
        order = batches.stable_argsort(self.kinds)
        group_offsets = lengths_to_offsets(self.copies)
        for starts, length in self.repeats():
            dict_ids = self.kind_at[starts]
            passage_indices = order[
                concat_ranges(group_offsets[dict_ids], self.copies[dict_ids])
            ]
            relative_starts = np.repeat(
                starts - self.offsets[dict_ids], self.copies[dict_ids]
            )
            repeat_id = (
                xxhash.xxh3_64_intdigest(self.data[starts[0] : starts[0] + length]) >> 1
            )
            yield _spans(
                self.passages, passage_indices, relative_starts, length, repeat_id
            )


def _scan_partition(
    min_length: int, list_groups: bool, payload_rows: pa.Table
) -> pa.Table:
    passages = Passages(*unpack_all(payload_rows))
    order = batches.stable_argsort(passages.shelves)
    bucket_offsets = lengths_to_offsets(np.bincount(passages.shelves))
    bucket_sizes = batches.sequence_sums(passages.lengths[order], bucket_offsets)
    span_tables, undecided = [], []
    for buckets in batches.slice_by_size(bucket_sizes, _INDEX_BYTES):
        passage_indices = order[
            bucket_offsets[buckets.start] : bucket_offsets[buckets.stop]
        ]
        batch_spans, batch_undecided = _scan_passage_batches(
            passages.cut(passage_indices, 0, passages.lengths[passage_indices]),
            min_length,
            list_groups,
        )
        span_tables += batch_spans
        undecided += [batch_undecided] if len(batch_undecided.docs) else []
    undecided_rows = (
        [{"undecided": pack(list(map(np.concatenate, zip(*undecided))))}]
        if undecided
        else []
    )
    return pa.concat_tables(
        [*span_tables, pa.Table.from_pylist(undecided_rows, _MATCH_SCHEMA)]
    ).combine_chunks()


def _scan_passage_batches(
    passages: Passages, min_length: int, list_groups: bool
) -> tuple[list[pa.Table], Passages]:
    """Return the matched spans and the runs of salted windows that need a second pass."""
    index = _RepeatIndex(passages, min_length)
    is_duplicate = index.has_earlier_copy()

    offsets = lengths_to_offsets(passages.lengths - min_length + 1)
    is_run_start = run_start_mask(is_duplicate)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    passage_indices = np.searchsorted(offsets, run_starts, "right") - 1
    runs = (
        passage_indices,
        run_starts - offsets[passage_indices],
        np.diff(run_starts, append=offsets[-1]) + min_length - 1,
    )

    if list_groups:
        span_tables = list(index.occurrences())
    else:
        span_tables = [
            _spans(passages, *(column[is_duplicate[run_starts]] for column in runs))
        ]
    is_undecided = ~is_duplicate[run_starts] & (passages.salted[passage_indices] > 0)
    return span_tables, passages.cut(*(column[is_undecided] for column in runs))


def _spans(
    passages: Passages,
    indices: np.ndarray,
    relative_starts: np.ndarray,
    lengths,
    repeat_id: int = 0,
) -> pa.Table:
    starts = passages.starts[indices] + relative_starts
    columns = [
        passages.docs[indices],
        passages.text_hashes[indices],
        starts,
        starts + lengths,
    ]
    return pa.table(
        [*columns, np.full(len(indices), repeat_id), pa.nulls(len(indices))],
        schema=_MATCH_SCHEMA,
    )


def _partition_windows(
    length: int, parts: int, undecided: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for payload in (
        value.as_py() for batch in undecided for value in batch["undecided"]
    ):
        runs = Passages(*unpack(payload))
        n_windows = runs.lengths - length + 1
        run_indices = parent_indices(lengths_to_offsets(n_windows))
        relative_starts = concat_ranges(np.zeros_like(n_windows), n_windows)
        hashes = substring_hashes(runs.data, length)[
            lengths_to_offsets(runs.lengths)[run_indices] + relative_starts
        ]
        unsalted = runs._replace(salted=np.zeros_like(runs.salted))
        windows = unsalted.cut(
            run_indices, relative_starts, np.full(len(run_indices), length)
        )
        yield from windows.deal(batches.mix64(hashes), parts).to_batches()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted array of ranges."""
    doc_keys = ["doc", "text_hash"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(doc_window))
    merged = numbered.groupBy(*doc_keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
    ranges_by_doc = merged.groupBy(*doc_keys).agg(removed)
    return ranges_by_doc.select(
        struct(_nullable_doc_id(), "text_hash").alias("row_key"), "removed"
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Concatenate the bytes outside ``ranges``, via string, the only type joined in linear time."""
    starts = concat(array(lit(0)), ranges.end)
    stops = concat(ranges.start, array(F.length(data)))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary").alias("kept")
