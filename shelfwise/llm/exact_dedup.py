"""Two-pass exact deduplication that uses a Bloom filter to shuffle only candidate duplicates.

The first pass hashes every text into a blocked Bloom filter, in which a hash sets four bits of one
64-bit word, and tracks the bits set more than once. A duplicate hash always matches all four of its
bits against those, while a unique hash rarely does. The second pass probes these bits: rows that
miss are unique and skip the shuffle, and only the rest are shuffled by hash and compared.

The filter grows with the corpus, so it is never collected in one place. Tasks merge it segment by
segment and keep only the words that could contain a duplicate hash. Those words are broadcast one
bounded hash range at a time.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    conv,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from shelfwise.llm import frames
from shelfwise.llm.frames import (
    skew_safe_join,
    group_by_partition_id,
    choose_num_partitions,
    materialize,
)
from shelfwise.llm.parcels import PAYLOAD_SCHEMA, deal, unpack_all
from shelfwise.operators.joins import union_by_name

# About two hashes per word gives a false positive rate of roughly 0.1%.
ROWS_PER_WORD = 2
ROWS_PER_SEGMENT = 2_000_000
WORDS_PER_BROADCAST = 2_000_000

_KEY_BITS = 60
_LANES = 4
_LANE_BITS = 16


def find_duplicates(
    docs: DataFrame, words_per_broadcast: int = WORDS_PER_BROADCAST
) -> DataFrame:
    """Group the texts that are identical after removing ASCII whitespace.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the text without whitespace), ``compared`` (whether the Bloom filter flagged it as a
    candidate) and ``row_key``. Exactly one row per group is kept: the longest in code points, with
    ties broken by smallest ``doc_id`` (nulls last), then arbitrarily. Null, empty and blank texts
    form a single group.
    """
    fingerprints = materialize(_compute_fingerprints(docs).sortWithinPartitions("key"))
    n_rows = fingerprints.count()
    address_bits = (n_rows // ROWS_PER_WORD).bit_length()
    fingerprints = fingerprints.withColumns(
        {
            "word": shiftright("key", _KEY_BITS - address_bits),
            "mask": _bloom_mask(col("key")),
        }
    )
    bloom_filter = materialize(_build_duplicate_filter(fingerprints, n_rows))
    range_size = ceil(
        2**_KEY_BITS / max(1, ceil(bloom_filter.count() / words_per_broadcast))
    )
    results = []
    for range_start in range(0, 2**_KEY_BITS, range_size):
        key_bounds = (range_start, range_start + range_size - 1)
        word_bounds = (key >> (_KEY_BITS - address_bits) for key in key_bounds)
        flagged = _flag_duplicates(
            fingerprints.filter(col("key").between(*key_bounds)),
            bloom_filter.filter(col("word").between(*word_bounds)),
        )
        # Materialize each range's result so that only one broadcast is in memory at a time.
        results.append(
            flagged if range_size == 2 ** _KEY_BITS else materialize(flagged)
        )
    return union_by_name(results)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_duplicates`` keeps, with all their columns."""
    return frames.drop_flagged_duplicates(
        docs, find_duplicates(docs).filter("group_size > 1")
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    text = frames.text_or_empty()
    digest = sha2(regexp_replace(text, f"[{frames.WHITE_SPACE}]+", ""), 256)
    hashed = docs.select(
        frames.row_key(), length(text).alias("length"), digest.alias("hex")
    )
    key = conv(substring("hex", 1, _KEY_BITS // 4), 16, 10).cast("long")
    return hashed.select(
        "row_key", "length", unhex("hex").alias("digest"), key.alias("key")
    )


def _bloom_mask(key: Column) -> Column:
    """Build a 64-bit mask with one bit set per lane, selected by the key's low bits."""
    positions = (
        shiftright(key, 4 * i) % _LANE_BITS + _LANE_BITS * i for i in range(_LANES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _build_duplicate_filter(fingerprints: DataFrame, n_rows: int) -> DataFrame:
    """Return the Bloom filter words (``word``, ``twice``) with a bit set twice in every lane."""
    segments = choose_num_partitions(
        fingerprints.sparkSession, n_rows, ROWS_PER_SEGMENT
    )
    partials = fingerprints.select("word", "mask").mapInArrow(
        partial(_build_partial_filter, segments), PAYLOAD_SCHEMA
    )
    return group_by_partition_id(partials, segments).applyInArrow(
        _merge_partial_filters, "word bigint, twice bigint"
    )


def _build_partial_filter(
    segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = batch["mask"].to_numpy()
        addresses, seen_once, seen_twice = _merge(
            batch["word"].to_numpy(), masks, np.zeros_like(masks)
        )
        yield from deal(
            addresses % segments, [addresses, seen_once, seen_twice]
        ).to_batches()


def _merge_partial_filters(partials: pa.Table) -> pa.Table:
    addresses, _, seen_twice = _merge(*unpack_all(partials))
    all_lanes_set = seen_twice.view(np.uint16).reshape(-1, _LANES).all(axis=1)
    return pa.table(
        {"word": addresses[all_lanes_set], "twice": seen_twice[all_lanes_set]}
    )


def _merge(
    addresses: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge filter words by address. A bit set in more than one of them is marked as seen twice."""
    unique_addresses, group_ids = np.unique(addresses, return_inverse=True)
    merged_once, merged_twice = np.zeros((2, len(unique_addresses)), np.int64)
    np.bitwise_or.at(merged_once, group_ids, seen_once)
    np.bitwise_or.at(merged_twice, group_ids, seen_twice)
    for bit in range(64):
        bit_counts = np.bincount(
            group_ids, (seen_once >> bit) & 1, len(unique_addresses)
        )
        merged_twice |= (bit_counts > 1).astype(np.int64) << bit
    return unique_addresses, merged_once, merged_twice


def _flag_duplicates(fingerprints: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    is_candidate = col("twice").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    probed = fingerprints.join(broadcast(bloom_filter), "word", "left").select(
        "row_key.doc_id", "row_key", "length", "digest", is_candidate.alias("compared")
    )
    unique_docs = probed.filter("NOT compared").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    sha256 = lower(F.hex("digest")).alias("text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "kept", sha256, "compared", "row_key"]
    return unique_docs.select(columns).union(
        _resolve_duplicate_groups(probed.filter("compared")).select(columns)
    )


def _resolve_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Select the row to keep per group. Partial aggregation reduces a hot key to a row per task."""
    candidates = materialize(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    sort_key = struct(
        -col("length"), isnull("doc_id"), "doc_id", "row_key.text_hash", "row"
    )
    groups = candidates.groupBy("digest").agg(
        count("*").alias("n"), F.min(sort_key).alias("best")
    )
    return skew_safe_join(
        candidates, materialize(groups), "digest", "inner"
    ).withColumns(
        {
            "keep_id": col("best.doc_id"),
            "group_size": col("n"),
            "kept": col("row") == col("best.row"),
        }
    )
