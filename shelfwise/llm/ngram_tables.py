"""Hash-partitioned n-gram tables, so that no task has to hold a whole table in memory.

A table has one row per partition (``part``), whose payload holds key columns followed by value
columns. A corpus is a table of blocks: ``sender`` is the block id, and the payload holds a few
megabytes of tokens. Blocks pre-aggregate n-gram counts before the shuffle and look up each distinct
n-gram once, so even the hottest key adds at most one record per block to its partition.

The largest shuffles run in a few sequential *waves*, each of which frees its shuffle files before
the next begins.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from shelfwise.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    stable_argsort,
    sort_with_indices,
)
from shelfwise.llm.frames import group_by_partition_id, materialize
from shelfwise.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    deal,
    pack,
    build_payload_rows,
    unpack,
    unpack_all,
)
from shelfwise.operators.joins import union_by_name
from shelfwise.operators.tiles import hash_block_id

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MAX_WAVES = 3

# Maps a block's columns to key columns, optionally followed by value columns.
KeyExtractor = Callable[[Columns], Columns]


class PartitionedTable(NamedTuple):
    """A table's ``rows``, its partition count (``parts``) and its key column count (``width``)."""

    rows: DataFrame
    parts: int
    width: int

    def waves(self) -> list[tuple[int, int]]:
        """Return each wave's inclusive partition range. Unigram tables fit in a single wave."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_waves = min(_MAX_WAVES, ceil(self.parts / cores)) if self.width > 1 else 1
        bounds = [self.parts * wave // n_waves for wave in range(n_waves + 1)]
        return [(start, stop - 1) for start, stop in pairwise(bounds)]


def distinct_keys(keys: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct keys in ascending order, and each input key's index among them.

    Keys are bit-packed into single integers for sorting. If they need more than 64 bits, their
    leading columns are replaced by ranks first.
    """
    bit_widths = [int(column.max(initial=0)).bit_length() for column in keys]
    if sum(bit_widths) > 64:
        prefixes, ranks = distinct_keys(keys[:-1])
        (ranks, last_column), inverse = distinct_keys([ranks, keys[-1]])
        return [*(column[ranks] for column in prefixes), last_column], inverse

    packed = keys[0].astype(np.uint64)
    for column, width in zip(keys[1:], bit_widths[1:]):
        packed <<= width
        np.bitwise_or(packed, column, out=packed, dtype=np.uint64, casting="unsafe")
    packed, order = sort_with_indices(packed)
    is_run_start = run_start_mask(packed)
    inverse = np.empty(len(packed), np.int32)
    inverse[order] = is_run_start.astype(np.int32).cumsum(dtype=np.int32) - 1

    packed = packed[np.flatnonzero(is_run_start)]
    distinct = []
    for column, width in zip(keys[::-1], bit_widths[::-1]):
        distinct.insert(0, (packed & np.uint64(2**width - 1)).astype(column.dtype))
        packed >>= width
    return distinct, inverse


def _hash_keys(keys: Columns) -> np.ndarray:
    hashes = keys[0].astype(np.uint64) * _GOLDEN_RATIO
    for column in keys[1:]:
        np.bitwise_xor(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= _GOLDEN_RATIO
    return hashes


def partition_for_keys(keys: Columns, parts: int) -> np.ndarray:
    """Return the partition id of each key."""
    return (_hash_keys(keys) >> 32) * np.uint64(parts) >> 32


def sum_by_key(keys: Columns, values: Columns) -> list[np.ndarray]:
    """Return the distinct key columns, followed by the per-key sum of each value column."""
    distinct, inverse = distinct_keys(keys)
    return [
        *distinct,
        *(np.bincount(inverse, column).astype(column.dtype) for column in values),
    ]


def lookup_values(keys: Columns, records: Columns) -> list[np.ndarray]:
    """Return the value columns of ``records`` for each key, or 0 for missing keys."""
    record_hashes = _hash_keys(records[: len(keys)])
    values = records[len(keys) :]
    indices = _find_fingerprint_indices(_hash_keys(keys), record_hashes)
    return [np.append(column, column.dtype.type(0))[indices] for column in values]


def _find_fingerprint_indices(
    query_hashes: np.ndarray, record_hashes: np.ndarray
) -> np.ndarray:
    """Return the index of each query hash in ``record_hashes``, or -1 if it is missing.

    The leading bits alone resolve most lookups; slot collisions fall back to ``pc.index_in``.
    """
    bits = len(record_hashes).bit_length() + 2
    record_slots, query_slots = (
        (column >> 64 - bits).view(np.int64) for column in (record_hashes, query_hashes)
    )
    hash_table = np.full(1 << bits, -1, np.int32)
    record_indices = np.arange(len(record_hashes), dtype=np.int32)
    hash_table[record_slots] = record_indices
    indices = hash_table[query_slots]
    overflow = np.flatnonzero(hash_table[record_slots] != record_indices)
    mismatches = np.flatnonzero(
        (indices >= 0)
        & (np.append(record_hashes, np.uint64(0))[indices] != query_hashes)
    )
    overflow_matches = pc.index_in(
        query_hashes[mismatches], pa.array(record_hashes[overflow])
    ).fill_null(-1)
    indices[mismatches] = np.append(overflow, -1)[overflow_matches.to_numpy()]
    return indices


def send(
    blocks: DataFrame, extract_records: KeyExtractor, parts: int, width: int
) -> DataFrame:
    """Hash-partition each block's records by key and pack them into payload rows."""

    def partition_records(batches):
        for block in (row for batch in batches for row in batch.to_struct_array()):
            records = extract_records(unpack(block["parcel"].as_py()))
            partition_ids = partition_for_keys(records[:width], parts)
            yield from deal(
                partition_ids, records, block["sender"].as_py()
            ).to_batches()

    return blocks.select("sender", "parcel").mapInArrow(
        partition_records, PAYLOAD_SCHEMA
    )


def request_lookups(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    table: PartitionedTable,
    n_salts: int = 1,
) -> DataFrame:
    """Look up each block's keys in ``table``. Decode the result with ``read_responses``.

    Salting spreads each partition's requests over ``n_salts`` tasks, which helps when the corpus
    is larger than the one the table was built from.
    """
    requests = send(
        blocks, lambda block: distinct_keys(extract_keys(block))[0], *table[1:]
    )
    salt = pmod(xxhash64("sender"), lit(n_salts)).cast("int")
    requests = requests.withColumn("desk", col("part") * n_salts + salt)
    salted_ids = sequence(col("part") * n_salts, col("part") * n_salts + n_salts - 1)
    replicas = table.rows.select("parcel", explode(salted_ids).alias("desk"))
    requests, replicas = (
        group_by_partition_id(df, table.parts * n_salts, "desk")
        for df in (requests, replicas)
    )
    return requests.cogroup(replicas).applyInArrow(_answer, PAYLOAD_SCHEMA)


def request_lookups_in_waves(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    table: PartitionedTable,
    n_salts: int = 1,
) -> DataFrame:
    """Run and materialize ``request_lookups`` for one wave of table partitions at a time."""

    def extract_wave_keys(first_part: int, last_part: int, block: Columns) -> Columns:
        keys = extract_keys(block)
        partition_ids = partition_for_keys(keys, parts)
        selected = np.flatnonzero(
            (partition_ids >= first_part) & (partition_ids <= last_part)
        )
        return [column[selected] for column in keys]

    parts, responses = table.parts, []
    for wave in table.waves():
        wave_table = table._replace(rows=table.rows.filter(col("part").between(*wave)))
        responses.append(
            materialize(
                request_lookups(
                    blocks, partial(extract_wave_keys, *wave), wave_table, n_salts
                )
            )
        )
    return union_by_name(responses)


def build_responses(
    requests: pa.Table, lengths: list[int], values: Columns
) -> pa.Table:
    """Split ``values`` into one response row per request, given each request's key count."""
    spans = pairwise(lengths_to_offsets(lengths))
    payloads = [
        pack([column[start:stop] for column in values]) for start, stop in spans
    ]
    return build_payload_rows(
        requests["part"].to_pylist(), requests["sender"].to_pylist(), payloads
    )


def read_responses(
    keys: Columns, answers: pa.Table, parts: int, n_values: int
) -> list[np.ndarray]:
    """Return the first ``n_values`` value columns for a block's requested keys, or 0 if missing."""
    distinct, inverse = distinct_keys(keys)
    partition_ids = partition_for_keys(distinct, parts)
    request_order = stable_argsort(partition_ids)
    if not len(answers):
        return list(np.zeros((n_values, len(inverse)), np.int64))
    has_response = np.zeros(parts, dtype=bool)
    has_response[answers["part"].to_numpy()] = True
    response_order = request_order[has_response[partition_ids[request_order]]]
    columns = []
    for received in unpack_all(answers.sort_by("part"))[:n_values]:
        values = np.zeros(len(request_order), received.dtype)
        values[response_order] = received
        columns.append(values[inverse])
    return columns


def map_with_responses(
    blocks: DataFrame, answers: list[DataFrame], func: Callable, schema: str
) -> DataFrame:
    """Call ``func(block_row, responses_per_table)`` for every block."""
    responses = union_by_name(
        df.withColumn("table", lit(table_id)) for table_id, df in enumerate(answers)
    )
    cogrouped = blocks.groupBy("sender").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(partial(_apply_to_block, func, len(answers)), schema)


def map_with_responses_in_waves(
    blocks: DataFrame,
    answers: list[DataFrame],
    func: Callable,
    schema: str,
    n_waves: int,
) -> DataFrame:
    """Run and materialize ``map_with_responses`` for one wave of blocks at a time."""
    results = []
    for wave in range(n_waves):
        in_wave = hash_block_id(n_waves, "sender") == wave
        wave_blocks, *wave_responses = (df.filter(in_wave) for df in (blocks, *answers))
        results.append(
            materialize(map_with_responses(wave_blocks, wave_responses, func, schema))
        )
    return union_by_name(results)


def _apply_to_block(
    func: Callable, n_tables: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    table_ids = answers["table"].to_numpy()
    return func(
        block, [answers.filter(table_ids == table_id) for table_id in range(n_tables)]
    )


def _answer(requests: pa.Table, part: pa.Table) -> pa.Table:
    if not len(requests) or not len(part):
        return build_payload_rows([], [], [])
    requested_keys = [unpack(payload) for payload in requests["parcel"].to_pylist()]
    values = lookup_values(
        [np.concatenate(column) for column in zip(*requested_keys)], unpack_all(part)
    )
    return build_responses(requests, [len(keys[0]) for keys in requested_keys], values)
