"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A published version has two directories. ``pages`` has one file per shard (a ``doc_id`` range). Each
row is a page of whole documents: their ids, lengths and the binary fields of ``pfor.EncodedBlocks``.
``shards`` holds each shard's start offset in the stream. Uncompressed Parquet is only the container:
it lets Spark commit the files safely to any store and skip pages without decoding them.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from shelfwise.llm import batches, pfor
from shelfwise.llm.fragments import EncodedBatch, FragmentEncoder
from shelfwise.llm.frames import skew_safe_join, select_id_and_text, total
from shelfwise.session import create_local_df
from shelfwise.sources.publishing import current_version, new_version
from shelfwise.storage import join_path

SHARD_TEXT_BYTES = 256 << 20

_PAGE_SCHEMA = "shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
_PAGE_SCHEMA += ", ".join(f"{name} binary" for name in pfor.FIELD_TYPES)
_SHARD_SCHEMA = "shard int, shard_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Pages are about 1 MB each, so Parquet must check its buffer sizes after every row.
_PAGE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Limit the text per call, because the tokenizers library allocates several objects per token.
_BYTES_PER_ENCODE_CALL = 64 << 10


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Tokenize each text, append ``eos_id``, and publish the ids to ``path`` in ``doc_id`` order.

    A null or empty text yields only the EOS token. Null ``doc_id`` values sort last. Rows with a
    duplicate ``doc_id`` are all written, ordered by a hash of their text.

    ``by_word`` encodes each distinct word only once, which is several times faster. It is exact for
    tokenizers that never merge across whitespace or merge a letter with a following comma or period.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = select_id_and_text(docs)
    total_bytes = total(texts, octet_length("text"))
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        1 + 4 * total_bytes // batches.BATCH_BYTES,
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    pages = (
        texts.repartitionByRange(
            max(min_partitions, ceil(total_bytes / SHARD_TEXT_BYTES)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(
            partial(_encode_pages, tokenizer, eos_id, by_word, percentile), _PAGE_SCHEMA
        )
    )
    with new_version(spark, path) as version_dir:
        pages.write.options(**_PAGE_WRITE_OPTIONS).parquet(
            join_path(version_dir, "pages")
        )
        written_pages = spark.read.schema(_PAGE_SCHEMA).parquet(
            join_path(version_dir, "pages")
        )
        shard_sizes = dict(
            sorted(written_pages.groupBy("shard").sum("n_ids").collect())
        )
        shard_starts = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        create_local_df(spark, shard_starts, _SHARD_SCHEMA).coalesce(1).write.parquet(
            join_path(version_dir, "shards")
        )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose first token is at a stream offset in ``[start, stop)``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit
    integers). Only the blocks that contain those documents are decoded.
    """
    version_dir = current_version(spark, path)
    pages = spark.read.schema(_PAGE_SCHEMA).parquet(join_path(version_dir, "pages"))
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(join_path(version_dir, "shards"))
    first_shard, last_shard = shards.agg(
        F.max(when(col("shard_start") <= start, col("shard"))),
        F.max(when(col("shard_start") < stop, col("shard"))),
    ).first()
    pages = skew_safe_join(
        pages.filter(col("shard").between(first_shard, last_shard)),
        shards,
        "shard",
        "inner",
    )
    page_start = col("shard_start") + col("offset")
    overlapping_pages = pages.filter(
        (page_start < stop) & (page_start + col("n_ids") > start)
    )
    return overlapping_pages.mapInArrow(
        partial(_decode_pages, start, stop), _DOCUMENT_SCHEMA
    )


def _encode_pages(
    tokenizer: Broadcast,
    eos_id: int,
    by_word: bool,
    percentile: float,
    sorted_docs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = _build_encoder(tokenizer.value, by_word)
    offset = 0
    for batch in batches.rebatch_by_text_size(sorted_docs):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids.astype(np.uint32), offsets[1:], eos_id)
        batch_bounds = np.array([0, len(batch)])
        page = {
            "shard": batch["shard"][:1],
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": batches.to_lists(batch["doc_id"], batch_bounds),
            "lengths": batches.to_lists(np.diff(offsets) + 1, batch_bounds),
        }
        encoded = pfor.encode(ids, percentile)._asdict()
        yield pa.record_batch(
            page | {name: [field.tobytes()] for name, field in encoded.items()}
        )
        offset += len(ids)


def _build_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], EncodedBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> EncodedBatch:
        strings = texts.cast(pa.large_string())
        ids = []
        lengths = []
        for row_slice in batches.slice_by_size(
            np.diff(batches.to_bytes(texts)[1]), _BYTES_PER_ENCODE_CALL
        ):
            chunk = strings[row_slice].to_numpy(zero_copy_only=False).tolist()
            id_lists = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), batches.lengths_to_offsets(lengths)

    return FragmentEncoder(_find_word_boundaries, encode) if by_word else encode


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    is_boundary = (data == ord(" ")) | (data == ord("\n"))
    follows_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:] |= follows_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_boundary


def _decode_pages(
    start: int, stop: int, pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page in (batch[row : row + 1] for batch in pages for row in range(len(batch))):
        page_start = page["shard_start"][0].as_py() + page["offset"][0].as_py()
        offsets = batches.lengths_to_offsets(page["lengths"].flatten().to_numpy())
        first_doc, end_doc = np.searchsorted(page_start + offsets[:-1], [start, stop])
        offsets = offsets[first_doc : end_doc + 1]
        fields = pfor.FIELD_TYPES.items()
        encoded = pfor.EncodedBlocks(
            *(np.frombuffer(page[name][0].as_py(), dtype) for name, dtype in fields)
        )
        ids = pfor.decode(encoded, int(offsets[0]), int(offsets[-1])).astype(
            "<u4", copy=False
        )
        packed_ids = batches.from_bytes(ids.view(np.uint8), 4 * (offsets - offsets[0]))
        yield pa.record_batch(
            {
                "doc_id": page["doc_ids"].flatten()[first_doc:end_doc],
                "start": page_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": packed_ids.cast(pa.binary()),
            }
        )
