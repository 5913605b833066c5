"""Score user-book pairs without shuffling a factor vector for every pair."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwise.functions.vectors import ChunkedMatrix, dot, to_matrix
from shelfwise.operators.joins import (
    HotKeys,
    materialize_unless_scan,
    is_broadcastable,
    lookup_join_all,
    union_by_name,
)
from shelfwise.operators.packing import LOT_BYTES, pack_rows, unpack_rows
from shelfwise.operators.tiles import (
    hash_block_id,
    repartition_by_tile,
    tiles_in_column,
    tiles_in_row,
)
from shelfwise.recommender.blocks import block_bytes

_MIN_PAIRS_PER_TILE = 4_000
# Above this many pairs per core, each core gets two tiles.
_PAIRS_PER_TILE = 3_000_000
_PAIR_BATCH_SIZE = 4096
# destination = tile * stride + sequence number. Users are at 0, then books (odd) and their pairs (even).
_TILE_KEY_STRIDE = 1 << 32
_SCORE_COLUMNS_SCHEMA = "score double, user_known boolean, book_known boolean"
_EMPTY_USER_WEIGHTS = pa.schema(
    {"user_id": pa.int64(), "_weights": pa.list_(pa.float32())}
).empty_table()


def score_pairs(
    pairs: DataFrame,
    users: DataFrame,
    books: DataFrame,
    global_bias: float,
    n_factors: int,
) -> DataFrame:
    """Add ``score``, ``user_known`` and ``book_known``. The pairs are shuffled at most once.

    If either factor table can be broadcast, it is joined last, after any shuffle. Otherwise the
    pairs are partitioned into a grid of tiles, with a row per user block and a column per book
    block, and each vector is replicated across its row or column.
    """
    factor_tables = {"user_id": users, "isbn": books}
    can_broadcast = {
        key: is_broadcastable(table) for key, table in factor_tables.items()
    }
    if not any(can_broadcast.values()):
        return _score_in_tiles(pairs, users, books, global_bias, n_factors)
    lookups = {
        key: factor_tables[key].selectExpr(
            key, f"bias AS _{key}_bias", f"factors AS _{key}_factors"
        )
        for key in sorted(factor_tables, key=can_broadcast.get)
    }
    user_bias = col("_user_id_bias")
    book_bias = col("_isbn_bias")
    biases = lit(global_bias) + zeroifnull(user_bias) + zeroifnull(book_bias)
    return lookup_join_all(pairs, lookups).select(
        *pairs.columns,
        (biases + dot("_user_id_factors", "_isbn_factors", n_factors)).alias("score"),
        user_bias.isNotNull().alias("user_known"),
        book_bias.isNotNull().alias("book_known"),
    )


def _score_in_tiles(
    pairs: DataFrame,
    users: DataFrame,
    books: DataFrame,
    global_bias: float,
    n_factors: int,
) -> DataFrame:
    """Score each tile with its users in memory, streaming book chunks, each followed by its pairs.

    To avoid skew, the pairs of a hot user or book are salted across the grid, and its vector is
    replicated to every tile.
    """
    pairs = materialize_unless_scan(pairs)
    n_pairs = pairs.count()
    n_books = books.count()
    hot_keys = HotKeys(pairs)
    byte_sizes = users.count() * _weight_bytes_per_id(
        users, n_factors
    ), n_books * _weight_bytes_per_id(books, n_factors)
    n_rows, n_cols = _choose_grid_shape(pairs.sparkSession, n_pairs, *byte_sizes)
    is_hot_user = hot_keys.is_hot("user_id")
    is_hot_book = hot_keys.is_hot("isbn")
    user_id = col("user_id").cast("long")

    # The hash ignores nulls, so unsalted pairs go to their user's row and their book's column.
    salt = when(is_hot_book | isnull("isbn"), monotonically_increasing_id())
    grid_row = hash_block_id(
        n_rows, user_id, when(is_hot_user | user_id.isNull(), xxhash64("isbn", "_lot"))
    )
    tile = grid_row * n_cols + hash_block_id(n_cols, "isbn", "_lot")
    tiled_pairs = pairs.withColumn("_lot", salt).select(
        *pairs.columns, tile.alias("tile")
    )

    all_tiles = sequence(lit(0), lit(n_rows * n_cols - 1))
    user_tiles = when(is_hot_user, all_tiles).otherwise(
        tiles_in_row(hash_block_id(n_rows, user_id), n_cols)
    )
    if n_rows * n_books <= n_pairs:
        book_tiles = tiles_in_column(hash_block_id(n_cols, "isbn"), n_rows, n_cols)
        tiled_books = books.withColumn(
            "tile", explode(when(is_hot_book, all_tiles).otherwise(book_tiles))
        )
    else:
        # With few pairs per book, it is cheaper to replicate a book only to the tiles that need it.
        needed_books = (
            tiled_pairs.filter(~is_hot_book)
            .select("tile", "isbn")
            .distinct()
            .join(books, "isbn")
        )
        tiled_books = union_by_name(
            [
                needed_books,
                books.filter(is_hot_book).withColumn("tile", explode(all_tiles)),
            ]
        )

    common_schema = union_by_name(
        [pairs, users.select("user_id"), books.select("isbn")]
    ).schema
    key_cols = {
        key: col(key).cast(common_schema[key].dataType).alias(key)
        for key in ("user_id", "isbn")
    }
    weights = array_prepend("factors", col("bias")).alias("_weights")
    # Seed the hash so that a book's chunk is independent of its grid column.
    seq_num = 1 + 2 * hash_block_id(
        1 + byte_sizes[1] // (n_cols * LOT_BYTES), lit(1), key_cols["isbn"]
    )
    user_dests = transform(user_tiles, lambda t: t * _TILE_KEY_STRIDE)
    book_dest = col("tile") * _TILE_KEY_STRIDE + seq_num
    packed_dfs = [
        pack_rows(users, [key_cols["user_id"], weights], user_dests, "_weights"),
        pack_rows(
            tiled_books, [key_cols["isbn"], weights], array(book_dest), "_weights"
        ),
        pack_rows(
            tiled_pairs,
            [key_cols.get(name, name) for name in pairs.columns],
            array(book_dest + 1),
        ),
    ]
    combined_df = union_by_name(packed_dfs).withColumn(
        "tile", expr(f"int(destination DIV {_TILE_KEY_STRIDE})")
    )
    sorted_df = repartition_by_tile(combined_df, n_rows * n_cols).sortWithinPartitions(
        "destination"
    )
    scored_df = sorted_df.mapInArrow(
        partial(_score_tiles, global_bias),
        f"{common_schema.toDDL()}, {_SCORE_COLUMNS_SCHEMA}",
    )
    return scored_df.withColumn(
        "user_id", col("user_id").cast(pairs.schema["user_id"].dataType)
    )


def _weight_bytes_per_id(factors_df: DataFrame, n_factors: int) -> int:
    return (1 + n_factors) * (
        4 if dict(factors_df.dtypes)["factors"] == "array<float>" else 8
    )


def _choose_grid_shape(
    spark: SparkSession, n_pairs: int, user_bytes: int, book_bytes: int
) -> tuple[int, int]:
    """Return the (rows, columns) that minimize replication, keep cores busy and fit in memory."""
    n_cores = spark.sparkContext.defaultParallelism
    max_tiles = 2 * n_cores if n_pairs > n_cores * _PAIRS_PER_TILE else n_cores
    n_tiles = max(1, min(max_tiles, n_pairs // _MIN_PAIRS_PER_TILE))
    min_rows = math.ceil(user_bytes / block_bytes(spark))
    shapes = [(max(min_rows, math.ceil(n_tiles / n)), n) for n in range(1, n_tiles + 1)]
    exact_shapes = [shape for shape in shapes if math.prod(shape) == n_tiles]
    return min(
        exact_shapes or shapes,
        key=lambda shape: shape[0] * book_bytes + shape[1] * user_bytes,
    )


def _score_tiles(
    global_bias: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, tile in groupby(rows, lambda row: row["tile"].as_py()):
        yield from _score_tile(global_bias, tile)


def _score_tile(
    global_bias: float, tile: Iterable[pa.StructScalar]
) -> Iterator[pa.RecordBatch]:
    user_index = _UserWeightIndex(_EMPTY_USER_WEIGHTS)
    books = None
    for seq_num, rows in groupby(
        tile, lambda row: row["destination"].as_py() % _TILE_KEY_STRIDE
    ):
        payloads = (row["parcel"].as_buffer() for row in rows)
        if seq_num == 0:
            user_index = _UserWeightIndex(
                pa.concat_tables(unpack_rows(payloads, "_weights"))
            )
        elif seq_num % 2:
            books = pa.concat_tables(unpack_rows(payloads, "_weights")).combine_chunks()
        else:
            for pairs in unpack_rows(payloads):
                if books is None:
                    books = _EMPTY_USER_WEIGHTS.append_column("isbn", pairs["isbn"][:0])
                score_columns = _compute_scores(global_bias, pairs, user_index, books)
                scored = pa.table(
                    dict(zip(pairs.column_names, pairs.columns)) | score_columns
                )
                yield from scored.to_batches(_PAIR_BATCH_SIZE)


class _UserWeightIndex:
    """The user weights of one tile, with a sorted index for lookups by ``user_id``."""

    def __init__(self, rows: pa.Table):
        self.weights = ChunkedMatrix(rows["_weights"])
        ids = rows["user_id"].drop_null().to_numpy()
        order = np.argsort(ids)
        self._ids = ids[order]
        self._places = np.flatnonzero(rows["user_id"].is_valid())[order]

    def find(self, ids: pa.ChunkedArray) -> np.ndarray:
        """Return each id's row index in ``weights``, or -1 if the id is null or unknown."""
        if not len(self._ids):
            return np.full(len(ids), -1)
        query_ids = ids.fill_null(0).to_numpy()
        positions = np.minimum(
            np.searchsorted(self._ids, query_ids), len(self._ids) - 1
        )
        is_known = (self._ids[positions] == query_ids) & np.asarray(ids.is_valid())
        return np.where(is_known, self._places[positions], -1)


def _compute_scores(
    global_bias: float, pairs: pa.Table, readers: _UserWeightIndex, books: pa.Table
) -> dict[str, np.ndarray]:
    user_idx = readers.find(pairs["user_id"])
    book_idx = (
        pc.index_in(pairs["isbn"], books["isbn"], skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    scores = np.full(len(pairs), float(global_bias))
    book_weights = to_matrix(books["_weights"])
    dot_products = np.zeros(len(pairs))
    known_user_rows = np.flatnonzero(user_idx >= 0)
    for start in range(0, len(known_user_rows), _PAIR_BATCH_SIZE):
        rows = known_user_rows[start : start + _PAIR_BATCH_SIZE]
        batch_weights = readers.weights[user_idx[rows]]
        scores[rows] += batch_weights[:, 0]
        if len(book_weights):
            batch_weights *= book_weights[book_idx[rows]]
            dot_products[rows] = batch_weights[:, 1:].sum(axis=1)
    if len(book_weights):
        scores = np.where(
            book_idx >= 0, scores + book_weights[book_idx, 0] + dot_products, scores
        )
    return {"score": scores, "user_known": user_idx >= 0, "book_known": book_idx >= 0}
