"""Exact nearest-neighbour search over books by the cosine similarity of their factors."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    greatest,
    least,
    when,
)

from shelfwise.functions.vectors import ChunkedMatrix
from shelfwise.operators import tiles
from shelfwise.operators.ranking import top_n_per_group

# With 100 factors, each side of a tile is 52 MB.
TILE_SIDE = 131_072
_MIN_BOOKS_PER_BLOCK = 256
_CHUNK_SIZE = 768
_COSINE_BATCH_SIZE = 2048


def find_similar_books(
    books: DataFrame, n: int = 10, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each book's ``n`` most similar books, ranked. Books with all-zero factors are skipped.

    Books are hashed into blocks of bounded size. Each pair of blocks is compared once, in one tile,
    which emits only the top ``n`` per book.
    """
    books = books.filter(exists("factors", lambda x: x != 0)).select("isbn", "factors")
    n_books = books.count()
    n_cores = books.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.isqrt(2 * n_cores), n_books // _MIN_BOOKS_PER_BLOCK
    )
    n_blocks = max(1, math.ceil(n_books / tile_side), blocks_for_parallelism)
    n_tiles = n_blocks * (n_blocks + 1) // 2
    block = tiles.hash_block_id(n_blocks, "isbn")
    other_block = col("other")
    row = greatest(block, other_block)
    column = least(block, other_block)
    # Diagonal tiles compare a block with itself and are half the work, so they are numbered last.
    first_diagonal_tile = n_tiles - n_blocks
    tile = when(row == column, first_diagonal_tile + row).otherwise(
        row * (row - 1) / 2 + column
    )
    replicated = books.withColumn(
        "other", explode(expr(f"sequence(0L, {n_blocks - 1})"))
    )
    replicated = replicated.withColumn("tile", tile.cast("int"))
    candidates = tiles.combine_tiles(
        tiles.repartition_by_tile(
            replicated.filter(block <= other_block).drop("other"), n_tiles
        ),
        tiles.repartition_by_tile(
            replicated.filter(block > other_block).drop("other"), n_tiles
        ),
        partial(_top_n_in_tile, n, first_diagonal_tile),
        "isbn string, similar_isbn string, similarity double",
    )
    ranked = top_n_per_group(
        candidates, "isbn", [desc("similarity"), "similar_isbn"], n
    )
    return ranked.select("isbn", "rank", "similar_isbn", "similarity")


class _ChunkCandidates:
    """Running top-N neighbour candidates for one chunk of a tile's books.

    Candidates are selected by float32 cosine: all those above a book's n-th best minus ``_slack``.
    They are then rescored in float64 with a fixed summation order, so that identical vectors tie.
    """

    def __init__(
        self,
        factors: ChunkedMatrix,
        isbn_ranks: np.ndarray,
        members: np.ndarray,
        n: int,
    ):
        self._factors = factors
        self._ranks = isbn_ranks
        self._n = n
        vectors = factors[members]
        norms = _l2_norms(vectors)
        is_finite = np.isfinite(norms)
        self.members = members[is_finite].astype(np.int32)
        self.units = (vectors[is_finite] / norms[is_finite, None]).astype(np.float32)
        # Upper bound on the float32 rounding error in the difference between two cosines.
        self._slack = 2 * (vectors.shape[1] + 4) * np.finfo(np.float32).eps
        self._bars = np.full(len(self.members), -2, np.float32)
        self._found = [
            (np.empty(0, np.int16), np.empty(0, np.int32), np.empty(0, np.float32))
        ]
        self._n_found = 0

    def offer(self, approx_cosines: np.ndarray, other_members: np.ndarray) -> None:
        """Add candidates from a cosine matrix with a row per member and a column per other book."""
        if not self._n_found and len(other_members) > self._n:
            self._bars = (
                np.partition(approx_cosines, -self._n)[:, -self._n] - self._slack
            )
        layout = "C" if approx_cosines.flags.c_contiguous else "F"
        hits = np.flatnonzero((approx_cosines >= self._bars[:, None]).ravel(layout))
        book_idx, other_idx = np.unravel_index(hits, approx_cosines.shape, layout)
        self._found.append(
            (
                book_idx.astype(np.int16),
                other_members[other_idx],
                approx_cosines[book_idx, other_idx],
            )
        )
        self._n_found += len(book_idx)
        if self._n_found > 2 * self._n * len(self.members):
            self._raise_bars()
            # Thresholds cannot prune ties, so rescore exactly if too many candidates remain.
            if self._n_found > 1.5 * self._n * len(self.members):
                self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to each member's exact top N; return book indices, neighbour indices and cosines."""
        book_idx, other_idx, approx_cosines = self._raise_bars()
        vectors = self._factors[self.members]
        cosines = np.empty(len(book_idx))
        norms = _l2_norms(vectors)
        for start in range(0, len(book_idx), _COSINE_BATCH_SIZE):
            batch = slice(start, start + _COSINE_BATCH_SIZE)
            other_vectors = self._factors[other_idx[batch]]
            dot_products = (vectors[book_idx[batch]] * other_vectors).sum(axis=1)
            cosines[batch] = dot_products / (
                norms[book_idx[batch]] * _l2_norms(other_vectors)
            )
        top_idx = np.lexsort((self._ranks[other_idx], -cosines, book_idx))[
            _places(book_idx) < self._n
        ]
        self._found, self._n_found = [
            (book_idx[top_idx], other_idx[top_idx], approx_cosines[top_idx])
        ], len(top_idx)
        return self.members[book_idx[top_idx]], other_idx[top_idx], cosines[top_idx]

    def _raise_bars(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        book_idx, other_idx, approx_cosines = map(np.concatenate, zip(*self._found))
        order = np.argsort(-approx_cosines)
        order = order[np.argsort(book_idx[order], kind="stable")]
        nth_idx = order[_places(book_idx[order]) == self._n - 1]
        self._bars[book_idx[nth_idx]] = approx_cosines[nth_idx] - self._slack
        keep_idx = order[approx_cosines[order] >= self._bars[book_idx[order]]]
        self._found, self._n_found = [
            (book_idx[keep_idx], other_idx[keep_idx], approx_cosines[keep_idx])
        ], len(keep_idx)
        return self._found[0]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _places(sorted_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group of equal ids."""
    counts = np.bincount(sorted_ids)
    return np.arange(len(sorted_ids)) - (np.cumsum(counts) - counts)[sorted_ids]


def _top_n_in_tile(
    n: int, first_diagonal_tile: int, lower: pa.Table, higher: pa.Table
) -> pa.Table:
    books = pa.concat_tables([lower, higher])
    factors = ChunkedMatrix(books["factors"])
    isbns = books["isbn"].combine_chunks()
    isbn_ranks = pc.rank(isbns, tiebreaker="first").to_numpy()

    def build_chunks(start: int, stop: int) -> list[_ChunkCandidates]:
        offsets = range(start, stop, _CHUNK_SIZE)
        chunks = (
            _ChunkCandidates(
                factors, isbn_ranks, np.arange(i, min(i + _CHUNK_SIZE, stop)), n
            )
            for i in offsets
        )
        return [chunk for chunk in chunks if len(chunk.members) and n > 0]

    left_chunks = build_chunks(0, len(lower))
    right_chunks = build_chunks(len(lower), len(books))
    is_diagonal = books["tile"][0].as_py() >= first_diagonal_tile
    results = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]
    while left_chunks:
        current = left_chunks.pop()
        for other in [current, *left_chunks] if is_diagonal else right_chunks:
            approx_cosines = current.units @ other.units.T
            if other is current:
                np.fill_diagonal(approx_cosines, -np.inf)
            else:
                other.offer(approx_cosines.T, current.members)
            current.offer(approx_cosines, other.members)
        results.append(current.best())
    while right_chunks:
        results.append(right_chunks.pop().best())
    book_idx, other, cosines = map(np.concatenate, zip(*results))
    columns = [isbns.take(book_idx), isbns.take(other), cosines]
    return pa.table(columns, ["isbn", "similar_isbn", "similarity"])
