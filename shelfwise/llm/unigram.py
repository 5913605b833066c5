"""SentencePiece unigram encoding with the Viterbi algorithm (Kudo, 2018), and decoding.

Each text is prefixed with a space, spaces are represented by ``▁``, and the segmentation with the
highest total log score is chosen. Out-of-vocabulary characters use UTF-8 byte fallback, as does a
literal ``▁`` in the text. No normalization is applied, so the round trip is lossless.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    substr,
    when,
)
from sentencepiece import SentencePieceProcessor

from shelfwise.llm import batches
from shelfwise.llm.batches import lengths_to_offsets, concat_ranges
from shelfwise.llm.fragments import EncodedBatch, FragmentEncoder
from shelfwise.llm.frames import text_or_empty
from shelfwise.llm.trie import DoubleArrayTrie, Matches

WORD_BOUNDARY_MARKER = "▁"
# An out-of-vocabulary character gets the minimum piece score minus this penalty, as in SentencePiece.
FALLBACK_PENALTY = 10.0

_FALLBACK_ID = -1
_LATTICE_BYTES = 256 << 10


class UnigramModel:
    """A vocabulary of pieces and log scores, keyed by id. ``byte_ids`` are the 256 byte fallback ids.

    Other ids in the vocabulary range, such as control symbols, are never emitted and decode to nothing.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        if len(set(byte_ids)) != 256:
            raise ValueError("The model needs a piece for each of the 256 bytes")
        bytes_by_id = {
            i: piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for i, (piece, _) in pieces.items()
        }
        self.trie = DoubleArrayTrie.build(
            {piece_bytes: i for i, piece_bytes in bytes_by_id.items()}
        )
        self.byte_ids = np.array(byte_ids, np.int32)

        self.size = max([*pieces, *byte_ids]) + 1
        self.scores = np.zeros(self.size + 1)
        self.scores[list(pieces)] = [score for _, score in pieces.values()]
        self.scores[_FALLBACK_ID] = self.scores.min() - FALLBACK_PENALTY

        self._is_joined = np.zeros((256, 256), dtype=bool)
        self._is_joined[:, 0x80:0xC0] = True
        for pair in {
            pair
            for piece_bytes in bytes_by_id.values()
            for pair in pairwise(piece_bytes)
        }:
            self._is_joined[pair] = True

        bytes_by_id |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        vocab_bytes = [bytes_by_id.get(i, b"") for i in range(self.size)]
        self._bytes = np.frombuffer(b"".join(vocab_bytes), np.uint8)
        self._offsets = lengths_to_offsets(list(map(len, vocab_bytes)))

    @classmethod
    def load(cls, model_file: str) -> "UnigramModel":
        """Load the vocabulary of a SentencePiece model with byte fallback.

        Unigram model scores are used unchanged. BPE model scores are integer merge ranks, so they
        are converted to log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * (1 / ranks).sum())
        pieces = {
            i: (processor.id_to_piece(i), score)
            for i, score in zip(ids, scores, strict=True)
        }
        return cls(
            pieces, [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

    def may_cut_before(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose byte pair occurs in no piece."""
        pairs = (np.roll(data, 1).astype(np.uint16) << 8) | data
        return ~self._is_joined.ravel()[pairs]

    def segment(self, fragments: pa.Array) -> EncodedBatch:
        """Return the piece ids of the highest-scoring segmentation of each non-empty fragment."""
        sizes = pc.binary_length(fragments).to_numpy()
        slices = batches.slice_by_size(sizes, _LATTICE_BYTES)
        ids, counts = zip(
            *(self._viterbi(*batches.to_bytes(fragments[s])) for s in slices)
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, skipping out-of-vocabulary ids."""
        in_vocab = (ids >= 0) & (ids < self.size)
        ids = np.where(in_vocab, ids, 0).astype(np.int64)
        lengths = np.diff(self._offsets)[ids] * in_vocab
        data = self._bytes[concat_ranges(self._offsets[ids], lengths)]
        return batches.from_bytes(data, lengths_to_offsets(lengths)[offsets])

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> Matches:
        """Build the lattice: one fallback edge per character, then all piece matches, shortest first."""
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True)).astype(
            np.int32
        )
        fallback_ids = np.full(len(char_offsets) - 1, _FALLBACK_ID, np.int32)
        fallback_edges = Matches(char_offsets[:-1], char_offsets[1:], fallback_ids)
        return Matches(
            *map(np.concatenate, zip(fallback_edges, self.trie.find_all(data, limits)))
        )

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi byte by byte, vectorized over fragments. Return ids and per-fragment id counts."""
        byte_to_fragment = batches.parent_indices(offsets)
        edges = self._lattice(data, offsets[1:][byte_to_fragment])
        # A fragment of n bytes has n + 1 lattice nodes.
        edge_to_fragment = byte_to_fragment[edges.starts]
        src = edges.starts + edge_to_fragment
        dst = edges.ends + edge_to_fragment
        scores = self.scores[edges.values]
        first_nodes = offsets + np.arange(len(offsets))
        best_scores = np.full(first_nodes[-1], -np.inf)
        best_scores[first_nodes[:-1]] = 0
        depths = edges.ends - offsets[edge_to_fragment]
        order = batches.stable_argsort(depths)
        for start, stop in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            step_edges = order[start:stop]
            np.maximum.at(
                best_scores,
                dst[step_edges],
                best_scores[src[step_edges]] + scores[step_edges],
            )

        # Break ties in favour of the longest final piece.
        backpointers = np.full(len(best_scores), -1)
        best_edges = np.flatnonzero(best_scores[src] + scores == best_scores[dst])
        np.maximum.at(backpointers, dst[best_edges], best_edges)
        piece_ids = np.full(len(data), _FALLBACK_ID, np.int32)
        is_start = np.zeros(len(data), dtype=bool)
        path = backpointers[first_nodes[1:] - 1]
        while len(path := path[path >= 0]):
            piece_ids[edges.starts[path]], is_start[edges.starts[path]] = (
                edges.values[path],
                True,
            )
            path = backpointers[src[path]]

        is_fallback = (piece_ids[is_start] == _FALLBACK_ID)[np.cumsum(is_start) - 1]
        has_id = is_start | is_fallback
        ids = np.where(is_fallback, self.byte_ids[data], piece_ids)[has_id]
        return ids, batches.sequence_sums(has_id, offsets)


def encode_pieces(
    docs: DataFrame, model: UnigramModel, output_col: str = "ids"
) -> DataFrame:
    """Add or replace ``output_col`` with each text's piece ids (empty for a null or empty text).

    Invalid UTF-8 bytes are encoded as the replacement character.
    """

    @arrow_udf("array<int>")
    def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = FragmentEncoder(model.may_cut_before, model.segment)
        for texts in text_batches:
            encoded_chunks = (
                encoder(texts[row_slice]) for row_slice in batches.slice_texts(texts)
            )
            yield pa.concat_arrays(
                [batches.to_lists(*chunk) for chunk in encoded_chunks]
            )

    return docs.withColumn(output_col, encode(_with_leading_space(text_or_empty())))


def decode_pieces(
    encoded_df: DataFrame,
    model: UnigramModel,
    ids_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from the piece ids in ``ids_col``.

    A null list decodes to an empty string. Null or unknown ids are skipped, and byte pieces that
    form invalid UTF-8 decode to the replacement character.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_to_bytes(model, id_lists)

    return encoded_df.withColumn(output_col, _bytes_to_text(decode(ids_col)))


def encode_and_decode(
    docs: DataFrame, model: UnigramModel, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``doc_id``, ``text``, piece ``ids`` and round-tripped ``decoded`` text.

    Equivalent to ``encode_pieces`` followed by ``decode_pieces``, but uses one Python worker instead
    of two. The columns in ``passthrough_cols`` are included unchanged.
    """

    def round_trip(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(model.may_cut_before, model.segment)
        for batch in batches.rebatch_by_text_size(record_batches):
            ids = batches.to_lists(*encoder(batch["spaced"]))
            encoded = batch.drop_columns("spaced").append_column("ids", ids)
            yield encoded.append_column("decoded", _decode_to_bytes(model, ids))

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *passthrough_cols
    )
    prefixed_df = texts.withColumn("spaced", _with_leading_space(col("text")))
    decoded_df = prefixed_df.mapInArrow(
        round_trip, f"{texts.schema.toDDL()}, ids array<int>, decoded binary"
    )
    return decoded_df.withColumn("decoded", _bytes_to_text(col("decoded")))


def _decode_to_bytes(model: UnigramModel, id_lists: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    slices = batches.slice_by_size(sizes, _LATTICE_BYTES)
    decoded_chunks = [
        model.spell(*batches.from_lists(id_lists[row_slice])) for row_slice in slices
    ]
    return pa.concat_arrays(decoded_chunks).cast(pa.binary())


def _with_leading_space(text: Column) -> Column:
    return when(text == "", text).otherwise(concat(lit(" "), make_valid_utf8(text)))


def _bytes_to_text(decoded_bytes: Column) -> Column:
    start_pos = 1 + decoded_bytes.cast("string").startswith(" ").cast("int")
    return make_valid_utf8(substr(decoded_bytes, start_pos).cast("string"))
