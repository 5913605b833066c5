import random
import struct
from collections import Counter
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfwise.llm import queries
from shelfwise.llm.trie import DoubleArrayTrie
from shelfwise.llm.unigram import UnigramModel, decode_pieces, encode_pieces
from shelfwise.session import create_local_df
from tests.comparing import collect_row_counts
from tests.llm.corpora import build_edge_case_rows, generate_typical_rows


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL))


def serialize_unigram_model(pieces: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model protobuf with byte fallback and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [encode_piece(text, score, 1) for text, score in pieces.items()]
    trainer_spec = b"\x18\x01\x98\x02\x01"
    normalizer_spec = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    return (
        b"".join(entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@settings(deadline=None, database=None)
@given(st.sets(st.text("a\0ÿ", min_size=1, max_size=4)), st.text("ab\0ÿ"))
def test_trie_finds_all_key_occurrences(strings, text):
    keys = {key.encode(): i for i, key in enumerate(strings)}
    data = text.encode()
    limits = np.full(len(data), len(data))
    actual = DoubleArrayTrie.build(keys).find_all(np.frombuffer(data, np.uint8), limits)
    occurrences = (
        (start, key)
        for start in range(len(data))
        for key in keys
        if data.startswith(key, start)
    )
    assert sorted(zip(*actual)) == sorted(
        (start, start + len(key), keys[key]) for start, key in occurrences
    )


def test_unigram_encoding_matches_sentencepiece(docs_from, tmp_path):
    rng = random.Random(0)
    vocab = {"".join(rng.choices("abé▁", k=rng.randint(1, 5))) for _ in range(150)}
    pieces = {piece: -rng.uniform(1, 9) for piece in sorted(vocab | {"▁", "zz"})}
    (tmp_path / "m").write_bytes(serialize_unigram_model(pieces))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "m"))
    texts = [
        "".join(rng.choices("aabbé  z😀\n", k=rng.randrange(30))) for _ in range(300)
    ]
    docs = docs_from([(0, text, "") for text in texts])
    for row in encode_pieces(docs, UnigramModel.load(str(tmp_path / "m"))).collect():
        # Compare sorted IDs because segmentations with tied scores differ only in piece order.
        assert sorted(row.ids) == sorted(reference.encode(row.text))
        assert reference.decode(row.ids) == row.text


def test_segmentation_maximizes_score(docs_from, model):
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    scores = {reference.id_to_piece(i): model.scores[i] for i in range(259, 32000)}
    docs = docs_from(generate_typical_rows(30) + [(0, "The  end.", "")])
    for row in encode_pieces(docs, model).collect():
        text, best_scores = "▁" + row.text.replace(" ", "▁"), [0.0]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - 16), end)
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -inf)
                    for start in starts
                )
            )
        assert model.scores[row.ids].sum() == pytest.approx(best_scores[-1])


def test_edge_case_rows_round_trip(spark, folder_of):
    rows = build_edge_case_rows() + [
        (1, " ", ""),
        (2, "  two  spaces ", ""),
        (3, "<s> <0x41> 𓀀", ""),
    ]
    actual = queries.sentence_pieces(spark, folder_of(rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)
    assert [row.ids for row in actual if row.doc_id in (9001, 9002)] == [[], []]


def test_encode_then_decode_preserves_other_columns(docs_from, model):
    docs = docs_from(build_edge_case_rows())
    decoded = decode_pieces(encode_pieces(docs, model), model)
    assert collect_row_counts(decoded.drop("ids")) == collect_row_counts(
        docs.drop("ids").fillna({"text": ""})
    )


def test_decoding_skips_invalid_and_special_ids(spark, model):
    id_lists = [None, [], [1, 3 + 0x41, None, -5, 10**6, 2], [3 + 0xC3]]
    decoded = decode_pieces(
        create_local_df(spark, enumerate(id_lists), "n int, ids array<int>"), model
    )
    assert [row.text for row in decoded.orderBy("n").collect()] == ["", "", "A", "�"]


def test_empty_table(spark, folder_of):
    assert queries.sentence_pieces(spark, folder_of([])).collect() == []
