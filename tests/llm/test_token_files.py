import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import batches, fragments, pfor, queries
from shelfwise.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import build_edge_case_rows, generate_typical_rows


def encode_with_reference_tokenizer(
    tokenizer_name: str, rows, eos_id: int
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(row[1] or "", add_special_tokens=False) for row in rows
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(1, 90))),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_any_range(runs, percentile, data):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    encoded = pfor.encode(values, percentile)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert np.array_equal(pfor.decode(encoded, 0, len(values)), values)
    assert np.array_equal(pfor.decode(encoded, start, stop), values[start:stop])


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 70_000 + np.arange(256, dtype=np.uint32) % 8
    values[[5, 130, 131]] = 2**31
    encoded = pfor.encode(values)
    assert (list(encoded.minima), list(encoded.block_starts)) == (
        [70_000] * 2,
        [0, 3, 6],
    )
    assert (list(encoded.exception_starts), list(encoded.exception_slots)) == (
        [0, 1, 3],
        [5, 2, 3],
    )


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 5000)
    monkeypatch.setattr(fragments, "REMEMBERED_BYTES", 3000)
    rng = random.Random(0)
    parts = [*"aZsJΣ1'.,!< \n\t́̌\xa0", "'re", "<|endoftext|>", "  "]
    rows = [(1000 + i, "".join(rng.choices(parts, k=30)), "") for i in range(500)]
    rows += generate_typical_rows(300) + build_edge_case_rows()
    rng.shuffle(rows)
    actual = queries.token_file_checksums(spark, folder_of(rows)).collect()
    actual.sort(key=lambda row: row.start)

    encoded = zip(
        rows, encode_with_reference_tokenizer(queries.WORD_TOKENIZER, rows, 1)
    )
    expected = Counter((row[0], len(ids) // 4, zlib.crc32(ids)) for row, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual) == expected
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_encodes_whole_texts_and_reads_offset_range(
    spark, docs_from, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 5000)
    rows = generate_typical_rows(200)
    tokenizer_name = "byte_bpe_50k.json"
    write_token_files(
        docs_from(rows),
        str(tmp_path),
        queries.get_tokenizer_path(tokenizer_name),
        2**32 - 1,
    )
    encoded_docs = encode_with_reference_tokenizer(tokenizer_name, rows, 2**32 - 1)
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (start, ids)
        for start, ids in zip(starts, encoded_docs)
        if 9000 <= start < 21_000
    ]
    actual = read_token_files(spark, str(tmp_path), 9000, 21_000).collect()
    assert expected and sorted((row.start, row.ids) for row in actual) == expected


def test_empty_table(spark, folder_of):
    assert queries.token_file_checksums(spark, folder_of([])).collect() == []
