import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import inf
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import passages, queries
from shelfwise.llm.batches import lengths_to_offsets
from shelfwise.llm.repeats import maximal_repeats
from shelfwise.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    replace_random_words,
    build_edge_case_rows,
    generate_typical_rows,
    generate_text,
)


def remove_repeats_reference(rows):
    docs = [(inf if i is None else i, i, (text or "").encode()) for i, text, _ in rows]
    min_rank_by_window = {}
    for rank, _, data in sorted(docs, key=lambda row: row[0]):
        for start in range(len(data) - 49):
            min_rank_by_window.setdefault(data[start : start + 50], rank)
    for rank, doc_id, data in docs:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - 49):
            if min_rank_by_window[data[start : start + 50]] < rank:
                removed_mask[start : start + 50] = b"\1" * 50
        deduped = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), len(
            re.findall(b"\1+", removed_mask)
        ), sha256(deduped).hexdigest()


def find_maximal_repeats_reference(texts, min_length):
    occurrences_by_substring = defaultdict(list)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = text[:start][-1:] or (text_idx, start), text[end:][:1] or (
                    text_idx,
                    end,
                )
                occurrences_by_substring[text[start:end]].append(
                    (text_idx, start, *context)
                )
    return {
        (len(repeat), frozenset(occurrence[:2] for occurrence in occurrences))
        for repeat, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_suffix_array_and_maximal_repeats_match_reference(strings, min_length):
    texts = [string.encode() for string in (*strings, strings[0] * 2)]
    offsets = lengths_to_offsets(list(map(len, texts)))
    index = SuffixArray.build(np.frombuffer(b"".join(texts), np.uint8), offsets)
    positions = [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text))
    ]
    suffixes = [texts[positions[i][0]][positions[i][1] :] for i in index.starts]
    assert suffixes == sorted(texts[text_idx][start:] for text_idx, start in positions)
    assert list(index.common[1:]) == [
        len(commonprefix(p)) for p in zip(suffixes, suffixes[1:])
    ]
    actual = {
        (length, frozenset(positions[i] for i in index.starts[first:stop]))
        for first, stop, length in index.maximal_repeats(min_length)
    }
    assert actual == find_maximal_repeats_reference(texts, min_length)


@pytest.mark.parametrize("copies_per_task", [4096, 4])
def test_repeat_removal_matches_reference(
    spark, folder_of, monkeypatch, copies_per_task
):
    monkeypatch.setattr(passages, "COPIES_PER_TASK", copies_per_task)
    monkeypatch.setattr(passages, "CHUNK_BYTES", 150_000)
    monkeypatch.setattr(passages, "SEGMENT_BYTES", 3000)
    rng = random.Random(3)
    original = generate_text(rng, 150)
    shared_line = generate_text(rng, 14)
    long_text = generate_text(rng, 2000)
    texts = [replace_random_words(rng, original, rng.randrange(4)) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 9)} {shared_line} {generate_text(rng, 9)}"
        for _ in range(300)
    ]
    texts += [
        long_text,
        f"before {long_text} after",
        "ab" * 4000,
        "ba" * 30,
        "x" * 49,
        "x" * 50,
        "é" * 26,
    ]
    texts += ["è" + "é" * 25, (generate_text(rng, 20) + " ") * 3]
    rng.shuffle(texts)
    rows = (
        [(1000 + i, text, "") for i, text in enumerate(texts)]
        + generate_typical_rows(50)
        + build_edge_case_rows()
    )
    actual = queries.repeated_passages(spark, folder_of(rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(remove_repeats_reference(rows))


def test_groups_list_every_occurrence_of_each_maximal_repeat(docs_from):
    rng = random.Random(4)
    a, b, c = (rng.randbytes(35).hex() for _ in range(3))
    texts = [
        f"G{a}{b}H",
        f"I{a}{b}J{c}",
        f"K{a}L{a}",
        f"{c}M",
        f"{c}M",
        "unrelated " * 4,
    ]
    groups = defaultdict(set)
    for row in maximal_repeats(
        docs_from([(i, t, "") for i, t in enumerate(texts)])
    ).collect():
        groups[row.repeat_id, row.end - row.start].add((row.doc_id, row.start))
    actual = {
        (length, frozenset(positions)) for (_, length), positions in groups.items()
    }
    assert actual == find_maximal_repeats_reference(
        [text.encode() for text in texts], 50
    )


def test_empty_table(spark, folder_of):
    assert queries.repeated_passages(spark, folder_of([])).collect() == []
