import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfwise.llm import frames, near_dedup, queries
from shelfwise.llm.components import connected_components
from shelfwise.llm.minmax import minmax_signatures
from shelfwise.llm.own_shingles import count_exclusive_shingles
from shelfwise.session import create_local_df
from tests.llm.corpora import (
    replace_random_words,
    build_edge_case_rows,
    generate_typical_rows,
    generate_text,
    split_words,
)


def compute_reference_groups(rows, shingle_size):
    """Return each row's shingle count and the row indices of its near-duplicate group."""
    shingle_sets = []
    for words in (split_words(row[1]) for row in rows):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups[i] |= groups[j]
            for member in groups[i]:
                groups[member] = groups[i]
    return [(len(shingles), group) for shingles, group in zip(shingle_sets, groups)]


def get_min_doc_id(rows, group):
    return min((rows[i][0] for i in group if rows[i][0] is not None), default=None)


def generate_near_duplicate_rows():
    rng = random.Random(5)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = chain + [
        replace_random_words(rng, original, rng.randrange(8)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 60))}" for _ in range(80)]
    texts += [
        "a b c d e f g",
        "A b c d e f g h",
        "a b c d e f",
        "one two",
        "ONE\ttwo",
        "one",
    ]
    rng.shuffle(texts)
    return (
        [(1000 + i, text, "") for i, text in enumerate(texts)]
        + generate_typical_rows(40)
        + build_edge_case_rows()
    )


@pytest.mark.parametrize("is_cramped", [False, True])
def test_groups_match_all_pairs_reference(spark, folder_of, monkeypatch, is_cramped):
    if is_cramped:
        monkeypatch.setattr(near_dedup, "SMALL_BLOCK", 8_000)
        monkeypatch.setattr(near_dedup, "LARGE_BLOCK", 10_000)
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = generate_near_duplicate_rows()
    expected = [
        (
            row[0],
            size,
            get_min_doc_id(rows, group),
            row[0] == get_min_doc_id(rows, group),
            len(group),
        )
        for row, (size, group) in zip(rows, compute_reference_groups(rows, 4))
    ]
    actual = queries.near_duplicates(spark, folder_of(rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(docs_from):
    rows = generate_near_duplicate_rows()
    docs = docs_from(rows)
    deduped = near_dedup.drop_near_duplicates(docs)
    groups = {frozenset(group) for _, group in compute_reference_groups(rows, 5)}
    assert deduped.columns == docs.columns
    expected_ids = Counter(get_min_doc_id(rows, group) for group in groups)
    assert Counter(row.doc_id for row in deduped.collect()) == expected_ids


def test_counts_shingles_exclusive_to_each_text(spark):
    texts = [(1, "a b c d"), (2, "b c d e"), (-3, "d e d e x"), (4, "c d")]
    nodes = create_local_df(spark, texts, "node bigint, text string").repartition(2)
    assert dict(count_exclusive_shingles(nodes, 2, 10**7).collect()) == {1: 1, -3: 2}


def test_minmax_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(0), []
    for seed in range(1500):
        union = rng.integers(0, 2**63, 4).astype(np.uint64)
        a, b = minmax_signatures(
            np.concatenate([union[:3], union[1:]]), np.array([0, 3]), 8, seed
        )
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 16)


def test_connected_components_of_long_chain_and_star(spark):
    path = random.Random(0).sample(range(100, 400), 300)
    edges = [*zip(path, path[1:]), *((50, leaf) for leaf in range(10, 40)), (7, 7)]
    actual = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = dict.fromkeys(range(101, 400), 100) | dict.fromkeys(
        [*range(11, 40), 50], 10
    )
    assert sorted(actual) == sorted(expected.items())


def test_empty_table(spark, folder_of):
    assert queries.near_duplicates(spark, folder_of([])).collect() == []
