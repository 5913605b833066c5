from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm import neighbours, queries
from shelfwise.llm.hamming import MultiIndex, MultiIndexProbe, learn_projection

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def search(spark, folder_of, rows):
    neighbours_by_query = defaultdict(list)
    result = queries.nearest_neighbours(
        spark, folder_of(rows, "embeddings", EMBEDDINGS_SCHEMA)
    )
    for row in sorted(result.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize("n_codes", [3, 3000])
def test_probe_returns_exactly_the_codes_within_hamming_radius(n_codes):
    rng = np.random.default_rng(0)
    bit_flips = rng.random((n_codes, 128)) < rng.random((n_codes, 1))
    query = rng.integers(0, 2**63, 2).astype(np.uint64)
    probe = MultiIndexProbe(
        MultiIndex.build(np.packbits(bit_flips, axis=1).view(np.uint64) ^ query), query
    )
    for radius in [*range(50), 20, 64, 128, 200]:
        assert sorted(probe.within(radius)) == list(
            np.flatnonzero(bit_flips.sum(axis=1) <= radius)
        )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 64)).repeat(30, axis=0) + 0.2 * rng.normal(
        size=(600, 64)
    )
    learned = learn_projection(points, 64, 0)
    baseline = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert learned.T @ learned == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(points @ learned).mean() > 1.1 * np.abs(points @ baseline).mean()


@pytest.mark.parametrize("spread", [0, 3])
@pytest.mark.parametrize("shard_size", [250, 2000])
def test_recall_and_exact_scores(spark, folder_of, monkeypatch, spread, shard_size):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SHARD", 64 * shard_size)
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_BLOCK", 64 * 60)
    rng = np.random.default_rng(2)
    centres = spread * rng.normal(size=(20, 64))[rng.integers(0, 20, 5000)]
    vectors = (
        (centres + rng.normal(size=(5000, 64))) * rng.uniform(1, 9, (5000, 1))
    ).astype("f4")
    neighbours_by_query = search(spark, folder_of, list(enumerate(vectors.tolist())))
    unit_vectors = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query_id in range(0, 5000, 50):
        cosines, (ids, scores) = unit_vectors @ unit_vectors[query_id], zip(
            *neighbours_by_query[query_id]
        )
        assert len(ids) == 5 and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-cosines)[1:6]))
    assert hits / 500 >= 0.97


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark, folder_of):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [1, np.nan, 1],
        [np.inf, 1, 1],
        [1, 2],
    ]
    rows = [(50 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    rows += [(i, [1, 2, 3]) for i in (0, 0, 9, 3, 3, None)] + [(4, [-1, -2, -3])]
    neighbours_by_query = search(spark, folder_of, rows)
    assert list(neighbours_by_query) == [0]
    assert neighbours_by_query[0] == [
        (3, pytest.approx(1)),
        (9, pytest.approx(1)),
        (4, pytest.approx(-1)),
    ]


@pytest.mark.parametrize("shard_size", [2, 50, 1000])
def test_handles_heavily_duplicated_vector(spark, folder_of, monkeypatch, shard_size):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SHARD", 16 * shard_size)
    vectors = np.random.default_rng(3).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    neighbours_by_query = search(spark, folder_of, list(enumerate(vectors.tolist())))
    assert [vec_id for vec_id, _ in neighbours_by_query[150]] == [0, 3, 6, 9, 12]


def test_empty_table(spark, folder_of):
    assert not search(spark, folder_of, [])
