"""Tests for the size of the per-context sums that n-gram partitions emit. Counts are synthetic."""

import numpy as np
import pyarrow as pa

from shelfwise.llm import katz
from shelfwise.llm.ngram_tables import distinct_keys
from shelfwise.llm.parcels import pack, build_payload_rows, unpack_all


def compute_follower_sums(first, second, third) -> pa.Table:
    rng, size = np.random.default_rng(0), len(first)
    records = [
        first,
        second,
        third,
        rng.geometric(0.8, size),
        *np.zeros((2, size), np.uint8),
    ]
    (lookup_keys, _), _ = distinct_keys([second, third])
    responses = build_payload_rows(
        [0], [0], [pack([rng.geometric(0.1, len(lookup_keys))])]
    )
    return katz._sum_continuation_counts(
        1, build_payload_rows([0], [0], [pack(records)]), [responses]
    )


def test_payload_per_context_is_smaller_than_a_double():
    sums = compute_follower_sums(
        *np.random.default_rng(1).integers(1, 30_000, (3, 50_000))
    )
    assert len(sums["parcel"][0].as_py()) < 6 * 50_000


def test_context_with_many_continuations_emits_few_records():
    ones = np.ones(50_000, np.int64)
    assert (
        len(unpack_all(compute_follower_sums(ones, ones, np.arange(1, 50_001)))[0])
        <= 36
    )
