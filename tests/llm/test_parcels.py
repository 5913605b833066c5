import numpy as np
import pytest

from shelfwise.llm.parcels import deal, pack, unpack, unpack_all


@pytest.mark.parametrize("length", [0, 1, 5000])
def test_pack_round_trip_preserves_values_and_dtypes(length):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, length)
    columns = [
        values,
        np.sort(values.view(np.uint64)),
        values.astype(np.uint8)[::2],
        values / 7,
    ]
    columns += [np.zeros(length, np.float32), values.astype(np.int32) % 300]
    for actual, expected in zip(unpack(pack(columns)), columns, strict=True):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


def test_partitioning_preserves_record_order_and_sender_id():
    rows = deal(np.array([7, 2, 7, 2]), [np.array([10, 11, 12, 13])], sender=5)
    values, senders = unpack_all(rows, with_senders=True)
    assert (rows["part"].to_pylist(), list(values)) == ([2, 7], [11, 13, 10, 12])
    assert list(senders) == [5] * 4
