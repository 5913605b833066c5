"""A double-array trie (Aoe, 1989) with vectorized search from every position in a batch."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ALPHABET_SIZE = 256


class Matches(NamedTuple):
    """Key matches: byte offsets ``starts`` and ``ends`` (exclusive), and the keys' ``values``."""

    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray


class DoubleArrayTrie(NamedTuple):
    """A trie in which node ``s`` has the child ``t = base[s] + byte`` if ``check[t] == s``.

    The root is node 0. ``value`` holds the value of the key that ends at each node, or -1 if none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, giving each node the first base at which all its child slots are free."""
        capacity = _ALPHABET_SIZE * 2 + sum(map(len, entries))
        used = bytearray(b"\1" + bytes(capacity))
        base, check, value = {}, {}, {}
        first_free = _ALPHABET_SIZE
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = first_free = used.find(0, first_free)
            while any(used[slot - min_byte + byte] for byte in children):
                slot = used.find(0, slot + 1)
            used.extend(bytes(max(0, slot + 3 * _ALPHABET_SIZE - len(used))))
            base[node] = slot - min_byte
            for byte, child_keys in children.items():
                used[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, child_keys))

        arrays = np.full(
            (3, max(base.values(), default=0) + _ALPHABET_SIZE), -1, np.int32
        )
        arrays[0] = 0
        for array, slots in zip(arrays, (base, check, value), strict=True):
            array[list(slots)] = list(slots.values())
        return cls(*arrays)

    def find_all(self, data: np.ndarray, limits: np.ndarray) -> Matches:
        """Find all key matches, shortest first. A match starting at ``i`` cannot end past ``limits[i]``."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        matches = [Matches(starts[:0], starts[:0], starts[:0])]
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            values = self.value[nodes]
            terminal = np.flatnonzero(values >= 0)
            matches.append(
                Matches(starts[terminal], starts[terminal] + length, values[terminal])
            )
            in_bounds = np.flatnonzero(starts + length < limits[starts])
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return Matches(*map(np.concatenate, zip(*matches, strict=True)))
