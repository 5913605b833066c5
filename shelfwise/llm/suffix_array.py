"""An enhanced suffix array for finding maximal repeats in one task's passages.

See Abouelhoda, Kurtz and Ohlebusch (2004): the longest common prefix (LCP) intervals form a tree,
which can be traversed bottom-up in a single scan with a stack.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfwise.llm.batches import parent_indices, run_start_mask, stable_argsort

_SYMBOL_BITS = 9


class SuffixArray(NamedTuple):
    """The sorted suffixes of a set of passages. Each suffix ends at its passage boundary.

    ``common`` is the LCP array: ``common[i]`` is the common prefix length of suffixes ``i - 1`` and
    ``i``. ``before[i]`` is the byte preceding suffix ``i``, or a unique sentinel at the start of a
    passage.
    """

    starts: np.ndarray
    common: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "SuffixArray":
        """Build by prefix doubling, re-sorting only the suffixes still tied in each round."""
        passage_ids = parent_indices(offsets)
        positions = np.arange(len(data))
        suffix_lengths = offsets[1:][passage_ids] - positions

        # ``prefix_ids[n]`` is equal for suffixes with the same first n bytes; it has a padding slot.
        prefix_ids = {1: np.append(data.astype(np.int64) + 1, 0)}
        for n in (1, 2):
            next_ids = np.roll(prefix_ids[n], -n) * np.append(suffix_lengths > n, False)
            prefix_ids[2 * n] = prefix_ids[n] << (_SYMBOL_BITS * n) | next_ids

        # ``lcp_candidates[n]`` lists the indices whose suffix may share n bytes with its predecessor.
        lcp_candidates = {1: positions[1:], 2: positions[1:]}
        starts = positions.copy()
        rank = np.zeros(len(data) + 1, np.int32)
        tied = positions
        suffixes = positions
        keys = prefix_ids[4][:-1]
        n = 4
        while len(tied):
            order = stable_argsort(keys)
            starts[tied] = suffixes = suffixes[order]
            is_run_start = run_start_mask(keys[order])
            rank[suffixes] = group_ranks = np.maximum.accumulate(tied * is_run_start)
            prefix_ids[n], lcp_candidates[n] = (
                rank.copy(),
                tied[np.flatnonzero(~is_run_start)],
            )
            still_tied = np.flatnonzero(
                ~(is_run_start & np.append(is_run_start[1:], True))
            )
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            secondary_keys = rank.take(suffixes + n, mode="clip") + len(offsets)
            exhausted = np.flatnonzero(suffix_lengths[suffixes] <= n)
            secondary_keys[exhausted] = passage_ids[suffixes[exhausted]]
            keys = group_ranks[still_tied] * (len(data) + len(offsets)) + secondary_keys
            n = 2 * n

        lengths = suffix_lengths[starts]
        lcp = np.zeros(len(data), np.int64)
        max_lcp = np.minimum(lengths, np.roll(lengths, 1))
        for n in sorted(lcp_candidates, reverse=True):
            indices = lcp_candidates[n]
            current_lcp = lcp[indices]
            is_equal = (
                prefix_ids[n][starts[indices] + current_lcp]
                == prefix_ids[n][starts[indices - 1] + current_lcp]
            )
            lcp[indices] = np.minimum(current_lcp + n * is_equal, max_lcp[indices])

        preceding_bytes = np.roll(data, 1).astype(np.int32)
        preceding_bytes[offsets[:-1]] = -1 - np.arange(len(offsets) - 1)
        return cls(starts, lcp, preceding_bytes[starts])

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(first, stop, length)`` for each repeat that can't be extended on either side.

        Its occurrences are ``starts[first:stop]``. An LCP interval's prefix is always
        right-maximal; it is left-maximal if the bytes preceding its suffixes are not all equal.
        """
        depths = np.where(self.common >= min_length, self.common, 0)
        left_byte_differs = run_start_mask(self.before) & (depths > 0)
        # Prune subtrees whose suffixes all follow the same byte: they contain no maximal repeat.
        subtree_ids = np.cumsum(depths == 0)
        depths = np.append(
            depths * (np.bincount(subtree_ids, left_byte_differs) > 0)[subtree_ids], 0
        )
        cumulative_changes = np.cumsum(left_byte_differs)

        boundaries = np.flatnonzero(run_start_mask(depths))
        stack = [(0, 0)]
        for stop, depth in zip(
            boundaries.tolist(), depths[boundaries].tolist(), strict=True
        ):
            first = stop - 1
            while stack[-1][0] > depth:
                length, first = stack.pop()
                if cumulative_changes[first] != cumulative_changes[stop - 1]:
                    yield first, stop, length
            if stack[-1][0] < depth:
                stack.append((depth, first))
