"""Depth-limited suffix arrays and their longest previous factor (LPF) arrays.

See Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications".
"""

import numpy as np

from airledger.llm.arrays import next_smaller, previous_smaller, run_start_mask


class SuffixArray:
    """The suffixes of ``data`` at the ascending ``starts``, sorted by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Match lengths are capped at ``depth``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self._depth = depth
        # Prefix doubling: at each width, equal substrings of that width have equal ranks.
        self._ranks = {1: np.append(data, 0).astype(np.int32)}
        width = 1
        while width < depth:
            step = min(width, depth - width)
            ranks = self._ranks[width]
            rank_pairs = ranks * (np.int64(ranks.max()) + 1)
            rank_pairs[:-step] += ranks[step:]
            width += step
            self._ranks[width] = _order_preserving_ranks(rank_pairs)
        self._order = np.argsort(self._ranks[depth][starts], kind="stable")
        self.suffixes = starts[self._order].astype(np.int32)

    def longest_previous_factors(self) -> np.ndarray:
        """Return, for each start, the length of its longest match at an earlier start."""
        return self._longest_factors(self.suffixes)

    def longest_next_factors(self) -> np.ndarray:
        """Return, for each start, the length of its longest match at a later start."""
        return self._longest_factors(-self.suffixes)

    def _longest_factors(self, positions: np.ndarray) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with any at a smaller position.

        Only the nearest smaller position on each side in suffix order needs to be checked.
        """
        max_lcp = np.zeros(len(positions), np.int32)
        for neighbours in (previous_smaller(positions), next_smaller(positions)):
            valid_idx = np.flatnonzero(
                (neighbours >= 0) & (neighbours < len(positions))
            )
            lcp = self._common_prefixes(
                self.suffixes[valid_idx], self.suffixes[neighbours[valid_idx]]
            )
            max_lcp[valid_idx] = np.maximum(max_lcp[valid_idx], lcp)
        lcp_by_start = np.empty_like(max_lcp)
        lcp_by_start[self._order] = max_lcp
        return lcp_by_start

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for width, ranks in reversed(self._ranks.items()):
            is_equal = ranks.take(left + lengths) == ranks.take(right + lengths)
            lengths += width * (is_equal & (lengths <= self._depth - width))
        return lengths


def _order_preserving_ranks(keys: np.ndarray) -> np.ndarray:
    key_bits = int(keys.max()).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= index_bits:
        return keys.astype(np.int32)
    if key_bits + index_bits < 64:
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        order = np.sort(keys << index_bits | np.arange(len(keys))) & (
            (1 << index_bits) - 1
        )
    else:
        order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = run_start_mask(keys[order]).cumsum(dtype=np.int32)
    return ranks
