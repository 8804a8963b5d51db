"""Greedy string tiling with running Karp-Rabin matching (RKR-GST).

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching".
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from airledger.llm.arrays import RollingHash, lengths_to_offsets, find_true_runs

_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.is_free = np.ones(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        free_prefix_sum = lengths_to_offsets(self.is_free)
        starts = np.flatnonzero(
            free_prefix_sum[length:] - free_prefix_sum[:-length] == length
        )
        return starts, self._hash.between(starts, starts + length)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by the earliest position in the pattern, then in the text.
    """
    left = _TokenSequence(pattern)
    right = _TokenSequence(text)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = _find_maximal_matches(left, right, search_length)
        heapq.heapify(heap)
        while heap:
            negated_length, p, t = heapq.heappop(heap)
            length = -negated_length
            is_free = left.is_free[p : p + length] & right.is_free[t : t + length]
            if is_free.all():
                left.is_free[p : p + length] = right.is_free[t : t + length] = False
                tiles.append(Tile(p, t, length))
            elif is_free.sum() >= search_length:
                for start, end in zip(
                    *(endpoints.tolist() for endpoints in find_true_runs(is_free))
                ):
                    if end - start >= search_length:
                        heapq.heappush(heap, (start - end, p + start, t + start))
        if search_length == min_match or left.is_free.sum() < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    left: _TokenSequence, right: _TokenSequence, length: int
) -> list[tuple[int, int, int]]:
    """Return (negated length, pattern start, text start) for unmarked matches of at least ``length``."""
    pattern_starts, pattern_hashes = left.free_windows(length)
    text_starts, text_hashes = right.free_windows(length)

    def get_prev_free_token(sequence: _TokenSequence, start: int) -> int | None:
        return (
            int(sequence.tokens[start - 1])
            if start and sequence.is_free[start - 1]
            else None
        )

    # Windows preceded by the same token are part of a longer match, so they are skipped as a group.
    pattern_index = defaultdict(lambda: defaultdict(list))
    for p, key in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        pattern_index[key][get_prev_free_token(left, p)].append(p)

    matches = []
    is_hit = np.isin(text_hashes, pattern_hashes)
    for t, key in zip(text_starts[is_hit].tolist(), text_hashes[is_hit].tolist()):
        prev_token = get_prev_free_token(right, t)
        for token, starts in pattern_index[key].items():
            if token is None or token != prev_token:
                candidates = ((-_match_length(left, right, p, t), p, t) for p in starts)
                matches.extend(match for match in candidates if -match[0] >= length)
    return matches


def _match_length(left: _TokenSequence, right: _TokenSequence, p: int, t: int) -> int:
    max_length = min(len(left.tokens) - p, len(right.tokens) - t)
    left_slice = slice(p, p + max_length)
    right_slice = slice(t, t + max_length)
    is_match = left.tokens[left_slice] == right.tokens[right_slice]
    is_match &= left.is_free[left_slice] & right.is_free[right_slice]
    return max_length if is_match.all() else int(is_match.argmin())
