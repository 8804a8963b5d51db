"""Compact windows: all passages of a text that share a min-hash, encoded as three positions.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation".
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airledger.llm.arrays import (
    coverage_counts,
    next_smaller,
    previous_smaller,
    run_start_mask,
    sliding_min,
    sort_hashes,
    window_starts,
)

_POSITION_MASK = np.uint64(2**32 - 1)


class CompactWindows(NamedTuple):
    """Windows ``[left, right]`` where each passage containing ``centre`` has its min-hash there."""

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class PassageIntervals(NamedTuple):
    """Intervals ``[first, last]`` of start positions whose fixed-width passages share a min-hash.

    If ``recurs`` is false, the min-hash occurs only at ``centre``. Otherwise it repeats within each
    passage, and ``centre`` is its first occurrence.
    """

    text: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray
    recurs: np.ndarray


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> CompactWindows:
    """Return the nodes of each text's Cartesian tree that span at least ``min_width`` tokens.

    These nodes and their ancestors are each the minimum of some window of ``min_width`` tokens.
    Only this upper part of the tree is built, from each node's nearest smaller neighbours. Ties
    are broken by leftmost position.
    """
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minima = sliding_min(packed, min_width)[window_starts(offsets, min_width)[0]]
    nodes = minima[run_start_mask(minima)]
    centres = (nodes & _POSITION_MASK).astype(np.int64)
    text_idx = np.searchsorted(offsets, centres, "right") - 1
    prev_pos = np.append(centres, -1)[previous_smaller(nodes)]
    next_pos = np.append(centres, len(hashes))[next_smaller(nodes)]
    left = np.maximum(prev_pos + 1, offsets[text_idx])
    right = np.minimum(next_pos, offsets[text_idx + 1]) - 1
    return CompactWindows(text_idx, left, centres, right)


def passage_intervals(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> PassageIntervals:
    """Convert compact windows to start intervals that cover each ``width``-token passage once.

    Repetitive text produces a window for every repeat of a min-hash, so these are merged into one.
    """
    text_idx, left, centre, right = compact_windows(hashes, offsets, width)
    first = np.maximum(left, centre - width + 1)
    last = np.minimum(centre, right - width + 1)
    next_hashes = sliding_window_view(np.pad(hashes, (0, width)), width)[centre + 1]
    is_repeat = next_hashes == hashes[centre, None]
    is_repeat[:, -1] = True
    repeat_start = np.maximum(centre + is_repeat.argmax(axis=1) + 2 - width, first)

    unique_idx = np.flatnonzero(first < repeat_start)
    repeat_idx = np.flatnonzero(repeat_start <= last)
    is_contiguous = repeat_start[repeat_idx] == np.roll(last[repeat_idx], 1) + 1
    run_starts = np.flatnonzero(
        run_start_mask(hashes[centre[repeat_idx]]) | ~is_contiguous
    )
    nodes = np.append(unique_idx, repeat_idx[run_starts])
    merged_ends = np.maximum.reduceat(last[repeat_idx], run_starts)
    return PassageIntervals(
        text_idx[nodes],
        centre[nodes],
        np.append(first[unique_idx], repeat_start[repeat_idx[run_starts]]),
        np.append(np.minimum(last, repeat_start - 1)[unique_idx], merged_ends),
        np.arange(len(nodes)) >= len(unique_idx),
    )


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair of aligned windows of ``width`` hashes."""
    num_windows = len(left) - width + 1
    tokens, order = sort_hashes(np.stack([left, right], axis=1).ravel())
    positions, sides = order >> 1, order & 1

    def count_distinct_tokens(selection: np.ndarray | slice) -> np.ndarray:
        # Count a token only in windows that contain it but not its previous occurrence.
        pos = positions[selection]
        prev_pos = np.where(run_start_mask(tokens[selection]), -1, np.roll(pos, 1))
        return coverage_counts(
            np.maximum(prev_pos, pos - width) + 1, pos + 1, len(left)
        )[:num_windows]

    union_size = count_distinct_tokens(slice(None))
    return (
        count_distinct_tokens(sides == 0)
        + count_distinct_tokens(sides == 1)
        - union_size
    ) / union_size
