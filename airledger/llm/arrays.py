"""NumPy routines for ragged arrays: variable-length sequences concatenated into one flat array.

``offsets`` always holds the start offset of each sequence, followed by the total length.
"""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64((seed + 1) * _BASE % 2**64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Position-independent Karp-Rabin hashes for arbitrary slices of a sequence."""

    def __init__(self, symbols: np.ndarray):
        terms = np.full(len(symbols), _BASE, np.uint64).cumprod()
        terms *= symbols + np.uint64(1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms.cumsum(out=self._sums[1:])
        self._unshift = np.full(len(symbols) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each full sliding window of ``width`` symbols."""
        return splitmix64(
            (self._sums[width:] - self._sums[:-width]) * self._unshift[:-width]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all windows that fit in one sequence, and their per-sequence offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted hashes and their indices, several times faster than ``argsort``.

    The low bits of each hash are overwritten with its index, and are zero in the result.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    return packed & ~index_mask, (packed & index_mask).view(np.int64)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort one or more non-empty half-open intervals, merging those that overlap or touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum()


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or -1 if none."""
    minima = [values]
    while (step := 1 << (len(minima) - 1)) * 2 <= len(values):
        prev = minima[-1]
        minima.append(
            np.concatenate([prev[:step], np.minimum(prev[step:], prev[:-step])])
        )
    indices = np.arange(-1, len(values) - 1)
    for level in reversed(range(len(minima))):
        indices -= (minima[level].take(indices, mode="clip") >= values) << level
    return np.maximum(indices, -1)


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's next smaller value, or ``len(values)`` if none."""
    return len(values) - 1 - previous_smaller(values[::-1].copy())[::-1]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
