"""Vectorized splitting of a block of texts into hashed words and shingles."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    find_true_runs,
    window_starts,
)


class Words(NamedTuple):
    """The words of several texts. ``starts`` and ``ends`` are code point offsets within a text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of_text(self, index: int) -> "Words":
        word_slice = slice(self.bounds[index], self.bounds[index + 1])
        offsets = np.array([0, word_slice.stop - word_slice.start])
        return Words(
            self.hashes[word_slice],
            self.starts[word_slice],
            self.ends[word_slice],
            offsets,
        )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the per-text offsets."""
    strings = texts.to_pylist()
    joined = " ".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a character classifier, such as ``np.strings.isalpha``, to code points."""
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    return classify(alphabet).take(code_points)


def is_visible(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


def is_alphanumeric(characters: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(characters)


def split_words(texts: pa.Array, is_word_char: Callable = is_visible) -> Words:
    """Split lowercased texts into words: maximal runs of characters that satisfy ``is_word_char``."""
    code_points, text_offsets = to_code_points(pc.utf8_lower(texts))
    starts, ends = find_true_runs(classify_code_points(code_points, is_word_char))
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    hashes = RollingHash(code_points).between(starts, ends)
    return Words(hashes, starts - text_starts, ends - text_starts, word_offsets)


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles and the per-text offsets."""
    starts, shingle_offsets = window_starts(offsets, size)
    return RollingHash(words).windows(size)[starts], shingle_offsets
