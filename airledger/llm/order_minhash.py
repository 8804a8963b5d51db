"""Order MinHash sketches and the corresponding edit-similarity check for near duplicates.

See Marçais et al., "Locality-Sensitive Hashing for the Edit Distance".
"""

import math
from dataclasses import dataclass

import numpy as np

from airledger.llm.alignment import is_within_edit_distance
from airledger.llm.arrays import splitmix64, sequence_indices, run_start_mask

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        similarity: minimum edit similarity between two shingle sequences, defined as
            ``1 - edit_distance / longer_length``.
        sketch_size: number of shingles sampled per sketch.
        sketches: number of sketches per text. Two texts are compared if any sketch matches. The
            defaults miss about one pair in 5,000 at the threshold, and far fewer above it.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketch_size: int = 3
    sketches: int = 24

    def allowed_edits(self, longer_length: int) -> int:
        return math.floor((1 - self.similarity) * longer_length + 1e-9)


def label_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence number so that labels are unique within a text."""
    doc_kmer_keys = kmers + splitmix64(sequence_indices(offsets), seed=1)
    order = np.argsort(doc_kmer_keys, kind="stable")
    positions = np.arange(len(kmers))
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(doc_kmer_keys[order])
    )
    return splitmix64(kmers + prior_counts)


def sketch_keys(
    kmers: np.ndarray, offsets: np.ndarray, settings: NearDuplicateSettings
) -> np.ndarray:
    """Return one row of sketch hashes per text. Each text needs at least ``sketch_size`` k-mers.

    A sketch holds the k-mers with the smallest labels under one permutation, in text order.
    """
    labels = label_occurrences(kmers, offsets)
    positions = np.arange(len(kmers), dtype=np.uint64)
    keys = np.empty((len(offsets) - 1, settings.sketches), np.uint64)
    for sketch_idx, multiplier in enumerate(
        splitmix64(np.arange(settings.sketches)) | 1
    ):
        permuted = (labels * multiplier) & ~_POSITION_MASK | positions
        sampled_positions = []
        for _ in range(settings.sketch_size):
            sampled_positions.append(
                np.minimum.reduceat(permuted, offsets[:-1]) & _POSITION_MASK
            )
            permuted[sampled_positions[-1]] = np.iinfo(np.uint64).max
        key = np.full(len(keys), sketch_idx, np.uint64)
        for position in np.sort(sampled_positions, axis=0):
            key = splitmix64(key + kmers[position])
        keys[:, sketch_idx] = key
    return keys.view(np.int64)


def are_near_duplicates(
    left: np.ndarray, right: np.ndarray, settings: NearDuplicateSettings
) -> bool:
    """Return whether two shingle sequences meet the edit-similarity threshold."""
    shorter, longer = sorted((left.tolist(), right.tolist()), key=len)
    max_edits = settings.allowed_edits(len(longer))
    # Each shingle missing from the other text costs an edit. This lower bound skips most alignments.
    if len(longer) - sum(map(set(shorter).__contains__, longer)) > max_edits:
        return False
    return is_within_edit_distance(longer, shorter, max_edits)
