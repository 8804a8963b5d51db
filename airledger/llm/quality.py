"""Document quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

TF-IDF features cover hashed words, character-class trigrams (shapes) and flow, which capture leftover
markup, all-caps text and repetition. The space is a truncated SVD of the labelled sample.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    splitmix64,
    sequence_indices,
    run_start_mask,
    sort_hashes,
    normalize_rows,
)
from airledger.llm.blocks import (
    to_binary_array,
    iter_blocks,
    map_blocks,
    map_partitions,
)
from airledger.llm.corpus import balanced_sample, select_texts
from airledger.llm.words import classify_code_points, to_code_points, split_words

_WORD_TERMS = 4096
# All trigrams of the eight character classes.
_SHAPE_TERMS = 8**3
# First-seen word bigrams, repeated word bigrams, and 30 text length buckets.
_FLOW_TERMS = 32
_FEATURE_GROUP_OFFSETS = (_WORD_TERMS, _WORD_TERMS + _SHAPE_TERMS)
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _FLOW_TERMS
_EXAMPLES_PER_BLOCK = 4096


class QualityModel(NamedTuple):
    """IDF weights, SVD components, and the unit vectors and labels of the training examples."""

    idf: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Document frequencies are computed over all of ``docs``. Other label values and labels of unknown
    documents are ignored. A document with multiple labels takes the minimum.

    Args:
        max_examples: maximum size of the labelled sample, which limits what is collected and broadcast.
    """
    texts = select_texts(docs)
    idf = _compute_idf(texts)

    def vectorize(block: pa.RecordBatch) -> dict:
        vectors = compute_tf_idf(term_counts(block["text"]), idf).astype(np.float16)
        packed = to_binary_array(
            vectors.ravel(), np.arange(len(vectors) + 1) * _NUM_TERMS
        )
        return {"label": block["label"], "vector": packed}

    valid_labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("label").cast("int").alias("label"))
    sample = balanced_sample(valid_labels, "label", max_examples)
    sampled_texts = texts.join(F.broadcast(sample), "doc_id")
    schema = "label int, vector binary"
    examples = sorted(map_blocks(sampled_texts, vectorize, schema).collect())
    matrix = np.empty((len(examples), _NUM_TERMS), np.float32)
    for row, example in zip(matrix, examples):
        row[:] = np.frombuffer(example.vector, np.float16)
    components = _top_singular_vectors(matrix, dimensions)
    targets = np.array([example.label for example in examples], float)
    return QualityModel(
        idf, components, normalize_rows((matrix @ components).astype(float)), targets
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, neighbours: int = 15
) -> DataFrame:
    """Return each document's ``score``: the similarity-weighted mean label of its nearest neighbours.

    Null, empty and blank texts score 0, as does every text if the model has no examples. Examples
    tied with the k-th neighbour are included in the vote.
    Rows with a null id are dropped, duplicate ids keep their maximum text, other columns are
    ignored, long texts are not truncated, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_block(block: pa.RecordBatch) -> dict:
        idf, components, vectors, labels = broadcast_model.value
        latent = normalize_rows(
            compute_tf_idf(term_counts(block["text"]), idf) @ components.astype(float)
        )
        return {
            "doc_id": block["doc_id"],
            "score": knn_weighted_vote(latent, vectors, labels, neighbours),
        }

    return map_blocks(select_texts(docs), score_block, "doc_id long, score double")


def knn_weighted_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the weighted mean label of each query's ``k`` nearest vectors by exact cosine similarity.

    Each neighbour is weighted by similarity / (1.01 - similarity), so that the few close examples
    of a rare kind of text are not outweighed by many distant ones.
    """
    if not len(vectors):
        return np.zeros(len(queries))
    starts = range(0, len(vectors), _EXAMPLES_PER_BLOCK)
    similarities = np.hstack(
        [queries @ vectors[start : start + _EXAMPLES_PER_BLOCK].T for start in starts]
    )
    cutoff_idx = max(len(vectors) - k, 0)
    cutoffs = np.partition(similarities, cutoff_idx, axis=1)[:, cutoff_idx, None]
    query_idx, example_idx = np.nonzero(
        similarities >= np.maximum(cutoffs - 1e-12, 1e-12)
    )
    weights = similarities[query_idx, example_idx] / (
        1.01 - similarities[query_idx, example_idx]
    )
    weighted_sums = np.bincount(query_idx, weights * labels[example_idx], len(queries))
    return weighted_sums / np.maximum(
        np.bincount(query_idx, weights, len(queries)), 1e-300
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix. A text without words gets an all-zero row."""
    words = split_words(texts)
    row_offsets = sequence_indices(words.bounds) * _NUM_TERMS
    prev_hashes = np.roll(words.hashes, 1) * ~run_start_mask(row_offsets)
    bigrams, order = sort_hashes(
        splitmix64(prev_hashes + splitmix64(row_offsets)) + words.hashes
    )

    code_points, offsets = to_code_points(texts)
    classes = classify_code_points(code_points, _character_class)
    # Keep the trigram at a text's trailing space from including the next text's first character.
    next_classes = np.roll(classes, -1)
    next_classes[offsets[1:] - 1] = 0
    shapes = np.roll(classes, 1) * 64 + classes * 8 + next_classes

    n_words = np.diff(words.bounds)
    length_buckets = np.minimum(np.log2(n_words + 1).astype(int), _FLOW_TERMS - 3)
    flat_indices = [
        row_offsets + (words.hashes % _WORD_TERMS).astype(int),
        sequence_indices(offsets) * _NUM_TERMS + _FEATURE_GROUP_OFFSETS[0] + shapes,
        row_offsets[order] + _FEATURE_GROUP_OFFSETS[1] + ~run_start_mask(bigrams),
        np.arange(len(texts)) * _NUM_TERMS
        + _FEATURE_GROUP_OFFSETS[1]
        + 2
        + length_buckets,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    )
    return counts.reshape(-1, _NUM_TERMS).astype(np.float32) * (n_words > 0)[:, None]


def compute_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root TF, L2-normalizing word, shape and flow features separately."""
    feature_groups = np.split(np.sqrt(counts) * idf, _FEATURE_GROUP_OFFSETS, axis=1)
    return np.hstack([normalize_rows(group) for group in feature_groups])


def _character_class(characters: np.ndarray) -> np.ndarray:
    conditions = [
        characters == "\n",
        np.strings.isspace(characters),
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
        np.isin(characters, list(".,;:")),
        np.isin(characters, list("!?'\"()-")),
    ]
    return np.select(conditions, range(1, 8), 0).astype(np.uint16)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The extra last slot holds the total document count.
        counts = np.zeros(_NUM_TERMS + 1, np.int64)
        for block in iter_blocks(batches):
            counts += np.append(
                np.count_nonzero(term_counts(block["text"]), axis=0), len(block)
            )
        yield {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}

    partial_counts = map_partitions(
        texts.select("text"), count_doc_frequencies, "term long, documents long"
    )
    counts = np.zeros(_NUM_TERMS + 1)
    for term, doc_frequency in (
        partial_counts.groupBy("term").sum("documents").collect()
    ):
        counts[term] = doc_frequency
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _top_singular_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` right singular vectors as columns, using randomized subspace iteration."""
    if not len(matrix):
        return np.zeros((matrix.shape[1], 0), np.float32)
    basis = (
        np.random.default_rng(0)
        .normal(size=(matrix.shape[1], k + 16))
        .astype(np.float32)
    )
    for _ in range(3):
        basis = matrix.T @ np.linalg.qr(matrix @ basis).Q
    return np.linalg.svd(basis, full_matrices=False).U[:, :k]
