"""Tests for k-NN quality scoring against a brute-force neighbour search and on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import quality
from airledger.llm.arrays import normalize_rows
from airledger.llm.quality import (
    score_quality,
    term_counts,
    train_quality_model,
    knn_weighted_vote,
)
from tests.llm.corpora import (
    create_documents,
    random_text,
    values,
    with_edge_case_texts,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_blockwise_knn_vote_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_BLOCK", 64)
    rng = np.random.default_rng(1)
    queries = normalize_rows(rng.normal(size=(50, 8)))
    vectors = normalize_rows(rng.normal(size=(300, 8)))
    labels = rng.integers(0, 2, 300)
    expected = []
    for query in queries:
        cosines, neighbour_labels = np.array(
            sorted(zip(vectors @ query, labels))[-7:]
        ).T
        expected.append(
            np.average(neighbour_labels, weights=cosines / (1.01 - cosines))
        )
    assert knn_weighted_vote(queries, vectors, labels, 7) == pytest.approx(expected)


def test_knn_vote_includes_ties_and_ignores_negative_similarity():
    vectors = np.array([[1.0, 0]] * 4 + [[-1.0, 0]])
    labels = np.array([1, 0, 0, 0, 1])
    assert knn_weighted_vote(
        np.array([[1.0, 0], [0, 1.0]]), vectors, labels, 1
    ).tolist() == [0.25, 0]
    assert knn_weighted_vote(np.array([[1.0, 0]]), vectors, labels, 9).tolist() == [
        0.25
    ]


def test_term_counts_are_independent_of_batching():
    texts = ["End end", "", "end!", "A", "\n"]
    unbatched_counts = [term_counts(pa.array([text]))[0] for text in texts]
    assert np.array_equal(term_counts(pa.array(texts)), unbatched_counts)


def test_model_generalises_to_unlabelled_texts(spark):
    # The low-quality texts are generated with synthetic corruptions.
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 50,
    ]
    labels = [int(doc_id % 4 > 0) for doc_id in range(400)]
    clean_texts = (random_text(rng, rng.randint(30, 300)) for _ in labels)
    texts = with_edge_case_texts(
        [
            text if label else rng.choice(corruptions)(text)
            for text, label in zip(clean_texts, labels)
        ]
    )
    label_rows = [
        *enumerate(labels[:300]),
        (0, 1),
        (None, 1),
        (301, None),
        (302, 7),
        (9_999, 0),
    ]
    docs = create_documents(spark, texts)
    model = train_quality_model(
        docs, spark.createDataFrame(label_rows, LABELS_SCHEMA), max_examples=120
    )
    scores = values(score_quality(docs, model), "score")

    assert 80 <= len(model.labels) <= 120 and scores.keys() == texts.keys()
    assert [int(scores[doc_id] >= 0.7) for doc_id in range(300, 400)] == labels[300:]
    assert [scores[doc_id] for doc_id in (-(2**62), -2, -1)] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())


def test_scores_are_zero_without_labels(spark):
    docs = create_documents(spark, {1: "some text"})
    model = train_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert values(score_quality(docs, model), "score") == {1: 0.0}
