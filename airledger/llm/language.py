"""Language identification using averaged subword embeddings and a linear softmax classifier.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (fastText). The model is
trained by stochastic gradient descent on a bounded sample, then scores each full text in one pass.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.blocks import iter_blocks, map_blocks
from airledger.llm.corpus import balanced_sample, text_or_empty, select_texts
from airledger.llm.words import classify_code_points, to_code_points

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Include short excerpts so that training and calibration reflect the uncertainty of short texts.
_EXCERPT_LENGTHS = (12, 48, 192, 768)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier whose size depends on the hash bucket count, not the training set size.

    Logits are scaled by ``sharpness * n / (n + half_length)`` for a text of ``n`` characters.
    Predictions with a calibrated probability below ``min_score`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits and the number of characters used for them."""
        buckets, bounds = hash_subwords(texts)
        embedding_sums = np.zeros((len(texts), self.embeddings.shape[1]))
        for index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            bucket_ids, counts = np.unique(buckets[:, start:end], return_counts=True)
            embedding_sums[index] = counts.astype(np.float32) @ self.embeddings.take(
                bucket_ids, axis=0
            )
        lengths = np.diff(bounds)
        return (
            embedding_sums
            / np.maximum(lengths * len(buckets), 1)[:, None]
            @ self.weights,
            lengths,
        )

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        scale = self.sharpness * lengths / np.maximum(lengths + self.half_length, 1)
        return _softmax(logits * scale[:, None])

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        logits, lengths = self.logits(texts)
        probs = self.probabilities(logits, lengths)
        predictions = np.array(self.languages or [UNDETERMINED], object)[
            probs.argmax(axis=1)
        ]
        score = np.where((lengths > 0) & bool(self.languages), probs.max(axis=1), 0.0)
        return {
            "lang_pred": np.where(lengths > 0, predictions, UNDETERMINED),
            "score": score,
            "rejected": (lengths == 0) | (score < self.min_score),
        }


def train_language_model(
    labelled: DataFrame,
    *,
    max_documents: int = 4_000,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 2.0,
    precision: float = 0.95,
) -> LanguageModel:
    """Train a model on the ``text`` and non-null ``lang`` of a sample of documents.

    Every fifth sampled document is held out from training and used for calibration.

    Args:
        max_documents: the maximum sample size. Each document contributes excerpts from random
            offsets, about 1,000 characters in total, which bounds the data collected to the driver.
        precision: the required fraction of correct predictions among accepted calibration excerpts.
    """
    rows = labelled.select("doc_id", text_or_empty(), F.col("lang").cast("string"))
    excerpts = []
    for length in _EXCERPT_LENGTHS:
        num_offsets = F.greatest(F.length("text") - length + 1, F.lit(1))
        start = F.pmod(F.xxhash64("doc_id", F.lit(length)), num_offsets).cast("int") + 1
        excerpts.append(F.substring("text", start, length))
    rows = rows.withColumn("text", F.array(*excerpts))
    sample = balanced_sample(rows, "lang", max_documents).select("lang", "text")
    examples = [
        (index % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1, language, text)
        for index, (language, texts) in enumerate(sorted(sample.collect()))
        for text in texts
        if any(map(str.isalpha, text))
    ]
    languages = tuple(sorted({language for _, language, _ in examples}))

    def build_split(held_out: bool) -> pa.RecordBatch:
        subset = [example for example in examples if example[0] == held_out]
        labels = pa.array(
            [languages.index(language) for _, language, _ in subset], pa.int64()
        )
        return pa.record_batch(
            {"label": labels, "text": pa.array([e[2] for e in subset], "string")}
        )

    model = _fit_sgd(languages, build_split(False), dimensions, epochs, learning_rate)
    return _calibrate(model, build_split(True), precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language: ``lang_pred``, calibrated ``score`` and ``rejected`` flag.

    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. Other
    rejected texts keep their top prediction. Ties are broken alphabetically by language. A model
    trained without labels always predicts ``und`` and rejects only texts with no letters.
    Documents with a null id are dropped, and duplicate ids keep the maximum text. Extra columns are
    ignored, long texts are not truncated, and empty input returns no rows.
    """

    def predict_block(block: pa.RecordBatch) -> dict:
        return {"doc_id": block["doc_id"], **model.predict(block["text"])}

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_blocks(select_texts(docs), predict_block, schema)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the subwords ending at each character, and each text's bounds.

    The bucket array has one row per subword length. Only letters are used. Each word ends with a
    single boundary marker, and subwords never cross a marker.
    """
    code_points, text_bounds = to_code_points(pc.utf8_lower(texts))
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    characters = (code_points * is_letter)[positions]
    buckets = np.empty((_MAX_SUBWORD_LENGTH, len(positions)), np.uint32)
    hashes = np.ones(len(positions), np.uint32)
    for size in range(_MAX_SUBWORD_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + characters) * _HASH_MULTIPLIER
        buckets[size] = hashes >> (32 - _BUCKET_BITS)
        characters = np.roll(characters, 1) * ((characters > 0) | (size == 0))
    return buckets, np.searchsorted(positions, text_bounds)


def _fit_sgd(
    languages: tuple[str, ...],
    examples: pa.RecordBatch,
    dimensions: int,
    epochs: int,
    learning_rate: float,
) -> LanguageModel:
    """Minimise cross-entropy using per-example SGD with linear learning rate decay."""
    subword_bags = []
    for block in iter_blocks([examples]):
        buckets, bounds = hash_subwords(block["text"])
        for label, start, end in zip(block["label"].to_pylist(), bounds, bounds[1:]):
            bucket_ids, counts = np.unique(buckets[:, start:end], return_counts=True)
            subword_bags.append(
                (label, bucket_ids, (counts / counts.sum()).astype(np.float32))
            )

    rng = np.random.default_rng(0)
    # Initialise embeddings to zero so that unseen subwords do not bias the prediction.
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(size=(dimensions, max(len(languages), 1))).astype(np.float32)
    order = np.concatenate([rng.permutation(len(subword_bags)) for _ in range(epochs)])
    for step, index in enumerate(order):
        label, bucket_ids, frequencies = subword_bags[index]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        error *= learning_rate * (1 - step / len(order))
        embeddings[bucket_ids] = vectors - np.outer(frequencies, weights @ error)
        # Use a smaller step for the output layer: every example updates it, whereas only a few
        # update any given embedding.
        weights -= np.outer(mean_embedding, error) / dimensions
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: pa.RecordBatch, precision: float
) -> LanguageModel:
    """Fit the maximum-likelihood temperature, then the lowest threshold meeting ``precision``."""
    if not examples.num_rows:
        return model
    block_outputs = [model.logits(block["text"]) for block in iter_blocks([examples])]
    logits, lengths = map(np.concatenate, zip(*block_outputs))
    labels = examples["label"].to_numpy()

    def log_likelihood(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
        return np.log(probs + 1e-6).sum()

    grid = product(np.geomspace(0.25, 16, 19), (0, 4, 16, 64, 256))
    model = max(
        (replace(model, sharpness=s, half_length=h) for s, h in grid),
        key=log_likelihood,
    )

    probs = model.probabilities(logits, lengths)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    valid_cutoffs = np.flatnonzero(
        is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
    )
    threshold = (
        probs[confidence_order[valid_cutoffs[-1]]].max() if len(valid_cutoffs) else 0.0
    )
    # If every excerpt can be accepted, use the default threshold: the lowest observed score gives
    # no evidence about precision at lower scores.
    can_accept_all = is_correct.mean() >= precision
    return replace(
        model, min_score=0.5 if can_accept_all else max(float(threshold), 0.5)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
