"""Tests for language identification on synthetic languages with different letter distributions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.language import identify_languages, train_language_model
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    random_text,
    with_edge_case_texts,
)

LETTERS_BY_LANGUAGE = {"aa": "aaabcdefgh", "bb": "abbbcdefgi", "cc": "abcccdefgé"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = rng.choices(list(LETTERS_BY_LANGUAGE), weights=(8, 1, 1), k=3_000)
    rows = [
        (doc_id, random_text(rng, 60, LETTERS_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (None, None, "aa"),
        (-1, "12 34", "no letters"),
        (-2, "abc", None),
        rows[0],
    ]
    return train_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_documents=900
    )


def predict_and_check(model, num_words: int) -> tuple[dict, np.ndarray]:
    rng = random.Random(num_words)
    labels = rng.choices(list(LETTERS_BY_LANGUAGE), k=1_500)
    predictions = model.predict(
        pa.array(
            [random_text(rng, num_words, LETTERS_BY_LANGUAGE[lang]) for lang in labels]
        )
    )
    return predictions, predictions["lang_pred"] == labels


def test_unseen_texts_are_identified_and_accepted(model):
    predictions, is_correct = predict_and_check(model, 40)
    assert model.languages == tuple(LETTERS_BY_LANGUAGE)
    assert is_correct.mean() > 0.99 and not predictions["rejected"].any()


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(model):
    predictions, is_correct = predict_and_check(model, 2)
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.05)
    is_rejected = predictions["rejected"]
    assert is_correct[is_rejected].mean() < 0.7 < is_correct[~is_rejected].mean()


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    rng = random.Random(2)
    texts = [
        random_text(rng, 2_000, LETTERS_BY_LANGUAGE["aa"])
        + random_text(rng, 9_000, LETTERS_BY_LANGUAGE["bb"]),
        "",
        "c",
        "Éb!",
    ]
    batch_predictions = model.predict(pa.array(texts))
    individual_scores = [model.predict(pa.array([text]))["score"][0] for text in texts]
    assert batch_predictions["lang_pred"][0] == "bb" and batch_predictions[
        "score"
    ] == pytest.approx(individual_scores)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    texts = with_edge_case_texts(
        ["123 _ ½ 😀", "совсем другой язык", random_text(random.Random(3), 30, "cé")]
    )
    predictions = collect_by_id(
        identify_languages(create_documents(spark, texts), model)
    )
    assert predictions.keys() == texts.keys()
    for doc_id in (-(2**62), -2, -1, 0):
        assert tuple(predictions[doc_id].values())[1:] == ("und", 0.0, True)
    assert (
        predictions[1]["lang_pred"] in LETTERS_BY_LANGUAGE
        and predictions[1]["rejected"]
    )
    assert (predictions[2]["lang_pred"], predictions[2]["rejected"]) == ("cc", False)


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    model = train_language_model(
        spark.createDataFrame([(1, "abc", None)], LABELLED_SCHEMA)
    )
    predictions = model.predict(pa.array(["abc", "1"]))
    assert list(predictions["lang_pred"]) == ["und"] * 2 and list(
        predictions["rejected"]
    ) == [0, 1]
