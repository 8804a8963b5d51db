"""Order MinHash and classes of near copies, against aligning all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from airledger.llm import near_copies
from airledger.llm.alignment import banded_edit_distance, is_within_edit_distance
from airledger.llm.arrays import lengths_to_offsets, splitmix64
from airledger.llm.near_copies import find_near_duplicates
from airledger.llm.order_minhash import NearDuplicateSettings, sketch_keys
from airledger.operators import joins
from airledger.operators.skew import hot_keys
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    edit_distance,
    apply_random_edits,
    random_words,
    with_edge_case_texts,
    word_shingles,
)
from tests.support import collect_column


def brute_force_clusters(texts) -> dict[int, int]:
    words = {doc_id: (text or "").lower().split() for doc_id, text in texts.items()}
    shingles = {doc_id: word_shingles(own) for doc_id, own in words.items()}
    classes = {doc_id: doc_id for doc_id in texts}
    for one, other in combinations(texts, 2):
        left, right = sorted((shingles[one], shingles[other]), key=len)
        is_possible = classes[one] != classes[other] and len(left) >= max(
            0.8 * len(right), 1
        )
        aligns = is_possible and 5 * edit_distance(left, right) <= len(right)
        if aligns or words[one] == words[other]:
            low, high = sorted((classes[one], classes[other]))
            classes = {
                doc_id: low if own == high else own for doc_id, own in classes.items()
            }
    return classes


def sketch_match_rate(left, right) -> float:
    kmers = splitmix64(np.array([*left, *right]))
    bounds = lengths_to_offsets([len(left), len(right)])
    keys = sketch_keys(kmers, bounds, NearDuplicateSettings(sketches=2_000))
    return (keys[0] == keys[1]).mean()


@pytest.mark.parametrize("seed", range(30))
def test_banded_alignment_decides_exactly_at_the_edit_distance(seed):
    dice = random.Random(seed)
    left = dice.choices(
        random_words(dice, dice.choice([2, 500])), k=dice.randint(61, 260)
    )
    right = apply_random_edits(dice, left, dice.randrange(60))
    if seed % 3 == 0:
        right = right[50:] + random_words(dice, 45)
    distance = edit_distance(left, right)
    assert is_within_edit_distance(left, right, distance) and is_within_edit_distance(
        right, left, distance
    )
    assert not is_within_edit_distance(left, right, distance - 1)
    assert banded_edit_distance(left, right, 400) == distance
    assert banded_edit_distance(left, right, abs(len(left) - len(right))) >= distance


def test_sketches_agree_by_content_order_and_number_of_occurrences():
    text = list(range(100))
    assert sketch_match_rate(text, text) == 1
    # Three of the 120 different shingles must all come from the 80 shared ones.
    assert sketch_match_rate(text, range(20, 120)) == pytest.approx(0.293, abs=0.04)
    assert sketch_match_rate(text, text[50:] + text[:50]) == pytest.approx(
        0.242, abs=0.04
    )
    assert sketch_match_rate(text, text[::-1]) == 0
    assert sketch_match_rate([1] * 95 + [2] * 5, [1] * 5 + [2] * 95) < 0.02


@pytest.mark.parametrize("is_large", [False, True])
def test_classes_equal_those_of_aligning_all_pairs(
    spark, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(near_copies, "_TILE_SHINGLES", 8_000)
    dice = random.Random(is_large)
    base, boilerplate, chain = (random_words(dice, count) for count in (64, 44, 160))
    word_lists = [
        *(apply_random_edits(dice, base, dice.randint(1, 4)) for _ in range(30)),
        *(boilerplate + random_words(dice, dice.randint(8, 16)) for _ in range(25)),
        *(chain[start : start + 54] for start in range(0, 100, 5)),
        *[base] * 5,
        [word.upper() for word in base],
        base[32:] + base[:32],
        *(["la"] * count for count in (50, 55, 90)),
        *(["too", "short"], ["Too", "short"], ["too", "short", "too"]),
    ]
    dice.shuffle(word_lists)
    texts = with_edge_case_texts(list(map(" ".join, word_lists)))
    found = collect_by_id(find_near_duplicates(create_documents(spark, texts)))
    assert {
        doc_id: row["class_id"] for doc_id, row in found.items()
    } == brute_force_clusters(texts)
    assert all(
        row["kept"] == (row["class_id"] == doc_id) for doc_id, row in found.items()
    )


def test_common_shingles_are_found_without_recounting_their_uses(
    spark, as_if_large, monkeypatch
):
    counted = []

    def note_rows(rows, *key_sets, **options):
        counted.append(rows.count())
        return hot_keys(rows, *key_sets, **options)

    for module in (joins, near_copies):
        monkeypatch.setattr(module, "hot_keys", note_rows, raising=False)
    # All have the same 40 shingles, and from 1 to 30 of their own.
    words = {
        own: np.r_[:44, 100 * own : 101 * own].astype(np.uint32) for own in range(1, 31)
    }
    rows = [(doc_id, doc_id, codes.tobytes()) for doc_id, codes in words.items()]
    docs = spark.createDataFrame(rows, "doc_id long, class_id long, words binary")
    sharing = near_copies._filter_by_shingle_overlap(docs, NearDuplicateSettings())
    assert collect_column(sharing, "doc_id") == list(range(1, 11))
    assert counted == [40]
