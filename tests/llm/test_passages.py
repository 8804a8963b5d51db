"""Tests for passage deduplication against a brute-force comparison with all earlier passages."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.arrays import lengths_to_offsets, splitmix64
from airledger.llm.compact_windows import (
    compact_windows,
    passage_intervals,
    sliding_jaccard,
)
from airledger.llm.passage_search import PassageSettings
from airledger.llm.passage_variants import _split_tiles_into_passes
from airledger.llm.passages import remove_repeated_passages
from airledger.llm.words import hash_shingles as hashed_shingles
from airledger.llm.words import split_words
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    apply_random_edits,
    random_words,
    random_text,
    with_edge_case_texts,
    word_shingles,
)
from tests.support import collect_tuples


def random_hashes(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(rng.integers(0, 40, 6))
    return splitmix64(rng.integers(0, rng.choice([2, 12, 10**6]), offsets[-1])), offsets


def find_repeated_characters(
    texts, length: int, threshold: float
) -> dict[int, set[int]]:
    """Return each document's character positions in passages that are near duplicates of earlier ones."""
    prefix_index = defaultdict(list)
    covered = {doc_id: set() for doc_id in texts}
    for doc_id, text in texts.items():
        words = list(re.finditer(r"\S+", (text or "").lower()))
        shingles = word_shingles([word[0] for word in words])
        for start in range(len(words) - length + 1):
            current = frozenset(shingles[start : start + length - 4])
            # Prefix filter: sets that meet the Jaccard threshold share one of their smallest elements.
            prefix = sorted(current)[: int((1 - threshold) * len(current) + 1e-9) + 1]
            if any(
                len(current & other) / len(current | other) >= threshold
                for key in prefix
                for other_id, other_start, other in prefix_index[key]
                if other_id < doc_id or other_start + length <= start
            ):
                covered[doc_id].update(
                    range(words[start].start(), words[start + length - 1].end())
                )
            for key in prefix:
                prefix_index[key].append((doc_id, start, current))
    return covered


def find_minhash_candidates(texts) -> set[int]:
    """Return the IDs of single-passage texts with at least `min_votes` min-hashes seen in earlier texts."""
    settings = PassageSettings()
    words = split_words(pa.array(texts.values()))
    shingles, offsets = hashed_shingles(
        words.hashes, words.bounds, settings.shingle_words
    )
    votes = np.full(len(texts), settings.hashes)
    for seed in range(settings.hashes):
        min_hashes = np.minimum.reduceat(splitmix64(shingles, seed), offsets[:-1])
        votes[np.unique(min_hashes, return_index=True)[1]] -= 1
    return {
        doc_id for doc_id, count in zip(texts, votes) if count >= settings.min_votes
    }


def get_removed_characters(row: dict) -> set[int]:
    return {pos for span in row["spans"] for pos in range(span["start"], span["end"])}


@pytest.mark.parametrize("seed", range(12))
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(seed):
    hashes, offsets = random_hashes(seed)

    def build_nodes(text_id, left, right):
        if right - left + 1 < 5:
            return []
        centre = left + hashes[left : right + 1].argmin()
        root = [(text_id, left, centre, right)]
        return (
            build_nodes(text_id, left, centre - 1)
            + root
            + build_nodes(text_id, centre + 1, right)
        )

    trees = (
        build_nodes(text_id, offsets[text_id], offsets[text_id + 1] - 1)
        for text_id in range(6)
    )
    assert list(zip(*compact_windows(hashes, offsets, 5))) == sum(trees, [])


@pytest.mark.parametrize("seed", range(12))
def test_each_passage_maps_to_one_interval_with_its_min_hash(seed):
    hashes, offsets = random_hashes(seed)
    actual = sorted(
        (start, text_id, hashes[centre], is_repeated)
        for text_id, centre, first, last, is_repeated in zip(
            *passage_intervals(hashes, offsets, 5)
        )
        for start in range(first, last + 1)
    )
    assert actual == [
        (start, text_id, passage.min(), (passage == passage.min()).sum() > 1)
        for text_id in range(6)
        for start in range(offsets[text_id], offsets[text_id + 1] - 4)
        for passage in [hashes[start : start + 5]]
    ]


def test_sliding_jaccard_matches_set_based_jaccard():
    left, right = splitmix64(np.random.default_rng(0).integers(0, 9, (2, 200)))
    windows = [(set(left[i : i + 7]), set(right[i : i + 7])) for i in range(194)]
    assert sliding_jaccard(left, right, 7).tolist() == [
        len(a & b) / len(a | b) for a, b in windows
    ]


def test_removes_later_duplicates_and_preserves_unique_text(spark, as_if_large):
    rng = random.Random(1)
    passage = random_text(rng, 50)
    article = random_words(rng, 700)
    near_duplicate = passage.replace(passage.split()[20], "other")
    texts = with_edge_case_texts(
        [
            f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}",
            passage.upper().replace(" ", "\n"),
            near_duplicate,
            " ".join(passage.split()[:49]),
            " ".join(article),
            " ".join(apply_random_edits(rng, article, 8)),
            " ".join(2 * random_words(rng, 60)),
            "la " * 130,
            *(
                f"{random_text(rng, 20)} {passage} {random_text(rng, 9)}"
                for _ in range(30)
            ),
        ]
    )
    actual = collect_by_id(remove_repeated_passages(create_documents(spark, texts)))
    exact, similar = (
        find_repeated_characters(texts, 50, threshold) for threshold in (1.0, 0.8)
    )

    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        removed = get_removed_characters(row)
        assert exact[doc_id] <= removed <= similar[doc_id]
        assert len(removed) == row["n_removed"]
        remaining_chars = (
            char for pos, char in enumerate(texts[doc_id] or "") if pos not in removed
        )
        assert row["text"] == "".join(remaining_chars)
    assert sum(row["n_removed"] for row in actual.values()) >= 0.98 * sum(
        map(len, similar.values())
    )
    sources = [actual[doc_id]["source_ids"] for doc_id in range(9)]
    assert sources == [[], [0], [0], [], [], [4], [6], [7], [0]]


def test_finds_exact_duplicates_when_min_hashes_match_unrelated_passages(spark):
    # With a two-word vocabulary, every shingle first occurs in an unrelated passage, and most repeat.
    rng = random.Random(2)
    passages = [rng.choices("ab", k=24) for _ in range(12)]
    word_lists = (
        rng.choices("ab", k=15) + rng.choice(passages) + ["a"] * 9 for _ in range(40)
    )
    texts = dict(enumerate(map(" ".join, word_lists)))
    settings = PassageSettings(passage_words=24, similarity=1.0)
    actual = collect_by_id(
        remove_repeated_passages(create_documents(spark, texts), settings)
    )

    seen = set()
    for doc_id, text in texts.items():
        starts = range(0, len(text) - 46, 2)
        repeated = {
            start + n
            for start in starts
            if text[start : start + 47] in seen
            for n in range(47)
        }
        assert repeated <= get_removed_characters(actual[doc_id])
        seen.update(text[start : start + 47] for start in starts)
    assert actual[0]["n_removed"] == 0 < actual[39]["n_removed"]


def test_finds_near_duplicates_when_shingles_occur_in_earlier_unrelated_documents(
    spark, as_if_large
):
    rng = random.Random(3)
    passages = [random_words(rng, 50) for _ in range(100)]
    shingles = [
        " ".join(shingle) for words in passages for shingle in word_shingles(words)
    ]
    unrelated = [" ".join(rng.sample(shingles, len(shingles))) for _ in range(6)]
    originals = [
        f"{random_text(rng, 9)} {' '.join(words)} {random_text(rng, 9)}"
        for words in passages
    ]
    duplicates = [
        f"{' '.join(apply_random_edits(rng, words, 1))} {random_text(rng, 9)}"
        for words in passages
    ]
    texts = dict(
        enumerate([*unrelated, *originals, *duplicates], start=-len(unrelated))
    )
    actual = collect_by_id(remove_repeated_passages(create_documents(spark, texts)))

    sources = {
        doc_id: row["source_ids"] for doc_id, row in actual.items() if row["n_removed"]
    }
    assert all(source_ids == [doc_id - 100] for doc_id, source_ids in sources.items())
    assert len(sources) >= 97


def test_finds_duplicates_with_word_deleted_near_boundary_of_either_document(spark):
    rng, texts = random.Random(4), []
    for is_at_start in (True, False):
        for is_in_source in (True, False):
            words = random_words(rng, 50)
            full = [*random_words(rng, 9), *words, *random_words(rng, 9)]
            shortened = [*words[:4], *words[5:], *random_words(rng, 9)]
            pair = [shortened, full] if is_in_source else [full, shortened]
            texts += [
                " ".join(text if is_at_start else reversed(text)) for text in pair
            ]
    texts = dict(enumerate(texts))
    actual = collect_by_id(remove_repeated_passages(create_documents(spark, texts)))

    similar = find_repeated_characters(texts, 50, 0.8)
    assert all(
        get_removed_characters(row) <= similar[doc_id] for doc_id, row in actual.items()
    )
    assert [row["source_ids"] for row in actual.values()] == [
        [],
        [0],
        [],
        [2],
        [],
        [4],
        [],
        [6],
    ]


def test_finds_chained_variants_dissimilar_to_the_original(spark, as_if_large):
    rng, texts = random.Random(5), {}
    for _ in range(60):
        words = random_words(rng, 50)
        for pos in rng.sample(range(4, 46, 5), 6):
            words[pos] = random_text(rng, 1)
            texts[len(texts)] = " ".join(words)
    actual = collect_by_id(remove_repeated_passages(create_documents(spark, texts)))

    similar = find_repeated_characters(texts, 50, 0.8)
    expected = {doc_id for doc_id in find_minhash_candidates(texts) if similar[doc_id]}
    assert len(expected) >= 0.98 * 300
    assert {doc_id for doc_id, row in actual.items() if row["n_removed"]} == expected
    for doc_id in expected:
        assert get_removed_characters(actual[doc_id]) == similar[doc_id]
        assert actual[doc_id]["source_ids"] == [doc_id - 1]


def test_matches_passage_variants_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("airledger.llm.passage_variants._TILE_PIECES", 8)
    rng = random.Random(6)
    variants = [
        random_words(rng, 90),
        5 * random_words(rng, 18),
        rng.choices("abc", k=90),
    ]
    for _ in range(120):
        variants.append(apply_random_edits(rng, rng.choice(variants), 1))
    padded = (
        [*rng.choices("xyz", k=9), *words, *rng.choices("xyz", k=9)]
        for words in variants
    )
    texts = dict(enumerate(map(" ".join, padded)))
    chain = [random_words(rng, 55)]
    for _ in range(8):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts[len(texts)] = " ".join(sum(chain, []))
    # Use enough hash functions that no similar pair misses the vote threshold by chance.
    actual = collect_by_id(
        remove_repeated_passages(
            create_documents(spark, texts), PassageSettings(hashes=16)
        )
    )

    removed = {doc_id: get_removed_characters(row) for doc_id, row in actual.items()}
    assert removed == find_repeated_characters(texts, 50, 0.8)


def test_search_cleans_up_intermediate_scratch_data(spark, tmp_path, monkeypatch):
    passage = random_text(random.Random(7), 60)
    docs = create_documents(spark, {1: "short", 2: passage, 3: passage})
    monkeypatch.setattr("airledger.scratch.shared_folder", lambda _: str(tmp_path))
    actual = collect_by_id(remove_repeated_passages(docs))

    assert [row["text"] for row in actual.values()] == ["short", passage, ""]
    remaining_datasets = {path.name.rpartition("-")[0] for path in tmp_path.iterdir()}
    assert remaining_datasets == {"repeated-ids", "marks", "findings"}


def test_skewed_bucket_is_fully_searched_in_bounded_passes(spark, monkeypatch):
    monkeypatch.setattr("airledger.llm.passage_variants._TILE_PIECES", 8)
    members = spark.range(96).selectExpr(
        "0L bucket",
        "id doc_id",
        "0 first",
        "0 last",
        "id < 48 is_probe",
        "X'00' tokens",
    )
    passes = [
        collect_tuples(df, "tile", "is_probe", "doc_id")
        for df in _split_tiles_into_passes(members)
    ]

    assert sum(map(len, passes)) == 6 * 96 and max(map(len, passes)) <= 3 * 96
    candidate_pairs = [
        (probe_id, candidate_id)
        for rows in passes
        for (tile, is_probe, probe_id), (
            other_tile,
            other_is_probe,
            candidate_id,
        ) in product(rows, rows)
        if tile == other_tile and is_probe and not other_is_probe
    ]
    assert sorted(candidate_pairs) == list(product(range(48), range(48, 96)))
