"""Tests comparing fuzzy name matching with a brute-force search. Names and typos are synthetic."""

import random
from collections import Counter

import pytest

from airledger import audits
from airledger.operators.spelling import find_closest_matches, build_signatures
from airledger.schemas import PILOT, RAW_LOG
from airledger.sources import ParquetFolder
from tests.support import collect_tuples


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_closest_match(
    text: str, candidates: list[tuple[str | None, int]]
) -> tuple[int, int] | None:
    """Return (distance, id) of the closest candidate within two edits, or None if there is none."""
    distances = (
        (edit_distance(text, candidate), id_)
        for candidate, id_ in candidates
        if candidate is not None and abs(len(text) - len(candidate)) <= 2
    )
    return min((match for match in distances if match[0] <= 2), default=None)


def add_random_typos(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "🛩"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_closest_matches_equal_brute_force_across_string_lengths(spark, as_if_large):
    rng = random.Random(5)
    lengths = [*range(9), *range(9), 15, *range(45, 54), 300]
    originals = ["".join(rng.choices("abé🛩", k=length)) for length in lengths]
    texts = [add_random_typos(text, rng.randrange(3), rng) for text in originals * 4]
    candidates = [*zip(texts, rng.sample(range(1000), len(texts))), (None, -1)]
    queries = [add_random_typos(text, rng.randrange(5), rng) for text in texts * 3] + [
        ""
    ]
    matches_df = find_closest_matches(
        spark.createDataFrame([(text,) for text in (*queries, None)], "text string"),
        spark.createDataFrame(candidates, "text string, id long"),
    )
    expected = [
        (text, *match)
        for text in set(queries)
        if (match := find_closest_match(text, candidates))
    ]
    assert collect_tuples(matches_df, "text", "distance", "id") == sorted(expected)


@pytest.mark.parametrize("place", [0, 37, 74])
def test_signature_buckets_stay_small_for_long_similar_strings(spark, place):
    rng = random.Random(place)
    base_text = "".join(rng.choices("abé🛩", k=74))
    infixes = ("".join(rng.choices("cdefghijkl", k=6)) for _ in range(40))
    candidates = [
        (base_text[:place] + infix + base_text[place:], id_)
        for id_, infix in enumerate(infixes)
    ]
    queries = {
        add_random_typos(text, rng.randrange(4), rng) for text, _ in candidates[:25]
    }
    input_dfs = (
        spark.createDataFrame([(text,) for text in queries], "text string"),
        spark.createDataFrame(candidates, "text string, id long"),
    )
    expected = [
        (text, *match)
        for text in queries
        if (match := find_closest_match(text, candidates))
    ]
    assert collect_tuples(
        find_closest_matches(*input_dfs), "text", "distance", "id"
    ) == sorted(expected)
    signature_id_pairs = set(
        collect_tuples(build_signatures(*input_dfs)[1], "signature", "id")
    )
    assert max(Counter(signature for signature, _ in signature_id_pairs).values()) <= 16


def test_distance_counts_code_points_and_ties_break_by_lowest_id(spark):
    candidates_df = spark.createDataFrame(
        [("zoë", 7), ("zoe", 9), ("zo", 8)], "text string, id long"
    )
    queries_df = spark.createDataFrame([("zo🛩",), ("zoe",), ("other",)], "text string")
    assert collect_tuples(find_closest_matches(queries_df, candidates_df)) == [
        ("zoe", 9, 0),
        ("zo🛩", 7, 1),
    ]


@pytest.mark.parametrize("logbook", ["sample", "awkward", "empty"])
def test_suggests_closest_pilot_for_each_unmatched_crew_name(spark, request, logbook):
    tables = ParquetFolder(spark, request.getfixturevalue(logbook))
    pilots = {
        id_: (name, dev_id) for id_, name, dev_id in collect_tuples(tables.read(PILOT))
    }
    candidates = [(name and name.lower(), id_) for id_, (name, _) in pilots.items()]
    name_counts = Counter(
        name
        for crew in collect_tuples(tables.read(RAW_LOG), "pic", "sic")
        for name in crew
    )
    expected = []
    for name in sorted(
        name_counts.keys() - {None} - {name for name, _ in pilots.values()}
    ):
        distance, id_ = find_closest_match(name.lower(), candidates) or (None, None)
        expected.append(
            (name, name_counts[name], *pilots.get(id_, (None, None)), distance)
        )
    assert collect_tuples(audits.suggest_pilot_matches(spark, tables)) == expected
