"""Tests for graph algorithms, using dense linear algebra and exhaustive search as references."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from airledger import audits, reports
from airledger.operators.graph import connected_components
from airledger.schemas import ENTRY, PILOT
from tests.logbooks import write_logbook
from tests.support import assert_same_rows, run_sql, collect_tuples

FLIGHTS_SQL = """
SELECT departure_id, arrival_id, flight_hours_decimal FROM logbook_entry
WHERE departure_id <> arrival_id
"""


@pytest.fixture(scope="module")
def lasso(tmp_path_factory):
    """Write a directed path into a cycle, a slow shortcut, a sink and a disconnected component."""
    routes = [(node, node + 1, 1.0) for node in range(9)]
    routes += [(9, 6, 1.0), (0, 5, 20.0), (0, 5, 30.0)]
    routes += [
        (2, 50, 0.5),
        (70, 71, 1.0),
        (3, 3, 1.0),
        (3, 60, math.inf),
        (None, 4, 1.0),
    ]
    entries = [
        {
            "id": id_,
            "departure_id": src,
            "arrival_id": dst,
            "flight_hours_decimal": hours,
        }
        for id_, (src, dst, hours) in enumerate(routes)
    ]
    return write_logbook(tmp_path_factory.mktemp("lasso"), {ENTRY: entries})


def read_flights(folder):
    return collect_tuples(run_sql(folder, FLIGHTS_SQL))


@pytest.mark.parametrize("logbook", ["sample", "awkward", "lasso"])
def test_airport_importance_matches_pagerank_fixed_point(spark, request, logbook):
    folder = request.getfixturevalue(logbook)
    flights = read_flights(folder)
    airports = sorted({airport for flight in flights for airport in flight[:2]})
    num_nodes = len(airports)
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst, _ in flights:
        adjacency[airports.index(src), airports.index(dst)] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    result = collect_tuples(reports.airport_importance(spark, folder))
    assert [row[:3] for row in result] == list(
        zip(airports, adjacency.sum(1), adjacency.sum(0))
    )
    assert [row[3] for row in result] == pytest.approx(scores, rel=2e-7)


@pytest.mark.parametrize("logbook", ["sample", "awkward", "lasso"])
def test_quickest_routes_match_bellman_ford(spark, request, logbook):
    folder = request.getfixturevalue(logbook)
    flights = [
        flight for flight in read_flights(folder) if 0 < (flight[2] or 0) < math.inf
    ]
    times_by_route = defaultdict(list)
    for src, dst, hours in flights:
        times_by_route[src, dst].append(hours)
    departures = Counter(src for src, _, _ in flights)
    distances = {min(departures, key=lambda id_: (-departures[id_], id_)): (0.0, 0)}
    prev_distances = None
    while distances != prev_distances:
        prev_distances = dict(distances)
        for (src, dst), hours in times_by_route.items():
            if src in distances:
                candidate = (
                    distances[src][0] + sum(hours) / len(hours),
                    distances[src][1] + 1,
                )
                distances[dst] = tuple(
                    map(min, candidate, distances.get(dst, candidate))
                )

    expected = [
        {"airport_id": a, "least_hours": h, "fewest_legs": n}
        for a, (h, n) in distances.items()
    ]
    assert_same_rows(reports.quickest_routes_from_hub(spark, folder), expected)


def test_network_reports_are_empty_without_flights(spark, empty, as_if_large):
    assert reports.airport_importance(spark, empty).isEmpty()
    assert reports.quickest_routes_from_hub(spark, empty).isEmpty()


def test_connected_components_of_long_shuffled_chain_and_large_star(spark):
    nodes = random.Random(3).sample(range(-400, 400), 800)
    chain, star = nodes[:500], nodes[500:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (999, 999)]
    components_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert collect_tuples(components_df) == sorted(expected)


def test_pilot_records_are_grouped_transitively_by_name_and_id(spark, tmp_path):
    ids = random.Random(4).sample(range(1, 41), 40)
    pilots = [
        {
            "id": id_,
            "name": f"Name{' ' * (index % 2)}{index // 2}",
            "dev_id": (index + 1) // 2,
        }
        for index, id_ in enumerate(ids)
    ]
    pilots += [
        {"id": 50, "name": " "},
        {"id": 51, "name": "\N{NO-BREAK SPACE}"},
        {"id": 52},
    ]
    groups_df = audits.pilot_identity_groups(
        spark, write_logbook(tmp_path, {PILOT: pilots})
    )
    singletons = [(id_, id_, 1, 0) for id_ in (50, 51, 52)]
    assert (
        collect_tuples(groups_df)
        == [(id_, 1, 40, 21) for id_ in range(1, 41)] + singletons
    )
