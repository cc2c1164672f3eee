"""Tests that compare the graph jobs with reference implementations on the same trips."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import make_df, silver, make_trip
from tests.compare import assert_same_rows, collect_records, collect_rows
from triplake.graph.communities import zone_communities, zone_communities_query
from triplake.graph.flows import zone_catchment_groups
from triplake.graph.paths import airport_fastest_paths, airport_fastest_paths_query
from triplake.graph.rank import zone_flow_rank, zone_flow_rank_query
from triplake.plans.silver import dataset_trips
from triplake.sources.dataset import ZONES_SCHEMA, Dataset


def group_durations_by_route(trips_df):
    durations_by_route = defaultdict(list)
    for origin, destination, minutes in collect_rows(
        trips_df.select("pu_location_id", "do_location_id", "duration_min")
    ):
        if None not in (origin, destination) and origin != destination:
            durations_by_route[origin, destination].append(minutes)
    return durations_by_route


def build_flow_matrix(trips_df):
    durations_by_route = group_durations_by_route(trips_df)
    zones = sorted({zone for route in durations_by_route for zone in route})
    flows = np.zeros((len(zones), len(zones)))
    for (origin, destination), durations in durations_by_route.items():
        flows[zones.index(origin), zones.index(destination)] = len(durations)
    return zones, flows


def assert_is_page_rank(ranks_df, trips_df):
    zones, flows = build_flow_matrix(trips_df)
    transition_matrix = np.where(flows.sum(axis=1, keepdims=True) > 0, flows, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_ranks = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    rows = sorted(collect_rows(ranks_df))
    assert [row[:3] for row in rows] == list(
        zip(zones, flows.sum(axis=0), flows.sum(axis=1), strict=True)
    )
    assert np.abs(expected_ranks - [row[3] for row in rows]).sum() <= 1e-9


def test_flow_rank_matches_exact_page_rank(spark, data):
    assert_is_page_rank(zone_flow_rank_query(spark, data), dataset_trips(spark, data))


def test_flow_rank_handles_dangling_and_unreachable_nodes(spark):
    trips_df = silver(
        spark,
        [
            make_trip(route=route)
            for route in [(1, 2), (1, 2), (1, 3), (3, 4), (5, 3), (6, 6), (7, None)]
        ],
    )
    assert_is_page_rank(zone_flow_rank(trips_df), trips_df)


def test_catchment_groups_span_long_chains_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    cycle = [7, 3, 5, 7]
    routes = [*pairwise(chain), *pairwise(cycle), (1, 5), (1, 150)]
    groups_df = zone_catchment_groups(
        silver(spark, [make_trip(route=route) for route in routes])
    )
    expected = [(zone, 100, 60) for zone in chain] + [
        (zone, 1, 4) for zone in (1, 3, 5, 7)
    ]
    assert_same_rows(groups_df.drop("top_destination"), expected)


def test_fastest_paths_match_bellman_ford_reference(spark, data):
    durations_by_route = group_durations_by_route(
        dataset_trips(spark, data).filter("duration_min > 0")
    )
    edge_weights = {
        route: statistics.median_low(durations)
        for route, durations in durations_by_route.items()
        if len(durations) >= 3
    }
    airports = [
        z["location_id"]
        for z in collect_records(Dataset(spark, data).zones())
        if z["service_zone"] == "airport"
    ]
    costs = {(airport, airport): 0.0 for airport in airports}
    previous_costs = None
    while costs != previous_costs:
        previous_costs = dict(costs)
        for (origin, destination), minutes in edge_weights.items():
            for airport in airports:
                candidate_cost = costs.get((airport, origin), math.inf) + minutes
                if candidate_cost < costs.get((airport, destination), math.inf):
                    costs[airport, destination] = candidate_cost
    actual = collect_rows(airport_fastest_paths_query(spark, data))
    assert actual
    assert_same_rows(
        [row[:3] for row in actual],
        [(a, zone, cost) for (a, zone), cost in costs.items() if a != zone],
    )
    for airport, zone, minutes, predecessor in actual:
        assert costs[airport, predecessor] + edge_weights[
            predecessor, zone
        ] == pytest.approx(minutes)


def test_fastest_paths_prefer_multi_hop_path_over_slower_direct_edge(spark):
    rows = [
        make_trip(route=route, minutes=1) for route in pairwise([*range(1, 13), 1])
    ] + [make_trip(route=(1, 12), minutes=12)]
    zones_df = make_df(
        spark, [{"location_id": 1, "service_zone": "airport"}], ZONES_SCHEMA
    )
    paths_df = airport_fastest_paths(silver(spark, rows), zones_df, min_trips=1)
    assert_same_rows(
        paths_df, [(1, zone, zone - 1.0, zone - 1) for zone in range(2, 13)]
    )


def test_no_zone_move_or_community_merge_improves_modularity(spark, data):
    zones, flows = build_flow_matrix(dataset_trips(spark, data))
    degrees = flows.sum(axis=0) + flows.sum(axis=1)
    modularity_matrix = (flows + flows.T) / degrees.sum() - np.outer(
        degrees, degrees
    ) / degrees.sum() ** 2

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    zone_ids, boroughs, trip_ends, labels = zip(
        *sorted(collect_rows(zone_communities_query(spark, data))), strict=True
    )
    labels = np.array(labels)
    assert list(zone_ids) == zones and list(trip_ends) == list(degrees)
    assert all(label == min(np.array(zones)[labels == label]) for label in labels)
    alternatives = [np.array([repr(borough) for borough in boroughs])]
    alternatives += [
        np.where(labels == source, target, labels)
        for source, target in combinations(set(labels), 2)
    ]
    alternatives += [
        np.where(np.array(zones) == zone, label, labels)
        for zone in zones
        for label in set(labels)
    ]
    assert (
        max(map(compute_modularity, alternatives)) <= compute_modularity(labels) + 1e-4
    )


def test_detects_communities_across_boroughs(spark):
    cliques = [range(start, 16, 3) for start in (1, 2, 3)]
    routes = [route for clique in cliques for route in combinations(clique, 2)] + [
        (1, 2),
        (5, 6),
    ]
    zones_df = make_df(
        spark,
        [{"location_id": zone, "borough": f"B{zone // 6}"} for zone in range(15)],
        ZONES_SCHEMA,
    )
    actual = collect_records(
        zone_communities(
            silver(spark, [make_trip(route=route) for route in routes]), zones_df
        )
    )
    assert Counter((row["community_id"], row["location_id"] % 3) for row in actual) == {
        (1, 1): 5,
        (2, 2): 5,
        (3, 0): 5,
    }
