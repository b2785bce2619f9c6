"""Use of streets by routes, and detours around a closed one."""

from collections import Counter, defaultdict

import pytest

from cabflow.plans import routing, streets
from test_routing import dijkstra


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def network(request, spark):
    data_dir = request.getfixturevalue(request.param)
    regions = {r.request_id: r.region for r in spark.read.parquet(f"{data_dir}/route_requests.parquet").collect()}
    routes = {r.request_id: (regions[r.request_id], r.path, r.length_m)
              for r in routing.route_addresses(spark, data_dir).where("rank = 1").collect()}
    return data_dir, routes, routing.edges(spark, data_dir).collect()


def test_load_counts_each_request_once_a_way(spark, network):
    data_dir, routes, edges = network
    owner, length = {}, {}
    for e in edges:
        key = e.region, e.u, e.v
        owner[key], length[key] = min(e.way_id, owner.get(key, e.way_id)), e.length_m
    requests, driven = Counter(), Counter()
    for region, path, _ in routes.values():
        steps = [(region, u, v) for u, v in zip(path, path[1:])]
        requests.update({(region, owner[s]) for s in steps})
        for s in steps:
            driven[region, owner[s]] += length[s]
    rows = {(r.region, r.way_id): r for r in streets.street_load(spark, data_dir).collect()}
    assert set(rows) == {(e.region, e.way_id) for e in edges} and sum(requests.values()) > 0
    for way, row in rows.items():
        assert row.requests == requests[way] and row.driven_m == pytest.approx(driven[way])
    assert sum(r.driven_m for r in rows.values()) == pytest.approx(sum(length for *_, length in routes.values()))


def test_detours_are_the_shortest_routes_without_the_busiest_way(spark, network):
    data_dir, routes, edges = network
    busiest = {}
    for r in streets.street_load(spark, data_dir).where("requests > 0").collect():
        busiest[r.region] = min(busiest.get(r.region, (0, 0)), (-r.requests, r.way_id))
    ahead, left = defaultdict(list), set()
    for e in edges:
        if e.way_id != busiest.get(e.region, (0, None))[1]:
            ahead[e.region, e.u].append(((e.region, e.v), e.length_m))
            left.add((e.region, e.u, e.v))
    rows = streets.street_closure_detours(spark, data_dir).collect()
    assert Counter(r.region for r in rows) == {region: -n for region, (n, _) in busiest.items()}
    assert len({r.request_id for r in rows}) == len(rows)
    for r in rows:
        region, path, length = routes[r.request_id]
        assert (r.region, r.closed_way_id, r.length_m) == (region, busiest[region][1], length)
        best = dijkstra(ahead, (region, path[0])).get((region, path[-1]))
        if best is None:
            assert r.detour_length_m is None and r.detour_path is None
        else:
            assert r.detour_length_m == pytest.approx(best) and best >= length * (1 - 1e-12)
            assert (r.detour_path[0], r.detour_path[-1]) == (path[0], path[-1])
            assert all((region, u, v) in left for u, v in zip(r.detour_path, r.detour_path[1:]))


def test_a_request_without_another_way_keeps_its_row(spark):
    """Two towns made for the test: a single road, and a road with a second way beside it."""
    edges = spark.createDataFrame([("a", 1, 1, 2, 5.0), ("b", 3, 1, 2, 5.0), ("b", 4, 1, 2, 5.0), ("b", 3, 2, 3, 1.0)],
                                  "region string, way_id long, u long, v long, length_m double")
    routes = spark.createDataFrame([(1, "a", 1, 2, 5.0, [1, 2]), (2, "b", 1, 2, 5.0, [1, 2]), (3, "b", 1, 1, 0.0, [1])],
                                   "request_id long, region string, origin long, destination long, length_m double, "
                                   "path array<long>")
    found = {r.request_id: r[2:] for r in streets.closure_detours(routes, edges).collect()}
    assert found == {1: (1, 5.0, None, None), 2: (3, 5.0, 5.0, [1, 2])}


def test_zone_distances_on_a_small_network(spark):
    """Zones and streets made up for the test: a one-way ring, a node that nobody reaches, and a second town."""
    edges = spark.createDataFrame([("a", 1, i, (i + 1) % 5, i + 1.0) for i in range(5)] + [("a", 2, 9, 0, 1.0), ("b", 3, 0, 1, 7.0)],
                                  "region string, way_id long, u long, v long, length_m double")
    places = spark.createDataFrame([("a", 10, 0), ("a", 11, 3), ("a", 12, 3), ("a", 13, 9), ("b", 20, 1)],
                                   "region string, location_id int, node_id long")
    trips = spark.createDataFrame([(10, 11), (10, 11), (13, 10), (10, 20)], "pu_location_id int, do_location_id int")
    got = {r[:2]: r[2:] for r in streets.zone_distances(places, edges, trips).collect()}
    assert len(got) == 17 and got[20, 20] == (0.0, 0)
    assert got[10, 11] == (6.0, 2) and got[11, 10] == (9.0, 0) and got[11, 12] == (0.0, 0)
    assert got[13, 10] == (1.0, 1) and got[10, 13] == (None, 0) and got[13, 13] == (0.0, 0)
