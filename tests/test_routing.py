"""Laws of the route search on the stored networks."""

import heapq
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabflow.operators import roads
from cabflow.plans import routing


def dijkstra(adj, source):
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, x = heapq.heappop(heap)
        if d > dist[x]:
            continue
        for y, w in adj[x]:
            if d + w < dist.get(y, float("inf")):
                dist[y] = d + w
                heapq.heappush(heap, (d + w, y))
    return dist


@pytest.fixture(scope="module", params=["sf001", "odd"])
def routed(request, spark):
    data_dir = request.getfixturevalue(request.param)
    routes = routing.route_addresses(spark, data_dir).toPandas()
    snapped = routing.nearest_node(spark, data_dir).toPandas()
    weights = roads.edge_weights(routing.edges(spark, data_dir)).toPandas()
    summary = routing.routing_summary(spark, data_dir).toPandas()
    requests = spark.read.parquet(f"{data_dir}/route_requests.parquet").toPandas()
    return routes, snapped, weights, summary, requests


def test_paths_are_valid_and_ranked(routed):
    routes, snapped, weights, _, requests = routed
    region_of = dict(zip(requests.request_id, requests.region))
    w = {(r, u, v): x for r, u, v, x in zip(weights.region, weights.u, weights.v, weights.weight)}
    ends = {(r, e): n for r, e, n in zip(snapped.request_id, snapped["end"], snapped.node_id)}
    for rid, grp in routes.groupby("request_id"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1))
        assert list(grp.length_m) == sorted(grp.length_m)
        region = region_of[rid]
        for path, length in zip(grp.path, grp.length_m):
            path = list(path)
            assert path[0] == ends[(rid, "origin")] and path[-1] == ends[(rid, "destination")]
            assert len(set(path)) == len(path)
            total = 0.0
            for a, b in zip(path, path[1:]):
                total += w[(region, a, b)]
            assert total == pytest.approx(length, rel=1e-12, abs=1e-9)


def test_best_route_is_the_shortest_distance(routed):
    routes, snapped, weights, _, requests = routed
    adj = defaultdict(list)
    for r, u, v, x in zip(weights.region, weights.u, weights.v, weights.weight):
        adj[(r, u)].append(((r, v), x))
    region_of = dict(zip(requests.request_id, requests.region))
    ends = {(r, e): n for r, e, n in zip(snapped.request_id, snapped["end"], snapped.node_id)}
    best = dict(zip(routes[routes["rank"] == 1].request_id, routes[routes["rank"] == 1].length_m))
    checked = 0
    for rid in sorted({r for r, _ in ends})[:60]:
        if (rid, "origin") not in ends or (rid, "destination") not in ends:
            continue
        region = region_of[rid]
        dist = dijkstra(adj, (region, ends[(rid, "origin")]))
        d = dist.get((region, ends[(rid, "destination")]))
        if d is None:
            assert rid not in best
        else:
            assert best[rid] == pytest.approx(d, rel=1e-12, abs=1e-9)
            checked += 1
    assert checked > 0


def test_summary_adds_up(routed):
    _, _, _, summary, requests = routed
    for row in summary.itertuples():
        assert row.unresolved + row.unreachable + row.routed == row.requests
    assert summary.requests.sum() == len(requests)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_region_paths_match_reachability(request, spark, name):
    data_dir = request.getfixturevalue(name)
    got = routing.k_shortest_paths(spark, data_dir).toPandas()
    weights = roads.edge_weights(routing.edges(spark, data_dir)).toPandas()
    for region, grp in weights.groupby("region"):
        nodes = sorted(set(grp.u) | set(grp.v))
        adj = defaultdict(list)
        for u, v, x in zip(grp.u, grp.v, grp.weight):
            adj[u].append((v, x))
        d = dijkstra(adj, nodes[0]).get(nodes[-1])
        mine = got[got.region == region].sort_values("rank")
        if d is None:
            assert mine.empty
        else:
            assert list(mine["rank"]) == list(range(1, len(mine) + 1))
            assert mine.length_m.iloc[0] == pytest.approx(d, rel=1e-12)
            assert (mine.origin == nodes[0]).all() and (mine.destination == nodes[-1]).all()


def test_geometry_follows_every_path(spark, sf0001):
    routes = {(r.request_id, r["rank"]): list(r.path) for r in routing.route_addresses(spark, sf0001).collect()}
    nodes = {(r.region, r.node_id): (r.lat, r.lon) for r in spark.read.parquet(f"{sf0001}/road_nodes.parquet").collect()}
    region = {r.request_id: r.region for r in spark.read.parquet(f"{sf0001}/route_requests.parquet").collect()}
    found = defaultdict(list)
    for r in routing.route_geometry(spark, sf0001).orderBy("seq").collect():
        assert r.seq == len(found[r.request_id, r["rank"]])
        assert (r.lat, r.lon) == nodes[region[r.request_id], r.node_id]
        found[r.request_id, r["rank"]].append(r.node_id)
    assert found == routes and routes


def test_paths_of_snapped_pairs_are_those_of_their_requests(spark, sf0001):
    ends = defaultdict(dict)
    for r in routing.nearest_node(spark, sf0001).collect():
        ends[r.request_id][r.end] = r.node_id
    asked = Counter((e["origin"], e["destination"]) for e in ends.values() if len(e) == 2)
    expected = {(*(ends[r.request_id][e] for e in ("origin", "destination")), r["rank"], tuple(r.path))
                for r in routing.route_addresses(spark, sf0001).collect()}
    rows = routing.snapped_pair_paths(spark, sf0001).collect()
    assert {(r.origin, r.destination, r["rank"], tuple(r.path)) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.requests == asked[r.origin, r.destination] for r in rows)
