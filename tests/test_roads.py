"""Road networks and nearest nodes on small tables made for the test."""

import math
import random

from cabflow.operators.geocode import nearest_nodes, nodes_in_question
from cabflow.operators.reachability import mutually_reachable
from cabflow.operators.roads import road_edges


def test_a_way_without_a_highway_tag_is_drivable(spark):
    ways = spark.createDataFrame([("r", i, [1, 2], kind, None, None, None) for i, kind in enumerate([None, "footway"])],
                                 "region string, way_id long, node_ids array<long>, highway string, oneway string, "
                                 "access string, name string")
    nodes = spark.createDataFrame([("r", 1, 0.0, 0.0), ("r", 2, 0.0, 0.1)],
                                  "region string, node_id long, lat double, lon double")
    assert sorted((r.way_id, r.u, r.v) for r in road_edges(ways, nodes).collect()) == [(0, 1, 2), (0, 2, 1)]


def metres(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371009.0 * math.asin(math.sqrt(h))


def test_nearest_node_across_the_180th_meridian(spark):
    rng = random.Random(2)

    def place(spread):
        return rng.uniform(-spread, spread), (180 + rng.uniform(-spread, spread) + 180) % 360 - 180

    nodes = [(i, *place(spread)) for i, spread in enumerate([0.001, 0.01, 0.1, 1, 10] * 12)]
    points = [(i, *place(spread)) for i, spread in enumerate([0.001, 0.01, 0.1, 1, 30] * 12)]
    found = nearest_nodes(spark.createDataFrame([("r", *p) for p in points], "region string, p long, lat double, lon double"),
                          spark.createDataFrame([("r", *n) for n in nodes], "region string, node_id long, lat double, lon double"),
                          ["p"])
    got = {r.p: r.distance_m for r in found.collect()}
    for p, *at in points:
        assert abs(got[p] - min(metres(at, n[1:]) for n in nodes)) < 1e-3


def test_a_point_far_from_any_road_meets_few_nodes(spark):
    """A city of 40,000 nodes, with points in it, beside it and on other continents."""
    nodes = spark.range(40_000).selectExpr("'r' AS region", "id AS node_id", "40.6 + 0.0011 * (id div 200) AS lat",
                                           "-74.1 + 0.0013 * (id % 200) AS lon")
    points = [(0, 40.7, -74.0), (1, 40.7, -74.22), (2, 40.5, -73.9), (3, 40.93, -73.7), (4, 10.0, 100.0), (5, -90.0, 0.0)]
    table = spark.createDataFrame([("r", *p) for p in points], "region string, p long, lat double, lon double")
    met = {r.p: r["count"] for r in nodes_in_question(table, nodes, ["p"]).groupBy("p").count().collect()}
    assert sorted(met) == [0, 1, 2, 3, 4, 5] and max(met[p] for p in range(4)) < 600
    places = [(r.lat, r.lon) for r in nodes.collect()]
    for r in nearest_nodes(table, nodes, ["p"]).collect():
        assert abs(r.distance_m - min(metres(points[r.p][1:], n) for n in places)) < 1e-3


def test_mutually_reachable_nodes_match_a_search_from_every_node(spark):
    rng = random.Random(4)
    edges = {(f"r{g}", rng.randrange(-9, size), rng.randrange(-9, size)) for g in range(30)
             for size in [rng.randrange(-5, 12)] for _ in range(size + 12)}
    edges |= {("long", i, i + 1) for i in range(5000)} | {("long", 3000, 0)}
    table = spark.createDataFrame(list(edges) * 2, "region string, u long, v long")
    got = {(r.region, r.node_id): r[2:] for r in mutually_reachable(table).collect()}
    assert len({(g, n) for g, *ends in edges for n in ends}) == len(got)
    assert got["long", 7] == (0, 3001, True) and got["long", 4000] == (4000, 1, False)

    for region in {g for g, _, _ in edges} - {"long"}:
        ahead = {}
        for g, u, v in edges:
            if g == region:
                ahead.setdefault(u, set()).add(v)
                ahead.setdefault(v, set())
        reach = {}
        for node in ahead:
            reach[node], waiting = {node}, [node]
            while waiting:
                new = ahead[waiting.pop()] - reach[node]
                reach[node] |= new
                waiting += new
        sets = {n: [m for m in reach[n] if n in reach[m]] for n in ahead}
        largest = min(sets.values(), key=lambda s: (-len(s), min(s)))
        for n, s in sets.items():
            assert got[region, n] == (min(s), len(s), n in largest)
