"""k shortest loopless paths against exhaustive enumeration."""

import random
from collections import defaultdict

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.operators.paths import _DistancesTo, _reverse_distances, k_shortest_paths, yen_k_shortest

# Small graph with cycles, a parallel edge and a tie (u, v, length).
SMALL_GRAPH = [(1, 2, 100), (2, 1, 100), (1, 3, 150), (2, 3, 40), (3, 2, 40), (2, 4, 200),
               (2, 4, 180), (3, 4, 120), (3, 5, 210), (4, 5, 60), (4, 6, 170), (5, 6, 90)]


def brute_force(edges, origin, target, k):
    w = {}
    for u, v, x in edges:
        w[(u, v)] = min(x, w.get((u, v), float("inf")))
    adj = defaultdict(list)
    for (u, v) in w:
        adj[u].append(v)
    out = []

    def walk(path, cost):
        x = path[-1]
        if x == target:
            out.append((cost, tuple(path)))
            return
        for y in adj[x]:
            if y not in path:
                walk(path + [y], cost + w[(x, y)])

    if origin == target:
        return [(0.0, (origin,))]
    walk([origin], 0.0)
    return sorted(out)[:k]


def search(edges, origin, target, k):
    w = {}
    for u, v, x in edges:
        w[(u, v)] = min(float(x), w.get((u, v), float("inf")))
    adj, radj = defaultdict(list), defaultdict(list)
    for (u, v), x in w.items():
        adj[u].append((v, x))
        radj[v].append((u, x))
    return yen_k_shortest(adj, w, _reverse_distances(radj, target), origin, target, k)


def test_small_graph_order_and_tie():
    got = search(SMALL_GRAPH, 1, 6, 3)
    assert [(c, list(p)) for c, p in got] == [
        (410.0, [1, 2, 3, 4, 5, 6]), (420.0, [1, 3, 4, 5, 6]), (430.0, [1, 2, 3, 4, 6])]
    assert search(SMALL_GRAPH, 6, 1, 3) == []
    assert search(SMALL_GRAPH, 4, 4, 3) == [(0.0, (4,))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7), st.integers(1, 3)),
                min_size=1, max_size=30),
       st.integers(0, 7), st.integers(0, 7), st.integers(1, 5))
def test_matches_exhaustive_enumeration(edges, origin, target, k):
    # Small integer weights make many equal-length paths, so ties are tested.
    edges = [(u, v, x) for u, v, x in edges if u != v]
    expected = brute_force(edges, origin, target, k)
    if origin != target and not any(u == origin for u, _, _ in edges):
        expected = []
    got = search(edges, origin, target, k)
    assert [(float(c), tuple(p)) for c, p in got] == [(float(c), p) for c, p in expected]


def test_distributed_search_matches_local(spark):
    w = pd.DataFrame(SMALL_GRAPH, columns=["u", "v", "weight"]).groupby(["u", "v"],
                                                                       as_index=False).min()
    w["region"] = "r"
    weights = spark.createDataFrame(w[["region", "u", "v", "weight"]].astype(
        {"u": "int64", "v": "int64", "weight": "float64"}))
    pairs = spark.createDataFrame([("r", i, o, d) for i, (o, d) in
                                   enumerate([(1, 6), (6, 1), (2, 5), (3, 3)] * 10)],
                                  "region string, pair_id long, origin long, destination long")
    rows = k_shortest_paths(pairs, weights, 3, pairs_per_task=4).collect()
    by_pair = defaultdict(list)
    for r in rows:
        by_pair[r.pair_id].append((r.rank, r.length_m, tuple(r.path)))
    for i, (o, d) in enumerate([(1, 6), (6, 1), (2, 5), (3, 3)] * 10):
        expected = [(rank, c, p) for rank, (c, p) in enumerate(search(SMALL_GRAPH, o, d, 3), 1)]
        assert sorted(by_pair.get(i, [])) == expected


def test_fractional_lengths_with_ties():
    rng = random.Random(7)
    for _ in range(1500):
        edges = [(rng.randrange(7), rng.randrange(7), rng.choice([0.1, 0.2, 0.3, 0.7, 1.1])) for _ in range(20)]
        edges = [e for e in edges if e[0] != e[1]]
        assert search(edges, 0, 6, 3) == brute_force(edges, 0, 6, 3)


def test_many_pairs_of_one_region_are_spread_and_repeats_searched_once(spark):
    weights = spark.createDataFrame([("r", u, v, float(x)) for u, v, x in SMALL_GRAPH if (u, v, x) != (2, 4, 200)],
                                    "region string, u long, v long, weight double")
    pairs = spark.createDataFrame([("r", i, 1, 6) for i in range(500)],
                                  "region string, pair_id long, origin long, destination long")
    rows = k_shortest_paths(pairs, weights, 3).collect()
    assert len(rows) == 1500 and {r.pair_id for r in rows} == set(range(500))


def test_distances_are_found_no_further_than_the_origin():
    line = {x: [(x + 1, 1.0)] for x in range(1000)}
    distances = _DistancesTo(line, 0)
    distances.reach(5)
    assert distances.known == {x: float(x) for x in range(6)} and distances.beyond == 6
    distances.reach(-1)
    assert len(distances.known) == 1001 and distances.beyond == float("inf")


def test_nodes_beyond_the_known_distances_are_searched():
    """The second and third path may leave the area in which distances are known."""
    rng = random.Random(3)
    for _ in range(1500):
        edges = [(rng.randrange(8), rng.randrange(8), rng.choice([1, 2, 3, 9])) for _ in range(22)]
        edges = [e for e in edges if e[0] != e[1]]
        weight = {}
        for u, v, x in edges:
            weight[u, v] = min(float(x), weight.get((u, v), float("inf")))
        ahead, behind = defaultdict(list), defaultdict(list)
        for (u, v), x in weight.items():
            ahead[u].append((v, x))
            behind[v].append((u, x))
        distances = _DistancesTo(behind, 6)
        distances.reach(0)
        assert yen_k_shortest(ahead, weight, distances.known, 0, 6, 3, beyond=distances.beyond) == brute_force(edges, 0, 6, 3)
