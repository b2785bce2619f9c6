"""k shortest loopless paths (Yen's algorithm) for many origin-destination
pairs at once.

Spark has no path-search operator, so the search runs in Python through
``cogroup(...).applyInPandas``: pairs are grouped by (region, bucket) and
every bucket receives a copy of its region's edge weights.  A region is
one city's street network (a few thousand nodes), which is the unit that
must sit in one task; the number of buckets of a region grows with its
number of pairs, so a region holding a third of all requests is still
spread over many tasks.

Order is exact: paths are ranked by (total length, node-id sequence).
Lengths are always summed along the path from the origin, and every
shortest-path search breaks equal lengths by the lexicographically
smaller node sequence, so Yen's candidate set yields the exact order.
Spur searches use A* with the distance-to-destination of the full graph as
heuristic (admissible and consistent once edges are removed).  A reverse
Dijkstra from each destination finds it as far out as the origins lie; nodes
beyond count as lying on the edge of that area.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.schemas import ROUTE_SCHEMA

DEFAULT_PAIRS_PER_TASK = 64
# Where every core has work, tasks are larger, so that fewer copies of the graph are made.
MOST_PAIRS_PER_TASK = 2048
# Searches take long and their rows are few, so tasks are made for each core, not by size.
TASKS_PER_CORE = 8


def _reverse_distances(radj: dict, target: int) -> dict:
    """Shortest distance from every node to ``target`` (Dijkstra on reversed edges)."""
    dist = {target: 0.0}
    heap = [(0.0, target)]
    while heap:
        d, x = heapq.heappop(heap)
        if d > dist.get(x, math.inf):
            continue
        for y, w in radj.get(x, ()):
            nd = d + w
            if nd < dist.get(y, math.inf):
                dist[y] = nd
                heapq.heappush(heap, (nd, y))
    return dist


class _DistancesTo:
    """Shortest distances to a node, found outwards only as far as they are needed.

    ``known`` has the exact ones; every other node is at least ``beyond`` away.
    """

    def __init__(self, radj: dict, target: int):
        self.known: dict = {}
        self.beyond = 0.0
        self._radj, self._heap = radj, [(0.0, target)]

    def reach(self, node: int) -> None:
        """Go on until the distance of ``node`` is known, or all distances are."""
        known, heap, radj = self.known, self._heap, self._radj
        push, pop = heapq.heappush, heapq.heappop
        while heap and node not in known:
            d, x = pop(heap)
            if x not in known:
                known[x] = d
                for y, w in radj.get(x, ()):
                    if y not in known:
                        push(heap, (d + w, y))
        self.beyond = heap[0][0] if heap else math.inf


def _best_path(adj: dict, h: dict, start_path: tuple, start_cost: float, target: int,
               banned_nodes: set, banned_edges: set, beyond: float = math.inf):
    """(cost, path) minimising (cost, path) among paths extending ``start_path``
    to ``target`` that avoid banned nodes and edges; None if there is none."""
    ahead = h.get(start_path[-1], beyond)
    if ahead == math.inf:
        return None
    heap = [(start_cost + ahead, start_cost, start_path)]
    settled = set()
    while heap:
        _, g, path = heapq.heappop(heap)
        x = path[-1]
        if x in settled:
            continue
        settled.add(x)
        if x == target:
            return g, path
        for y, w in adj.get(x, ()):
            ahead = h.get(y, beyond)
            if ahead == math.inf or y in settled or y in banned_nodes or (x, y) in banned_edges:
                continue
            ng = g + w
            heapq.heappush(heap, (ng + ahead, ng, path + (y,)))
    return None


def yen_k_shortest(adj: dict, weight: dict, h: dict, origin: int, target: int, k: int,
                   rounding: float = 1e-11, beyond: float = math.inf):
    """Up to k loopless (cost, path) in ascending (cost, path) order.

    ``h`` has distances to the target; nodes that it lacks are at least ``beyond`` away.

    Sums of fractions depend on the order of adding, so all paths within
    ``rounding`` (a share of the length) of the k-th are found before the
    first k are taken by length and nodes.  Whole lengths add up exactly and
    need none.

    Spur searches are skipped when they cannot matter: a spur path from
    position i costs at least the root cost plus the cheapest allowed first
    edge and its distance to the target (``h`` is a lower bound).  When at
    least as many candidates as paths still needed are strictly cheaper
    than that bound, no path of this spur can enter the result, ties
    included, so the search is exact.
    """
    if origin == target:
        return [(0.0, (origin,))]
    first = _best_path(adj, h, (origin,), 0.0, target, set(), set(), beyond)
    if first is None:
        return []
    found = [first]
    seen = {first[1]}
    candidates: list = []
    while len(found) < k or rounding:
        last = found[-1][1]
        needed = k - len(found)
        limit = found[k - 1][0] * (1 + rounding) if needed <= 0 else math.inf
        spurs = []
        root_cost = 0.0
        for i in range(len(last) - 1):
            if i > 0:
                root_cost += weight[(last[i - 1], last[i])]
            root = last[: i + 1]
            banned_edges = {(p[i], p[i + 1]) for _, p in found
                            if len(p) > i + 1 and p[: i + 1] == root}
            banned_nodes = set(root[:-1])
            bound = min((w + h.get(y, beyond) for y, w in adj.get(last[i], ())
                         if y not in banned_nodes and (last[i], y) not in banned_edges),
                        default=math.inf)
            if bound < math.inf:
                spurs.append((root_cost + bound, i, root, root_cost, banned_nodes, banned_edges))
        spurs.sort(key=lambda t: (t[0], t[1]))
        for bound, _, root, rc, banned_nodes, banned_edges in spurs:
            cheaper = sum(1 for c in candidates if c[0] * (1 + rounding) < bound)
            if bound > limit or 0 < needed <= cheaper:
                break
            res = _best_path(adj, h, root, rc, target, banned_nodes, banned_edges, beyond)
            if res is not None and res[1] not in seen:
                seen.add(res[1])
                heapq.heappush(candidates, res)
        if not candidates or candidates[0][0] > limit:
            break
        found.append(heapq.heappop(candidates))
    return sorted(found)[:k]


def _search_group(pairs: pd.DataFrame, edges: pd.DataFrame, k: int) -> pd.DataFrame:
    empty = pd.DataFrame({"region": pd.Series(dtype="object"),
                          "pair_id": pd.Series(dtype="int64"),
                          "rank": pd.Series(dtype="int32"),
                          "length_m": pd.Series(dtype="float64"),
                          "path": pd.Series(dtype="object")})
    if pairs.empty:
        return empty
    adj, radj, weight = defaultdict(list), defaultdict(list), {}
    for u, v, w in zip(edges["u"].tolist(), edges["v"].tolist(), edges["weight"].tolist()):
        adj[u].append((v, w))
        radj[v].append((u, w))
        weight[(u, v)] = w
    for nbrs in adj.values():
        nbrs.sort()
    rounding = 0.0 if all(float(w).is_integer() for w in weight.values()) else 1e-11
    known, distances = None, None  # distances to one destination at a time
    out = defaultdict(list)
    pairs = pairs.sort_values("destination")
    for region, pair_id, origin, target in zip(pairs["region"].tolist(), pairs["pair_id"].tolist(),
                                               pairs["origin"].tolist(),
                                               pairs["destination"].tolist()):
        if origin is None or target is None or pd.isna(origin) or pd.isna(target):
            continue
        origin, target = int(origin), int(target)
        if origin != target and (origin not in adj or target not in radj):
            continue
        if target != known:
            known, distances = target, _DistancesTo(radj, target)
        distances.reach(origin)
        for rank, (cost, path) in enumerate(
                yen_k_shortest(adj, weight, distances.known, origin, target, k, rounding, distances.beyond),
                start=1):
            out["region"].append(region)
            out["pair_id"].append(int(pair_id))
            out["rank"].append(rank)
            out["length_m"].append(float(cost))
            out["path"].append(list(path))
    if not out:
        return empty
    return pd.DataFrame(out).astype({"rank": "int32"})


def k_shortest_paths(pairs: DataFrame, weights: DataFrame, k: int = 3,
                     pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Ranked loopless paths for every pair.

    ``pairs``: region, pair_id, origin, destination (node ids).
    ``weights``: region, u, v, weight (one row per directed edge).
    Returns region, pair_id, rank (1..), length_m, path (array of node ids);
    fewer than k rows when fewer paths exist, none when unreachable.

    Pairs with the same ends are searched once.  A region's pairs are spread
    over buckets of about ``pairs_per_task``.  With ``TASKS_PER_CORE`` buckets
    for each core they grow instead, up to ``MOST_PAIRS_PER_TASK``, since every
    bucket gets a copy of its region's graph.  Pairs with the same destination
    share a bucket, and with it the distances to that destination, unless they
    are more than ``pairs_per_task``.
    """
    asked = pairs
    pairs = asked.groupBy("region", "origin", "destination").agg(F.min("pair_id").alias("pair_id"))
    same = asked.join(pairs.withColumnRenamed("pair_id", "searched"), ["region", "origin", "destination"])
    enough = TASKS_PER_CORE * pairs.sparkSession.sparkContext.defaultParallelism
    small, large = (F.ceil(F.count(F.lit(1)) / F.lit(size)) for size in
                    (pairs_per_task, max(pairs_per_task, MOST_PAIRS_PER_TASK)))
    counts = (pairs.groupBy(F.col("region").alias("_r"))
                   .agg(F.least(small, F.greatest(large, F.lit(enough))).cast("int").alias("_nb")))
    alike = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("region", "destination")) / F.lit(pairs_per_task))
    bucketed_pairs = (pairs.withColumn("_part", F.pmod(F.xxhash64("origin"), alike))
                      .join(counts, F.col("region") == F.col("_r"))
                      .withColumn("bucket", F.pmod(F.xxhash64("destination", "_part"), F.col("_nb")).cast("int"))
                      .select(*[F.col(c).alias(c) for c in
                                ("region", "bucket", "pair_id", "origin", "destination")]))
    bucket_ids = counts.select("_r", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bucket"))
    bucketed_edges = (weights.join(bucket_ids, F.col("region") == F.col("_r"))
                             .select(*[F.col(c).alias(c) for c in
                                       ("region", "bucket", "u", "v", "weight")]))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _search_group(left, right, k)

    tasks = max(enough, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    routes = (bucketed_pairs.repartition(tasks, "region", "bucket").groupBy("region", "bucket")
              .cogroup(bucketed_edges.repartition(tasks, "region", "bucket").groupBy("region", "bucket"))
              .applyInPandas(search, schema=ROUTE_SCHEMA).withColumnRenamed("pair_id", "searched"))
    return routes.join(same.select("region", "searched", "pair_id"), ["region", "searched"]).select(
        *ROUTE_SCHEMA.fieldNames())


def shortest_distances(pairs: DataFrame, weights: DataFrame, origins_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """The distinct ``pairs`` (region, origin, destination) with ``length_m``, the length of
    their shortest path; null if there is none.

    One search from an origin answers all pairs that start there.  Every
    ``origins_per_task`` origins of a region get a copy of its graph.
    """
    pairs = pairs.select("region", "origin", "destination").distinct()
    buckets = pairs.groupBy("region").agg(
        F.ceil(F.count_distinct("origin") / F.lit(origins_per_task)).cast("int").alias("buckets"))
    asked = pairs.join(buckets, "region").withColumn("bucket", F.pmod(F.xxhash64("origin"), F.col("buckets")).cast("int"))
    graphs = weights.join(buckets, "region").select(
        "region", "u", "v", "weight", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))

    def search(wanted: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        ahead = defaultdict(list)
        for u, v, w in zip(edges["u"].tolist(), edges["v"].tolist(), edges["weight"].tolist()):
            ahead[u].append((v, w))
        parts = [wanted.iloc[:0].assign(length_m=0.0)]
        for origin, group in wanted.groupby("origin"):
            parts.append(group.assign(length_m=group["destination"].map(_reverse_distances(ahead, origin)).astype(float)))
        return pd.concat(parts)[["region", "origin", "destination", "length_m"]]

    found = asked.groupBy("region", "bucket").cogroup(graphs.groupBy("region", "bucket")).applyInPandas(
        search, "region string, origin long, destination long, length_m double")
    return found.withColumn("length_m", F.nanvl("length_m", F.lit(None).cast("double")))
