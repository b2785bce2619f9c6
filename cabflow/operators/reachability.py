"""Sets of road nodes that can all reach one another by car.

A region is one city's street network, the unit that route search keeps in
one task as well; it arrives as distinct pairs of node ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = "region string, node_id long, component_id long, component_nodes long, main boolean"


def _neighbours(starts: np.ndarray, ends: np.ndarray, count: int) -> tuple[list[int], list[int]]:
    """Where each node's successors begin in the second list."""
    begin = np.searchsorted(np.sort(starts), np.arange(count + 1))
    return begin.tolist(), ends[np.argsort(starts, kind="stable")].tolist()


def _walk(roots, begin: list[int], ends: list[int], seen: np.ndarray) -> list[int]:
    """Unseen nodes reachable from the roots, each after those found behind it."""
    done, following = [], begin[:-1]
    for root in roots:
        path = [] if seen[root] else [root]
        seen[root] = True
        while path:
            at = path[-1]
            if following[at] == begin[at + 1]:
                done.append(path.pop())
                continue
            found = ends[following[at]]
            following[at] += 1
            if not seen[found]:
                seen[found] = True
                path.append(found)
    return done


def _mutual_sets(u: np.ndarray, v: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count - 1``, the smallest node of each one's set."""
    finished = _walk(range(count), *_neighbours(u, v, count), np.zeros(count, bool))
    begin, ends = _neighbours(v, u, count)
    smallest = np.full(count, -1)
    for root in reversed(finished):
        if smallest[root] >= 0:
            continue
        members, waiting = [], [root]
        smallest[root] = root
        while waiting:
            at = waiting.pop()
            members.append(at)
            for found in ends[begin[at]:begin[at + 1]]:
                if smallest[found] < 0:
                    smallest[found] = root
                    waiting.append(found)
        smallest[members] = min(members)
    return smallest


def _region_sets(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, ends = np.unique(edges[["u", "v"]].to_numpy(), return_inverse=True)
    u, v = ends.reshape(-1, 2).T
    smallest = _mutual_sets(u, v, len(nodes))
    sizes = np.bincount(smallest, minlength=len(nodes))
    return pd.DataFrame({
        "region": edges["region"].iloc[0], "node_id": nodes, "component_id": nodes[smallest],
        "component_nodes": sizes[smallest], "main": smallest == sizes.argmax()})


def mutually_reachable(edges: DataFrame) -> DataFrame:
    """The set of every end of an edge, its size, and whether it is its region's largest.

    ``edges`` has ``region``, ``u`` and ``v`` and is followed from u to v only.
    A set is named by its smallest node; of equally large ones that with the
    smallest name is the main one.
    """
    return edges.select("region", "u", "v").distinct().groupBy("region").applyInPandas(_region_sets, SCHEMA)
