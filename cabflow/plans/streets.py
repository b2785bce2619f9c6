"""Which streets the requested routes depend on, and what closing one costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.operators import roads
from cabflow.operators.paths import k_shortest_paths, shortest_distances
from cabflow.plans.routing import edges, route_addresses
from cabflow.session import checkpoint_dir

PAIR = ["region", "origin", "destination"]


def _shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest route of every request that has one, with the nodes at its ends."""
    regions = sources.route_requests(spark, data_dir).select("request_id", "region")
    return route_addresses(spark, data_dir).where("rank = 1").join(regions, "request_id").select(
        "request_id", "region", F.element_at("path", 1).alias("origin"),
        F.element_at("path", -1).alias("destination"), "length_m", "path")


def ways_of_routes(routes: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """The ways that lead from one node to another, for every pair of ends that is asked for.

    Gives ``requests``, how many ask for the pair, and ``length_m``, how far
    their route runs along the way.  Requests of equal ends have the same
    shortest route, which is followed once.  Where several ways join two nodes,
    the one with the smallest id is taken.
    """
    owners = edge_rows.groupBy("region", "u", "v").agg(F.min(F.struct("way_id", "length_m")).alias("way"))
    count = F.size("path") - 1
    steps = F.arrays_zip(F.slice("path", 1, count).alias("u"), F.slice("path", 2, count).alias("v"))
    return (routes.groupBy(*PAIR).agg(F.count("*").alias("requests"), F.any_value("path").alias("path"))
            .select(*PAIR, "requests", F.inline(steps)).join(owners, ["region", "u", "v"])
            .groupBy(*PAIR, "way.way_id").agg(F.any_value("requests").alias("requests"),
                                              F.sum("way.length_m").alias("length_m")))


def _load(used: DataFrame) -> DataFrame:
    return used.groupBy("region", "way_id").agg(
        F.sum("requests").alias("requests"), F.sum(F.col("requests") * F.col("length_m")).alias("driven_m"))


def street_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every drivable way, how many requests' shortest routes use it, and the metres driven on it."""
    checkpoint_dir(spark)
    edge_rows = edges(spark, data_dir).checkpoint()
    load = _load(ways_of_routes(_shortest_routes(spark, data_dir), edge_rows))
    names = sources.road_ways(spark, data_dir).select("region", "way_id", "name").dropDuplicates(["region", "way_id"])
    return (edge_rows.select("region", "way_id").distinct().join(names, ["region", "way_id"])
            .join(load, ["region", "way_id"], "left")
            .select("region", "way_id", "name", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("driven_m", F.lit(0.0)).alias("driven_m")))


def closure_detours(routes: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """New routes of the requests that use the busiest way of their region, once it is closed.

    ``routes`` has a row for each request: its id, region, ends, length and
    path.  Edges that other ways give between the same nodes stay open.  A
    request that has no route left keeps its row, with a null detour.
    """
    used = ways_of_routes(routes, edge_rows).checkpoint()
    busiest = Window.partitionBy("region").orderBy(F.desc("requests"), "way_id")
    # One way for each region: a small table, whatever the number of requests.
    closed = _load(used).withColumn("place", F.row_number().over(busiest)).where("place = 1").select("region", "way_id")
    affected = used.join(closed, ["region", "way_id"]).select(*PAIR, F.col("way_id").alias("closed_way_id")).checkpoint()
    still_open = edge_rows.join(closed, ["region", "way_id"], "left_anti")
    pairs = affected.select("region", F.xxhash64(*PAIR).alias("pair_id"), "origin", "destination")
    detours = k_shortest_paths(pairs, roads.edge_weights(still_open), 1).select(
        "region", F.element_at("path", 1).alias("origin"), F.element_at("path", -1).alias("destination"),
        F.col("length_m").alias("detour_length_m"), F.col("path").alias("detour_path"))
    return routes.join(affected, PAIR).join(detours, PAIR, "left").select(
        "request_id", "region", "closed_way_id", "length_m", "detour_length_m", "detour_path")


def street_closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """What closing the busiest street of every region costs the requests that used it."""
    checkpoint_dir(spark)
    return closure_detours(_shortest_routes(spark, data_dir), edges(spark, data_dir).checkpoint())


def zone_distances(places: DataFrame, edge_rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Driving distance and number of trips from every zone to every other one and itself.

    ``places`` puts each zone (``location_id``) on a node of a region's street
    graph; zones of the same region are paired.  ``trips`` has
    ``pu_location_id`` and ``do_location_id``.  The length is null where no
    road leads, and there are 0 trips where nobody went.
    """
    ends = [places.select("region", F.col("location_id").alias(f"{end}_location_id"), F.col("node_id").alias(node))
            for end, node in (("pu", "origin"), ("do", "destination"))]
    pairs = ends[0].join(ends[1], "region")
    lengths = shortest_distances(pairs, roads.edge_weights(edge_rows))
    counts = trips.groupBy("pu_location_id", "do_location_id").agg(F.count("*").alias("trips"))
    return (pairs.join(lengths, PAIR).join(counts, ["pu_location_id", "do_location_id"], "left")
            .select("pu_location_id", "do_location_id", F.col("length_m").alias("route_length_m"),
                    F.coalesce("trips", F.lit(0)).alias("trips")))
