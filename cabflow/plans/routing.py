"""Route search for tables of address pairs over stored street networks.

Pipeline: ways + nodes -> directed edges -> geocoded request ends ->
nearest graph node per end -> k shortest loopless paths per request ->
coordinates of every path position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.operators import geocode as geo
from cabflow.operators import roads
from cabflow.operators.paths import k_shortest_paths as search_paths
from cabflow.operators.reachability import mutually_reachable
from cabflow.plans.common import STORED_VERSION, output_path
from cabflow.session import checkpoint_dir
from cabflow.sources.sinks import input_fingerprint, table_exists, write_table

K_ROUTES = 3


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_edges(sources.road_ways(spark, data_dir), sources.road_nodes(spark, data_dir))


def road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table partitioned by region and return it."""
    path = output_path(spark, data_dir, "road_edges")
    # Few files for each region; a large one is split.
    by_region = edges(spark, data_dir).hint("rebalance", F.col("region"))
    table = write_table(by_region, path, partition_by=["region"])
    return table.select("region", "way_id", "u", "v", "length_m")


def road_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which nodes of each region's street graph can all reach one another.

    A request whose ends lie in different sets may have no route.
    """
    return mutually_reachable(edges(spark, data_dir))


def road_network_check(spark: SparkSession, data_dir: str) -> DataFrame:
    report = roads.network_check(sources.road_ways(spark, data_dir),
                                 sources.road_nodes(spark, data_dir))
    return write_table(report, output_path(spark, data_dir, "road_quality"))


def project_nodes_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.project_nodes_utm(sources.road_nodes(spark, data_dir))


def geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = geo.request_ends(sources.route_requests(spark, data_dir))
    located = geo.geocode(ends, sources.place_names(spark, data_dir))
    return located.select("request_id", "end", "place_id", "lat", "lon")


def gazetteer_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.ambiguous_names(sources.place_names(spark, data_dir))


def _graph_nodes_with_points(spark: SparkSession, data_dir: str, edge_df: DataFrame) -> DataFrame:
    pts = roads.distinct_nodes(sources.road_nodes(spark, data_dir))
    return roads.graph_nodes(edge_df).join(pts, ["region", "node_id"])


def snapped_ends(spark: SparkSession, data_dir: str, edge_df: DataFrame | None = None) -> DataFrame:
    """Geocoded request ends snapped to the nearest node of their region's graph."""
    e = edge_df if edge_df is not None else edges(spark, data_dir)
    ends = geo.request_ends(sources.route_requests(spark, data_dir))
    located = geo.geocode(ends, sources.place_names(spark, data_dir)).filter(F.col("lat").isNotNull())
    nodes = _graph_nodes_with_points(spark, data_dir, e)
    # Popular addresses are searched once, however many requests name them.
    located = located.withColumn("point", F.xxhash64("region", "lat", "lon"))
    nearest = geo.nearest_nodes(located.select("point", "region", "lat", "lon").dropDuplicates(["point"]),
                                nodes, ["point"])
    return located.select("request_id", "end", "point").join(nearest, "point").drop("point")


def nearest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapped_ends(spark, data_dir).select("request_id", "end", "node_id", "distance_m")


def k_shortest_paths(spark: SparkSession, data_dir: str, k: int = K_ROUTES) -> DataFrame:
    """Per region: k shortest paths from its smallest to its largest graph node."""
    e = edges(spark, data_dir)
    ends = roads.graph_nodes(e).groupBy("region").agg(
        F.min("node_id").alias("origin"), F.max("node_id").alias("destination"))
    pairs = ends.select("region", F.xxhash64("region").alias("pair_id"), "origin", "destination")
    routes = search_paths(pairs, roads.edge_weights(e), k)
    return (routes.join(ends, "region")
                  .select("region", "origin", "destination", "rank", "length_m", "path"))


def _request_routes(spark: SparkSession, data_dir: str, k: int = K_ROUTES):
    """(routes, pairs): ranked routes of every request whose both ends were
    geocoded and snapped, and those snapped pairs.

    The edge table and the snapped ends are materialised once (checkpoint),
    so the path search, the route table and the status report all read the
    same rows without recomputing geocoding or nearest-node search.
    """
    checkpoint_dir(spark)
    e = edges(spark, data_dir).checkpoint(eager=True)
    snapped = snapped_ends(spark, data_dir, e).checkpoint(eager=True)
    req = sources.route_requests(spark, data_dir).select("request_id", "region")
    o = snapped.filter(F.col("end") == "origin").select("request_id", F.col("node_id").alias("origin"))
    d = snapped.filter(F.col("end") == "destination").select(
        "request_id", F.col("node_id").alias("destination"))
    pairs = req.join(o, "request_id").join(d, "request_id") \
               .select("region", F.col("request_id").alias("pair_id"), "origin", "destination")
    routes = search_paths(pairs, roads.edge_weights(e), k)
    return routes, pairs


def snapped_pair_paths(spark: SparkSession, data_dir: str, k: int = K_ROUTES) -> DataFrame:
    """Ranked paths of every distinct pair of nodes that requests ask for, and how many do."""
    routes, pairs = _request_routes(spark, data_dir, k)
    asked = pairs.groupBy("region", "origin", "destination").agg(
        F.count(F.lit(1)).alias("requests"), F.min("pair_id").alias("pair_id"))
    return asked.join(routes, ["region", "pair_id"]).select(
        "region", "origin", "destination", "requests", "rank", "length_m", "path")


def _routes_root(spark: SparkSession, data_dir: str) -> str:
    tables = [sources.table_path(data_dir, t) for t in ("route_requests", "place_names",
                                                          "road_nodes", "road_ways")]
    return output_path(spark, data_dir,
                       f"routing/{input_fingerprint(spark, tables)}-{STORED_VERSION}")


def route_addresses(spark: SparkSession, data_dir: str, k: int = K_ROUTES,
                    reuse: bool = True) -> DataFrame:
    """Write the ranked routes of every request and a per-request status
    report (unresolved address, unreachable pair, routed); return the routes.

    Results are kept per fingerprint of the input files, so the geometry and
    summary jobs reuse a finished search of the same inputs.
    """
    root = _routes_root(spark, data_dir)
    routes_path, status_path = f"{root}/routes_k{k}", f"{root}/status_k{k}"
    if not (reuse and table_exists(spark, status_path)):
        routes, pairs = _request_routes(spark, data_dir, k)
        table = write_table(routes.select(F.col("pair_id").alias("request_id"), "rank",
                                          "length_m", "path"), routes_path)
        write_table(_routing_status(spark, data_dir, pairs, table), status_path)
    return spark.read.parquet(routes_path)


def _routing_status(spark: SparkSession, data_dir: str, pairs: DataFrame,
                    routes: DataFrame) -> DataFrame:
    """Per request: 'unresolved' (an end has no gazetteer point, or no text),
    'unreachable' (both ends have points but no route was found, including
    regions without a road graph) or 'routed', with the rank-1 length."""
    req = sources.route_requests(spark, data_dir).select("request_id", "region")
    located = geo.geocode(geo.request_ends(sources.route_requests(spark, data_dir)),
                          sources.place_names(spark, data_dir))
    resolved = (located.groupBy("request_id")
                       .agg(F.count_if(F.col("lat").isNotNull()).alias("_points"))
                       .filter(F.col("_points") == 2)
                       .select("request_id", F.lit(True).alias("_resolved")))
    best = routes.filter(F.col("rank") == 1).select("request_id", "length_m")
    status = (req.join(resolved, "request_id", "left").join(best, "request_id", "left")
                 .withColumn("status",
                             F.when(F.col("_resolved").isNull(), F.lit("unresolved"))
                              .when(F.col("length_m").isNull(), F.lit("unreachable"))
                              .otherwise(F.lit("routed"))))
    return status.select("request_id", "region", "status", "length_m")


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every position of every request route."""
    routes = route_addresses(spark, data_dir)
    steps = routes.select("request_id", "rank", F.posexplode("path").alias("seq", "node_id"))
    pts = roads.distinct_nodes(sources.road_nodes(spark, data_dir))
    req = sources.route_requests(spark, data_dir).select("request_id", "region")
    located = steps.join(req, "request_id").join(pts, ["region", "node_id"])
    return located.select("request_id", "rank", F.col("seq").cast("int"), "node_id", "lat", "lon")


def routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: requests, unresolved, unreachable, routed, mean best length."""
    route_addresses(spark, data_dir)
    status = spark.read.parquet(f"{_routes_root(spark, data_dir)}/status_k{K_ROUTES}")
    return status.groupBy("region").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "unresolved").alias("unresolved"),
        F.count_if(F.col("status") == "unreachable").alias("unreachable"),
        F.count_if(F.col("status") == "routed").alias("routed"),
        F.avg(F.when(F.col("status") == "routed", F.col("length_m"))).alias("mean_best_length_m"))
