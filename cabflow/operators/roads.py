"""Street networks from stored ways and nodes.

Ways are ordered node lists.  Consecutive node pairs become directed edges
with a great-circle length; coordinates are attached with equi-joins on
(region, node_id), which shuffle on a high-cardinality key and therefore
do not suffer from one big region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.geo import haversine_m, utm_projection, utm_zone

# Way tags that are not part of the drivable network.
NON_DRIVABLE_HIGHWAYS = ("footway", "cycleway", "service")
PRIVATE_ACCESS = ("private",)
# One-way tag values: forward only, reversed only.
ONEWAY_FORWARD = ("yes", "true", "1")
ONEWAY_REVERSE = ("-1",)
# Tag values a network check accepts as well-formed.
KNOWN_ONEWAY = ("yes", "no", "-1", "true", "1", "false", "0", "reverse")


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Repeated node rows are identical copies; keep one per (region, node_id)."""
    return nodes.dropDuplicates(["region", "node_id"])


def drivable_ways(ways: DataFrame) -> DataFrame:
    highway_ok = F.coalesce(~F.col("highway").isin(*NON_DRIVABLE_HIGHWAYS), F.lit(True))
    access_ok = F.coalesce(~F.col("access").isin(*PRIVATE_ACCESS), F.lit(True))
    return ways.filter(highway_ok & access_ok)


def way_segments(ways: DataFrame) -> DataFrame:
    """Consecutive node pairs (a, b) of each way, a != b."""
    ids = F.col("node_ids")
    n = F.size(ids)
    pairs = F.arrays_zip(F.slice(ids, 1, n - 1).alias("a"), F.slice(ids, 2, n - 1).alias("b"))
    segs = (ways.filter(n >= 2)
                .select("region", "way_id", "oneway", F.inline(pairs)))
    return segs.filter(F.col("a") != F.col("b"))


def road_edges(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Directed drivable edges (region, way_id, u, v, length_m).

    oneway 'yes'/'true'/'1' gives a->b, '-1' gives b->a, anything else both
    directions.  Pairs touching a node absent from the region's nodes are
    skipped; parallel edges from different ways are all kept.
    """
    segs = way_segments(drivable_ways(ways))
    pts = distinct_nodes(nodes)
    a = pts.select("region", F.col("node_id").alias("a"), F.col("lat").alias("a_lat"),
                   F.col("lon").alias("a_lon"))
    b = pts.select("region", F.col("node_id").alias("b"), F.col("lat").alias("b_lat"),
                   F.col("lon").alias("b_lon"))
    located = segs.join(a, ["region", "a"]).join(b, ["region", "b"])
    located = located.withColumn(
        "length_m", haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")))
    tag = F.coalesce(F.col("oneway"), F.lit(""))
    forward = ~tag.isin(*ONEWAY_REVERSE)
    backward = ~tag.isin(*ONEWAY_FORWARD)
    directions = F.filter(
        F.array(F.when(forward, F.struct(F.col("a").alias("u"), F.col("b").alias("v"))),
                F.when(backward, F.struct(F.col("b").alias("u"), F.col("a").alias("v")))),
        lambda x: x.isNotNull())
    return located.select("region", "way_id", "length_m", F.inline(directions)) \
                  .select("region", "way_id", "u", "v", "length_m")


def edge_weights(edges: DataFrame) -> DataFrame:
    """One weight per directed (region, u, v): the shortest parallel edge."""
    return edges.groupBy("region", "u", "v").agg(F.min("length_m").alias("weight"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct (region, node_id) that are an endpoint of some edge."""
    ends = edges.select("region", F.col("u").alias("node_id")).unionByName(
        edges.select("region", F.col("v").alias("node_id")))
    return ends.distinct()


def network_check(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per region: ways, dangling node references, ways with fewer than two
    distinct nodes, unrecognised one-way tags, repeated node rows and nodes
    used by no way."""
    node_ids = nodes.select("region", "node_id").distinct()
    refs = ways.select("region", F.explode("node_ids").alias("node_id"))
    dangling = (refs.join(node_ids, ["region", "node_id"], "left_anti")
                    .groupBy("region").agg(F.count(F.lit(1)).alias("dangling_refs")))
    per_way = ways.groupBy("region").agg(
        F.count(F.lit(1)).alias("ways"),
        F.count_if(F.size(F.array_distinct("node_ids")) < 2).alias("short_ways"),
        F.count_if(F.col("oneway").isNotNull() & ~F.col("oneway").isin(*KNOWN_ONEWAY))
         .alias("odd_oneway"))
    per_node = nodes.groupBy("region").agg(
        (F.count(F.lit(1)) - F.count_distinct("node_id")).alias("repeated_node_rows"))
    used = refs.distinct()
    unused = (node_ids.join(used, ["region", "node_id"], "left_anti")
                      .groupBy("region").agg(F.count(F.lit(1)).alias("unused_nodes")))
    regions = ways.select("region").unionByName(nodes.select("region")).distinct()
    out = (regions.join(per_way, "region", "left").join(dangling, "region", "left")
                  .join(per_node, "region", "left").join(unused, "region", "left"))
    counts = ["ways", "dangling_refs", "short_ways", "odd_oneway", "repeated_node_rows",
              "unused_nodes"]
    return out.select("region", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in counts])


def project_nodes_utm(nodes: DataFrame) -> DataFrame:
    """Every distinct node in its region's UTM zone.

    The zone comes from the mean longitude of the region's distinct nodes
    and the hemisphere from their mean latitude: a per-region aggregate
    joined back (one row per region).
    """
    pts = distinct_nodes(nodes)
    zones = pts.groupBy("region").agg(F.avg("lon").alias("_mlon"), F.avg("lat").alias("_mlat"))
    zones = zones.select("region", utm_zone(F.col("_mlon")).alias("utm_zone"),
                         F.when(F.col("_mlat") >= 0, F.lit("N")).otherwise(F.lit("S"))
                          .alias("hemisphere"))
    located = pts.join(zones, "region")
    east, north = utm_projection(F.col("lat"), F.col("lon"), F.col("utm_zone"),
                                 F.col("hemisphere") == "N")
    return located.select("region", "node_id", "utm_zone", "hemisphere",
                          east.alias("easting_m"), north.alias("northing_m"))
