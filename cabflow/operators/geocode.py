"""Address text -> point (gazetteer lookup) and point -> nearest graph node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.geo import EARTH_RADIUS_M, haversine_m
from cabflow.functions.text import normalize_name
from cabflow.session import checkpoint_dir


def usable_places(places: DataFrame) -> DataFrame:
    """Gazetteer rows with a point, keyed by the normalised name."""
    return (places.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                  .withColumn("name_norm", normalize_name(F.col("name"))))


def _preference() -> Column:
    """Smallest rank first, missing rank last, then smallest place id."""
    return F.struct(F.col("rank").isNull(), F.col("rank"), F.col("place_id"))


def best_places(places: DataFrame) -> DataFrame:
    """One chosen place per normalised name (a hash aggregate, so a name
    shared by many places is reduced in every task before the shuffle)."""
    chosen = usable_places(places).groupBy("name_norm").agg(
        F.min_by(F.struct("place_id", "lat", "lon"), _preference()).alias("_p"))
    return chosen.select("name_norm", F.col("_p.place_id").alias("place_id"),
                         F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


def request_ends(requests: DataFrame) -> DataFrame:
    """Two rows per request: end 'origin' and end 'destination' with its text."""
    return requests.select("request_id", "region", F.expr(
        "stack(2, 'origin', origin, 'destination', destination) as (end, address)"))


def geocode(ends: DataFrame, places: DataFrame) -> DataFrame:
    """Attach place_id, lat, lon of the chosen gazetteer place (NULL if none).

    The right side has one row per distinct name, so the join cannot
    multiply request rows.
    """
    keyed = ends.withColumn("name_norm", normalize_name(F.col("address")))
    return keyed.join(best_places(places), "name_norm", "left").drop("name_norm")


def ambiguous_names(places: DataFrame) -> DataFrame:
    """Normalised names with two or more usable places, the best rank,
    whether it is tied and which place the geocoder picks."""
    usable = usable_places(places)
    per_name = usable.groupBy("name_norm").agg(
        F.count(F.lit(1)).alias("places"),
        F.min("rank").alias("best_rank"),
        F.min_by(F.col("place_id"), _preference()).alias("chosen_place_id"))
    ambiguous = per_name.filter(F.col("places") >= 2)
    tied = (usable.join(ambiguous.select("name_norm", "best_rank"), "name_norm")
                  .filter(F.col("rank") == F.col("best_rank"))
                  .groupBy("name_norm").agg((F.count(F.lit(1)) > 1).alias("tied")))
    return (ambiguous.join(tied, "name_norm", "left")
                     .select("name_norm", "places", "best_rank",
                             F.coalesce(F.col("tied"), F.lit(False)).alias("tied"),
                             "chosen_place_id"))


# Cells of the node grid: the finest are 0.004 degrees (about 450 m) wide, and
# eight by eight cells make one of the next level, up to 16 degrees.
FINEST_CELL = 0.004
COARSER = 3  # binary digits of a cell number that a level drops
LEVELS = 5


def _cell_extents(node_pts: DataFrame) -> list[DataFrame]:
    """For each level, finest first, the occupied cells of every region and
    the extent of the nodes in them."""
    finest = (node_pts.groupBy("region", "cell_y", "cell_x")
              .agg(F.min("n_lat").alias("south"), F.max("n_lat").alias("north"),
                   F.min("n_lon").alias("west"), F.max("n_lon").alias("east")).checkpoint())
    levels = [finest]
    for _ in range(LEVELS - 1):
        levels.append(levels[-1].groupBy(
            "region", *(F.shiftright(c, COARSER).alias(c) for c in ("cell_y", "cell_x")))
            .agg(*(pick(c).alias(c) for c, pick in (("south", F.min), ("north", F.max),
                                                     ("west", F.min), ("east", F.max)))))
    return levels


def _nearest_cells(met: DataFrame, keys: list[str]) -> DataFrame:
    """Of the cells that each point meets, those that may hold its nearest node.

    All nodes of a cell lie within ``reach`` of the middle of their extent: no
    more than half its height along a meridian and half its width along a
    parallel.  A cell is left out if another one is surely closer.
    """
    middle = haversine_m(F.col("p_lat"), F.col("p_lon"), (F.col("south") + F.col("north")) / 2,
                         (F.col("west") + F.col("east")) / 2)
    widest = F.cos(F.radians(F.least(F.abs("south"), F.abs("north"))))
    reach = (F.radians(F.col("north") - F.col("south")) + widest * F.radians(F.col("east") - F.col("west"))) \
        * (EARTH_RADIUS_M / 2) + 0.01  # a centimetre for rounding
    bounded = met.withColumns({"_middle": middle, "_reach": reach})
    surely = F.min(F.col("_middle") + F.col("_reach")).over(Window.partitionBy(*keys))
    return (bounded.withColumn("_surely", surely).where(F.col("_middle") - F.col("_reach") <= F.col("_surely"))
            .select(*keys, "region", "p_lat", "p_lon", "cell_y", "cell_x"))


def nodes_in_question(points: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Every point with the nodes of the finest cells that may hold its nearest one.

    The search goes from coarse cells to finer ones and follows only those
    that can still win, so a point far from any road meets the nodes along
    the near edge of the network, not the whole of it.
    """
    cells = {c: F.floor(F.col(n) / FINEST_CELL).cast("long") for c, n in (("cell_y", "n_lat"), ("cell_x", "n_lon"))}
    node_pts = nodes.select("region", "node_id", F.col("lat").alias("n_lat"),
                            F.col("lon").alias("n_lon")).withColumns(cells).checkpoint()
    *finer, coarsest = _cell_extents(node_pts)
    near = points.select(*keys, "region", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    near = _nearest_cells(near.join(coarsest, "region"), keys)
    for level in reversed(finer):
        inside = level.withColumns({f"_{c}": F.shiftright(c, COARSER) for c in ("cell_y", "cell_x")})
        near = near.withColumnsRenamed({"cell_y": "_cell_y", "cell_x": "_cell_x"})
        near = _nearest_cells(near.join(inside, ["region", "_cell_y", "_cell_x"]), keys)
    return near.join(node_pts, ["region", "cell_y", "cell_x"])


def nearest_nodes(points: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Exact nearest node (great-circle, ties to the smaller id) per point.

    ``points`` has unique ``keys``, ``region``, ``lat``, ``lon``; ``nodes`` has
    ``region``, ``node_id``, ``lat``, ``lon``.  Points of a region without
    nodes give no row.
    """
    checkpoint_dir(points.sparkSession)
    distance = haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("n_lat"), F.col("n_lon"))
    best = nodes_in_question(points, nodes, keys).groupBy(*keys).agg(
        F.min(F.struct(distance.alias("distance_m"), "node_id")).alias("_b"))
    return best.select(*keys, "_b.node_id", "_b.distance_m")
