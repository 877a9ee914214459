"""How the transmission network holds together: supply during outages, and lines without an alternative.

Points are the exact ``(lat, lng)`` ends of a grid's edges; each gets one
64-bit id.  Lines carry power both ways, feeders only from their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.operators.graph import bridges, connected_components, downstream, settle
from gridwise.operators.outage import distinct_edges, offline_plants
from gridwise.operators.skew import salted_join


def point_id(lat: str, lng: str) -> Column:
    return F.xxhash64("grid_id", F.col(lat), F.col(lng))


def _located(plants: DataFrame) -> DataFrame:
    """Plants that have both coordinates, with the id of their point."""
    return plants.where("lat is not null and lng is not null").withColumn("node", point_id("lat", "lng"))


def _parts(edges: DataFrame, sites: DataFrame) -> DataFrame:
    """``(node, site, part)`` for every end of ``edges``; ``site`` tells whether a plant stands there.

    An outage can cut lines only at plants, so points that lines join without
    passing a plant keep or lose supply together: they are one part.  The
    point of a plant is a part of its own.
    """
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    known = settle(ends.join(sites.withColumn("site", F.lit(True)), "node", "left").withColumn("site", F.coalesce("site", F.lit(False))))
    open_ = known.where("not site").select("node")
    inner = (edges.where("kind = 'line'").select("a", "b").join(open_.withColumnRenamed("node", "a"), "a")
             .join(open_.withColumnRenamed("node", "b"), "b"))
    return settle(known.join(connected_components(inner), "node", "left")
                  .select("node", "site", F.coalesce("component", "node").alias("part")))


def outage_supply_loss(outage_sets: DataFrame, plants: DataFrame, edges: DataFrame) -> DataFrame:
    """For every outage, the points that lose all supply.

    A point is supplied if an online plant stands there or active edges lead
    to it from one, over any number of steps.  A plant's point passes nothing
    on while that plant is offline and needs nothing from others while it is
    online, so supply comes to a part of the network from the plants next to
    it, or by feeders from other parts.  An outage is looked at only in the
    parts all of whose plants it takes offline, never in its whole grid.
    """
    e = settle(distinct_edges(edges).select("edge_id", "grid_id", "kind", "src_lat", "src_lng", "dst_lat", "dst_lng",
                                            point_id("src_lat", "src_lng").alias("a"), point_id("dst_lat", "dst_lng").alias("b")))
    located = _located(plants).select("node", "plant_id").distinct()
    parts = _parts(e, located.select("node").distinct())
    first, second = (parts.select(F.col("node").alias(c), F.col("part").alias(f"part_{c}"), F.col("site").alias(f"site_{c}")) for c in "ab")
    links = settle(e.select("kind", "a", "b").join(first, "a").join(second, "b").where("part_a <> part_b"))
    # Who supplies whom: lines from a plant's point to the part beside it, feeders to any.
    gives = settle(links.where("kind = 'feeder' or (kind = 'line' and site_a and not site_b)")
                   .selectExpr("part_a as a", "part_b as b", "site_a as from_plant", "site_b as to_plant")
                   .union(links.where("kind = 'line' and site_b and not site_a").selectExpr("part_b", "part_a", "true", "false")).distinct())
    beside = gives.where("from_plant").select("a", "b")
    n_beside = settle(beside.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("n_plants")))
    # Feeders between parts, as far as they carry anything while all plants are online.
    feeders = gives.where("not from_plant")
    normal = downstream(feeders.where("not to_plant").select("a", "b"), beside.join(parts.where("not site").select(F.col("part").alias("b")).distinct(), "b")
                        .select(F.col("b").alias("node")))
    feeders = settle(feeders.join(normal.withColumnRenamed("node", "a"), "a").select("a", "b", "to_plant"))

    offline = settle(_located(offline_plants(outage_sets, plants)).where("outage_id is not null").select("outage_id", "plant_id", "node").distinct())
    dead = offline.groupBy("outage_id", "node").agg(F.count(F.lit(1)).alias("n_offline"))
    # One plant may stand beside a large share of all parts.
    hit = settle(salted_join(beside, dead.select("outage_id", F.col("node").alias("a")), ["a"], ["b"])
                 .groupBy("outage_id", F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("n_hit")))
    # Points without an online plant of their own, and parts without one beside them.
    dark = (dead.join(located.groupBy("node").agg(F.count(F.lit(1)).alias("n_own")), "node").where("n_offline = n_own")
            .join(hit, ["outage_id", "node"], "left").join(n_beside, "node", "left")
            .where("coalesce(n_hit, 0) = coalesce(n_plants, 0)").select("outage_id", "node"))
    cut_off = (hit.join(n_beside, "node").where("n_hit = n_plants")
               .join(parts.where("not site").select(F.col("part").alias("node")).distinct(), "node").select("outage_id", "node"))
    # Parts that only feeders from other parts supply may go with those.
    fed_only = feeders.where("not to_plant").join(n_beside.select(F.col("node").alias("b")), "b", "left_anti").select("a", "b")
    doubtful = settle(downstream(fed_only, cut_off).union(dark))
    # Of these, the ones that a feeder from a part with supply leads to keep theirs.
    givers = doubtful.select("outage_id", F.col("node").alias("a"), F.lit(True).alias("doubted"))
    fed = settle(doubtful.withColumnRenamed("node", "b").join(feeders.select("a", "b"), "b").join(givers, ["outage_id", "a"], "left"))
    kept = downstream(fed.where("doubted").select("outage_id", "a", "b"), fed.where("doubted is null").select("outage_id", F.col("b").alias("node")))
    lost = doubtful.join(kept, ["outage_id", "node"], "left_anti").withColumnRenamed("node", "part")

    points = (e.select("grid_id", F.col("a").alias("node"), F.col("src_lat").alias("lat"), F.col("src_lng").alias("lng"))
              .union(e.select("grid_id", "b", "dst_lat", "dst_lng")).dropDuplicates(["node"]))
    # A part may hold a large share of all points.
    return (salted_join(points.join(parts.select("node", "part"), "node"), lost, ["part"], ["node"])
            .select("outage_id", "grid_id", "lat", "lng"))


def critical_lines(edges: DataFrame, plants: DataFrame) -> DataFrame:
    """Every line whose loss alone splits its grid's network, with the points and capacity it would cut off.

    Both are those of the smaller side.  Feeders are ignored.
    """
    lines = distinct_edges(edges).where("kind = 'line'").select(
        F.col("edge_id").alias("link"), "grid_id", point_id("src_lat", "src_lng").alias("a"), point_id("dst_lat", "dst_lng").alias("b"))
    capacity = _located(plants).groupBy("node").agg(F.sum(F.col("capacity_mw").cast("decimal(28,6)")).alias("weight"))
    cut = bridges(lines, capacity)
    return cut.join(lines.select("link", "grid_id"), "link").select(
        "grid_id", F.col("link").alias("edge_id"), F.col("n_nodes").alias("n_points"), F.col("weight").cast("double").alias("stranded_mw"))
