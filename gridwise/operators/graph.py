"""Graphs of any size as tables: components, spanning forests and the two sides of every tree link.

Every step is a join or an aggregate over links, so no task holds a whole
graph.  Steps are repeated a number of times that grows with the logarithm of
the graph; each result is checkpointed to the shared folder, which cuts its
lineage.  Tables of a round are joined where they lie: small enough to be sent to
all tasks, they would pass through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwise.operators.skew import salted_join
from gridwise.sources.store import ensure_checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that can be reached.  Each round ties
    every node's larger neighbours, then its smaller ones, to the smallest of
    them; the links become stars in a number of rounds that grows with the
    logarithm of the longest chain.  Only link counts and sums reach the
    driver.  Null ends and links of a node to itself are ignored; an empty
    table gives an empty one.
    """
    stars = settle(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        # From here on every link leads from a node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least.hint("merge"), "a")
        stars = settle(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(small.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct())
        # Stars only: a node that others point to points nowhere itself.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def downstream(ways: DataFrame, start: DataFrame) -> DataFrame:
    """The distinct rows of ``start (node, ...)`` and all that ``ways (a, b, ...)`` lead to from them.

    Other columns, such as an outage, stay with the row; a way that has them
    too is open only to rows with the same values.  One round follows each
    further way in a row.
    """
    columns = start.columns
    on = ["a", *[c for c in columns if c != "node" and c in ways.columns]]
    reached = new = settle(start.distinct())
    while not new.isEmpty():
        new = settle(new.withColumnRenamed("node", "a").join(ways, on).drop("a").withColumnRenamed("b", "node").select(*columns).distinct()
                     .join(reached, columns, "left_anti"))
        reached = reached.union(new)
    return reached


def spanning_forest(links: DataFrame) -> DataFrame:
    """The ``link`` ids of ``links (link, a, b)`` that join all connected nodes without a cycle.

    Each round every part takes its smallest link to another part, and parts
    that are joined so become one.  Ids are unique, so no cycle can close.
    """
    left = settle(links.where("a <> b").select("link", "a", "b"))
    chosen = left.select("link").limit(0)
    while not left.isEmpty():
        ends = left.union(left.select("link", "b", "a"))
        picked = settle(ends.groupBy("a").agg(F.min(F.struct("link", "b")).alias("to")).select("a", "to.b", "to.link"))
        chosen = chosen.union(picked.select("link").distinct())
        parts = settle(connected_components(picked))
        first, second = (parts.select(F.col("node").alias(c), F.col("component").alias(f"part_{c}")) for c in "ab")
        left = settle(left.join(first.hint("merge"), "a").join(second.hint("merge"), "b").where("part_a <> part_b")
                      .select("link", F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    return chosen.distinct()


def bridges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links whose loss alone splits their part of the graph, with the smaller side's nodes and weight.

    ``links (link, a, b)`` lead both ways; ``nodes (node, weight)`` holds
    decimal weights, 0 for nodes that are missing there.  Returns ``(link,
    n_nodes, weight)``, each the smaller of the two sides' values.

    A spanning forest is walked around: every link is passed once in each
    direction, and what lies between the two passages is one side of it.
    Sums along the walk come from joining each passage to the one it points
    at, which doubles the distance every round.  Links outside the forest get
    random labels, added up by exclusive or: they cancel out within a side
    unless the link leads out of it, so a side whose sum is 0 has no way out
    but its own link.
    """
    links = settle(links.where("a <> b").select("link", "a", "b"))
    forest = settle(spanning_forest(links))
    tree = links.join(forest, "link")
    # Both directions of a tree link; `out` leaves the node, `in` enters it.
    ends = tree.selectExpr("link", "a as node", "2 * link as out", "2 * link + 1 as into").union(
        tree.selectExpr("link", "b", "2 * link + 1", "2 * link"))
    around = Window.partitionBy("node").orderBy("link")
    # The walk goes on with the node's next link, after the last one with the first.
    turns = settle(ends.select("node", "out", "into", F.coalesce(
        F.lead("out").over(around), F.first("out").over(around)).alias("next"), (F.row_number().over(around) == 1).alias("first")))
    others = links.join(forest, "link", "left_anti")
    label = F.xxhash64("link", F.lit(7))
    labels = (others.select(F.col("a").alias("node"), label.alias("label")).union(others.select("b", label))
              .groupBy("node").agg(F.bit_xor("label").alias("label")))
    held = (turns.where("first").select("node", "out").join(labels, "node", "left").join(nodes.select("node", "weight"), "node", "left")
            .select("out", F.lit(1).cast("bigint").alias("n"), F.coalesce("weight", F.lit(0)).cast("decimal(38,6)").alias("weight"),
                    F.coalesce("label", F.lit(0)).cast("bigint").alias("label")))
    # Each walk starts at its part's smallest node.
    parts = settle(connected_components(tree))
    starts = turns.where("first").join(parts.where("node = component").select("node"), "node").select(F.col("out").alias("start"))
    steps = (turns.select(F.col("into").alias("at"), "next").join(starts, F.col("next") == F.col("start"), "left")
             .select("at", F.when(F.col("start").isNull(), F.col("next")).alias("next")))
    own = steps.join(held.withColumnRenamed("out", "at"), "at", "left").select(
        "at", "next", F.lit(1).cast("bigint").alias("rank"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("weight", F.lit(0)).cast("decimal(38,6)").alias("weight"), F.coalesce("label", F.lit(0)).cast("bigint").alias("label"))
    own = settle(own)
    walk = own
    done = walk.where("next is null")
    open_ = walk.where("next is not null")
    while not open_.isEmpty():
        ahead = done.union(open_).selectExpr("at as next", "next as after", "rank as r", "n as m", "weight as w", "label as x")
        moved = settle(open_.join(ahead.hint("merge"), "next").selectExpr(
            "at", "after as next", "rank + r as rank", "n + m as n", "cast(weight + w as decimal(38,6)) as weight", "label ^ x as label"))
        done, open_ = done.union(moved.where("next is null")), moved.where("next is not null")
    # What follows a passage, without the passage itself.
    after = done.join(own.selectExpr("at", "n as n1", "weight as w1", "label as x1"), "at").selectExpr(
        "at div 2 as link", "struct(rank, n - n1 as n, weight - w1 as weight, label ^ x1 as label) as rest")
    sides = (after.groupBy("link").agg(F.max("rest").alias("first"), F.min("rest").alias("last"))
             .where("(first.label ^ last.label) = 0")
             .selectExpr("link", "first.n - last.n as n", "first.weight - last.weight as weight"))
    whole = (parts.join(nodes.select("node", "weight"), "node", "left").groupBy("component")
             .agg(F.count(F.lit(1)).alias("all_n"), F.sum(F.coalesce("weight", F.lit(0)).cast("decimal(38,6)")).alias("all_weight")))
    part = tree.select("link", F.col("a").alias("node")).join(parts, "node").select("link", "component")
    return salted_join(sides.join(part, "link"), whole, ["component"], ["link"]).selectExpr(
        "link", "least(n, all_n - n) as n_nodes", "least(weight, all_weight - weight) as weight")
