"""Links between close points of neighbouring frames, and the groups they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.session import shared_dir


def next_frame_links(points: DataFrame, radius: float) -> DataFrame:
    """Pairs ``a``, ``b`` of one camera with ``b`` in the next frame and less than ``radius`` away.

    ``points`` has ``p`` (any identity), ``ccd_num``, ``imageid``, ``x_pix`` and ``y_pix``.
    An equi-join on camera, frame and square cell: the later point lies in one cell, the
    earlier one is copied to the cells that its surroundings touch.
    """
    side = 10.0 * radius
    x, y = F.col("x_pix"), F.col("y_pix")
    cells = [F.sequence(F.floor((c - radius) / side), F.floor((c + radius) / side)) for c in (x, y)]
    a = (points.select(F.col("p").alias("a"), "ccd_num", (F.col("imageid") + 1).alias("imageid"), x.alias("ax"), y.alias("ay"),
                       F.explode(cells[0]).alias("cx"), cells[1].alias("cy"))
         .withColumn("cy", F.explode("cy")))
    b = points.select(F.col("p").alias("b"), "ccd_num", "imageid", x.alias("bx"), y.alias("by"),
                      F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"))
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    near = a.join(b, ["ccd_num", "imageid", "cx", "cy"]).where(dx * dx + dy * dy < radius * radius)
    return near.select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for every end of a link; connected nodes share the group's least node.

    Every round merges each node into the neighbour (or itself) that a hash, new in each
    round, puts first, and keeps the links between what is left. That about halves a
    chain however its nodes are ordered, so the rounds grow with the logarithm of the
    longest chain. Links have columns ``a`` and ``b`` of one type that can be ordered.
    """
    shared_dir(links.sparkSession)
    links = links.where("a != b").distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found, turn = nodes.withColumn("head", F.col("node")).checkpoint(), 0
    while not links.isEmpty():
        turn += 1
        near = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        merged = near.groupBy(F.col("a").alias("head")).agg(F.min_by("b", F.struct(F.xxhash64("b", F.lit(turn)), "b")).alias("into"))
        merged = merged.checkpoint()
        found = found.join(merged, "head", "left").select("node", F.coalesce("into", "head").alias("head")).checkpoint()
        for end in ("a", "b"):
            links = links.join(merged.withColumnRenamed("head", end), end).drop(end).withColumnRenamed("into", end)
        links = links.select("a", "b").where("a != b").distinct().checkpoint()
    least = found.groupBy("head").agg(F.min("node").alias("group"))
    return found.join(least, "head").select("node", "group")
