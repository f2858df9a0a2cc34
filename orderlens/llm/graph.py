"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.workspace import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (x, y) with the smallest node it touches, itself included."""
    return links.groupBy("x").agg(F.least("x", F.min("y")).alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``id`` and ``group_id``, its smallest member.

    ``links`` has the columns a and b. Rounds alternate between hanging a
    node's larger neighbours and its smaller ones on its smallest neighbour,
    which turns every component into a star in a number of rounds that grows
    with the logarithm of its size. Each round is written to shared storage,
    so a lost executor costs one round at most. Nodes without links are absent.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).where("x <> y").distinct(),
        "component_links",
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        large = (
            both.join(_smallest_neighbour(both), "x")
            .where("y > x")
            .select(F.col("y").alias("x"), F.col("low").alias("y"))
            .where("x <> y")
            .distinct()
        )
        lows = _smallest_neighbour(large)
        small = (
            large.join(lows, "x")
            .select(F.col("y").alias("x"), F.col("low").alias("y"))
            .unionByName(lows.select("x", F.col("low").alias("y")))
            .where("x <> y")
            .distinct()
        )
        edges = staged(small, "component_links")
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(20,0)"))).first()
        if new_state == state:
            break
        state = new_state
    roots = edges.select(F.col("y").alias("id"), F.col("y").alias("group_id")).distinct()
    return edges.select(F.col("x").alias("id"), F.col("y").alias("group_id")).unionByName(roots)
