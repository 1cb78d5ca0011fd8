"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tostador.llm.storage import stored


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and the node itself."""
    if larger_only:  # all neighbours count for the minimum, only larger ones are moved
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:  # links point from a node (a) to smaller ones (b)
        ways = links
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = ways.join(least, "a")
    if larger_only:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def _stars(links: DataFrame) -> bool:
    """Whether each node hangs below one smaller node that hangs below none."""
    ends = [F.struct(F.col(c).alias("node"), F.lit(up).alias("up")) for c, up in (("a", 1), ("b", 0))]
    nodes = links.select(F.explode(F.array(ends)).alias("end")).groupBy("end.node")
    nodes = nodes.agg(F.sum("end.up").alias("up"), F.min("end.up").alias("low"))
    return nodes.where("up > 1 or up = 1 and low = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of links (a, b); a component is named by its least node.

    Alternates two steps that hang nodes below ever smaller ones until each component is a star.
    Each step's links are written to the shared folder. Null and self links are left out.
    """
    found = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found = stored(found, "links")
    while not _stars(found):
        found = stored(_toward_least(_toward_least(found, True), False), "links")
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
