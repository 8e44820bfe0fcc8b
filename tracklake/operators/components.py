"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import stored


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if not larger_only:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = both.join(least, "node")
    if larger_only:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    else:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``links`` (a, b); a component's name is its least node.

    Each round hangs larger neighbours, then smaller ones, onto the least node
    around, which takes a number of rounds logarithmic in the length of the
    longest chain. Links of a node with itself and repeated links change nothing;
    without links there are no rows.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = None
    while True:
        now = stored(_point_to_least(_point_to_least(now, False), True), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
