"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.intermediate import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each linked node.

    ``links`` has the long columns ``a`` and ``b``. Alternates two steps until
    all nodes of a component point to its smallest: every node points its larger neighbours to its smallest
    neighbour, then its smaller ones. Chains halve with every pass, and no step
    gathers a component; each pass is a saved table, so lost executors cost no
    more than the current one.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(ordered.filter("a <> b").distinct())
    while _unfinished(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pointed(both, both.filter("b > a"))
        links = saved(_pointed(large, large).filter("a <> b"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _unfinished(links: DataFrame) -> bool:
    """Whether a node points to several nodes, or to one that points on itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    nodes = ends.groupBy("node").agg((F.sum("out") + F.max("into")).alias("ways"))
    return nodes.filter("ways > 1").agg(F.count("*")).first()[0] > 0


def _pointed(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``moved`` neighbours of each node, and the node, to its smallest neighbour."""
    least = (
        neighbours.groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("least"))
        .withColumn("least", F.least("node", "least"))
    )
    to_least = moved.join(least, F.col("a") == F.col("node")).select(
        F.col("b").alias("a"), F.col("least").alias("b")
    )
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return to_least.unionByName(own).filter("a >= b").distinct()
