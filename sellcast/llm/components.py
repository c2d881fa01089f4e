"""Connected components of a link table, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (src, dst): the smallest id
    reachable.  Null ends and self links are ignored.

    Alternates two steps until every node points at its root: nodes hand their
    smallest neighbour to all larger neighbours, then to all smaller ones.  The
    number of rounds grows with the logarithm of the longest path.  Each step
    is an aggregate and a join that splits skewed keys, so a node with very
    many links is no single task.  Rounds are checkpointed."""
    low, high = F.least("src", "dst").alias("v"), F.greatest("src", "dst").alias("u")
    edges = materialize(links.where("src <> dst").select(high, low).distinct())
    while not _stars_only(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        handed_up = (both.where("v > u").join(smallest, "u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = handed_up.groupBy("u").agg(F.min("v").alias("m"))
        down = handed_up.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(down.unionByName(smallest.withColumnRenamed("m", "v")).distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _stars_only(edges: DataFrame) -> bool:
    """Whether each node has one link, to a root without links of its own."""
    twice = edges.groupBy("u").count().where("count > 1").select("u")
    inner = edges.select(F.col("v").alias("u")).join(edges, "u", "left_semi").select("u")
    return twice.unionByName(inner).isEmpty()
