"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import new_run_dir


def _written(df: DataFrame) -> DataFrame:
    """Write a round's edges to the shared folder, which cuts the lineage, and read them back."""
    path = new_run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them, equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has two columns of one type, in any direction, repeats and loops
    allowed; rows with a null end are left out.  Rounds alternate between linking a node's larger neighbours and its
    smaller ones to the smallest of them, so chains shrink by half per round
    instead of one step, and no node's neighbours are ever gathered in one row.
    """
    a, b = edges.columns
    pairs = edges.dropna().select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    pairs = _written(pairs)
    nodes = pairs.select("node").union(pairs.select("component")).distinct()
    links, before = pairs.where("node != component"), None
    while (now := _state(links)) != before:
        before = now
        # Larger neighbours of every node move to the smallest node around it.
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = larger.distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = smaller.union(least.select("node", F.col("least").alias("component"))).where("node != component")
        links = _written(links.distinct())
    return nodes.join(links, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
