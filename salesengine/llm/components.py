"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.session import remove_made, save


def components(links: DataFrame) -> DataFrame:
    """Return every linked node and the smallest node it can reach: ``node``, ``component``.

    ``links`` has the node ids in columns ``a`` and ``b``, in either order; nulls and links of a node to
    itself count for nothing. Each pass ties a node's neighbours to the smallest of them, first the larger
    and then the smaller ones, until every component is a star around its smallest node. The number of
    passes grows with the logarithm of the longest path. No links give an empty table.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, folder = save(stars, "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = smaller.union(least.select("a", F.col("least").alias("b"))).distinct()
        stars, next_folder = save(tied, "links")
        remove_made(links.sparkSession, folder)
        folder = next_folder
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    smallest = stars.select("b", "b").distinct()
    return stars.union(smallest).toDF("node", "component")


def with_components(nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """Add ``component_id`` and ``kept`` to ``nodes``; a node without links is its own component."""
    found = components(links)
    joined = nodes.join(found, nodes[node] == found["node"], "left").drop("node")
    joined = joined.withColumn("component_id", F.coalesce("component", node)).drop("component")
    return joined.withColumn("kept", F.col(node).eqNullSafe(F.col("component_id")))
