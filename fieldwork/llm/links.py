"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import checkpoint_dir


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each ``a``, the smallest ``b`` that it is paired with."""
    return pairs.groupBy("a").agg(F.min("b").alias("least"))


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that link to several others, or that link to one and are linked to."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    counted = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return counted.where("out > 1 or out = 1 and into = 1")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until each
    node links to the smallest of its component and to nothing else. The number
    of links never grows, a node's neighbours are only ever reduced to a minimum,
    which Spark combines before the shuffle, and each step's links are cut off
    from their lineage in the shared checkpoint folder. Nulls and links of a node
    to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while not _unsettled(links).isEmpty():
        both = links.union(links.select("b", "a"))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = _nearest(large)
        links = (
            large.join(least, "a")
            .where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))
            .distinct()
            .checkpoint()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
