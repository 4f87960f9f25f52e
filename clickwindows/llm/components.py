"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwindows.session import checkpoint_root


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node among them and itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, "a").where("b > a" if larger_only else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return (moved if larger_only else moved.union(own)).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns a, b) can reach: node, root.

    Alternates between linking a node's larger neighbours and its smaller ones
    to the smallest, which leaves one star for each component after a number of
    rounds that grows with the logarithm of the largest one. Nodes without
    links are not in the result.
    """
    checkpoint_root(links.sparkSession)
    both = lambda x: x.union(x.select("b", "a"))
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, seen = None, mark(now)
    while seen != before:
        large = _towards_least(both(now), larger_only=True)
        small = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = _towards_least(small, larger_only=False).distinct().checkpoint()
        before, seen = seen, mark(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
