"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import saved


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Each node ``a`` that has a link, with the smallest id ``b`` of its component.

    ``links`` has the columns ``a`` and ``b``. Nodes are attached in turn to the
    smallest neighbour above and below them, until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    its size. Only counts reach the driver.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest one.
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        # Then a node and its smaller neighbours do.
        small = large.join(_lowest(large), "a")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        links = saved(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
