"""Connected components of a large graph, by joins alone.

Each round links every node to the smallest node around it, first among larger neighbours and
then among smaller ones, until nothing changes (the alternating star method).  Rounds grow with
the logarithm of a component's size, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.workspace import write_and_read


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for nodes that have a link.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    A root itself has no row.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_and_read(edges, "components")
    before = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = (up.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(low.select("a", "m")).distinct())
        edges = write_and_read(down, "components")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
