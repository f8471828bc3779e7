"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.llm.tables import materialize


def _point_to_least(links: DataFrame, *, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to its least neighbour or itself, whichever is less.

    ``links`` has a > b. With ``larger_only`` a node ties its larger neighbours; otherwise it ties its
    smaller ones and itself. Both keep what is connected and move links towards the least node.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        others = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = others.unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected to) for every node that has a link to another.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links to oneself do not matter. Each
    round writes its links to the shared folder, and their number never grows. The rounds needed grow with
    the logarithm of the number of nodes.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = materialize(ordered.distinct(), "links")
    before, state = None, _state(now)
    while state != before and state[0]:
        now = materialize(_point_to_least(_point_to_least(now, larger_only=True), larger_only=False), "links")
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
