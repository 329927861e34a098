"""Connected components of a graph of links, by alternating large-star and small-star steps.

Both steps rewire links towards the smallest neighbour and keep the components
as they are. They end when every member hangs on its component's smallest
member. Nothing is gathered in one place: a node's neighbours only meet in a
minimum, which Spark computes partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import stored


def _towards_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours (``b``) to the smallest of the node and its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = links.join(smallest, "a")
    if keep_larger:
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return near.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (``a``, ``b``), the smallest node of its component.

    Returns ``node`` and ``component``, with ``component`` below ``node``: the
    smallest member of a component has no row of its own. Repeated links, links
    in both directions and links to oneself are allowed; no links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        links = stored(_towards_smallest(_towards_smallest(both, True), False), "links")
