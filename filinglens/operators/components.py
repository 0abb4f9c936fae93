"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids: each linked id with the smallest id it is connected to.

    Returns (node, root); roots are not listed as nodes. Links are redrawn in
    turn so that every id points to the smallest of its neighbours, until all
    components are stars; the number of turns grows with the logarithm of the
    longest chain. Each turn is checkpointed to the cluster's shared folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    state = None
    while True:
        # Larger neighbours of each id move to the smallest neighbour ...
        both = stars.union(stars.select("root", "node")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("low"))
        moved = (both.join(lowest, "node").filter("next > node")
                 .select(F.col("next").alias("node"), F.least("node", "low").alias("root")).distinct())
        # ... then each id's smaller neighbours, and the id itself, to the smallest of them.
        lowest = moved.groupBy("node").agg(F.min("root").alias("low"))
        stars = (moved.join(lowest, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
                 .filter("node != root").distinct().checkpoint())
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars
        state = seen
