"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.llm.text import stored


def connected_components(links: DataFrame, root: str) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node in ``links`` (``a, b``).

    In each pass every node joins its smallest neighbour's smallest neighbour, and links are redrawn
    between the nodes joined; those within one node vanish.  So the graph shrinks fast, and later
    passes touch little of it.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), f"{root}/links-0")
    labels, step = None, 0
    while labels is None or links.limit(1).count():
        step += 1
        near = links.union(links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        near = stored(near, f"{root}/near-{step}")
        joined = stored(near.join(near.select(F.col("node").alias("to"), F.col("to").alias("component")), "to")
                        .select("node", "component"), f"{root}/joined-{step}")
        end = lambda side: joined.select(F.col("node").alias(side), F.col("component").alias(f"new_{side}"))
        redrawn = links.join(end("a"), "a").join(end("b"), "b").where("new_a <> new_b")
        links = stored(redrawn.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), f"{root}/links-{step}")
        if labels is None:
            labels = joined
        else:
            later = joined.select(F.col("node").alias("component"), F.col("component").alias("final"))
            labels = labels.join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return stored(labels, f"{root}/labels")
