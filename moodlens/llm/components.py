"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``, numbers).

    A component is named by its smallest node. Each round a node takes the
    smallest name among its neighbours, then the name which that name now has
    itself, so long chains shrink by half. Tables are cut off from their lineage
    by storing them; nothing but one sum per round reaches the driver.
    """
    edges = (links.select(F.col("a").alias("node"), F.col("b").alias("other"))
             .union(links.select("b", "a")).distinct())
    edges = stored(edges, "edges")
    names = stored(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")), "names")
    before = None
    while True:
        now = names.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return names
        before = now
        nearest = (edges.join(names.withColumnRenamed("node", "other"), "other")
                   .groupBy("node").agg(F.min("component").alias("nearest")))
        step = names.join(nearest, "node").select("node", F.least("component", "nearest").alias("component"))
        jump = names.select(F.col("node").alias("component"), F.col("component").alias("next"))
        names = stored(step.join(jump, "component").select(
            "node", F.least("component", "next").alias("component")), "names")
