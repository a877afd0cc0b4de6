"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.staging import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every id in the columns ``a`` and ``b`` of ``links``.

    Alternating star contractions: every id's larger neighbours, then its
    smaller ones, are linked to the smallest id in sight. The rounds needed grow
    with the logarithm of the largest component, and no group is ever gathered
    in one task. Links of an id to itself give a component of one.
    """
    workspace = Workspace(links.sparkSession, "components")
    alone = links.where("a = b").select(F.col("a").alias("id"))
    edges = workspace.write(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges0")
    seen, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = workspace.write(smaller.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct(), f"edges{step}")
        workspace.remove(f"edges{step - 1}")
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    centres = edges.select(F.col("v").alias("id")).unionAll(alone.join(edges, F.col("id") == F.col("u"), "left_anti")).distinct()
    return stars.unionAll(centres.withColumn("component_id", F.col("id")))
