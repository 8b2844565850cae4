"""Connected components of a graph given by its links, without gathering any node's links.

Two steps alternate. In the first, each node hands its larger neighbours to the
smallest node it knows; in the second, its smaller ones. Both are a minimum per
node and a join, and the number of links never grows. When nothing changes, every
node is linked to the smallest node of its component and to nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.session import Scratch


def _hand_over(links: DataFrame) -> DataFrame:
    """Link the far end ``v`` of each (u, v), and ``u`` itself, to the smallest node ``u`` knows."""
    least = links.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
    return links.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("w").alias("v"))


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable node for every linked node: ``id``, ``component``.

    ``links`` has two long columns; loops, repeated links and either direction are fine.
    """
    a, b = links.columns
    ordered = lambda df: df.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now = scratch.save(ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("w").alias("v"))
        now = scratch.save(ordered(_hand_over(ordered(large))), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = now.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
