"""Connected components of a graph given as edges, by alternating star steps.

Every step finds each node's smallest neighbour and links its other neighbours to
it, so the edges never grow beyond twice their first count and long chains halve from
step to step.  The smallest neighbour is an aggregate that is combined before the shuffle and
joined back, so Spark can split the edges of a node with very many neighbours over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.columns import frozen


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to its smallest one."""
    both = edges.union(edges.select("v", "u")) if large else edges
    both = both.select(F.col("u").alias("u"), F.col("v").alias("v"))
    near = both.join(both.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m")), "u")
    if large:
        linked = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = near.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return linked.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(u, v) edges of comparable ids -> (node, component): the smallest id reachable, for every node that has an edge.

    Edges to itself and repeated edges change nothing; no edges give no rows.
    """
    now = frozen(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct())
    state = None
    while True:
        now = frozen(_star(_star(now, large=True), large=False))
        # All stars are settled once a whole turn leaves the same edges.
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
