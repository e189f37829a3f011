"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import Workspace


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one."""
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        moved = near.where("b > a").join(hub, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        hub = edges.groupBy("a").agg(F.min("b").alias("hub"))
        moved = edges.join(hub, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("hub").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node it reaches: (node, component).

    Self-loops, repeated edges and either direction are allowed; a node without
    edges to others is not returned. Every step writes its edges, which never
    outnumber the input's, so no hub's neighbours are gathered in one place.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = work.keep(_star(_star(edges, larger=True), larger=False))
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
