"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.session import cut_lineage


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's larger neighbours (or its smaller ones and itself) to the smallest node around it."""
    around = edges.select("a", "b") if not upwards else edges.select("a", "b").union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = around.join(least, "a")
    if upwards:
        pairs = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return pairs.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) for every node of ``edges`` (a, b: long) but the smallest of its component, which is ``b``.

    Alternates linking larger and smaller neighbours to the smallest node
    nearby until every component is a star. Edges stay distributed; only a
    count and a checksum per round reach the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = cut_lineage(_to_smallest(_to_smallest(edges, upwards=True), upwards=False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges
        before = state
