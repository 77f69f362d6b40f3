"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import written


def _to_nearest(edges: DataFrame, own: str, other: str) -> DataFrame:
    """``edges`` with ``least``, the smallest neighbour ``other`` of each ``own``.

    The minima are written before the join, so that both of its inputs are
    plain shuffles and Spark can split the edges of a node with very many.
    """
    least = written(edges.groupBy(F.col(own).alias("node")).agg(F.min(other).alias("least")), "components-least")
    return edges.join(least, edges[own] == least["node"]).drop("node")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every linked id but the roots; a root is its component's smallest id.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats.
    A large-star step joins each node's larger neighbours to the smallest
    node it knows, a small-star step does so with the smaller ones; stars are
    what remains when neither changes anything.
    """
    edges = written(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "components-edges",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _to_nearest(both, "u", "v")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
            .distinct()
        )
        near = _to_nearest(written(large, "components-large"), "u", "v")
        small = near.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = written(
            small.unionByName(near.select("u", F.col("least").alias("v"))).distinct(), "components-edges"
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = state
