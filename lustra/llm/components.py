"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` in ``near`` to the smallest of ``a`` and them."""
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``(a, root)`` for every vertex of ``edges(a long, b long)`` that is not the smallest of its
    component; ``root`` is the smallest. Loops and repeated edges do no harm.

    Alternates two steps until nothing changes: link larger neighbours to the smallest neighbour,
    then smaller ones. A vertex with very many edges is reduced by partial minima, and the joins
    can be split. Each pass is written to the shared folder, so a lost executor costs one pass.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        two_way = _both_ways(edges)
        large = _to_smallest(two_way.where("b > a"), two_way).where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = materialize(small.union(smallest).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("a", F.col("b").alias("root"))
        before = state
