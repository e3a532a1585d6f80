"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node but the
    smallest of its component.

    ``links`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate
    until nothing changes: each links the neighbours of a node to the smallest one, so the
    number of links never grows and no node's neighbours are gathered in one place.
    """
    def pull(edges: DataFrame, only_larger: bool) -> DataFrame:
        # For node u with neighbours v: link each v (the larger ones, or all) to the smallest.
        if only_larger:
            edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = edges.join(least, "a")
        pulled = joined.where("b > a") if only_larger else joined
        out = pulled.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not only_larger:
            out = out.unionAll(least.select("a", F.col("least").alias("b")))
        return out.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = materialise(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while True:
        edges = materialise(pull(pull(edges, only_larger=True), only_larger=False), "links")
        after = state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
