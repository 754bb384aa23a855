"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import Workspace


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``least``, the smallest of a and its neighbours b. A node with very many
    neighbours is combined in each task first, and the join may split it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def _attach_larger(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node in its reach."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these."""
    tied = _with_least(edges)
    return tied.select("a", F.col("least").alias("b")).union(
        tied.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))


def smallest_reachable(edges: DataFrame, space: Workspace) -> DataFrame:
    """For every node of ``edges`` (a, b; long, without nulls) that is not the smallest of its component: node, component.

    Alternates two local steps until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. Each round is written, so none is redone.
    """
    def settled(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = space.keep(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = settled(now)
    while state[0]:
        new = space.keep(_attach_smaller(_attach_larger(now).distinct()).distinct(), "edges")
        before, state = state, settled(new)
        space.release(now)
        now = new
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
