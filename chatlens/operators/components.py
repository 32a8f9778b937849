"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import scratch_path
from chatlens.sources.sinks import materialize


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges, scratch_path(edges.sparkSession, "links"))


def _attach_least(edges: DataFrame, above: bool) -> DataFrame:
    """Link neighbours of each node to its least neighbour (or itself): those above it, or those below it."""
    if above:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))))
    return moved.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For links ``(u, v)`` return ``(u, v)`` rows naming each linked node's least reachable node ``v``.

    Nodes that are the least of their component have no row.  Each round
    links a node's neighbours to its least neighbour, first the larger, then
    the smaller ones, until every component is a star; the number of rounds
    grows with the logarithm of the longest chain.  Rounds are written as
    tables, and minima are combined before the shuffle, so a node with very
    many links does no harm.
    """
    def state(df):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = _stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .distinct())
    before = state(edges)
    while before[0]:
        edges = _stored(_attach_least(_attach_least(edges, above=True), above=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges
