"""Groups that links between rows form, of any size and number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import staged

# Largest table that is broadcast to a join here, in rows of two numbers.
BROADCAST_ROWS = 1_000_000


def _smallest(edges: DataFrame, rows: int) -> DataFrame:
    """The smallest neighbour of every node `u`, ready to be joined to edges with hot nodes."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    # A written table lets Spark split the rows of a node with very many edges in the join.
    return F.broadcast(least) if rows <= BROADCAST_ROWS else staged(least, "least-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """Groups that links (a, b) form: rows (id, component) for every linked id but the smallest of its group.

    `component` is the smallest id reachable. Every round ties the larger
    neighbours of each node, then the smaller ones, to the smallest node
    around, until only stars are left. Rounds grow with the logarithm of a
    group's diameter, and each is written to the shared scratch folder.
    """
    pairs = links.where("a is not null and b is not null and a <> b")
    edges = staged(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _smallest(both, 2 * state[0])
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        edges = staged(larger.distinct(), "links")
        least = _smallest(edges, state[0])
        ends = F.array(F.col("v"), F.col("u"))
        smaller = edges.join(least, "u").select(F.explode(ends).alias("u"), F.col("least").alias("v"))
        edges = staged(smaller.where("u <> v").distinct(), "links")
