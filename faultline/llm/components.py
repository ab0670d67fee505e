"""Connected components of a graph given as edges, by star contraction.

Each round links every node's larger neighbours to its smallest one, then does
the same towards the smaller side, until nothing changes; the number of rounds
grows with the logarithm of the longest path. Every step is an aggregate or a
join of narrow rows. A node with very many edges is reduced map-side in the
aggregate, and the stored minima let Spark split its rows in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.workspace import stored_copy


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest node among u and its neighbours v."""
    lowest = stored_copy(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return edges.join(lowest, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of its component, for every node of an edge (u, v).

    Nodes are longs, not null. Repeated edges, both directions and loops are allowed.
    """
    stars = stored_copy(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        found = _towards_minimum(stored_copy(large))
        stars = stored_copy(
            found.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").filter("u <> v").distinct()
        )
        before, state = state, _state(stars)
        if state == before:
            nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return nodes.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
