"""Connected components of a graph given as a table of edges.

The alternating star algorithm: "large star" links every larger neighbour of a
node to the smallest node around it, "small star" does the same for the smaller
neighbours. Both keep the components and shorten the paths, until every node
hangs directly below the smallest node of its component. A round needs a grouped
minimum and a join on the node, so a node with very many neighbours is reduced
map-side first and its rows can be split over tasks by the skew-join handling.
The joins are sort-merge joins: edges grow with the data, so they must never be
gathered in the driver to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.sources.kept import keep

MAX_ROUNDS = 60


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """For ``(u, v)`` rows: the least of every ``u`` and its neighbours, beside each row."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least.hint("merge"), "u")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    large = _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    small = _linked_to_least(large)
    return (
        small.select(F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("m").alias("b")),
                                       F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("e"))
        .select("e.a", "e.b")
        .where("a > b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an edge ``(a, b)``, roots left out.

    ``root`` is the smallest node of the component. Edges may repeat and may be
    loops; a null end makes no edge. An empty table gives an empty table.
    """
    edges = keep(edges.where("a <> b").select("a", "b").distinct(), "component-edges")
    mark = None
    for _ in range(MAX_ROUNDS):
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        edges = keep(_round(edges), "component-edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
