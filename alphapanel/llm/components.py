"""Connected components of very large graphs by repeated contraction.

Every node moves to its smallest neighbour, which merges whole neighbourhoods;
edges between merged nodes vanish and the rest go on to the next pass. Passes
alternate between the nodes' own order, which settles stars at once, and a
fresh random order, which halves long chains however they are numbered. Both
the edges and the moves are written to the shared checkpoint folder each pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphapanel.llm.runtime import checkpointed, discard


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; component is the smallest node reachable.

    Edges with a null end and loops are ignored; repeated edges count once. An
    empty graph gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    edges = checkpointed(edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    labels: DataFrame | None = None
    turn = 0
    while not edges.isEmpty():
        rank = (lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), c.alias("to"))) if turn % 2 else (
            lambda c: F.struct(F.lit(0).cast("long").alias("rank"), c.alias("to")))
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        moves = checkpointed(both.groupBy("node").agg(F.min(rank(F.col("other"))).alias("best")).select(
            "node", F.least("best", rank(F.col("node")))["to"].alias("to")))
        moved = edges
        for end in ("a", "b"):
            moved = moved.join(moves, moved[end] == moves["node"]).drop("node", end).withColumnRenamed("to", end)
        before, edges = edges, checkpointed(
            moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        discard(before)
        if labels is None:
            labels = moves
        else:
            later = moves.select(F.col("node").alias("_from"), F.col("to").alias("_next"))
            before, labels = labels, checkpointed(labels.join(later, labels["to"] == later["_from"], "left").select(
                "node", F.coalesce("_next", "to").alias("to")))
            discard(before)
            discard(moves)
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")
