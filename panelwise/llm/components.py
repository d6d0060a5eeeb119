"""Connected components of a large, sparse graph of row ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.session import materialize, ship_package


def spanning_edges(batches):
    """Replace the edges of one partition by as few that connect the same ids."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for edges in batches:
        for a, b in zip(edges["a"].tolist(), edges["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    ends = [(x, root(x)) for x in parent]
    yield pd.DataFrame([e for e in ends if e[0] != e[1]], columns=["a", "b"], dtype="int64")


def _sparse(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInPandas(spanning_edges, "a long, b long"), "edges")


def _order(column: str, turn: int):
    return F.struct(F.xxhash64(F.lit(turn), column), F.col(column).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id reaches: ``id``, ``component``.

    ``edges`` has the columns ``a`` and ``b``; ids without an edge to another
    id are not returned. In each round every id joins the neighbour that is
    first in a new random order, if that comes before itself, and edges move to
    the ids joined, which leaves about half of them, also along chains and
    around hubs. Rounds are stored, so a lost executor repeats one at most.
    """
    ship_package(edges.sparkSession)
    # Edges often come from a Python step; stored first, no task runs two Python workers at once.
    edges, members, turn = _sparse(materialize(edges.select("a", "b").where("a <> b"), "links")), None, 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = materialize(both.groupBy("a").agg(F.min(_order("b", turn)).alias("near")).select(
            F.col("a").alias("id"), F.least("near", _order("a", turn))["id"].alias("joined")), "joined")
        if members is None:
            members = joined.withColumnRenamed("joined", "at")
        else:
            members = materialize(members.join(joined.withColumnRenamed("id", "at"), "at", "left").select(
                "id", F.coalesce("joined", "at").alias("at")), "members")
        edges = _sparse(edges.join(joined.select(F.col("id").alias("a"), F.col("joined").alias("to_a")), "a")
                       .join(joined.select(F.col("id").alias("b"), F.col("joined").alias("to_b")), "b")
                       .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
        turn += 1
    if members is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.join(members.groupBy("at").agg(F.min("id").alias("component")), "at").select("id", "component")
