"""Exact nearest vectors by inner product, with KD-trees over shards of space.

Median splits cut space into cells, and each cell keeps the tight bounding box
of its vectors. A query starts in the cell whose box allows the highest score;
the k-th score found there then goes along, and only cells whose boxes can
reach it are visited. Inside a shard of a cell, a tree of small leaves is
searched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.vectors import is_finite, matrix
from panelwise.operators.joins import small_side
from panelwise.session import materialize, ship_package

RESULT = "query_id long, vec_id long, score long"
#: What names a shard: the length of its vectors, their cell, and a part of the cell.
SHARD = ["dim", "cell", "part"]


def highest_scores(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product that each box (row of ``low`` and ``high``) allows each query."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class BoxTree:
    """Vectors in leaves with tight bounding boxes."""

    def __init__(self, points: np.ndarray, leaf: int):
        waiting, self.leaves = [np.arange(len(points))], []
        while waiting:
            rows = waiting.pop()
            if len(rows) <= leaf:
                self.leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
            waiting += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.points = points
        self.low = np.stack([points[r].min(axis=0) for r in self.leaves])
        self.high = np.stack([points[r].max(axis=0) for r in self.leaves])


def search(tree: BoxTree, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
    """Yield (query, ids, scores) of up to ``k`` best rows not below ``floor``, ties to smaller ids."""
    bounds = highest_scores(queries, tree.low, tree.high)
    for q, best_first in enumerate(np.argsort(-bounds, axis=1, kind="stable")):
        found, scores, kth = np.zeros(0, "i8"), np.zeros(0), floor[q]
        for leaf in best_first:
            if bounds[q, leaf] < kth:
                break
            rows = tree.leaves[leaf]
            new = tree.points[rows] @ queries[q]
            good = (new >= kth) & (ids[rows] != own[q])
            if good.any():
                found, scores = np.concatenate([found, ids[rows[good]]]), np.concatenate([scores, new[good]])
                best = np.lexsort((found, -scores))[:k]
                found, scores = found[best], scores[best]
                if len(found) == k:
                    kth = scores[-1]
        yield q, found, scores


class Splits:
    """The inner nodes of a KD-tree, level by level: each halves its points at the median of their widest coordinate."""

    def __init__(self, points: np.ndarray, levels: int):
        self.axes, self.cuts = np.zeros(2 ** levels - 1, "i8"), np.zeros(2 ** levels - 1)
        nodes = [points]
        for node in range(len(self.axes)):
            inside = nodes[node]
            if len(inside):
                self.axes[node] = np.ptp(inside, axis=0).argmax()
                self.cuts[node] = np.median(inside[:, self.axes[node]])
            right = inside[:, self.axes[node]] >= self.cuts[node]
            nodes += [inside[~right], inside[right]]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell in which each point lies."""
        node, rows = np.zeros(len(points), "i8"), np.arange(len(points))
        while len(node) and node[0] < len(self.axes):
            node = 2 * node + 1 + (points[rows, self.axes[node]] >= self.cuts[node])
        return node - len(self.axes)


@dataclass(frozen=True)
class VectorIndex:
    """Vectors dealt to shards of space: ``rows`` has ``vec_id``, ``embedding``, ``asks`` and the
    shard; ``boxes`` has, by length of vector, the cells with their lowest and highest corners and
    their number of parts. Components in boxes are multiplied by ``scale`` and rounded down."""

    rows: DataFrame
    boxes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    scale: int

    def visits(self, queries: DataFrame) -> DataFrame:
        """The shards that can hold results of each query: ``query_id``, ``floor``, ``home`` and the shard.

        ``queries`` has ``vec_id``, ``embedding`` and ``floor``, the score that
        results must reach. One visit is ``home``: a part of the cell that allows
        the highest score.
        """
        boxes, scale = self.boxes, self.scale

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dim, some in batch.groupby(batch["embedding"].map(len)):
                    cells, low, high, parts = boxes[dim]
                    bounds = highest_scores(np.floor(matrix(some["embedding"]) * scale), low, high)
                    best = bounds.argmax(axis=1)
                    q, c = np.nonzero((bounds >= some["floor"].to_numpy()[:, None]) | (np.arange(len(cells)) == best[:, None]))
                    yield pd.DataFrame({"query_id": some["vec_id"].to_numpy()[q], "floor": some["floor"].to_numpy()[q],
                                        "best": c == best[q], "dim": dim, "cell": cells[c], "parts": parts[c]})

        cells = queries.select("vec_id", "embedding", "floor").mapInPandas(
            route, "query_id long, floor double, best boolean, dim int, cell int, parts long")
        return cells.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).select(
            "query_id", "floor", *SHARD, (F.col("best") & (F.col("part") == F.pmod(F.xxhash64("query_id"), "parts"))).alias("home"))


def index_vectors(vectors: DataFrame, is_query: Column, scale: int = 1024, shard_rows: int = 4096,
                  most_levels: int = 8, sample_rows: int = 8192) -> VectorIndex:
    """Deal all usable vectors to shards of about ``shard_rows`` near each other.

    The splits are learnt from about ``sample_rows`` vectors and make up to two to
    the power of ``most_levels`` cells; larger cells are cut into parts by a hash. Every
    vector is indexed, and boxes cover all of them, so the sample decides only how
    much a search can skip.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding")).select(
        "vec_id", "embedding", is_query.alias("asks"))
    n = usable.count()
    levels = min(most_levels, (n // shard_rows).bit_length())
    sample = usable.select("embedding").sample(min(1.0, sample_rows / max(n, 1)), seed=0).toPandas()["embedding"]
    splits = {dim: Splits(np.unique(matrix(some), axis=0), levels) for dim, some in sample.groupby(sample.map(len))}

    @F.pandas_udf("int")
    def cell(column: pd.Series) -> pd.Series:
        dims, found = column.map(len).to_numpy(), np.zeros(len(column), "i4")
        for dim in set(dims) & set(splits):
            found[dims == dim] = splits[dim].cells(matrix(column[dims == dim]))
        return pd.Series(found)

    once = usable.groupBy("vec_id").agg(F.max("embedding").alias("embedding"), F.bool_or("asks").alias("asks"))
    rows = materialize(once.withColumn("dim", F.size("embedding")).withColumn("cell", cell("embedding")), "vectors-by-cell")
    corners = (rows.select("dim", "cell", F.posexplode("embedding").alias("at", "x")).groupBy("dim", "cell", "at")
               .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
               .orderBy("dim", "cell", "at").toPandas())
    boxes = {}
    for dim, some in corners.groupby("dim"):
        low, high = (np.floor(some[c].to_numpy("f8").reshape(-1, dim) * scale) for c in ("low", "high"))
        boxes[dim] = some["cell"].to_numpy()[::dim], low, high, -(-some["n"].to_numpy()[::dim] // shard_rows)
    parts = [(int(dim), int(c), int(p)) for dim, (cells, _, _, parts) in boxes.items() for c, p in zip(cells, parts, strict=True)]
    cells = vectors.sparkSession.createDataFrame(parts, "dim int, cell int, parts long")
    rows = rows.join(small_side(cells, known_rows=len(parts)), ["dim", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    return VectorIndex(rows, boxes, scale)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, shard_rows: int = 4096,
            query_rows: int = 4096, leaf: int = 128) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id, a query is not its
    own result, and with fewer rows all are returned. Rows without an id and
    vectors that are null, empty or not finite take no part, and vectors meet
    only others as long; a table has few lengths. Of several rows with one id the
    greatest vector counts. Scores are exact while they stay below 2^53.

    A shard's rows are sent once for every ``query_rows`` queries that visit it,
    so both sides of a group are bounded, and shards without visits stay unread.
    """
    ship_package(vectors.sparkSession)
    index = index_vectors(vectors, is_query, scale, shard_rows)
    queries = materialize(index.rows.where("asks").select("vec_id", "embedding"), "queries")

    def visit(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BoxTree(np.floor(matrix(shard["embedding"]) * scale), leaf)
        ids, own = shard["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        results = search(tree, ids, np.floor(matrix(asked["embedding"]) * scale), own, asked["floor"].to_numpy("f8"), k)
        parts = [(np.full(len(found), own[q]), found, scores) for q, found, scores in results]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts, strict=True)), strict=True))
                            ).astype("int64")

    def meet(visits: DataFrame) -> DataFrame:
        visits = materialize(visits, "shard-visits")
        blocks = small_side(visits.groupBy(*SHARD).agg(F.ceil(F.count("*") / query_rows).alias("blocks")))
        asked = (visits.join(blocks, SHARD).withColumn("block", F.pmod(F.xxhash64(F.lit(1), "query_id"), "blocks"))
                 .join(queries.withColumnRenamed("vec_id", "query_id"), "query_id"))
        rows = index.rows.join(blocks, SHARD).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
        key = [*SHARD, "block"]
        return rows.select(*key, "vec_id", "embedding").groupBy(*key).cogroup(
            asked.select(*key, "query_id", "embedding", "floor").groupBy(*key)).applyInPandas(visit, RESULT)

    no_floor = F.lit(float("-inf"))
    first = index.visits(queries.withColumn("floor", F.lit(float("inf")))).where("home").withColumn("floor", no_floor)
    at_home = materialize(meet(first), "home-results")
    kth = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    floors = queries.join(kth, "vec_id", "left").withColumn("floor", F.coalesce(F.col("kth").cast("double"), no_floor))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.unionByName(meet(index.visits(floors).where("NOT home"))).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
