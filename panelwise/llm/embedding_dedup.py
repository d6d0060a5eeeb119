"""Near-duplicate vectors by sorted projection passes.

Each pass orders the vectors lexicographically by concatenated random hashes
(the signs of random projections) and compares neighbours whose keys agree in
the first bits, so a window stays short however many vectors there are. A pass
counts a pair only if no earlier pass had both in one window; pairs are never
written out, only each vector's number of links and one edge towards the
smallest vector it is linked with in the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.components import connected_components
from panelwise.llm.vectors import is_finite, matrix
from panelwise.llm.windows import Columns, compare_groups, lowest_linked
from panelwise.session import materialize, new_work_dir, ship_package


def plan_passes(n: int, threshold: float, window: int, miss: float) -> tuple[int, int]:
    """Leading bits that neighbours share, and passes after which a pair at the
    threshold is missed with probability ``miss`` at most."""
    bits = max(0, math.ceil(math.log2(max(n, 1) / window)))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if meet == 1 else math.ceil(math.log(miss) / math.log1p(-meet))


def link_vectors(vectors: DataFrame, threshold: float = 0.98, window: int = 512, block: int = 2048,
                 miss: float = 1e-9, passes_at_once: int = 4, seed: int = 0) -> DataFrame:
    """Link vectors of one ``label`` whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Of several rows with
    one ``vec_id`` the one with the greatest vector counts. Returns per id
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that is its own). A row whose
    label is null, or whose vector is null, empty, zero or not finite, links
    with nothing; vectors of different lengths do not link.

    Equal vectors are compared once. A window longer than ``block`` is cut into
    blocks that are compared two by two in tasks of their own: each of its
    links counts, so that work grows with the square of a dense region.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    # Copies collapse before the shuffle by id.
    rows = vectors.groupBy("vec_id").agg(F.max(F.struct("embedding", "label")).alias("row")).select("vec_id", "row.*")
    usable = rows.where(F.col("label").isNotNull() & is_finite("embedding")).where(
        F.exists("embedding", lambda x: x != 0))
    digest = [F.xxhash64(F.lit(k), "label", "embedding").alias(f"digest_{k}") for k in range(2)]
    keyed = usable.select("vec_id", "label", "embedding", *digest)
    distinct = keyed.groupBy("digest_0", "digest_1").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    distinct = materialize(distinct, "distinct-vectors")
    bits, passes = plan_passes(distinct.count(), threshold, window, miss)

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby(batch["embedding"].map(len)):
                planes = np.random.default_rng(seed + dim).standard_normal((dim, passes * bits))
                sides = (matrix(part["embedding"]) @ planes > 0).reshape(len(part), passes, bits)
                yield part.assign(dim=dim, keys=list(sides @ (1 << np.arange(bits, dtype="i8"))[::-1]))

    keys = materialize(distinct.select("first_id", "copies", "label", "embedding").mapInPandas(
        add_keys, "first_id long, copies long, label int, embedding array<float>, dim int, keys array<long>"), "vector-keys")
    found = new_work_dir(spark, "vector-links")
    for at in range(0, passes, passes_at_once):
        some = F.array(*[F.lit(p) for p in range(at, min(passes, at + passes_at_once))])
        rows_by_key = keys.withColumn("pass", F.explode(some)).withColumn("key", F.element_at("keys", F.col("pass") + 1))
        compare_groups(rows_by_key, ["pass", "label", "dim", "key"], "first_id", block, _comparison(threshold),
                       "first_id long, links long, a long").write.mode("append").parquet(found)
    found = spark.read.parquet(found)

    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", F.col("first_id").alias("b")))
    groups = (distinct.select("digest_0", "digest_1", "first_id", "copies").join(links, "first_id", "left")
              .join(components.withColumnRenamed("id", "first_id"), "first_id", "left"))
    linked = keyed.drop("label", "embedding").join(groups, ["digest_0", "digest_1"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _comparison(threshold: float):
    def compare(window: Columns, side: np.ndarray | None) -> Columns:
        unit = matrix(window["embedding"])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        earlier = np.stack(window["keys"])[:, :window["pass"][0]]
        left, right = [], []
        for at in range(0, len(unit), 256):
            i, j = np.nonzero(unit[at:at + 256] @ unit.T >= threshold)
            i += at
            new = i != j if side is None else side[i] != side[j]
            i, j = i[new], j[new]
            new = ~(earlier[i] == earlier[j]).any(axis=1)
            left.append(i[new])
            right.append(j[new])
        left, right = np.concatenate(left), np.concatenate(right)
        linked, starts, lowest = lowest_linked(left, right, len(unit))
        links = np.add.reduceat(window["copies"][right], starts) if len(starts) else starts
        return {"first_id": window["first_id"][linked], "links": links, "a": window["first_id"][lowest]}

    return compare
