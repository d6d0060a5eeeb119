"""Near-duplicate documents by a MinHash LSH forest.

Each tree of the forest is an order of all documents by a few of their MinHash
values. Neighbours with a long common prefix are candidates; how long it must
be depends on the region: where few documents share the first values they are
all compared, where many do the prefix is longer. Candidates whose signatures
are alike form groups, and inside a group full shingle sets decide every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.components import connected_components
from panelwise.llm.shingles import shingle_sets, signature
from panelwise.llm.storage import remove_folder
from panelwise.llm.windows import Columns, compare_groups, long_groups, lowest_linked
from panelwise.operators.joins import small_side
from panelwise.session import materialize, new_work_dir, ship_package


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, depths: tuple[int, int] = (3, 4),
                   crowd: int = 64, block: int = 1000, usual_bytes: int = 1 << 14, miss: float = 1e-6, seed: int = 0) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``,
    ``n_shingles`` (distinct ``width``-word shingles), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether that is its own).
    Documents without words, null texts included, link with nothing.

    The number of trees follows from ``miss``, the highest probability that a
    pair just similar enough shares no region of the longer depth. Equal sets
    are compared once. Groups of more than ``block`` documents are compared
    block by block in separate tasks; a text of more than ``usual_bytes`` takes
    the room of several, so the bytes of a block are bounded too. Only the result
    stays stored; signatures and regions are removed once it is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = new_work_dir(spark, "linking")
    trees = math.ceil(math.log(miss) / math.log1p(-(percent / 100) ** depths[1]))
    factors = np.random.default_rng(seed).integers(0, 1 << 63, trees * depths[1], dtype="u8") * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"], shingle_sets(batch["text"], width), strict=True):
                order = np.arange(1, len(found) + 1, dtype="u8") * np.uint64(2) + np.uint64(1)
                both = [int((f * order).sum(dtype="u8").astype("i8")) for f in (found, found >> np.uint64(7))]
                rows.append((doc_id, len(found), *both, signature(found, factors).tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest_0", "digest_1", "signature"])

    signed = materialize(docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, digest_0 long, digest_1 long, signature binary"), "signatures", scratch)
    same_set = ["digest_0", "digest_1", "n_shingles"]
    distinct = materialize(signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "distinct-sets", scratch)

    regions = _regions(distinct.select("first_id", "signature"), trees, depths, crowd, scratch)
    alike = percent / 100 - 5 * math.sqrt(percent / 100 * (1 - percent / 100) / len(factors))
    near = compare_groups(regions, ["tree", "region"], "first_id", 4 * block, _alike(alike), "a long, b long")
    groups = materialize(connected_components(near), "candidate-groups")

    texts = docs.select("doc_id", "text").join(groups.select(F.col("id").alias("doc_id"), F.col("component").alias("group")), "doc_id")
    room = F.greatest(F.lit(1.0), F.octet_length("text") / usual_bytes)
    links = compare_groups(texts, ["group"], "doc_id", block, _similar(width, percent), "a long, b long", room)
    linked = connected_components(links).withColumnRenamed("id", "first_id")
    firsts = distinct.drop("signature").join(linked, "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component"))
    found = materialize(signed.drop("signature").join(firsts, same_set, "left")
                        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
                        .withColumn("kept", F.col("doc_id") == F.col("component_id")), "linked-documents")
    remove_folder(spark, scratch)
    return found


def _regions(signed: DataFrame, trees: int, depths: tuple[int, int], crowd: int, scratch: str) -> DataFrame:
    """A row per document and tree with the ``region`` in which it is compared: the
    documents that share its first values, more of them where the region is crowded."""
    def prefix(depth: int):
        return F.xxhash64(F.substring("signature", F.col("tree") * (4 * depths[1]) + 1, F.lit(4 * depth)))

    rows = signed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("region", prefix(depths[0]))
    for depth in range(depths[0] + 1, depths[1] + 1):
        crowded = long_groups(rows.select("tree", "region"), ["tree", "region"], crowd)
        rows = rows.join(small_side(crowded), ["tree", "region"], "left").withColumn(
            "region", F.when(F.col("count").isNull(), F.col("region")).otherwise(prefix(depth))).drop("count")
    # Most regions hold one document; only those of several need the signatures.
    narrow = materialize(rows.select("first_id", "tree", "region"), "regions", scratch)
    shared = narrow.groupBy("tree", "region").count().where("count > 1").drop("count")
    return narrow.join(shared, ["tree", "region"]).join(signed, "first_id")


def _alike(share: float):
    """Link documents of a region whose signatures agree in at least ``share`` of the values."""
    def compare(region: Columns, side: np.ndarray | None) -> Columns:
        values = np.stack([np.frombuffer(s, "<u4") for s in region["signature"]])
        ids, left, right = region["first_id"], [], []
        for i, own in enumerate(values):
            j = np.flatnonzero((values == own).mean(axis=1) >= share)
            j = j[j != i] if side is None else j[side[j] != side[i]]
            left.append(np.full(len(j), i))
            right.append(j)
        linked, _, lowest = lowest_linked(np.concatenate(left), np.concatenate(right), len(ids))
        return {"a": ids[linked], "b": ids[lowest]}

    return compare


def _similar(width: int, percent: int):
    """Link documents of a group by the exact similarity of their shingle sets."""
    def compare(group: Columns, side: np.ndarray | None) -> Columns:
        sets = list(shingle_sets(group["text"], width))
        sizes = np.array([len(s) for s in sets])
        distinct, members = np.unique(np.concatenate(sets), return_inverse=True)
        begins = np.cumsum(sizes) - sizes
        ids, left, right, mine = group["doc_id"], [], [], np.zeros(len(distinct), np.uint8)
        for i, (a, n) in enumerate(zip(begins, sizes, strict=True)):
            mine[members[a:a + n]] = 1
            shared = np.add.reduceat(mine[members], begins, dtype="i8")
            mine[members[a:a + n]] = 0
            j = np.flatnonzero(100 * shared >= percent * (n + sizes - shared))
            j = j[j != i] if side is None else j[side[j] != side[i]]
            left.append(np.full(len(j), i))
            right.append(j)
        linked, _, lowest = lowest_linked(np.concatenate(left), np.concatenate(right), len(ids))
        return {"a": ids[linked], "b": ids[lowest]}

    return compare
