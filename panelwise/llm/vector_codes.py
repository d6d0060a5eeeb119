"""Vectors compressed to a few bytes by one codebook per part, fitted on all vectors.

Fitting alternates between assigning every part to its nearest entry and moving
each entry to the mean of its parts. A part remembers its entry and the exact
distance to it: while that entry stays where it is, only entries that moved can
be nearer, so only they are compared. Parts whose own entry moved compare all.
Each assignment is stored, and tasks hand on only their sums per entry.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.storage import remove_folder
from panelwise.llm.vectors import is_finite, matrix
from panelwise.session import new_work_dir, ship_package

#: Vectors whose distances to all entries are held at once.
ROWS = 4096


@dataclass(frozen=True)
class Compressed:
    """``rows`` with ``vec_id``, ``label``, ``codes`` (a byte per part) and ``distances``
    (squared, per part), and the ``codebooks`` by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index."""
    distances = (entries ** 2).sum(axis=1) - 2 * parts @ entries.T + (parts ** 2).sum(axis=1, keepdims=True)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after those in ``moved`` changed, from the codes and distances before."""
    codes, distances = codes.copy(), distances.copy()
    lost, active = moved[codes], np.flatnonzero(moved)
    if lost.any():
        codes[lost], distances[lost] = nearest_entries(parts[lost], entries)
    if len(active) and not lost.all():
        stay = np.flatnonzero(~lost)
        rival, away = nearest_entries(parts[stay], entries[active])
        rival = active[rival]
        better = (away < distances[stay]) | (away == distances[stay]) & (rival < codes[stay])
        codes[stay[better]], distances[stay[better]] = rival[better], away[better]
    return codes, distances


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Compressed:
    """Fit a codebook for each of ``parts`` equal pieces of the vectors and encode all of them.

    Components become ``floor(scale * x)``. The codebooks start from the
    ``entries`` (256 at most) smallest ``vec_id``; each round assigns all parts
    and moves every entry to the floor of its parts' mean, or leaves it where it
    has none; then all are assigned once more. Distances are exact while they
    stay below 2^53.

    Vectors that are null, empty or not finite are left out. Rows may repeat:
    each counts in the means, and an id given with several vectors starts an
    entry from the smallest. A vector of another length than that of the
    smallest id has null ``codes`` and ``distances``. Where the length is not a
    multiple of ``parts``, zeros follow its last component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(is_finite("embedding")).select("vec_id", "label", "embedding")
    first_ids = [r[0] for r in usable.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()]
    first = sorted(usable.where(F.col("vec_id").isin(first_ids)).groupBy("vec_id").agg(F.min("embedding")).collect()) if first_ids else []
    length = len(first[0][1]) if first else 0

    def cut(embeddings: list) -> np.ndarray:
        whole = np.floor(matrix(embeddings) * scale)
        return np.pad(whole, ((0, 0), (0, -length % parts))).reshape(len(whole), parts, -1).transpose(1, 0, 2)

    codebooks = cut([v for _, v in first if len(v) == length]) if first else np.zeros((parts, 0, 0))
    moved = np.ones(codebooks.shape[:2], bool)
    same_length = F.size("embedding") == length
    rows = usable.where(same_length).withColumn("codes", F.lit(b"\0" * parts)).withColumn(
        "distances", F.array_repeat(F.lit(0).cast("long"), parts))
    folder = None
    for turn in range(rounds + 1):
        written = new_work_dir(spark, "vector-codes")
        _assigned(rows, cut, codebooks, moved).write.parquet(written)
        rows = spark.read.parquet(written)
        if folder:
            remove_folder(spark, folder)
        folder = written
        if turn < rounds:
            means = _means(rows, cut, codebooks)
            moved, codebooks = (means != codebooks).any(axis=2), means
    others = usable.where(~same_length).select(
        "vec_id", "label", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("array<long>").alias("distances"))
    return Compressed(rows.drop("embedding").unionByName(others), codebooks.astype("i8"))


def _assigned(rows: DataFrame, cut, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    def assign(embeddings: pd.Series, codes: pd.Series, distances: pd.Series) -> pd.DataFrame:
        done = []
        for at in range(0, len(embeddings), ROWS):
            some = slice(at, at + ROWS)
            before = np.frombuffer(b"".join(codes[some]), "u1").reshape(-1, len(codebooks))
            away = matrix(distances[some])
            done.append([np.stack(x, axis=1) for x in zip(*(
                reassign(part, codebooks[k], moved[k], before[:, k].astype("i8"), away[:, k])
                for k, part in enumerate(cut(embeddings[some]))), strict=True)])
        return pd.DataFrame({"codes": [row.astype("u1").tobytes() for new, _ in done for row in new],
                             "distances": [row.astype("i8") for _, away in done for row in away]})

    new = F.pandas_udf(assign, "codes binary, distances array<long>")("embedding", "codes", "distances")
    return rows.select("vec_id", "label", "embedding", new.alias("_new")).select("vec_id", "label", "embedding", "_new.*")


def _means(rows: DataFrame, cut, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's new place: the floor of the mean of the parts assigned to it."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches):
        counts, sums = np.zeros((n_parts, n_entries), "i8"), np.zeros((n_parts, n_entries, width), "i8")
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["codes"]), "u1").reshape(-1, n_parts)
            for k, part in enumerate(cut(batch["embedding"]).astype("i8")):
                order = np.argsort(codes[:, k], kind="stable")
                used, begins = np.unique(codes[order, k], return_index=True)
                counts[k] += np.bincount(codes[:, k], minlength=n_entries)
                sums[k, used] += np.add.reduceat(part[order], begins)
        k, entry = np.nonzero(counts)
        if len(k):
            yield pd.DataFrame({"part": k, "entry": entry, "n": counts[k, entry], "sums": list(sums[k, entry])})

    partial = rows.select("embedding", "codes").mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    means = codebooks.copy()
    for part, entry, n, sums in totals.collect():
        means[part, entry] = np.array(sums) // n
    return means
