"""Comparison of all rows that share a key, whatever the size of the group.

Groups of usual size are compared in one task each. A longer one is cut into
blocks, and every two blocks meet in a tile, so no task holds more than two
blocks. Partitions are sorted by group and read as a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.operators.joins import small_side
from panelwise.session import materialize

#: The columns of some rows.
Columns = dict[str, np.ndarray]


def long_groups(rows: DataFrame, key: Sequence[str], most: int, load: Column | None = None) -> DataFrame:
    """The groups of more than ``most`` rows, with their ``count``; stored, as few are.

    With ``load``, a row counts as that many.
    """
    count = F.sum(F.lit(1) if load is None else load).alias("count")
    return materialize(rows.groupBy(*key).agg(count).where(F.col("count") > most), "long-groups")


def compare_groups(rows: DataFrame, key: Sequence[str], row_id: str, block: int,
                   compare: Callable[[Columns, np.ndarray | None], Columns], schema: str,
                   load: Column | None = None) -> DataFrame:
    """Call ``compare(group, side)`` for every group of two rows or more and union what it returns.

    ``side`` is null when all pairs of the rows are to be compared; otherwise it
    tells the two blocks of a tile apart and only pairs across them are.
    ``row_id`` is an integer that no two rows of a group share. With ``load``, a
    row takes the room of that many, so blocks of large rows hold fewer.
    """
    key = list(key)
    long = long_groups(rows, key, block, load).withColumn("blocks", F.ceil(F.col("count") / block).cast("int")).drop("count")
    tiled = (rows.join(small_side(long), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own_block", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("tile_a", F.least("own_block", "other")).withColumn("tile_b", F.greatest("own_block", "other"))
             .drop("blocks", "other"))
    by = [*key, "tile_a", "tile_b"]

    def one(group: Columns) -> list[Columns]:
        if len(group[row_id]) < 2:
            return []
        across = group["tile_a"][0] != group["tile_b"][0]
        return [compare(group, group["own_block"] if across else None)]

    def joined(parts: list[Columns]) -> Columns:
        return parts[0] if len(parts) == 1 else {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[Columns] = []
        last = None
        for batch in batches:
            columns = {c: batch[c].to_numpy() for c in batch.columns}
            values, found = np.stack([columns[c].astype("i8") for c in by], axis=1), []
            if waiting and (last != values[0]).any():
                found += one(joined(waiting))
                waiting = []
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
                if waiting or b - a > 1:
                    found += one(joined([*waiting, {c: v[a:b] for c, v in columns.items()}]))
                    waiting = []
            waiting.append({c: v[cuts[-2]:] for c, v in columns.items()})
            last = values[-1]
            if found:
                yield pd.DataFrame(joined(found))
        if waiting and (found := one(joined(waiting))):
            yield pd.DataFrame(found[0])

    return tiled.repartition(*by).sortWithinPartitions(*by).mapInPandas(run, schema)


def lowest_linked(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For links (given both ways, sorted by ``left``) among ``n`` rows: the linked rows, where
    the links of each begin, and the first row that each reaches."""
    linked, starts = np.unique(left, return_index=True)
    lowest = np.arange(n)
    while len(linked):
        least = np.minimum(lowest[linked], np.minimum.reduceat(lowest[right], starts))
        if (least == lowest[linked]).all():
            break
        lowest[linked] = least
    return linked, starts, lowest[linked]
