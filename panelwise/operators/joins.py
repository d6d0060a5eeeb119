"""Joins of the panel with side data.

* ``small_side``      broadcast a dimension table whose row count is known

Side tables whose size is only known once computed (id maps, code tables,
sets of known symbols) are joined plainly: with adaptive execution on,
Spark measures the finished stage and switches to a broadcast join only when
the measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
so the size is checked without an extra counting job.
* ``asof_join``       latest row of a side table dated on or before each panel row
* ``lookup_within``   exact lookup between tables that are partitioned by part of the keys
* ``dense_join``      exact (key, date) lookup with no carry-forward
* ``densify``         rectangular (asset x observed timestamp) metric table
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.session import shuffle_partitions

# Dimension tables (calendars, sid maps, code tables) are broadcast only
# below this many rows; above it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
               known_rows: int | None = None) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows.

    ``known_rows`` skips the count when the caller already knows the size
    (for example a calendar whose span was measured). Otherwise the rows are
    counted, which is one small job on a dimension table.
    """
    n = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              left_on: str, right_on: str, fields: Sequence[str],
              struct_name: str = "_asof") -> DataFrame:
    """Attach to each left row the whole right row with the greatest
    ``right_on <= left_on`` of the same keys (no expiry).

    The two sides are unioned, partitioned by ``keys`` and ordered by date
    with right rows first on equal dates, so the bound is inclusive. A
    running ``last(struct, ignorenulls)`` carries the latest right row; since
    the struct itself is never null, a null field is not filled from an
    older right row. One shuffle by keys, no range or cross join.
    ``right`` must hold at most one row per (keys, right_on).
    """
    keys = list(keys)
    lcols = left.columns
    payload = F.struct(*[F.col(f) for f in fields])
    l_side = left.select(
        *[F.col(c) for c in lcols],
        F.col(left_on).alias("_asof_date"),
        F.lit(1).alias("_asof_side"),
        F.lit(None).cast(payload_type(right, fields)).alias("_asof_payload"))
    r_side = right.select(
        *[F.col(k) for k in keys],
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in keys],
        F.col(right_on).alias("_asof_date"),
        F.lit(0).alias("_asof_side"),
        payload.alias("_asof_payload"))
    # As many partitions as the price panel has, so that the union needs no further shuffle.
    r_side = r_side.select(*l_side.columns).repartition(shuffle_partitions(left.sparkSession), *keys)
    both = l_side.unionByName(r_side)
    w = (Window.partitionBy(*keys).orderBy("_asof_date", "_asof_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = both.withColumn(struct_name, F.last("_asof_payload", ignorenulls=True).over(w))
    out = carried.where(F.col("_asof_side") == 1)
    return out.select(*[F.col(c) for c in lcols],
                      *[F.col(f"{struct_name}.{f}").alias(f) for f in fields])


def lookup_within(left: DataFrame, right: DataFrame, part: str, key: str, fields: Sequence[str]) -> DataFrame:
    """Attach ``fields`` of the right row with the same ``part`` and ``key`` (null if there is none).

    Both sides are partitioned by ``part`` alone and united, with right rows
    first, so the result keeps that partitioning: a left table that has it, and
    windows and sums per ``part`` afterwards, need no shuffle. A join would
    shuffle both by all keys. ``right`` must hold at most one row per keys.
    """
    n = shuffle_partitions(left.sparkSession)
    l_side = left.select("*", *[F.lit(None).cast(right.schema[f].dataType).alias(f"_{f}") for f in fields],
                         F.lit(1).alias("_side"))
    r_side = right.repartition(n, part).select(
        *[F.col(c) if c in (part, key) else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns],
        *[F.col(f).alias(f"_{f}") for f in fields], F.lit(0).alias("_side"))
    upto = Window.partitionBy(part, key).orderBy("_side").rowsBetween(Window.unboundedPreceding, 0)
    both = l_side.unionByName(r_side)
    found = both.select(*left.columns, "_side", *[F.first(f"_{f}").over(upto).alias(f) for f in fields])
    return found.where("_side = 1").drop("_side")


def payload_type(df: DataFrame, fields: Sequence[str]):
    """The struct type of ``fields`` of ``df`` (for typed null literals)."""
    from pyspark.sql.types import StructField, StructType
    return StructType([StructField(f, df.schema[f].dataType, True) for f in fields])


def dense_join(left: DataFrame, metrics: DataFrame, keys: Sequence[str],
               fields: Sequence[str]) -> DataFrame:
    """Exact lookup on ``keys``; an absent key gives null (no carry-forward)."""
    return left.join(metrics.select(*keys, *fields), on=list(keys), how="left")


def densify(metrics: DataFrame, assets: DataFrame, asset_col: str, ts_col: str,
            fields: Sequence[str]) -> DataFrame:
    """Add a null row for every asset absent at an observed timestamp.

    The observed timestamps are numbered densely (a calendar-sized global
    window), every asset explodes over that index range, and the metric rows
    are joined back. Existing rows are kept unchanged; timestamps never
    observed are not added.
    """
    stamps = metrics.select(ts_col).distinct()
    stamps = stamps.select(ts_col, (F.row_number().over(Window.orderBy(ts_col)) - 1).alias("_ts_idx"))
    n_stamps = stamps.count()
    grid = (assets.select(asset_col).distinct()
            .select(asset_col, F.explode(F.sequence(F.lit(0), F.lit(max(n_stamps - 1, 0)))).alias("_ts_idx")))
    if n_stamps == 0:
        grid = grid.where(F.lit(False))
    grid = grid.join(small_side(stamps, known_rows=n_stamps), "_ts_idx").drop("_ts_idx")
    return grid.join(metrics.select(asset_col, ts_col, *fields), [asset_col, ts_col], "left")
