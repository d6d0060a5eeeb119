"""Put each asset's rows on the session grid.

Rows must already be one per (asset, session) and carry ``session_idx``.
Instead of building the full asset x session grid and joining it to the
data, each row is exploded over the sessions up to the asset's next row:
one window pass per asset, no grid join. Gaps either repeat the latest
known values (``align_ffill``) or stay null (``align_null``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.calendar import Calendar


def align_ffill(df: DataFrame, key: Sequence[str], fields: Sequence[str], calendar: Calendar,
                idx_col: str = "session_idx", date_col: str = "date", extend_to: int | None = None) -> DataFrame:
    """One row per session from the asset's first to last row; every field
    that is null or missing takes the asset's latest earlier non-null value
    of that field (volume too). Fields before any value stay null.

    ``extend_to`` carries the last row forward up to that session index."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(idx_col)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = df.select(
        *key, idx_col,
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in fields],
        F.lead(idx_col).over(w).alias("_next_idx"))
    last = F.col(idx_col) if extend_to is None else F.greatest(F.col(idx_col), F.lit(extend_to))
    grid = filled.select(
        *key,
        F.explode(F.sequence(F.col(idx_col), F.coalesce(F.col("_next_idx") - 1, last))).alias(idx_col),
        *fields)
    return calendar.attach_date(grid, idx_col, out=date_col)


def align_null(df: DataFrame, key: Sequence[str], fields: Sequence[str], calendar: Calendar | None = None,
               idx_col: str = "session_idx", date_col: str = "date") -> DataFrame:
    """One row per session from the asset's first to last row; sessions with
    no row get null fields. With ``calendar=None`` the index is a day number
    and ``date_col`` is rebuilt from it as days since 1970-01-01."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(idx_col)
    nxt = df.select(*key, idx_col, *fields, F.lead(idx_col).over(w).alias("_next_idx"))
    grid = nxt.select(
        *key, *fields,
        F.posexplode(F.sequence(F.col(idx_col), F.coalesce(F.col("_next_idx") - 1, F.col(idx_col))))
        .alias("_pos", "_gidx"))
    grid = grid.select(*key, F.col("_gidx").alias(idx_col),
                       *[F.when(F.col("_pos") == 0, F.col(c)).alias(c) for c in fields])
    if calendar is None:
        return grid.withColumn(date_col, F.date_from_unix_date(F.col(idx_col).cast("int")))
    return calendar.attach_date(grid, idx_col, out=date_col)
