"""Cross-sectional operators: across assets on each date.

Null values (and rows outside a mask) take no part and get null (or false
for a flag). Ranks and top/bottom flags need each date's assets sorted, so
they are window expressions partitioned by date. Sums and means only need
one number per date (or per date and group): those are computed with a
partial aggregate whose result is calendar-sized and broadcast back, so the
panel itself is not shuffled by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.joins import small_side


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rank(x, by: Sequence[str] = ("date",)) -> Column:
    """Ascending rank with ties given their average position, divided by
    the number of non-null values: a value in (0, 1]."""
    x = _c(x)
    by = list(by)
    ordered = Window.partitionBy(*by).orderBy(x.asc_nulls_last())
    # rows with an equal value: a range frame over the same order, so the
    # tie count needs no second sort
    ties = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    whole = Window.partitionBy(*by)
    avg_pos = F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return F.when(x.isNotNull(), avg_pos / F.count(x).over(whole))


def _masked(x: Column, mask) -> Column:
    return x if mask is None else F.when(_c(mask), x)


def top(x, n: int, by: Sequence[str] = ("date",), tie: str = "ticker", mask=None) -> Column:
    """True for the ``n`` largest non-null values per date (within ``mask``);
    ties go to the smaller ``tie`` value."""
    v = _masked(_c(x), mask)
    w = Window.partitionBy(*by).orderBy(v.desc_nulls_last(), F.col(tie).asc())
    return F.coalesce(v.isNotNull() & (F.row_number().over(w) <= n), F.lit(False))


def bottom(x, n: int, by: Sequence[str] = ("date",), tie: str = "ticker", mask=None) -> Column:
    """True for the ``n`` smallest non-null values per date (within ``mask``)."""
    v = _masked(_c(x), mask)
    w = Window.partitionBy(*by).orderBy(v.asc_nulls_last(), F.col(tie).asc())
    return F.coalesce(v.isNotNull() & (F.row_number().over(w) <= n), F.lit(False))


def top_bottom(df: DataFrame, x, n: int, top_out: str, bottom_out: str, by: Sequence[str] = ("date",),
               tie: str = "ticker", mask=None) -> DataFrame:
    """Add ``top(x, n)`` and ``bottom(x, n)`` flags from one sort per date.

    Rows are sorted once by ``(x nulls first, tie)``. The bottom position is
    the row number less the nulls before it. The top position is the number
    of rows after the value's group of equal values plus the position inside
    that group (so ties still go to the smaller ``tie``). The counts per date
    and per value need no further sort: the rows are already in that order.
    """
    by = list(by)
    v = _masked(_c(x), mask)
    ordered = Window.partitionBy(*by).orderBy(F.col("_tb_v").asc_nulls_first(), F.col(tie).asc())
    d = df.withColumn("_tb_v", v)
    d = d.withColumn("_tb_pos", F.row_number().over(ordered))
    whole = Window.partitionBy(*by)
    # rows with an equal value: a range frame on the value alone, which the
    # rows' existing order satisfies
    same = (Window.partitionBy(*by).orderBy(F.col("_tb_v").asc_nulls_first())
            .rangeBetween(Window.currentRow, Window.currentRow))
    rows = F.count(F.lit(1)).over(whole)
    nulls = rows - F.count("_tb_v").over(whole)
    last_equal = F.max("_tb_pos").over(same)
    first_equal = last_equal - F.count(F.lit(1)).over(same) + 1
    top_pos = (rows - last_equal) + (F.col("_tb_pos") - first_equal + 1)
    bottom_pos = F.col("_tb_pos") - nulls
    has = F.col("_tb_v").isNotNull()
    d = d.select("*", F.coalesce(has & (top_pos <= n), F.lit(False)).alias(top_out),
                 F.coalesce(has & (bottom_pos <= n), F.lit(False)).alias(bottom_out))
    return d.drop("_tb_v", "_tb_pos")


def keep_extreme(df: DataFrame, x: str, n: int, by: Sequence[str] = ("date",), tie: str = "ticker",
                 largest: bool = True, place: str | None = None) -> DataFrame:
    """The rows with the ``n`` largest (or smallest) non-null values per date.

    Where few rows of a date are wanted, this beats flags on all of them: the
    filter on the position lets Spark drop the others inside each task, before
    the shuffle by date. ``place`` names a column for the position, from 1.
    """
    order = F.col(x).desc() if largest else F.col(x).asc()
    w = Window.partitionBy(*by).orderBy(order, F.col(tie).asc())
    kept = df.where(F.col(x).isNotNull()).withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= n)
    return kept.withColumnRenamed("_place", place) if place else kept.drop("_place")


def mask(x, flt) -> Column:
    """Limit a signal to a universe on each date (null outside it)."""
    return F.when(_c(flt), _c(x))


def screen(df: DataFrame, *filters) -> DataFrame:
    """Keep the rows where any of the filters holds (applied last)."""
    cond = F.lit(False)
    for f in filters:
        cond = cond | F.coalesce(_c(f), F.lit(False))
    return df.where(cond)


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                       max_groups: int | None = None) -> DataFrame:
    """Aggregate per ``keys`` and join the result back to every row.

    With ``max_groups`` (a proven bound such as the number of sessions times
    the number of groups), the small aggregate is broadcast when the bound
    allows and the big side is never shuffled; otherwise it is counted first.
    """
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(small_side(stats, known_rows=max_groups), list(keys), "left")


def scale(df: DataFrame, x: str, out: str, a: float = 1.0, by: Sequence[str] = ("date",),
          max_groups: int | None = None) -> DataFrame:
    """``a * x / sum(abs(x))`` per date; null for null x and on a date whose sum is 0."""
    j = attach_group_stats(df, by, [F.sum(F.abs(F.col(x))).alias("_abs_sum")], max_groups)
    val = F.when(F.col("_abs_sum") != 0, F.try_divide(F.lit(a) * F.col(x), F.col("_abs_sum")))
    return j.withColumn(out, val).drop("_abs_sum")


def indneutralize(df: DataFrame, x: str, group: str, out: str, by: Sequence[str] = ("date",),
                  max_groups: int | None = None) -> DataFrame:
    """``x`` minus the mean of non-null ``x`` of its (date, group); a null
    group is a group of its own only if coded (code -1 is a group)."""
    keys = [*by, group]
    j = attach_group_stats(df, keys, [F.avg(F.col(x)).alias("_grp_mean")], max_groups)
    return j.withColumn(out, F.col(x) - F.col("_grp_mean")).drop("_grp_mean")
