"""Time-series operators over each asset's history.

Every operator returns a ``Column`` evaluated over a window partitioned by
asset and ordered by date, so several of them in one ``select`` share one
shuffle and one sort. ``d`` counts rows (sessions of the panel). A window
includes the current row and, unless stated otherwise, yields null unless it
holds ``d`` non-null values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    """Partition and order columns of a time-series window."""

    by: tuple[str, ...] = ("ticker",)
    order: str = "date"

    def spec(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(self.order)

    def trailing(self, d: int) -> WindowSpec:
        """The row and the ``d - 1`` rows before it."""
        return self.spec().rowsBetween(-(d - 1), 0)

    def upto(self) -> WindowSpec:
        return self.spec().rowsBetween(Window.unboundedPreceding, 0)


PANEL = Axis()


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _full(x: Column, d: int, axis: Axis) -> Column:
    return F.count(x).over(axis.trailing(d)) == F.lit(d)


def delay(x, d: int, axis: Axis = PANEL) -> Column:
    """The value ``d`` rows back (null if none)."""
    return F.lag(_c(x), d).over(axis.spec())


def delta(x, d: int, axis: Axis = PANEL) -> Column:
    """``x - delay(x, d)``."""
    return _c(x) - delay(x, d, axis)


def ts_min(x, d: int, axis: Axis = PANEL) -> Column:
    x = _c(x)
    return F.when(_full(x, d, axis), F.min(x).over(axis.trailing(d)))


def ts_max(x, d: int, axis: Axis = PANEL) -> Column:
    x = _c(x)
    return F.when(_full(x, d, axis), F.max(x).over(axis.trailing(d)))


def _window_values(x: Column, d: int, axis: Axis) -> Column:
    # collect_list keeps frame order (oldest first) and drops nulls; the
    # callers only use it when all d values are present.
    return F.collect_list(x).over(axis.trailing(d))


def ts_argmin(x, d: int, axis: Axis = PANEL) -> Column:
    """Position of the window minimum, 1 = oldest ... d = today; earliest tie wins."""
    x = _c(x)
    w = _window_values(x, d, axis)
    return F.when(_full(x, d, axis), F.array_position(w, F.array_min(w)).cast("int"))


def ts_argmax(x, d: int, axis: Axis = PANEL) -> Column:
    """Position of the window maximum, 1 = oldest ... d = today; earliest tie wins."""
    x = _c(x)
    w = _window_values(x, d, axis)
    return F.when(_full(x, d, axis), F.array_position(w, F.array_max(w)).cast("int"))


def decay_linear(x, d: int, axis: Axis = PANEL) -> Column:
    """Weighted mean with weight d for today down to 1 for the oldest."""
    x = _c(x)
    w = _window_values(x, d, axis)
    weighted = F.aggregate(F.transform(w, lambda v, i: v * (i + 1)), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(_full(x, d, axis), weighted / F.lit(d * (d + 1) / 2.0))


def ts_rank(x, d: int, axis: Axis = PANEL) -> Column:
    """Rank of today's value in its window (average of tied positions) / d."""
    x = _c(x)
    w = _window_values(x, d, axis)
    below = F.size(F.filter(w, lambda v: v < x))
    ties = F.size(F.filter(w, lambda v: v == x))
    return F.when(_full(x, d, axis), (below + (ties + 1) / 2.0) / F.lit(float(d)))


def ts_sum(x, d: int, axis: Axis = PANEL) -> Column:
    x = _c(x)
    return F.when(_full(x, d, axis), F.sum(x).over(axis.trailing(d)))


def ts_product(x, d: int, axis: Axis = PANEL) -> Column:
    """Rolling product; negative factors keep their sign."""
    x = _c(x)
    return F.when(_full(x, d, axis), F.product(x).over(axis.trailing(d)))


def stddev(x, d: int, ddof: int = 0, axis: Axis = PANEL) -> Column:
    """Rolling standard deviation, population (ddof=0) by default."""
    x = _c(x)
    agg = F.stddev_pop(x) if ddof == 0 else F.stddev_samp(x)
    return F.when(_full(x, d, axis), agg.over(axis.trailing(d)))


def session_window(d: int, axis: Axis, idx_col: str = "session_idx") -> WindowSpec:
    """The ``d`` sessions ending at the row, by session index: sessions where
    the asset has no row are simply absent from the frame."""
    return Window.partitionBy(*axis.by).orderBy(idx_col).rangeBetween(-(d - 1), 0)


def covariance(x, y, d: int, axis: Axis = PANEL, idx_col: str = "session_idx") -> Column:
    """Population covariance over the sessions of the window where both
    values exist; null when more than ``floor(d / 4)`` sessions lack a pair."""
    x, y = _c(x), _c(y)
    w = session_window(d, axis, idx_col)
    pairs = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1))).over(w)
    return F.when(F.lit(d) - pairs <= F.lit(d // 4), F.covar_pop(x, y).over(w))


def correlation(x, y, d: int, y_sd: Column | None = None, axis: Axis = PANEL,
                idx_col: str = "session_idx") -> Column:
    """Gap-tolerant correlation: ``covariance / (sd(x) * sd(y))`` with each
    population deviation over its own non-null window values, so with gaps
    it may exceed 1. ``y_sd`` overrides the deviation of ``y`` (for a market
    series measured on every session of the window)."""
    x, y = _c(x), _c(y)
    w = session_window(d, axis, idx_col)
    sd_y = y_sd if y_sd is not None else F.stddev_pop(y).over(w)
    denom = F.stddev_pop(x).over(w) * sd_y
    cov = covariance(x, y, d, axis, idx_col)
    return F.when(denom != 0, F.try_divide(cov, denom))
