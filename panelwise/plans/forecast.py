"""Forecasts of a backtest run's volatility from what it holds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.joins import lookup_within, small_side
from panelwise.plans.common import TableSet
from panelwise.plans.market import equity_returns_frame
from panelwise.plans.risk import (STYLES, by_session, held_positions, held_tickers, rolling_loadings_wide,
                                  style_returns_frame)
from panelwise.session import materialize

SESSIONS_A_YEAR = 252


def covariance(a: str, b: str) -> Column:
    """The column of ``trailing_covariances`` for a pair of names in any order."""
    return F.col("covariances")["_".join(sorted((a, b)))]


def trailing_covariances(rows: DataFrame, keys: Sequence[str], names: Sequence[str], lookback: int) -> DataFrame:
    """Sample covariances of the columns ``names`` over the ``lookback`` sessions before each row.

    ``rows`` has one row per key and ``session_idx``, without gaps. Rows with a
    null in any of the columns do not count. Returns the keys, ``session_idx``,
    ``n`` (rows that count) and the struct ``covariances``, null entries below
    two rows. They follow from differences of running sums, so a long window
    costs no more than a short one.
    """
    pairs = {"_".join(sorted(pair)): pair for pair in combinations_with_replacement(names, 2)}
    terms = {"n": F.lit(1.0), **{f"sum_{a}": F.col(a) for a in names},
             **{f"sum_{name}": F.col(a) * F.col(b) for name, (a, b) in pairs.items()}}
    counts = reduce(and_, (F.col(a).isNotNull() for a in names))
    order = Window.partitionBy(*keys).orderBy("session_idx")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = rows.select(*keys, "session_idx", *[
        F.coalesce(F.sum(F.when(counts, term).otherwise(0.0)).over(before), F.lit(0.0)).alias(name) for name, term in terms.items()])
    inside = running.select(*keys, "session_idx", *[
        (F.col(name) - F.lag(name, lookback, 0.0).over(order)).alias(name) for name in terms])
    n = F.col("n")
    return inside.select(*keys, "session_idx", "n", F.struct(*[
        F.when(n >= 2, (F.col(f"sum_{name}") - F.col(f"sum_{a}") * F.col(f"sum_{b}") / n) / (n - 1)).alias(name)
        for name, (a, b) in pairs.items()]).alias("covariances"))


def variance_parts(weights: dict[str, Column]) -> dict[str, Column]:
    """What each name adds to the variance of the weighted sum of all."""
    return {a: x * reduce(add, (y * covariance(a, b) for b, y in weights.items())) for a, x in weights.items()}


def specific_variances(t: TableSet, loadings: DataFrame, styles: DataFrame, lookback: int) -> DataFrame:
    """Per held symbol and session: its loadings (0 if missing) and the variance that they leave unexplained."""
    returns = equity_returns_frame(t, held_tickers(t)).join(small_side(styles, known_rows=t.n_sessions), "date", "left")
    past = t.calendar.attach_date(trailing_covariances(returns, ["ticker"], ["ret", *STYLES], lookback), "session_idx")
    # The covariances are wide and stay in the panel's partitions; the loadings come to them.
    both = lookup_within(past, loadings, "ticker", "date", STYLES).fillna(0.0, subset=list(STYLES))
    rest = variance_parts({"ret": F.lit(1.0), **{s: -F.col(s) for s in STYLES}})
    return both.select(F.col("ticker").alias("symbol"), "date", *STYLES,
                       F.greatest(reduce(add, rest.values()), F.lit(0.0)).alias("unexplained"))


def run_risk_forecast(spark: SparkSession, tables_dir: str, lookback: int = 503) -> DataFrame:
    """Each backtest run's expected yearly volatility per session, from its holdings of that session.

    Style exposures and the covariances of style returns over the ``lookback``
    sessions before give ``style_vol``; what styles leave unexplained of each
    holding's returns, taken as independent, gives ``specific_vol``; ``total_vol``
    holds both. The columns named after styles are their shares of the total
    variance. All are null before two sessions with style returns, and the
    shares also when nothing varies. Runs without exposure have no row.
    """
    t = TableSet(spark, tables_dir)
    styles = materialize(style_returns_frame(t, n=None), "style-returns")
    positions = held_positions(t)
    loadings = rolling_loadings_wide(t, wanted=positions.select(F.col("symbol").alias("ticker"), "date"), styles=styles)
    held = by_session(positions).groupBy("run_id", "date", "symbol").agg(
        F.sum("value").alias("value"), F.sum(F.abs("value")).alias("size"))
    held = lookup_within(held, specific_variances(t, loadings, styles, lookback), "date", "symbol", [*STYLES, "unexplained"])
    value = F.col("value")
    runs = held.groupBy("run_id", "date").agg(
        F.sum("size").alias("gross"), F.sum(value * value * F.coalesce("unexplained", F.lit(0.0))).alias("rest"),
        *[F.sum(value * F.coalesce(s, F.lit(0.0))).alias(s) for s in STYLES]).where("gross > 0")

    days = t.calendar.sessions.select("date", "session_idx").join(styles, "date", "left")
    past = trailing_covariances(days, [], STYLES, lookback)
    runs = t.calendar.attach_idx(runs).join(small_side(past, known_rows=t.n_sessions), "session_idx")
    parts = variance_parts({s: F.col(s) / F.col("gross") for s in STYLES})
    runs = runs.select("run_id", "date", *[part.alias(s) for s, part in parts.items()],
                       F.when(F.col("n") >= 2, F.col("rest") / F.col("gross") / F.col("gross")).alias("specific"))
    runs = runs.withColumn("common", F.greatest(reduce(add, map(F.col, STYLES)), F.col("specific") * 0))
    total = F.col("common") + F.col("specific")
    return runs.select(
        "run_id", "date", *[F.sqrt(SESSIONS_A_YEAR * variance).alias(name) for name, variance in (
            ("total_vol", total), ("style_vol", F.col("common")), ("specific_vol", F.col("specific")))],
        *[F.when(total > 0, F.col(s) / total).alias(s) for s in STYLES])
