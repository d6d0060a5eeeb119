"""Research jobs on the filled price panel: whole formulas, what signals earn and
forecast, screens, co-movement, and the report on a price delivery.

Each job reads a folder of tables and returns a lazy DataFrame; the delivery
report also stores the accepted and the quarantined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions import cross_section as cs
from panelwise.functions import time_series as ts
from panelwise.functions.factors import adv, inverse_volatility, liquid_universe, momentum, returns, rsi
from panelwise.functions.udf import custom_multi_factor
from panelwise.operators.cleaning import abnormal_returns
from panelwise.plans.common import TableSet
from panelwise.plans.risk import LEG_FACTORS, STYLES, Signal, long_short_returns, style_fit, style_inputs, style_returns_frame
from panelwise.plans.signals import ARQ_CTE, RSI_CTE, cap_frame
from panelwise.session import materialize, new_work_dir, ship_package, shuffle_partitions
from panelwise.sources.fundamentals import point_in_time
from panelwise.sources.listings import listing_static_codes
from panelwise.sources.sep import BAR_FIELDS, REVISION_ORDER, SEP_PANEL_SQL

FORMULAS = ("f_corr", "f_trend", "f_drift", "f_revert")


# ---------------------------------------------------------------- formulas
def formula_frame(t: TableSet) -> DataFrame:
    """The panel with ``ret`` and the four formulas of ``formula_signals``."""
    p = adv(returns(t.panel(), "ret"), "adv20")
    p = p.withColumns({"_d7": ts.delta("close", 7), "_decay": ts.decay_linear("ret", 10), "_sd": ts.stddev("ret", 10),
                       "_change": -F.try_divide(ts.delta("close", 5), ts.delay("close", 5))})
    p = p.withColumn("_turn", ts.ts_rank(F.abs("_d7"), 60))
    p = p.withColumn("_drift", F.try_divide("_decay", "_sd"))
    p = p.withColumns({"_busy": cs.rank("volume"), "f_drift": cs.rank("_drift")})
    active = F.col("adv20") < F.col("close") * F.col("volume")
    p = p.withColumns({
        "f_corr": -ts.correlation("ret", "_busy", 10),
        "f_trend": F.when(active, -F.col("_turn") * F.signum("_d7")).when(~active, F.lit(-1.0))})
    codes = listing_static_codes(t.table("ticker_listing"), t.table("sep_prices")).select("ticker", "sector")
    p = p.join(codes, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit(-1)))
    p = cs.indneutralize(p, "_change", "sector", "_neutral", max_groups=t.n_sessions * 12)
    p = cs.scale(p, "_neutral", "f_revert", max_groups=t.n_sessions)
    return p.select("ticker", "date", "ret", *FORMULAS)


def formula_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four whole formulas that nest operators over time, across assets and by condition.

    ``f_corr``: how returns move against the rank of volume. ``f_trend``: the sign of
    the week's move against its size, on busy days. ``f_drift``: recent returns over
    their deviation. ``f_revert``: the week's move reversed, within the sector.
    """
    return formula_frame(TableSet(spark, tables_dir)).select("ticker", "date", *FORMULAS)


def signal_risk(signals: DataFrame, columns: Sequence[str], styles: DataFrame, n: int = 3) -> DataFrame:
    """What each signal earns long-short, and its exposures to the style returns.

    ``signals`` has ticker, date, ret and the named ``columns``. Dates with fewer
    than ``2 n`` values are left out. One row per column, also without dates.
    """
    long = signals.unpivot(["ticker", "date", "ret"], list(columns), "signal", "s").where("s IS NOT NULL")
    wide_enough = long.groupBy("signal", "date").count().where(F.col("count") >= 2 * n).drop("count")
    rets = materialize(long_short_returns(long, "s", n, ["signal", "date"]).join(wide_enough, ["signal", "date"]), "signal-returns")
    earned = rets.groupBy("signal").agg(F.count("ret").alias("n_days"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("sd_ret"))
    names = signals.sparkSession.createDataFrame([(c,) for c in columns], "signal string")
    return names.join(earned, "signal", "left").join(style_fit(rets, styles), "signal", "left").select(
        "signal", F.coalesce("n_days", F.lit(0)).alias("n_days"), "mean_ret", "sd_ret", "const", *STYLES, "rsquared")


def signal_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four formulas put through the risk model: what each earns, and which only repackage a style.

    Each style leg holds half of the date's liquid assets.
    """
    t = TableSet(spark, tables_dir)
    signals = materialize(formula_frame(t), "formulas")
    return signal_risk(signals, FORMULAS, style_returns_frame(t, n=None))


# ---------------------------------------------------------------- neutral signals
def drift_signal(panel: DataFrame) -> DataFrame:
    """The default signal: recent returns, weighted towards the last, over their deviation."""
    p = panel.withColumns({"_decay": ts.decay_linear("ret", 10), "_sd": ts.stddev("ret", 10)})
    return p.withColumn("signal", F.try_divide("_decay", "_sd")).drop("_decay", "_sd")


def unexplained(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """What a least-squares fit of ``y`` on the columns of ``x`` and a constant leaves, also where columns coincide."""
    if not len(y):
        return y
    x, y = x - x.mean(axis=0), y - y.mean()
    return y - x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]


def neutral_signal(rows: DataFrame, signal: str, styles: Sequence[str]) -> DataFrame:
    """Per date the rank of ``signal`` less what the ranks of ``styles`` explain: ticker, date, own.

    ``rows`` has ticker, date and these columns, and a bounded number of assets a
    date: each date is fitted in one task. Rows with a null do not take part, nor
    do dates on which no more rows are left than the fit has coefficients.
    """
    ship_package(rows.sparkSession)
    names = [signal, *styles]
    full = rows.select("ticker", "date", *names).dropna(subset=names)
    ranked = full.select("ticker", "date", *[cs.rank(c).alias(c) for c in names])

    def fit(day: pd.DataFrame) -> pd.DataFrame:
        if len(day) <= len(names):
            day = day[:0]
        own = unexplained(day[signal].to_numpy(float), day[list(styles)].to_numpy(float))
        return day[["ticker", "date"]].assign(own=own.round(9) + 0.0)

    return ranked.groupBy("date").applyInPandas(fit, "ticker string, date date, own double")


def style_neutral_signal(spark: SparkSession, tables_dir: str, signal: Signal = drift_signal, universe: int = 1000) -> DataFrame:
    """What a user signal says beyond size, value, momentum, volatility and RSI, in each session's liquid universe.

    ``signal`` takes the price panel with returns and adds the column ``signal``.
    """
    rows = style_inputs(TableSet(spark, tables_dir), universe, signal=signal)
    return neutral_signal(rows, "signal", list(LEG_FACTORS))


# ---------------------------------------------------------------- forecasts
def forecast_power(rows: DataFrame, signals: Sequence[str], horizons: Sequence[int]) -> DataFrame:
    """Rank correlation of each signal with the returns of the next ``horizons`` rows.

    ``rows`` has ticker, date, close and the signals. Rows are shuffled by date
    once; every pair of signal and horizon is ranked within its date there. That
    makes many rows of one, so the partitions keep their set number.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    later = {h: F.when(F.col("close") != 0, F.try_divide(F.lead("close", h).over(w), F.col("close")) - 1) for h in horizons}
    pairs = F.array(*[F.struct(F.lit(s).alias("signal"), F.lit(h).cast("int").alias("horizon"), F.col(s).alias("s"),
                               F.col(f"_next_{h}").alias("later")) for s in signals for h in horizons])
    wide = rows.withColumns({f"_next_{h}": c for h, c in later.items()}).select(
        "date", *signals, *[f"_next_{h}" for h in horizons]).repartition(shuffle_partitions(rows.sparkSession), "date")
    each = wide.select("date", F.inline(pairs)).where("s IS NOT NULL AND later IS NOT NULL")
    by = ["date", "signal", "horizon"]
    ranked = each.withColumns({"s": cs.rank("s", by), "later": cs.rank("later", by)})
    apart = (F.min("s") < F.max("s")) & (F.min("later") < F.max("later")) & (F.count(F.lit(1)) >= 3)
    daily = ranked.groupBy(*by).agg(F.when(apart, F.corr("s", "later")).alias("ic"))
    found = daily.groupBy("signal", "horizon").agg(
        F.count("ic").alias("n_days"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("sd_ic"))
    asked = rows.sparkSession.createDataFrame([(s, h) for s in signals for h in horizons], "signal string, horizon int")
    return asked.join(found, ["signal", "horizon"], "left").withColumn("n_days", F.coalesce("n_days", F.lit(0)))


def signal_forecast_power(spark: SparkSession, tables_dir: str, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """How well momentum, inverse volatility, RSI and book-to-price rank assets by later returns."""
    t = TableSet(spark, tables_dir)
    p = cap_frame(t, rsi(inverse_volatility(momentum(t.panel(), "momentum"), "inv_vol"), "rsi"))
    return forecast_power(p, ("momentum", "inv_vol", "rsi", "btp"), horizons)


# ---------------------------------------------------------------- screens
def latest_periods(filings: DataFrame) -> DataFrame:
    """Per ticker and filing day: net income of the latest trailing year and equity of the
    latest quarter known then. A restatement replaces its own period only."""
    def newest(dimension: str, field: str):
        return F.max(F.when(F.col("dimension") == dimension, F.struct("calendardate", "datekey", field))).alias(field)

    days = filings.groupBy("ticker", "datekey").agg(newest("ART", "netinc"), newest("MRQ", "equity"))
    known = Window.partitionBy("ticker").orderBy("datekey").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("ticker", "datekey", *[F.max(c).over(known)[c].alias(c) for c in ("netinc", "equity")])


def quality_uptrend_screen(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each session's ``n`` most profitable assets on equity, as then reported, whose price has risen."""
    t = TableSet(spark, tables_dir)
    filings = latest_periods(t.table("sf1_fundamentals").where(F.col("dimension").isin("ART", "MRQ")))
    p = momentum(t.panel(), "momentum").select("ticker", "date", "momentum")
    p = point_in_time(p, filings, ["netinc", "equity"]).where(F.col("momentum") > 1)
    p = p.withColumn("roe", F.when(F.col("equity") > 0, F.col("netinc") / F.col("equity")))
    return cs.keep_extreme(p, "roe", n, place="place").select("ticker", "date", "place", "roe", "momentum")


# ---------------------------------------------------------------- co-movement
def comovement(x: np.ndarray) -> np.ndarray:
    """Correlation of each column with the mean of all columns, over the rows where it has a value.

    NaN where more than a quarter of the rows lack one, or either side is constant.
    """
    has = ~np.isnan(x)
    with np.errstate(invalid="ignore", divide="ignore"):
        market = np.where(has, x, 0).sum(axis=1) / has.sum(axis=1)
        both = np.stack([x, np.where(has, market[:, None], np.nan)])
        n = has.sum(axis=0)
        apart = (np.where(has, both, -np.inf).max(axis=1) > np.where(has, both, np.inf).min(axis=1)).all(axis=0)
        a, b = np.where(has, both - (np.where(has, both, 0).sum(axis=1) / n)[:, None], 0)
        found = (a * b).sum(axis=0) / np.sqrt((a * a).sum(axis=0) * (b * b).sum(axis=0))
    return np.where(apart & (4 * (len(x) - n) <= len(x)), found, np.nan)


def universe_comovement(spark: SparkSession, tables_dir: str, d: int = 60, universe: int = 1000, fn=comovement) -> DataFrame:
    """How closely each liquid asset's returns moved with the whole liquid universe over ``d`` sessions.

    ``fn`` gets the ``d x assets`` returns of the session's liquid assets, NaN where there is none.
    """
    p = liquid_universe(adv(returns(TableSet(spark, tables_dir).panel(), "ret"), "adv"), "liquid", "adv", universe)
    out = custom_multi_factor(p.select("ticker", "date", "session_idx", "ret", "liquid"), lambda x: {"comove": fn(x)},
                              ["ret"], d, ["comove"], mask="liquid", gaps=True)
    return out.where("liquid").select("ticker", "date", "comove")


# ---------------------------------------------------------------- deliveries
def sep_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each ticker's faults in a price delivery, and set unusable rows aside.

    Under a fresh work folder, ``quarantined`` holds the rows dated off the
    calendar or with prices that contradict each other, with their ``reasons``,
    and ``accepted`` the other rows, one per ticker and date.
    """
    t = TableSet(spark, tables_dir)
    prices = t.table("sep_prices")
    order = [*REVISION_ORDER, *[c for c in prices.columns if c not in ("ticker", "date", *REVISION_ORDER)]]
    # Copies collapse before rows of a date meet, and dates before rows of a ticker do.
    distinct = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_rows"))
    kept = distinct.groupBy("ticker", "date").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.max(F.struct(*order)).alias("_best"))
    kept = t.calendar.attach_idx(kept.select("ticker", "date", "_rows", "_distinct", "_best.*"), "date", how="left")
    outside = [F.col(c) < F.col("low") for c in ("open", "close")] + [F.col(c) > F.col("high") for c in ("open", "close")]
    broken = F.col("high") < F.col("low")
    for fault in outside:
        broken = broken | fault
    reasons = F.array_compact(F.array(F.when(F.col("session_idx").isNull(), "off calendar"), F.when(broken, "broken prices")))
    kept = materialize(kept.withColumn("reasons", reasons), "delivery")
    folder = new_work_dir(spark, "delivery-checked")
    kept.where(F.size("reasons") > 0).select(*prices.columns, "reasons").write.parquet(f"{folder}/quarantined")
    kept.where(F.size("reasons") == 0).select(*prices.columns).write.parquet(f"{folder}/accepted")

    jumps = abnormal_returns(kept, "ticker", "date", "close").groupBy("ticker").agg(F.count(F.lit(1)).alias("n_jumps"))
    incomplete = F.greatest(*[F.col(c).isNull() for c in BAR_FIELDS])
    on = F.count("session_idx")
    report = kept.groupBy("ticker").agg(
        F.sum("_rows").alias("n_rows"), F.sum(F.col("_rows") - F.col("_distinct")).alias("n_copies"),
        F.sum(F.col("_distinct") - 1).alias("n_revised"), F.count_if(F.col("session_idx").isNull()).alias("n_off"),
        F.coalesce(F.max("session_idx") - F.min("session_idx") + 1 - on, F.lit(0)).alias("n_missing"),
        F.count_if(incomplete).alias("n_null"), F.count_if(F.array_contains("reasons", "broken prices")).alias("n_broken"))
    return report.join(jumps, "ticker", "left").withColumn("n_jumps", F.coalesce("n_jumps", F.lit(0)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named after the tables.
SEP_DELIVERY_REPORT_SQL = "WITH " + SEP_PANEL_SQL + """,
raw AS (SELECT ticker, count(*) AS n_rows FROM sep_prices GROUP BY ticker),
dist AS (SELECT ticker, count(*) AS n_distinct, count(DISTINCT date) AS n_dates
         FROM (SELECT DISTINCT * FROM sep_prices) GROUP BY ticker),
r AS (SELECT l.*, s.session_idx, lag(l.close) OVER (PARTITION BY ticker ORDER BY l.date) AS prev
      FROM latest l LEFT JOIN sessions s USING (date))
SELECT ticker, any_value(n_rows) AS n_rows, any_value(n_rows - n_distinct) AS n_copies,
  any_value(n_distinct - n_dates) AS n_revised, count(*) FILTER (WHERE session_idx IS NULL) AS n_off,
  coalesce(max(session_idx) - min(session_idx) + 1 - count(session_idx), 0) AS n_missing,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS n_null,
  count(*) FILTER (WHERE high < low OR open < low OR open > high OR close < low OR close > high) AS n_broken,
  count(*) FILTER (WHERE prev <> 0 AND close / prev - 1 > 3.0) AS n_jumps
FROM r JOIN raw USING (ticker) JOIN dist USING (ticker) GROUP BY ticker"""

QUALITY_UPTREND_SCREEN_SQL = "WITH " + SEP_PANEL_SQL + """,
m AS (SELECT ticker, date,
        CASE WHEN lag(close, 251) OVER w <> 0 THEN lag(close, 19) OVER w / lag(close, 251) OVER w END AS momentum
      FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)),
known AS (
  SELECT m.ticker, m.date, any_value(momentum) AS momentum,
    max({'c': calendardate, 'k': datekey, 'v': netinc}) FILTER (WHERE dimension = 'ART') AS a,
    max({'c': calendardate, 'k': datekey, 'v': equity}) FILTER (WHERE dimension = 'MRQ') AS q
  FROM m JOIN sf1_fundamentals f ON f.ticker = m.ticker AND f.datekey <= m.date
  WHERE momentum > 1 GROUP BY m.ticker, m.date),
s AS (SELECT ticker, date, a.v / q.v AS roe, momentum FROM known WHERE q.v > 0 AND a.v IS NOT NULL),
p AS (SELECT ticker, date, row_number() OVER (PARTITION BY date ORDER BY roe DESC, ticker)::INTEGER AS place, roe, momentum FROM s)
SELECT * FROM p WHERE place <= 10"""

SIGNAL_FORECAST_POWER_SQL = "WITH " + RSI_CTE + ARQ_CTE + """,
b AS (SELECT r.*, CASE WHEN cap <> 0 THEN (seqq - ps) / cap END AS btp,
        CASE WHEN close > 0 AND lag(close) OVER v > 0 THEN ln(close / lag(close) OVER v) END AS lr
      FROM rsis r LEFT JOIN caps USING (ticker, date) WINDOW v AS (PARTITION BY ticker ORDER BY date)),
f AS (SELECT *, CASE WHEN lag(close, 251) OVER v <> 0 THEN lag(close, 19) OVER v / lag(close, 251) OVER v END AS momentum,
        CASE WHEN row_number() OVER v >= 252 AND count(lr) OVER w >= 2 AND stddev_samp(lr) OVER w <> 0
             THEN 1 / stddev_samp(lr) OVER w END AS inv_vol,
        CASE WHEN close <> 0 THEN lead(close, 1) OVER v / close - 1 END AS r1,
        CASE WHEN close <> 0 THEN lead(close, 5) OVER v / close - 1 END AS r5,
        CASE WHEN close <> 0 THEN lead(close, 20) OVER v / close - 1 END AS r20
      FROM b WINDOW v AS (PARTITION BY ticker ORDER BY date),
        w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND CURRENT ROW)),
e AS (""" + " UNION ALL ".join(
    f"SELECT '{s}' AS signal, {h} AS horizon, date, {s} AS s, r{h} AS r FROM f"
    for s in ("momentum", "inv_vol", "rsi", "btp") for h in (1, 5, 20)) + """),
k AS (SELECT *, rank() OVER (PARTITION BY signal, horizon, date ORDER BY s)
          + (count(*) OVER (PARTITION BY signal, horizon, date, s) - 1) / 2.0 AS ks,
        rank() OVER (PARTITION BY signal, horizon, date ORDER BY r)
          + (count(*) OVER (PARTITION BY signal, horizon, date, r) - 1) / 2.0 AS kr
      FROM e WHERE s IS NOT NULL AND r IS NOT NULL),
d AS (SELECT signal, horizon, date, CASE WHEN count(*) >= 3 AND min(ks) < max(ks) AND min(kr) < max(kr)
                                         THEN corr(ks, kr) END AS ic FROM k GROUP BY ALL)
SELECT a.signal, a.horizon, count(ic) AS n_days, avg(ic) AS mean_ic, stddev_samp(ic) AS sd_ic
FROM (SELECT DISTINCT signal, horizon FROM e) a LEFT JOIN d USING (signal, horizon) GROUP BY ALL"""
