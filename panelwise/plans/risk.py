"""Five-style risk model and portfolio attribution.

Style factors are evaluated on the panel (time-series windows by ticker),
legs are chosen per date among its liquid assets (cut before the shuffle by
date), and leg returns are per-date aggregates. Regressions aggregate moments in Spark and solve
small systems on executors; rolling loadings run per (ticker, block of
sessions). Everything about backtest positions is aggregated per (run,
date), never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions import cross_section as cs
from panelwise.functions.factors import adv, inverse_volatility, momentum, returns, rsi
from panelwise.operators.joins import lookup_within, small_side
from panelwise.operators.regression import grouped_ols as _grouped_ols
from panelwise.operators.regression import rolling_style_loadings, sigma_keep, simple_fit
from panelwise.plans.common import TableSet
from panelwise.plans.market import (EQUITY_RETURNS_CTE, SECTOR_PROXY_CTE, equity_returns_body, equity_returns_frame,
                                    sector_proxy_frame)
from panelwise.plans.signals import ARQ_CTE, RSI_CTE, cap_frame, market_returns
from panelwise.session import materialize, new_work_dir, shuffle_partitions

STYLES = ("smb", "hml", "momentum", "vol", "streversal")
# (long leg, short leg) of each style, with the factor that ranks them.
LEGS = {
    "smb": ("small", "big"),
    "hml": ("value_high", "value_low"),
    "momentum": ("mom_high", "mom_low"),
    "vol": ("vol_high", "vol_low"),
    "streversal": ("rsi_high", "rsi_low"),
}
LEG_NAMES = [leg for pair in LEGS.values() for leg in pair]
# The factor ranking each style and its (top, bottom) legs: small caps are
# the bottom of cap, so smb's legs are reversed here.
LEG_FACTORS = {
    "cap": ("big", "small"),
    "btp": ("value_high", "value_low"),
    "momentum": ("mom_high", "mom_low"),
    "inv_vol": ("vol_high", "vol_low"),
    "rsi": ("rsi_high", "rsi_low"),
}


#: A user signal: adds the column ``signal`` to the price panel.
Signal = Callable[[DataFrame], DataFrame]


# ---------------------------------------------------------------- style legs
def style_inputs(t: TableSet, universe: int = 1000, window: int = 252, rsi_window: int = 15,
                 formation_lag: int = 0, signal: Signal | None = None) -> DataFrame:
    """Panel rows of the ``universe`` most liquid assets per session, with ret, cap, btp,
    momentum, inv_vol, rsi and adv, and what ``signal`` adds; with ``formation_lag`` also
    ``held``, the asset's date and return that many panel rows later."""
    p = t.panel()
    p = returns(p, "ret")
    p = signal(p) if signal else p
    p = rsi(p, "rsi", window=rsi_window)
    p = momentum(p, "momentum", window=window)
    p = inverse_volatility(p, "inv_vol", window=window)
    p = adv(p, "adv", d=20)
    p = cap_frame(t, p)
    w = Window.partitionBy("ticker").orderBy("date")
    p = p.withColumn("held", F.lead(F.struct("date", "ret"), formation_lag).over(w)) if formation_lag else p
    return cs.keep_extreme(p, "adv", universe)


def leg_flags(p: DataFrame, n: int | None = 500) -> DataFrame:
    """The ten leg flags per date, among rows with a non-null value; ties go to the
    smaller ticker. Without ``n``, each leg holds half of the date's values."""
    for factor, (high, low) in LEG_FACTORS.items():
        half = F.floor(F.count(factor).over(Window.partitionBy("date")) / 2)
        p = cs.top_bottom(p, factor, half if n is None else n, high, low)
    return p


SCREEN = ("small", "big", "value_high", "value_low", "mom_high", "mom_low")


def style_legs_frame(t: TableSet, universe: int = 1000, n: int = 500, formation_lag: int = 0) -> DataFrame:
    """Screened rows with their ten flags and the same-day return. With ``formation_lag``,
    legs are chosen among all assets of a session and held that many rows later."""
    f = leg_flags(style_inputs(t, universe, formation_lag=formation_lag), n)
    if formation_lag:
        f = f.where("held IS NOT NULL").withColumns({c: F.col(f"held.{c}") for c in ("date", "ret")}).drop("held")
    return cs.screen(f, *SCREEN)


def style_legs(spark: SparkSession, tables_dir: str, universe: int = 1000, n: int = 500) -> DataFrame:
    """Long and short legs of five styles inside the liquid universe, screened."""
    return style_legs_frame(TableSet(spark, tables_dir), universe, n).select("ticker", "date", *LEG_NAMES)


def leg_returns_frame(t: TableSet, universe: int = 1000, n: int = 500, formation_lag: int = 0) -> DataFrame:
    f = style_legs_frame(t, universe, n, formation_lag)
    return f.groupBy("date").agg(*[F.avg(F.when(F.col(c), F.col("ret"))).alias(c) for c in LEG_NAMES])


def leg_returns(spark: SparkSession, tables_dir: str, universe: int = 1000, n: int = 500) -> DataFrame:
    """Equal-weighted mean daily return of each leg per session."""
    return leg_returns_frame(TableSet(spark, tables_dir), universe, n)


def style_returns_frame(t: TableSet, universe: int = 1000, n: int = 500, formation_lag: int = 0) -> DataFrame:
    lr = leg_returns_frame(t, universe, n, formation_lag)
    out = lr.select("date", *[(F.col(hi) - F.col(lo)).alias(s) for s, (hi, lo) in LEGS.items()])
    return out.dropna(subset=list(STYLES))


def style_returns(spark: SparkSession, tables_dir: str, formation_lag: int = 0, universe: int = 1000,
                  n: int = 500) -> DataFrame:
    """Daily long-minus-short returns of the five styles."""
    return style_returns_frame(TableSet(spark, tables_dir), universe, n, formation_lag)


# ---------------------------------------------------------------- signal returns
def rsi_signal(panel: DataFrame) -> DataFrame:
    """The default signal: the relative strength index as the column ``signal``."""
    return rsi(panel, "signal")


def signal_returns_frame(t: TableSet, n: int = 20, signal: Signal = rsi_signal) -> DataFrame:
    p = signal(returns(t.panel(), "ret")).select("ticker", "date", "ret", "signal")
    return long_short_returns(p, "signal", n, ["date"])


def long_short_returns(rows: DataFrame, signal: str, n: int, by: Sequence[str]) -> DataFrame:
    """Mean ``ret`` of the top ``n`` less that of the bottom ``n``, where both exist."""
    by = list(by)
    top, bottom = [cs.keep_extreme(rows, signal, n, by, largest=largest).groupBy(*by).agg(F.avg("ret").alias(side))
                   for side, largest in (("_l", True), ("_s", False))]
    return top.join(bottom, by).where(F.col("_l").isNotNull() & F.col("_s").isNotNull()).select(
        *by, (F.col("_l") - F.col("_s")).alias("ret"))


def signal_returns(spark: SparkSession, tables_dir: str, n: int = 20, signal: Signal = rsi_signal) -> DataFrame:
    """Long-minus-short return of a signal's top and bottom ``n``.

    ``signal`` takes the price panel and adds the column ``signal``.
    """
    return signal_returns_frame(TableSet(spark, tables_dir), n, signal)


# ---------------------------------------------------------------- regressions
def sigma_filter(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Equity returns without outliers beyond ``k`` sample deviations of the asset's mean."""
    r = equity_returns_frame(TableSet(spark, tables_dir)).select("ticker", "date", "ret")
    return r.withColumn("_keep", sigma_keep("ret", ["ticker"], k)).where("_keep").select("ticker", "date", "ret")


def regression_rows(t: TableSet, tickers: DataFrame | None = None) -> DataFrame:
    """Per panel row after the first session: y (equity return), m (market
    return) and r (sector-fund return). Equity returns outside a ticker's
    life have no panel row and so no fund return; the rows are the panel's
    own, and every other input is a small side table. ``tickers`` limits the assets."""
    body = equity_returns_body(t, tickers).where(F.col("session_idx") > 0)
    y = body.select("ticker", "date", "session_idx", F.col("ret").alias("y"))
    j = sector_proxy_frame(t, panel=y).select("ticker", "date", "session_idx", "y", F.col("etf_ret").alias("r"))
    mkt = market_returns(t).select("date", F.col("ret").alias("m"))
    return j.join(small_side(mkt, known_rows=t.n_sessions), "date", "left")


def grouped_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset least squares of the daily return on market and sector-fund returns."""
    rows = regression_rows(TableSet(spark, tables_dir))
    out = _grouped_ols(rows, "y", ["m", "r"], ["ticker"], names=["b_mkt", "b_sector"])
    return out.select("ticker", "n", "const", "b_mkt", "b_sector", "rsquared")


def sector_residuals_frame(t: TableSet, rows: DataFrame | None = None, k: float = 3.0) -> DataFrame:
    """Residuals of each asset's return after its sector-fund fit on inlier days."""
    d = (rows if rows is not None else regression_rows(t)).where(F.col("y").isNotNull() & F.col("r").isNotNull())
    d = d.withColumn("_inlier", sigma_keep("y", ["ticker"], k))
    a, b = simple_fit("y", "r", ["ticker"], F.col("_inlier"))
    d = d.withColumn("_a", a).withColumn("_b", b)
    return d.withColumn("resid", F.col("y") - (F.col("_a") + F.col("_b") * F.col("r")))


def sector_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns less their sector-fund component fitted on inlier days."""
    return sector_residuals_frame(TableSet(spark, tables_dir)).select("ticker", "date", "resid")


def held_symbols(t: TableSet) -> DataFrame:
    pos = t.table("backtest_positions")
    return pos.where(F.col("symbol") != "cash").select("symbol").distinct()


def held_tickers(t: TableSet) -> DataFrame:
    """Held symbols that are tickers of the price panel (exact match)."""
    tick = t.table("sep_prices").select("ticker").distinct()
    return tick.join(held_symbols(t).withColumnRenamed("symbol", "ticker"), "ticker", "left_semi")


def held_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols ever held (without cash) and how many runs held each."""
    pos = TableSet(spark, tables_dir).table("backtest_positions")
    pairs = pos.where(F.col("symbol") != "cash").select("symbol", "run_id").distinct()
    return pairs.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_runs"))


def asset_style_exposures(spark: SparkSession, tables_dir: str, k: float = 3.0,
                          styles: DataFrame | None = None) -> DataFrame:
    """Per held asset: sector-neutral returns regressed on the five styles
    (``styles``, or those of the price table) after a second outlier trim."""
    t = TableSet(spark, tables_dir)
    rows = regression_rows(t, held_symbols(t).withColumnRenamed("symbol", "ticker"))
    res = sector_residuals_frame(t, rows, k).select("ticker", "date", "resid")
    res = res.withColumn("_keep", sigma_keep("resid", ["ticker"], k)).where("_keep")
    sr = styles if styles is not None else style_returns_frame(t)
    j = res.join(small_side(sr, known_rows=t.n_sessions), "date", "inner")
    fit = _grouped_ols(j, "resid", list(STYLES), ["ticker"])
    out = held_tickers(t).join(fit, "ticker", "left")
    return out.select("ticker", "const", *STYLES, "rsquared")


def signal_style_exposures(spark: SparkSession, tables_dir: str, k: float = 3.0,
                           signal: Signal = rsi_signal, styles: DataFrame | None = None, **options) -> DataFrame:
    """A signal's long-short returns regressed on the five styles (``styles``, or
    those of the price table) after trimming. ``options`` go to ``signal_returns_frame``."""
    t = TableSet(spark, tables_dir)
    rets = signal_returns_frame(t, signal=signal, **options).withColumn("signal", F.lit("signal"))
    return style_fit(rets, styles if styles is not None else style_returns_frame(t), k).select("const", *STYLES, "rsquared")


def style_fit(rets: DataFrame, styles: DataFrame, k: float = 3.0) -> DataFrame:
    """Per ``signal``: its returns (signal, date, ret) regressed on the style returns,
    without those beyond ``k`` sample deviations of their mean."""
    j = rets.join(styles, "date").withColumn("_keep", sigma_keep("ret", ["signal"], k)).where("_keep")
    return _grouped_ols(j, "ret", list(STYLES), ["signal"])


def style_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance of the market and five style returns (36 ordered pairs)."""
    t = TableSet(spark, tables_dir)
    j = market_returns(t).select("date", F.col("ret").alias("market")).join(style_returns_frame(t), "date")
    names = ["market", *STYLES]
    j = j.dropna(subset=names)
    aggs = [F.covar_samp(a, b).alias(f"{a}|{b}") for i, a in enumerate(names) for b in names[i:]]
    wide = j.agg(*aggs)
    pairs = []
    for i, a in enumerate(names):
        for b in names:
            col = f"{a}|{b}" if names.index(b) >= i else f"{b}|{a}"
            pairs.append(F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                                  F.col(f"`{col}`").alias("cov")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


# ---------------------------------------------------------------- rolling loadings
def rolling_loadings_wide(t: TableSet, start="2012-01-04", end="2016-12-30", lookback: int = 504,
                          k: float = 3.0, block: int = 126, wanted: DataFrame | None = None,
                          styles: DataFrame | None = None) -> DataFrame:
    """Per held ticker and session in ``[start, end]``: the five style
    loadings (columns) from the trailing window.

    ``wanted`` (ticker, date) limits the result to those pairs; each
    loading depends only on its own window, so the values are the same as
    in the full table. ``styles`` replaces the default style returns.
    """
    cal = t.calendar
    held = held_tickers(t)
    rows = regression_rows(t, held)
    market = cal.attach_idx(style_returns_frame(t) if styles is None else styles)
    in_range = cal.between(start, end)
    if wanted is None:
        # two scalars: the index range of the target sessions
        lo, hi = in_range.agg(F.min("session_idx"), F.max("session_idx")).first()
        if lo is None:
            targets = held.select("ticker", F.lit(None).cast("int").alias("session_idx")).where(F.lit(False))
        else:
            targets = held.select("ticker", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("session_idx"))
    else:
        sessions = small_side(in_range, known_rows=t.n_sessions)
        targets = (wanted.select("ticker", "date").distinct().join(held, "ticker", "left_semi")
                   .join(sessions, "date").select("ticker", "session_idx"))
    wide = rolling_style_loadings(rows, targets, STYLES, lookback, block, k, market)
    return cal.attach_date(wide, "session_idx").select("ticker", "date", *STYLES)


def to_long(wide: DataFrame) -> DataFrame:
    return wide.unpivot(["ticker", "date"], list(STYLES), "factor", "loading")


def rolling_factor_loadings(spark: SparkSession, tables_dir: str, start="2012-01-04", end="2016-12-30",
                            lookback: int = 504) -> DataFrame:
    """Style loadings per held asset, session and factor from a trailing window."""
    return to_long(rolling_loadings_wide(TableSet(spark, tables_dir), start, end, lookback))


def write_loadings_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the loadings cube partitioned by factor and report its shape."""
    cube = rolling_factor_loadings(spark, tables_dir)
    folder = new_work_dir(spark, "loadings")
    cube.write.partitionBy("factor").parquet(folder)
    back = spark.read.parquet(folder)
    known = F.array(*[F.lit(s) for s in STYLES])
    return back.agg(F.countDistinct("date").alias("n_dates"), F.countDistinct("ticker").alias("n_assets"),
                    F.countDistinct("factor").alias("n_factors"),
                    F.countDistinct(F.when(~F.array_contains(known, F.col("factor")), F.col("factor")))
                    .alias("n_unknown"))


# ---------------------------------------------------------------- portfolios
def held_positions(t: TableSet) -> DataFrame:
    """Positions other than cash that have a value, repeated rows once."""
    # Repeated rows collapse in a partial aggregate before any shuffle, so a
    # large group of copies never reaches one task whole.
    return t.table("backtest_positions").where((F.col("symbol") != "cash") & F.col("value").isNotNull()).distinct()


def by_session(df: DataFrame) -> DataFrame:
    """Positions partitioned by date, so that lookups of a holding's session and
    sums per run and session need no further shuffle."""
    return df.repartition(shuffle_partitions(df.sparkSession), "date")


def over_gross(positions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per run and date: the value-weighted sum of each column over gross exposure.

    A missing entry counts as 0; runs without any exposure get nulls.
    """
    gross = F.sum(F.abs("value"))
    return positions.groupBy("run_id", "date").agg(*[
        F.when(gross != 0, F.sum(F.col("value") * F.coalesce(F.col(c), F.lit(0.0))) / gross).alias(c) for c in columns])


def with_loadings(t: TableSet, positions: DataFrame, styles: DataFrame | None = None) -> DataFrame:
    """Positions with their style loadings, worked out only where some run holds the symbol."""
    wide = rolling_loadings_wide(t, wanted=positions.select(F.col("symbol").alias("ticker"), "date"), styles=styles)
    return lookup_within(by_session(positions), wide.withColumnRenamed("ticker", "symbol"), "date", "symbol", STYLES)


def portfolio_style_exposures(spark: SparkSession, tables_dir: str, styles: Sequence[str] = STYLES) -> DataFrame:
    """Per backtest run, session and style: value-weighted loadings of the
    holdings over gross exposure (cash excluded, a missing loading is 0)."""
    t = TableSet(spark, tables_dir)
    wide = over_gross(with_loadings(t, held_positions(t)), styles)
    return wide.unpivot(["run_id", "date"], list(styles), "factor", "exposure")


def next_session_returns(t: TableSet) -> DataFrame:
    """Per held symbol and session: its return on the session after (``total``)."""
    rets = equity_returns_body(t, held_tickers(t)).select(
        F.col("ticker").alias("symbol"), (F.col("session_idx") - 1).alias("_before"), F.col("ret").alias("total"))
    return t.calendar.attach_date(rets, "_before").select("symbol", "date", "total")


def performance_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each backtest run's daily return, split into what its style exposures explain and the rest.

    Holdings of a session earn the return of the next one. Each style adds its
    exposure times its return (``common`` is their sum), and ``specific`` is what
    remains; these are null on days without style returns. Each style leg holds
    half of the date's liquid assets.
    """
    t = TableSet(spark, tables_dir)
    styles = materialize(style_returns_frame(t, n=None), "style-returns")
    positions = lookup_within(with_loadings(t, held_positions(t), styles), next_session_returns(t), "date", "symbol", ["total"])
    runs = t.calendar.attach_idx(over_gross(positions, ["total", *STYLES]).where("total IS NOT NULL"))
    runs = runs.select("run_id", "total", *[F.col(s).alias(f"_{s}") for s in STYLES], (F.col("session_idx") + 1).alias("_next"))
    runs = t.calendar.attach_date(runs, "_next").join(small_side(styles, known_rows=t.n_sessions), "date", "left")
    runs = runs.withColumns({s: F.col(f"_{s}") * F.col(s) for s in STYLES})
    common = sum((F.col(s) for s in STYLES[1:]), F.col(STYLES[0]))
    return runs.select("run_id", "date", "total", *STYLES, common.alias("common"), (F.col("total") - common).alias("specific"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named after the tables.
def _flag(name: str, col: str, desc: bool, n: int = 500) -> str:
    order = "DESC" if desc else "ASC"
    v = f"(CASE WHEN liquid THEN {col} END)"
    return (f"coalesce({v} IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY {v} {order} NULLS LAST,"
            f" ticker) <= {n}, false) AS {name}")


_LEG_SPECS = [("small", "cap", False), ("big", "cap", True), ("value_high", "btp", True),
              ("value_low", "btp", False), ("mom_high", "momentum", True), ("mom_low", "momentum", False),
              ("vol_high", "inv_vol", True), ("vol_low", "inv_vol", False), ("rsi_high", "rsi", True),
              ("rsi_low", "rsi", False)]

_LEGS_CTE = RSI_CTE + ARQ_CTE + """,
f AS (
  SELECT r.ticker, r.date, r.session_idx, r.close, r.volume, r.rsi,
    CASE WHEN lag(close) OVER v <> 0 THEN close / lag(close) OVER v - 1 END AS ret,
    CASE WHEN lag(close, 251) OVER v <> 0 THEN lag(close, 19) OVER v / lag(close, 251) OVER v END AS momentum,
    row_number() OVER v AS rn,
    CASE WHEN close > 0 AND lag(close) OVER v > 0 THEN ln(close / lag(close) OVER v) END AS lr,
    CASE WHEN count(*) OVER a = 20 THEN sum(coalesce(close * volume, 0)) OVER a / 20.0 END AS adv
  FROM rsis r
  WINDOW v AS (PARTITION BY ticker ORDER BY date),
         a AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
fv AS (
  SELECT *, CASE WHEN rn >= 252 AND count(lr) OVER w >= 2 AND stddev_samp(lr) OVER w <> 0
                 THEN 1 / stddev_samp(lr) OVER w END AS inv_vol
  FROM f WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND CURRENT ROW)),
fc AS (
  SELECT fv.*, c.cap, CASE WHEN c.cap <> 0 THEN (c.seqq - c.ps) / c.cap END AS btp
  FROM fv LEFT JOIN caps c USING (ticker, date)),
liq AS (
  SELECT *, coalesce(adv IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY adv DESC NULLS LAST, ticker)
                     <= 1000, false) AS liquid
  FROM fc),
legs AS (
  SELECT ticker, date, ret, """ + ",\n    ".join(_flag(*s) for s in _LEG_SPECS) + """
  FROM liq),
screened AS (SELECT * FROM legs WHERE small OR big OR value_high OR value_low OR mom_high OR mom_low),
leg_rets AS (
  SELECT date, """ + ", ".join(f"avg(CASE WHEN {s[0]} THEN ret END) AS {s[0]}" for s in _LEG_SPECS) + """
  FROM screened GROUP BY date),
style_rets AS (
  SELECT * FROM (
    SELECT date, small - big AS smb, value_high - value_low AS hml, mom_high - mom_low AS momentum,
           vol_high - vol_low AS vol, rsi_high - rsi_low AS streversal FROM leg_rets)
  WHERE smb IS NOT NULL AND hml IS NOT NULL AND momentum IS NOT NULL AND vol IS NOT NULL
    AND streversal IS NOT NULL)"""

STYLE_LEGS_SQL = "WITH " + _LEGS_CTE + "\nSELECT ticker, date, " + ", ".join(s[0] for s in _LEG_SPECS) + \
    " FROM screened"
LEG_RETURNS_SQL = "WITH " + _LEGS_CTE + "\nSELECT * FROM leg_rets"
STYLE_RETURNS_SQL = "WITH " + _LEGS_CTE + "\nSELECT * FROM style_rets"

SIGNAL_RETURNS_SQL = "WITH " + RSI_CTE + """,
r AS (SELECT *, CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) <> 0
                     THEN close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS ret FROM rsis),
l AS (
  SELECT date, ret,
    rsi IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY rsi DESC NULLS LAST, ticker) <= 20 AS lg,
    rsi IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY rsi ASC NULLS LAST, ticker) <= 20 AS sh
  FROM r),
g AS (SELECT date, avg(CASE WHEN lg THEN ret END) AS a, avg(CASE WHEN sh THEN ret END) AS b FROM l GROUP BY date)
SELECT date, a - b AS ret FROM g WHERE a IS NOT NULL AND b IS NOT NULL"""

SIGMA_FILTER_SQL = "WITH " + EQUITY_RETURNS_CTE + """,
s AS (SELECT *, avg(ret) OVER t AS mu, stddev_samp(ret) OVER t AS sd, count(ret) OVER t AS n
      FROM eqret WINDOW t AS (PARTITION BY ticker))
SELECT ticker, date, ret FROM s WHERE n >= 2 AND ret IS NOT NULL AND abs(ret - mu) <= 3 * sd"""

HELD_ASSETS_SQL = """
SELECT symbol, count(DISTINCT run_id) AS n_runs FROM backtest_positions WHERE symbol <> 'cash' GROUP BY symbol"""

_NAMES = ["market", *STYLES]
STYLE_COVARIANCE_SQL = "WITH " + _LEGS_CTE + """,
mk AS (SELECT date, ret AS market FROM (
  SELECT date, close / lag(close) OVER (ORDER BY date) - 1 AS ret, lag(close) OVER (ORDER BY date) AS prev
  FROM index_quotes) WHERE prev IS NOT NULL),
j AS (SELECT * FROM mk JOIN style_rets USING (date) WHERE market IS NOT NULL)
""" + "\nUNION ALL\n".join(f"SELECT '{a}' AS factor_a, '{b}' AS factor_b, covar_samp({a}, {b}) AS cov FROM j"
                           for a in _NAMES for b in _NAMES)

_REG_ROWS = EQUITY_RETURNS_CTE + "," + SECTOR_PROXY_CTE + """,
mkr AS (SELECT date, ret AS m FROM (
  SELECT date, close / lag(close) OVER (ORDER BY date) - 1 AS ret, lag(close) OVER (ORDER BY date) AS prev
  FROM index_quotes) WHERE prev IS NOT NULL),
rows AS (
  SELECT e.ticker, e.date, e.ret AS y, x.etf_ret AS r, k.m
  FROM eqret e JOIN proxy x USING (ticker, date) LEFT JOIN mkr k USING (date))"""

GROUPED_OLS_SQL = "WITH " + _REG_ROWS + """,
mo AS (
  SELECT ticker, count(*) AS n, avg(y) AS my, avg(m) AS mm, avg(r) AS mr, var_pop(y) AS vy,
         var_pop(m) AS s11, var_pop(r) AS s22, covar_pop(m, r) AS s12, covar_pop(m, y) AS s1y,
         covar_pop(r, y) AS s2y
  FROM rows WHERE y IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL GROUP BY ticker),
b AS (
  SELECT *, s11 * s22 - s12 * s12 AS det FROM mo),
c AS (
  SELECT ticker, n, my, mm, mr, vy, s1y, s2y,
    CASE WHEN n >= 3 AND s11 > 0 AND s22 > 0 AND det > 1e-10 * s11 * s22 THEN (s22 * s1y - s12 * s2y) / det END AS b1,
    CASE WHEN n >= 3 AND s11 > 0 AND s22 > 0 AND det > 1e-10 * s11 * s22 THEN (s11 * s2y - s12 * s1y) / det END AS b2
  FROM b)
SELECT ticker, n, my - b1 * mm - b2 * mr AS const, b1 AS b_mkt, b2 AS b_sector,
       CASE WHEN vy > 0 THEN (b1 * s1y + b2 * s2y) / vy END AS rsquared
FROM c"""

SECTOR_RESIDUALS_SQL = "WITH " + _REG_ROWS + """,
srd AS (SELECT * FROM rows WHERE y IS NOT NULL AND r IS NOT NULL),
s AS (SELECT *, avg(y) OVER t AS mu, stddev_samp(y) OVER t AS sd, count(y) OVER t AS n
      FROM srd WINDOW t AS (PARTITION BY ticker)),
i AS (SELECT *, n >= 2 AND abs(y - mu) <= 3 * sd AS inl FROM s),
f AS (
  SELECT ticker,
    count(*) FILTER (WHERE inl) AS ni, var_pop(r) FILTER (WHERE inl) AS vr,
    covar_pop(y, r) FILTER (WHERE inl) AS cyr, avg(y) FILTER (WHERE inl) AS ay, avg(r) FILTER (WHERE inl) AS ar
  FROM i GROUP BY ticker),
ab AS (SELECT ticker, CASE WHEN ni >= 2 AND vr > 0 THEN cyr / vr END AS b, ay, ar FROM f)
SELECT srd.ticker, srd.date, srd.y - ((ab.ay - ab.b * ab.ar) + ab.b * srd.r) AS resid
FROM srd JOIN ab USING (ticker)"""
