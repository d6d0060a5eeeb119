"""Signal jobs on the filled SEP panel.

Each job reads a folder of tables and returns a lazy DataFrame. Time-series
signals run in one window pass partitioned by ticker; cross-sectional ones
either sort each date (ranks, top/bottom) or join a calendar-sized per-date
aggregate back by broadcast (sums, means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions import cross_section as cs
from panelwise.functions import scalar as sc
from panelwise.functions import time_series as ts
from panelwise.functions.factors import adv, inverse_volatility, lag_signals, liquid_universe, momentum, returns, rsi, vwap
from panelwise.operators.joins import small_side
from panelwise.plans.common import TableSet
from panelwise.sources.fundamentals import (RISK_FIELDS, SF1_FIELDS, filing_columns, latest_by_datekey,
                                            point_in_time, stage_filings)
from panelwise.sources.listings import listing_static_codes
from panelwise.sources.sep import SEP_PANEL_SQL as _PANEL


# ---------------------------------------------------------------- returns
def daily_returns_frame(t: TableSet, d: int = 2) -> DataFrame:
    return returns(t.panel(), "ret", d=d)


def daily_returns(spark: SparkSession, tables_dir: str, d: int = 2) -> DataFrame:
    """Close-to-close simple return over ``d - 1`` sessions per ticker."""
    return daily_returns_frame(TableSet(spark, tables_dir), d).select("ticker", "date", "ret")


# ---------------------------------------------------------------- bar signals
def vwap_signal(spark: SparkSession, tables_dir: str, d: int = 10) -> DataFrame:
    """Volume-weighted average close over the trailing ``d`` sessions."""
    p = TableSet(spark, tables_dir).panel()
    return vwap(p, "vwap", d=d).select("ticker", "date", "vwap")


def adv_signal(spark: SparkSession, tables_dir: str, d: int = 20) -> DataFrame:
    """Average daily dollar volume over the trailing ``d`` sessions."""
    p = TableSet(spark, tables_dir).panel()
    return adv(p, "adv", d=d).select("ticker", "date", "adv")


def scalar_formula(df: DataFrame) -> DataFrame:
    """``(close > open && volume > 0) ? signedpower(close - open, 0.5)
    : min(open, close) - max(high, low)``."""
    cond = sc.and_(sc.gt("close", "open"), sc.gt("volume", 0))
    s = sc.where(cond, sc.signedpower(sc.sub("close", "open"), 0.5),
                 sc.sub(sc.min_("open", "close"), sc.max_("high", "low")))
    return df.withColumn("s", s)


def scalar_formula_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fixed element-wise formula on each panel row."""
    return scalar_formula(TableSet(spark, tables_dir).panel()).select("ticker", "date", "s")


def momentum_factor(spark: SparkSession, tables_dir: str, window: int = 252, skip: int = 19) -> DataFrame:
    """Close ``skip`` sessions ago over close ``window - 1`` sessions ago."""
    p = TableSet(spark, tables_dir).panel()
    return momentum(p, "momentum", window=window, skip=skip).select("ticker", "date", "momentum")


def inverse_volatility_factor(spark: SparkSession, tables_dir: str, window: int = 252) -> DataFrame:
    """One over the sample deviation of daily log returns over the window."""
    p = TableSet(spark, tables_dir).panel()
    return inverse_volatility(p, "inv_vol", window=window).select("ticker", "date", "inv_vol")


def rsi_factor(spark: SparkSession, tables_dir: str, window: int = 15) -> DataFrame:
    """Relative strength index of the close."""
    p = TableSet(spark, tables_dir).panel()
    return rsi(p, "rsi", window=window).select("ticker", "date", "rsi")


# ---------------------------------------------------------------- time series
def ts_delay_delta(spark: SparkSession, tables_dir: str, d: int = 5) -> DataFrame:
    """Close ``d`` sessions ago and the change over ``d`` sessions."""
    p = TableSet(spark, tables_dir).panel()
    return p.select("ticker", "date", ts.delay("close", d).alias("delay"), ts.delta("close", d).alias("delta"))


def ts_extremes(spark: SparkSession, tables_dir: str, d: int = 10) -> DataFrame:
    """Rolling min, max and their positions in the window of the close."""
    p = TableSet(spark, tables_dir).panel()
    return p.select("ticker", "date", ts.ts_min("close", d).alias("ts_min"), ts.ts_max("close", d).alias("ts_max"),
                    ts.ts_argmin("close", d).alias("ts_argmin"), ts.ts_argmax("close", d).alias("ts_argmax"))


def ts_decay_linear(spark: SparkSession, tables_dir: str, d: int = 10) -> DataFrame:
    """Linearly decaying weighted mean of the close."""
    p = TableSet(spark, tables_dir).panel()
    return p.select("ticker", "date", ts.decay_linear("close", d).alias("decay"))


def ts_rank_signal(spark: SparkSession, tables_dir: str, d: int = 10) -> DataFrame:
    """Rank of today's close within its trailing window."""
    p = TableSet(spark, tables_dir).panel()
    return p.select("ticker", "date", ts.ts_rank("close", d).alias("ts_rank"))


def ts_sum_product(spark: SparkSession, tables_dir: str, d: int = 5) -> DataFrame:
    """Rolling sum of volume and rolling product of gross daily returns."""
    r = daily_returns_frame(TableSet(spark, tables_dir))
    return r.select("ticker", "date", ts.ts_sum("volume", d).alias("ts_sum"),
                    ts.ts_product(F.lit(1.0) + F.col("ret"), d).alias("ts_product"))


def ts_stddev(spark: SparkSession, tables_dir: str, d: int = 20) -> DataFrame:
    """Rolling population standard deviation of the daily return."""
    r = daily_returns_frame(TableSet(spark, tables_dir))
    return r.select("ticker", "date", ts.stddev("ret", d).alias("sd"))


def market_returns(t: TableSet) -> DataFrame:
    """Benchmark simple returns by date (the first date has no row)."""
    q = t.table("index_quotes").select("date", "close")
    # a single market series: one ordered partition
    prev = F.lag("close").over(Window.orderBy("date"))
    r = q.select("date", F.when(prev != 0, F.try_divide(F.col("close"), prev) - 1).alias("ret"),
                 prev.isNotNull().alias("_has_prev"))
    return r.where("_has_prev").drop("_has_prev")


def ts_cov_corr(spark: SparkSession, tables_dir: str, d: int = 20) -> DataFrame:
    """Rolling covariance and gap-tolerant correlation of each asset's daily
    return with the benchmark return over ``d`` sessions."""
    t = TableSet(spark, tables_dir)
    r = daily_returns_frame(t)
    m = t.calendar.attach_idx(market_returns(t), "date")
    # the market's own deviation over the d sessions ending at each date
    mw = Window.orderBy("session_idx").rangeBetween(-(d - 1), 0)
    m = m.select("date", F.col("ret").alias("mkt"), F.stddev_pop("ret").over(mw).alias("mkt_sd"))
    j = r.join(small_side(m, known_rows=t.n_sessions), "date", "left")
    axis = ts.PANEL
    return j.select("ticker", "date",
                    ts.covariance("ret", "mkt", d, axis).alias("cov"),
                    ts.correlation("ret", "mkt", d, y_sd=F.col("mkt_sd"), axis=axis).alias("corr"))


# ---------------------------------------------------------------- cross section
def cs_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sectional percentile rank of the daily return per session."""
    r = daily_returns_frame(TableSet(spark, tables_dir))
    return r.select("ticker", "date", cs.rank("ret").alias("rank"))


def cs_scale(spark: SparkSession, tables_dir: str, a: float = 1.0) -> DataFrame:
    """Daily returns rescaled so their absolute values sum to ``a`` per session."""
    t = TableSet(spark, tables_dir)
    r = daily_returns_frame(t).select("ticker", "date", "ret")
    return cs.scale(r, "ret", "scaled", a, max_groups=t.n_sessions).select("ticker", "date", "scaled")


def industry_neutralize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns minus their sector's mean per session (listing sector codes)."""
    t = TableSet(spark, tables_dir)
    r = daily_returns_frame(t).select("ticker", "date", "ret")
    codes = listing_static_codes(t.table("ticker_listing"), t.table("sep_prices"))
    r = r.join(codes.select("ticker", F.col("sector").alias("grp")), "ticker", "left")
    r = r.withColumn("grp", F.coalesce("grp", F.lit(-1)))
    # at most one group per code (11 sectors and -1) per session
    out = cs.indneutralize(r, "ret", "grp", "neutral", max_groups=t.n_sessions * 12)
    return out.select("ticker", "date", "neutral")


def top_bottom_flags(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest and ``n`` lowest daily returns per session."""
    r = daily_returns_frame(TableSet(spark, tables_dir))
    return cs.top_bottom(r, "ret", n, "is_top", "is_bottom").select("ticker", "date", "is_top", "is_bottom")


def liquid_universe_flags(spark: SparkSession, tables_dir: str, n: int = 1000, d: int = 20) -> DataFrame:
    """The ``n`` most liquid assets by trailing average dollar volume per session."""
    p = adv(TableSet(spark, tables_dir).panel(), "adv", d=d)
    return liquid_universe(p, "liquid", "adv", n).select("ticker", "date", "liquid")


def universe_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of live assets in the panel per session."""
    p = TableSet(spark, tables_dir).panel()
    return p.groupBy("date").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- portfolio
def target_weights_frame(t: TableSet, n: int = 3, window: int = 15) -> DataFrame:
    p = rsi(t.panel(), "rsi", window=window).select("ticker", "date", "session_idx", "rsi")
    long, short = [cs.keep_extreme(p, "rsi", n, largest=largest).withColumn("weight", F.lit(weight))
                   for largest, weight in ((True, 1.0 / n), (False, -1.0 / n))]
    return long.unionByName(short).groupBy("ticker", "date", "session_idx").agg(F.sum("weight").alias("weight"))


def target_weights(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """+1/n on the top ``n`` assets by RSI, -1/n on the bottom ``n`` (0 if both)."""
    return target_weights_frame(TableSet(spark, tables_dir), n).select("ticker", "date", "weight")


def exit_list(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Assets targeted on the previous session, in neither leg today, and
    still tradeable today (a panel row with a close)."""
    t = TableSet(spark, tables_dir)
    tw = target_weights_frame(t, n)
    held = tw.select("ticker", (F.col("session_idx") + 1).alias("session_idx"))
    today = tw.select("ticker", "session_idx")
    out = held.join(today, ["ticker", "session_idx"], "left_anti")
    live = t.panel().where(F.col("close").isNotNull()).select("ticker", "session_idx", "date")
    return out.join(live, ["ticker", "session_idx"], "inner").select("ticker", "date")


def sf1_filings(t: TableSet, fields=SF1_FIELDS) -> DataFrame:
    filings, _ = stage_filings(t.table("sf1_fundamentals"), t.table("sep_prices").select("ticker"), fields)
    return filings


def rsi_rebalance_with_revenue(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Which ``n`` assets to go long and short each session by RSI, with the
    revenue each had last reported as of that session."""
    t = TableSet(spark, tables_dir)
    tw = target_weights_frame(t, n).select("ticker", "date", "weight")
    filings = sf1_filings(t, ("sps",))
    return point_in_time(tw, filings, ["sps_arq"]).select(
        "ticker", "date", "weight", F.col("sps_arq").alias("revenue"))


# ---------------------------------------------------------------- fundamentals
def point_in_time_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with the fundamentals as last known on that session."""
    t = TableSet(spark, tables_dir)
    cols = filing_columns(SF1_FIELDS, ("ARQ", "ART"))
    p = t.panel().select("ticker", "date")
    return point_in_time(p, sf1_filings(t), cols).select("ticker", "date", *cols)


def cap_frame(t: TableSet, panel: DataFrame | None = None) -> DataFrame:
    """Panel rows (all their columns) with cap and btp from the latest ARQ
    filing known then. The as-of join partitions by ticker, as the panel's
    time-series windows do, so no join back on (ticker, date) is needed."""
    p = panel if panel is not None else t.panel().select("ticker", "date")
    arq = latest_by_datekey(t.table("sf1_fundamentals"), "ARQ", RISK_FIELDS)
    j = point_in_time(p, arq, list(RISK_FIELDS))
    j = j.withColumn("cap", F.col("cshoq") * F.col("prccq"))
    return j.withColumn("btp", F.when(F.col("cap") != 0, F.try_divide(F.col("seqq") - F.col("ps"), F.col("cap"))))


def market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares outstanding times quarter-end price of the latest ARQ filing."""
    return cap_frame(TableSet(spark, tables_dir)).select("ticker", "date", "cap")


def book_to_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Shareholders' equity - preferred stock) / point-in-time market cap."""
    return cap_frame(TableSet(spark, tables_dir)).select("ticker", "date", "btp")


# ---------------------------------------------------------------- factor table
def factor_table(spark: SparkSession, tables_dir: str, start="2014-01-02", end="2016-12-30",
                 lag: int = 0) -> DataFrame:
    """Named signals per live asset and session in ``[start, end]``; the
    history before ``start`` still feeds every window. With ``lag=1`` each
    signal is the ticker's value on its previous panel row."""
    t = TableSet(spark, tables_dir)
    # the longest look-back: momentum's lag of 251 rows, plus the optional lag
    p = t.panel_with_history(start, history=251 + lag)
    p = rsi(p, "rsi")
    p = momentum(p, "momentum")
    p = adv(p, "adv")
    p = point_in_time(p, sf1_filings(t, ("sps",)), ["sps_arq"]).withColumnRenamed("sps_arq", "revenue")
    cols = ["close", "rsi", "momentum", "adv", "revenue"]
    if lag:
        p = lag_signals(p, cols, lag)
    p = p.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))
    return p.select("ticker", "date", *cols)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named after the tables,
# used by the tests as an independent second implementation.

_RET = _PANEL + """,
rets AS (
  SELECT *, CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) <> 0
                 THEN close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS ret
  FROM panel)"""

_RSI = _PANEL + """,
chg AS (SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS chg FROM panel),
gl AS (
  SELECT *, count(chg) OVER w AS n_chg,
         sum(CASE WHEN chg > 0 THEN chg ELSE 0 END) OVER w / 14.0 AS gain,
         sum(CASE WHEN chg < 0 THEN -chg ELSE 0 END) OVER w / 14.0 AS loss
  FROM chg WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
rsis AS (SELECT *, CASE WHEN n_chg = 14 AND gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi FROM gl)"""

_WEIGHTS = _RSI + """,
legs AS (
  SELECT ticker, date, session_idx,
         rsi IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY rsi DESC NULLS LAST, ticker) <= 3 AS is_long,
         rsi IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY rsi ASC NULLS LAST, ticker) <= 3 AS is_short
  FROM rsis),
weights AS (
  SELECT ticker, date, session_idx,
         (CASE WHEN is_long THEN 1.0 / 3 ELSE 0 END) - (CASE WHEN is_short THEN 1.0 / 3 ELSE 0 END) AS weight
  FROM legs WHERE is_long OR is_short)"""

_FILINGS = """,
sf1_known AS (SELECT * FROM sf1_fundamentals WHERE ticker IN (SELECT DISTINCT ticker FROM sep_prices)),
filings AS (
  SELECT ticker, datekey,
    arg_max({'netinc': netinc, 'equity': equity, 'bvps': bvps, 'sps': sps, 'fcfps': fcfps, 'price': price},
            calendardate) FILTER (WHERE dimension = 'ARQ') AS q,
    arg_max({'netinc': netinc, 'equity': equity, 'bvps': bvps, 'sps': sps, 'fcfps': fcfps, 'price': price},
            calendardate) FILTER (WHERE dimension = 'ART') AS t
  FROM sf1_known WHERE dimension IN ('ARQ', 'ART') GROUP BY ticker, datekey)"""

_ARQ = """,
arq AS (
  SELECT ticker, datekey,
         arg_max({'cshoq': cshoq, 'prccq': prccq, 'seqq': seqq, 'ps': ps}, calendardate) AS f
  FROM sf1_fundamentals WHERE dimension = 'ARQ' GROUP BY ticker, datekey),
caps AS (
  SELECT p.ticker, p.date, a.f.cshoq * a.f.prccq AS cap, a.f.seqq AS seqq, a.f.ps AS ps
  FROM panel p ASOF LEFT JOIN arq a ON p.ticker = a.ticker AND p.date >= a.datekey)"""

DAILY_RETURNS_SQL = "WITH " + _RET + "\nSELECT ticker, date, ret FROM rets"

VWAP_SQL = "WITH " + _PANEL + """
SELECT ticker, date,
  CASE WHEN count(CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN 1 END) OVER w = 10
        AND sum(volume) OVER w <> 0
       THEN sum(close * volume) OVER w / sum(volume) OVER w END AS vwap
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

ADV_SQL = "WITH " + _PANEL + """
SELECT ticker, date,
  CASE WHEN count(*) OVER w = 20 THEN sum(coalesce(close * volume, 0)) OVER w / 20.0 END AS adv
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

SCALAR_FORMULA_SQL = "WITH " + _PANEL + """
SELECT ticker, date,
  CASE WHEN close > open AND volume > 0 THEN sign(close - open) * pow(abs(close - open), 0.5)
       WHEN NOT (close > open AND volume > 0)
       THEN (CASE WHEN open IS NULL OR close IS NULL THEN NULL ELSE least(open, close) END)
          - (CASE WHEN high IS NULL OR low IS NULL THEN NULL ELSE greatest(high, low) END) END AS s
FROM panel"""

MOMENTUM_SQL = "WITH " + _PANEL + """
SELECT ticker, date,
  CASE WHEN lag(close, 251) OVER w <> 0 THEN lag(close, 19) OVER w / lag(close, 251) OVER w END AS momentum
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)"""

INVERSE_VOLATILITY_SQL = "WITH " + _PANEL + """,
lr AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
         CASE WHEN close > 0 AND lag(close) OVER (PARTITION BY ticker ORDER BY date) > 0
              THEN ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) END AS r
  FROM panel),
sd AS (
  SELECT *, CASE WHEN rn >= 252 AND count(r) OVER w >= 2 THEN stddev_samp(r) OVER w END AS sd
  FROM lr WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND CURRENT ROW))
SELECT ticker, date, CASE WHEN sd <> 0 THEN 1 / sd END AS inv_vol FROM sd"""

RSI_SQL = "WITH " + _RSI + "\nSELECT ticker, date, rsi FROM rsis"

TS_DELAY_DELTA_SQL = "WITH " + _PANEL + """
SELECT ticker, date, lag(close, 5) OVER w AS delay, close - lag(close, 5) OVER w AS delta
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)"""

TS_EXTREMES_SQL = "WITH " + _PANEL + """,
win AS (
  SELECT ticker, date, count(close) OVER w AS n, list(close) OVER w AS vals,
         min(close) OVER w AS mn, max(close) OVER w AS mx
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT ticker, date,
  CASE WHEN n = 10 THEN mn END AS ts_min, CASE WHEN n = 10 THEN mx END AS ts_max,
  CASE WHEN n = 10 THEN list_position(vals, mn)::INTEGER END AS ts_argmin,
  CASE WHEN n = 10 THEN list_position(vals, mx)::INTEGER END AS ts_argmax
FROM win"""

TS_DECAY_LINEAR_SQL = "WITH " + _PANEL + """
SELECT ticker, date,
  CASE WHEN count(close) OVER w = 10 THEN (
    10 * close + 9 * lag(close, 1) OVER v + 8 * lag(close, 2) OVER v + 7 * lag(close, 3) OVER v
    + 6 * lag(close, 4) OVER v + 5 * lag(close, 5) OVER v + 4 * lag(close, 6) OVER v
    + 3 * lag(close, 7) OVER v + 2 * lag(close, 8) OVER v + 1 * lag(close, 9) OVER v) / 55.0 END AS decay
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       v AS (PARTITION BY ticker ORDER BY date)"""

TS_RANK_SQL = "WITH " + _PANEL + """,
win AS (
  SELECT ticker, date, close, count(close) OVER w AS n, list(close) OVER w AS vals
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT ticker, date,
  CASE WHEN n = 10 THEN (len(list_filter(vals, lambda v: v < close))
                         + (len(list_filter(vals, lambda v: v = close)) + 1) / 2.0) / 10.0 END AS ts_rank
FROM win"""

TS_SUM_PRODUCT_SQL = "WITH " + _RET + """
SELECT ticker, date,
  CASE WHEN count(volume) OVER w = 5 THEN sum(volume) OVER w END AS ts_sum,
  CASE WHEN count(ret) OVER w = 5 THEN product(1 + ret) OVER w END AS ts_product
FROM rets WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

TS_STDDEV_SQL = "WITH " + _RET + """
SELECT ticker, date, CASE WHEN count(ret) OVER w = 20 THEN stddev_pop(ret) OVER w END AS sd
FROM rets WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

TS_COV_CORR_SQL = "WITH " + _RET + """,
mkt AS (
  SELECT q.date, s.session_idx,
         q.close / lag(q.close) OVER (ORDER BY q.date) - 1 AS mkt
  FROM index_quotes q JOIN sessions s USING (date)),
mkt_sd AS (
  SELECT date, mkt, stddev_pop(mkt) OVER (ORDER BY session_idx RANGE BETWEEN 19 PRECEDING AND CURRENT ROW) AS mkt_sd
  FROM mkt),
j AS (SELECT r.ticker, r.date, r.session_idx, r.ret, m.mkt, m.mkt_sd FROM rets r LEFT JOIN mkt_sd m USING (date)),
c AS (
  SELECT ticker, date, mkt_sd,
    count(CASE WHEN ret IS NOT NULL AND mkt IS NOT NULL THEN 1 END) OVER w AS pairs,
    covar_pop(ret, mkt) OVER w AS cov, stddev_pop(ret) OVER w AS sd_x
  FROM j WINDOW w AS (PARTITION BY ticker ORDER BY session_idx RANGE BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date,
  CASE WHEN 20 - pairs <= 5 THEN cov END AS cov,
  CASE WHEN 20 - pairs <= 5 AND sd_x * mkt_sd <> 0 THEN cov / (sd_x * mkt_sd) END AS corr
FROM c"""

CS_RANK_SQL = "WITH " + _RET + """
SELECT ticker, date,
  CASE WHEN ret IS NOT NULL THEN
    (rank() OVER (PARTITION BY date ORDER BY ret ASC NULLS LAST)
     + (count(*) OVER (PARTITION BY date, ret) - 1) / 2.0) / count(ret) OVER (PARTITION BY date) END AS rank
FROM rets"""

CS_SCALE_SQL = "WITH " + _RET + """
SELECT ticker, date,
  CASE WHEN sum(abs(ret)) OVER (PARTITION BY date) <> 0
       THEN 1.0 * ret / sum(abs(ret)) OVER (PARTITION BY date) END AS scaled
FROM rets"""

TOP_BOTTOM_FLAGS_SQL = "WITH " + _RET + """
SELECT ticker, date,
  coalesce(ret IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY ret DESC NULLS LAST, ticker) <= 3, false) AS is_top,
  coalesce(ret IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY ret ASC NULLS LAST, ticker) <= 3, false) AS is_bottom
FROM rets"""

LIQUID_UNIVERSE_SQL = "WITH " + _PANEL + """,
a AS (
  SELECT ticker, date,
    CASE WHEN count(*) OVER w = 20 THEN sum(coalesce(close * volume, 0)) OVER w / 20.0 END AS adv
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date,
  coalesce(adv IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY adv DESC NULLS LAST, ticker) <= 1000,
           false) AS liquid
FROM a"""

UNIVERSE_SIZE_SQL = "WITH " + _PANEL + "\nSELECT date, count(*) AS n FROM panel GROUP BY date"

TARGET_WEIGHTS_SQL = "WITH " + _WEIGHTS + "\nSELECT ticker, date, weight FROM weights"

EXIT_LIST_SQL = "WITH " + _WEIGHTS + """
SELECT p.ticker, p.date
FROM weights w JOIN panel p ON p.ticker = w.ticker AND p.session_idx = w.session_idx + 1
WHERE p.close IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weights x WHERE x.ticker = p.ticker AND x.session_idx = p.session_idx)"""

RSI_REBALANCE_WITH_REVENUE_SQL = "WITH " + _WEIGHTS + _FILINGS + """
SELECT w.ticker, w.date, w.weight, f.q.sps AS revenue
FROM weights w ASOF LEFT JOIN filings f ON w.ticker = f.ticker AND w.date >= f.datekey"""

POINT_IN_TIME_FUNDAMENTALS_SQL = "WITH " + _PANEL + _FILINGS + """
SELECT p.ticker, p.date,
  f.q.netinc AS netinc_arq, f.t.netinc AS netinc_art, f.q.equity AS equity_arq, f.t.equity AS equity_art,
  f.q.bvps AS bvps_arq, f.t.bvps AS bvps_art, f.q.sps AS sps_arq, f.t.sps AS sps_art,
  f.q.fcfps AS fcfps_arq, f.t.fcfps AS fcfps_art, f.q.price AS price_arq, f.t.price AS price_art
FROM panel p ASOF LEFT JOIN filings f ON p.ticker = f.ticker AND p.date >= f.datekey"""

MARKET_CAP_SQL = "WITH " + _PANEL + _ARQ + "\nSELECT ticker, date, cap FROM caps"

BOOK_TO_PRICE_SQL = "WITH " + _PANEL + _ARQ + """
SELECT ticker, date, CASE WHEN cap <> 0 THEN (seqq - ps) / cap END AS btp FROM caps"""

FACTOR_TABLE_SQL = "WITH " + _RSI + _FILINGS + """,
sig AS (
  SELECT ticker, date, close, rsi,
    CASE WHEN lag(close, 251) OVER v <> 0 THEN lag(close, 19) OVER v / lag(close, 251) OVER v END AS momentum,
    CASE WHEN count(*) OVER w = 20 THEN sum(coalesce(close * volume, 0)) OVER w / 20.0 END AS adv
  FROM rsis
  WINDOW v AS (PARTITION BY ticker ORDER BY date),
         w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT s.ticker, s.date, s.close, s.rsi, s.momentum, s.adv, f.q.sps AS revenue
FROM sig s ASOF LEFT JOIN filings f ON s.ticker = f.ticker AND s.date >= f.datekey
WHERE s.date BETWEEN DATE '2014-01-02' AND DATE '2016-12-30'"""

# shared WITH lists for the risk model's reference SQL
RET_CTE = _RET
RSI_CTE = _RSI
ARQ_CTE = _ARQ
