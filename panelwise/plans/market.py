"""Market series jobs: calendar queries, benchmark and sector-fund returns,
treasury alignment and the full-grid equity returns of the risk model.

Single market series (the benchmark, the treasury curve) are small and are
ordered in one partition; per-asset series are windowed by ticker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.align import align_ffill
from panelwise.operators.calendar import Calendar, make_calendar
from panelwise.operators.calendar import session_offset as _session_offset
from panelwise.operators.calendar import sessions_between as _sessions_between
from panelwise.operators.cleaning import keep_best
from panelwise.operators.joins import small_side
from panelwise.plans.common import TableSet
from panelwise.plans.signals import market_returns
from panelwise.sources.sep import SEP_PANEL_SQL as _PANEL

# Sector label of the vendor ticker listing -> the fund standing in for it.
SECTOR_FUNDS = {
    "Technology": "QZTK", "Industrials": "QZIN", "Energy": "QZEN", "Utilities": "QZUT",
    "Consumer Cyclical": "QZCY", "Healthcare": "QZHL", "Financial Services": "QZFN",
    "Basic Materials": "QZMT", "Consumer Defensive": "QZDF", "Real Estate": "QZRE",
    "Communication Services": "QZCM",
}
# Fund for an unmappable or missing sector: the market fund.
MARKET_FUND = "QZMK"
# Columns of the wide fund-return table.
FUND_COLUMNS = sorted({*SECTOR_FUNDS.values(), MARKET_FUND})
TENORS = ("m1", "m3", "m6", "y1", "y2", "y3", "y5", "y7", "y10", "y20", "y30")


def sessions_between(spark: SparkSession, tables_dir: str, start="2012-01-04", end="2016-12-30") -> DataFrame:
    """Exchange sessions in ``[start, end]`` with their global index."""
    return _sessions_between(TableSet(spark, tables_dir).calendar, start, end)


def session_offset(spark: SparkSession, tables_dir: str, n: int = -504) -> DataFrame:
    """Each filing date mapped to the latest session on or before it and to
    the session ``n`` positions away."""
    t = TableSet(spark, tables_dir)
    return _session_offset(t.calendar, t.table("sf1_fundamentals"), "datekey", n)


def exchange_calendar(spark: SparkSession, tables_dir: str, weekmask: str = "1111100") -> DataFrame:
    """Exchange sessions built from a weekday mask and the published holiday list.

    Over the span of the benchmark's quotes, every weekday of the mask that the
    list doesn't call closed, with its 0-based index. Days on which the
    exchange stayed shut unscheduled are sessions here, so comparing the dates
    with the benchmark's own shows them.
    """
    t = TableSet(spark, tables_dir)
    cal = t.calendar
    if cal.first is None:
        return cal.sessions.where(F.lit(False))
    return make_calendar(cal.first, cal.last, weekmask, t.table("exchange_holidays").where("kind = 'closed'"), spark)


def benchmark_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily simple returns of the benchmark (also the market factor)."""
    return market_returns(TableSet(spark, tables_dir))


def sector_etf_returns_frame(t: TableSet) -> tuple[DataFrame, int]:
    """Fund returns on the union of fund dates (gaps filled forward), and the
    number of those dates."""
    etf = t.table("etf_prices").select("date", "tsymbol", F.abs("prc").alias("price"))
    etf = keep_best(etf, ["date", "tsymbol"], ["price"])
    cal = Calendar.from_dates(etf.select("date"))
    rows = cal.attach_idx(etf, "date").select("tsymbol", "session_idx", "price")
    last = max(cal.count - 1, 0)
    filled = align_ffill(rows, ["tsymbol"], ["price"], cal, extend_to=last)
    w = Window.partitionBy("tsymbol").orderBy("session_idx")
    prev = F.lag("price").over(w)
    prev_idx = F.lag("session_idx").over(w)
    # a lag across a gap means the fund had no earlier row: its return is null
    ret = F.when((prev_idx == F.col("session_idx") - 1) & (prev != 0), F.try_divide(F.col("price"), prev) - 1)
    body = filled.select("tsymbol", "session_idx", "date", ret.alias("ret"))
    first = rows.groupBy("tsymbol").agg(F.min("session_idx").alias("_first"))
    head = first.where(F.col("_first") > 1).select(
        "tsymbol", F.explode(F.sequence(F.lit(1), F.col("_first") - 1)).alias("session_idx"))
    head = cal.attach_date(head, "session_idx").select("tsymbol", "session_idx", "date",
                                                         F.lit(None).cast("double").alias("ret"))
    out = body.unionByName(head).where(F.col("session_idx") > 0)
    return out.select("date", "tsymbol", "ret"), cal.count


def sector_etf_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns of each sector fund on the union of their dates."""
    return sector_etf_returns_frame(TableSet(spark, tables_dir))[0]


def sector_etf_returns_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund returns laid out with one column per fund (the sector funds and
    the market fund, in name order) and one row per fund date."""
    rets, _ = sector_etf_returns_frame(TableSet(spark, tables_dir))
    return rets.groupBy("date").pivot("tsymbol", FUND_COLUMNS).agg(F.first("ret"))


def sector_proxy_frame(t: TableSet, panel: DataFrame | None = None,
                       mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Panel rows (all their columns) with the stand-in fund of their sector
    and its return. The side tables (sectors, fund returns) are small, so
    the panel keeps its partitioning."""
    mapping = dict(SECTOR_FUNDS if mapping is None else mapping)
    p = panel if panel is not None else t.panel().select("ticker", "date")
    sectors = (t.table("ticker_listing").where(F.col("vendor_table") == "SEP")
               .groupBy("ticker").agg(F.max("sector").alias("sector")))
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    j = p.join(sectors, "ticker", "left")
    j = j.withColumn("etf", F.coalesce(F.try_element_at(m, F.col("sector")), F.lit(MARKET_FUND)))
    rets, n_dates = sector_etf_returns_frame(t)
    rets = rets.select(F.col("tsymbol").alias("etf"), "date", F.col("ret").alias("etf_ret"))
    # fund returns: at most (mapped funds + market fund) x fund dates rows
    funds = len(set(mapping.values()) | {MARKET_FUND})
    rets = rets.join(F.broadcast(t.spark.createDataFrame([(f,) for f in sorted(set(mapping.values()) | {MARKET_FUND})],
                                                         "etf string")), "etf", "left_semi")
    j = j.join(small_side(rets, known_rows=funds * n_dates), ["etf", "date"], "left")
    return j.select(*p.columns, "etf", "etf_ret")


def sector_proxy_returns(spark: SparkSession, tables_dir: str,
                         mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Each panel row's sector fund (or the market fund) and its return;
    ``mapping`` names the fund of each sector."""
    return sector_proxy_frame(TableSet(spark, tables_dir), mapping=mapping)


def market_series_alignment(spark: SparkSession, tables_dir: str, start="2012-01-04",
                            end="2016-12-30") -> DataFrame:
    """Benchmark returns and treasury curves on the union of their dates:
    an absent date repeats the series' latest earlier row, remaining nulls
    take the next later value of their column, then the range is sliced."""
    t = TableSet(spark, tables_dir)
    b = market_returns(t).withColumn("_b", F.lit(True))
    tr = t.table("treasury_curves").select("date", *TENORS).withColumn("_t", F.lit(True))
    u = b.join(tr, "date", "full_outer")
    # two small market series: one ordered partition
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    bs = F.last(F.when(F.col("_b"), F.struct("ret")), ignorenulls=True).over(upto)
    ts_ = F.last(F.when(F.col("_t"), F.struct(*TENORS)), ignorenulls=True).over(upto)
    u = u.select("date", bs.alias("_bs"), ts_.alias("_ts"))
    cols = ["ret", *TENORS]
    u = u.select("date", F.col("_bs.ret").alias("ret"), *[F.col(f"_ts.{c}").alias(c) for c in TENORS])
    # the next later non-null value: a running frame in descending order
    ahead = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    u = u.select("date", *[F.last(c, ignorenulls=True).over(ahead).alias(c) for c in cols])
    u = u.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))
    return u.select("date", *cols)


def equity_returns_body(t: TableSet, tickers: DataFrame | None = None) -> DataFrame:
    """Returns on the panel rows themselves (after the first session), with
    closes filled forward and, before the first close, backward; tickers
    without any close are dropped. Columns: ticker, date, session_idx, ret,
    plus the life bounds and edge closes used to extend them."""
    p = t.panel(tickers=tickers).select("ticker", "date", "session_idx", "close")
    asset = Window.partitionBy("ticker")
    w = Window.partitionBy("ticker").orderBy("session_idx")
    first_close = F.min_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col("session_idx"))).over(asset)
    p = p.withColumn("_c0", first_close).where(F.col("_c0").isNotNull())
    p = p.withColumn("_f", F.coalesce("close", "_c0"))
    p = p.withColumn("_prev", F.coalesce(F.lag("_f").over(w), F.col("_c0")))
    p = p.withColumn("_lo", F.min("session_idx").over(asset)).withColumn("_hi", F.max("session_idx").over(asset))
    return p.withColumn("ret", F.try_divide(F.col("_f"), F.col("_prev")) - 1)


def equity_returns_frame(t: TableSet, tickers: DataFrame | None = None) -> DataFrame:
    """Returns of every panel ticker (or of ``tickers``) on every session: closes filled forward
    then backward, so returns are 0 outside the ticker's life.

    Instead of a ticker x session grid joined to the panel, the panel rows
    carry their own returns, and an asset's first and last row also give the
    sessions before and after them (with a known return of 0).
    """
    cal = t.calendar
    at, other = F.col("session_idx"), F.col("_other_idx")
    since = F.when(at == F.col("_lo"), F.lit(1)).otherwise(at)
    until = F.when(at == F.col("_hi"), F.lit(cal.count - 1)).otherwise(at)
    out = equity_returns_body(t, tickers).select(
        "ticker", "session_idx", "ret", "_c0", "_f", F.explode(F.when(since <= until, F.sequence(since, until))).alias("_other_idx"))
    edge = F.when(other < at, F.col("_c0")).otherwise(F.col("_f"))
    out = out.select("ticker", other.alias("session_idx"),
                     F.when(other == at, F.col("ret")).otherwise(F.try_divide(edge, edge) - 1).alias("ret"))
    return cal.attach_date(out, "session_idx").select("ticker", "date", "session_idx", "ret")


def equity_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns of every asset on the full session grid."""
    return equity_returns_frame(TableSet(spark, tables_dir)).select("ticker", "date", "ret")


# ---------------------------------------------------------------- reference SQL
_SESSIONS = """
sessions AS (
  SELECT date, (row_number() OVER (ORDER BY date) - 1)::INTEGER AS session_idx
  FROM (SELECT DISTINCT date FROM index_quotes))"""

SESSIONS_BETWEEN_SQL = "WITH " + _SESSIONS + """
SELECT date, session_idx FROM sessions WHERE date BETWEEN DATE '2012-01-04' AND DATE '2016-12-30'"""

SESSION_OFFSET_SQL = "WITH " + _SESSIONS + """,
days AS (SELECT DISTINCT datekey AS day FROM sf1_fundamentals),
fl AS (SELECT d.day, s.date AS session, s.session_idx FROM days d ASOF LEFT JOIN sessions s ON d.day >= s.date)
SELECT fl.day, fl.session, s2.date AS shifted
FROM fl LEFT JOIN sessions s2 ON s2.session_idx = fl.session_idx - 504"""

BENCHMARK_RETURNS_SQL = """
SELECT date, ret FROM (
  SELECT date, close / lag(close) OVER (ORDER BY date) - 1 AS ret, lag(close) OVER (ORDER BY date) AS prev
  FROM index_quotes) WHERE prev IS NOT NULL"""

_ETF = """
etf AS (SELECT DISTINCT date, tsymbol, abs(prc) AS price FROM etf_prices),
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM (SELECT DISTINCT date FROM etf)),
funds AS (SELECT DISTINCT tsymbol FROM etf),
egrid AS (SELECT f.tsymbol, d.date, d.i FROM funds f, d),
filled AS (
  SELECT g.tsymbol, g.date, g.i,
         last_value(e.price IGNORE NULLS) OVER (PARTITION BY g.tsymbol ORDER BY g.i
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM egrid g LEFT JOIN etf e ON e.tsymbol = g.tsymbol AND e.date = g.date),
etf_rets AS (
  SELECT date, tsymbol, i,
         price / lag(price) OVER (PARTITION BY tsymbol ORDER BY i) - 1 AS ret
  FROM filled)"""

SECTOR_ETF_RETURNS_SQL = "WITH " + _ETF + "\nSELECT date, tsymbol, ret FROM etf_rets WHERE i > 0"

SECTOR_ETF_RETURNS_WIDE_SQL = "WITH " + _ETF + "\nSELECT date, " + ", ".join(
    f"max(CASE WHEN tsymbol = '{f}' THEN ret END) AS {f}" for f in FUND_COLUMNS) + \
    "\nFROM etf_rets WHERE i > 0 GROUP BY date"

EXCHANGE_CALENDAR_SQL = """
WITH days AS (SELECT unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
              FROM index_quotes)
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INTEGER AS session_idx FROM days
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM exchange_holidays WHERE kind = 'closed')"""

SECTOR_PROXY_CTE = _ETF + """,
sec AS (SELECT ticker, max(sector) AS sector FROM ticker_listing WHERE vendor_table = 'SEP' GROUP BY ticker),
m AS (
  SELECT p.ticker, p.date,
    CASE s.sector
      WHEN 'Technology' THEN 'QZTK' WHEN 'Industrials' THEN 'QZIN' WHEN 'Energy' THEN 'QZEN'
      WHEN 'Utilities' THEN 'QZUT' WHEN 'Consumer Cyclical' THEN 'QZCY' WHEN 'Healthcare' THEN 'QZHL'
      WHEN 'Financial Services' THEN 'QZFN' WHEN 'Basic Materials' THEN 'QZMT'
      WHEN 'Consumer Defensive' THEN 'QZDF' WHEN 'Real Estate' THEN 'QZRE'
      WHEN 'Communication Services' THEN 'QZCM' ELSE 'QZMK' END AS etf
  FROM panel p LEFT JOIN sec s USING (ticker)),
proxy AS (
  SELECT m.ticker, m.date, m.etf, r.ret AS etf_ret
  FROM m LEFT JOIN etf_rets r ON r.tsymbol = m.etf AND r.date = m.date AND r.i > 0)"""

SECTOR_PROXY_RETURNS_SQL = "WITH " + _PANEL + "," + SECTOR_PROXY_CTE + "\nSELECT ticker, date, etf, etf_ret FROM proxy"

MARKET_SERIES_ALIGNMENT_SQL = """
WITH b AS (
  SELECT date, ret FROM (
    SELECT date, close / lag(close) OVER (ORDER BY date) - 1 AS ret, lag(close) OVER (ORDER BY date) AS prev
    FROM index_quotes) WHERE prev IS NOT NULL),
u AS (
  SELECT coalesce(b.date, t.date) AS date, b.date IS NOT NULL AS hb, t.date IS NOT NULL AS ht,
         b.ret, t.m1, t.m3, t.m6, t.y1, t.y2, t.y3, t.y5, t.y7, t.y10, t.y20, t.y30
  FROM b FULL OUTER JOIN treasury_curves t ON b.date = t.date),
f AS (
  SELECT date,
    last_value(CASE WHEN hb THEN {'v': ret} END IGNORE NULLS) OVER w AS bb,
    last_value(CASE WHEN ht THEN {'m1': m1, 'm3': m3, 'm6': m6, 'y1': y1, 'y2': y2, 'y3': y3, 'y5': y5,
                                  'y7': y7, 'y10': y10, 'y20': y20, 'y30': y30} END IGNORE NULLS) OVER w AS tt
  FROM u WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT date, bb.v AS ret, tt.m1, tt.m3, tt.m6, tt.y1, tt.y2, tt.y3, tt.y5, tt.y7, tt.y10, tt.y20, tt.y30 FROM f),
h AS (
  SELECT date,
    first_value(ret IGNORE NULLS) OVER a AS ret, first_value(m1 IGNORE NULLS) OVER a AS m1,
    first_value(m3 IGNORE NULLS) OVER a AS m3, first_value(m6 IGNORE NULLS) OVER a AS m6,
    first_value(y1 IGNORE NULLS) OVER a AS y1, first_value(y2 IGNORE NULLS) OVER a AS y2,
    first_value(y3 IGNORE NULLS) OVER a AS y3, first_value(y5 IGNORE NULLS) OVER a AS y5,
    first_value(y7 IGNORE NULLS) OVER a AS y7, first_value(y10 IGNORE NULLS) OVER a AS y10,
    first_value(y20 IGNORE NULLS) OVER a AS y20, first_value(y30 IGNORE NULLS) OVER a AS y30
  FROM g WINDOW a AS (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT * FROM h WHERE date BETWEEN DATE '2012-01-04' AND DATE '2016-12-30'"""

EQUITY_RETURNS_CTE = _PANEL + """,
tick AS (SELECT DISTINCT ticker FROM panel WHERE close IS NOT NULL),
tgrid AS (SELECT t.ticker, s.date, s.session_idx FROM tick t, sessions s),
g AS (
  SELECT g.ticker, g.date, g.session_idx,
    coalesce(last_value(p.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.session_idx
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(p.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.session_idx
                                                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS c
  FROM tgrid g LEFT JOIN panel p ON p.ticker = g.ticker AND p.session_idx = g.session_idx),
eqret AS (
  SELECT ticker, date, session_idx, ret FROM (
    SELECT ticker, date, session_idx,
           c / lag(c) OVER (PARTITION BY ticker ORDER BY session_idx) - 1 AS ret FROM g)
  WHERE session_idx > 0)"""

EQUITY_RETURNS_SQL = "WITH " + EQUITY_RETURNS_CTE + "\nSELECT ticker, date, ret FROM eqret"
