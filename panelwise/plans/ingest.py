"""Ingest jobs: vendor price files into bundles, listings into codes,
fundamentals into filings, and the stores that keep them current.

Jobs whose purpose is to store something write into a fresh folder under
the session's checkpoint root and return what they read back, so the
returned frame has the lineage of a table scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.cleaning import abnormal_returns as _abnormal_returns
from panelwise.operators.cleaning import adjust_prices, calendar_audit as _calendar_audit
from panelwise.operators.cleaning import keep_best, select_filings
from panelwise.plans.common import TableSet
from panelwise.session import as_is, materialize, new_work_dir
from panelwise.sources import crsp, crypto
from panelwise.sources.fundamentals import SF1_DIMENSIONS, SF1_FIELDS, SF1_SCHEMA, stage_filings
from panelwise.sources.listings import listing_static_codes as _listing_codes
from panelwise.sources.listings import nasdaq_sector_codes as _nasdaq_codes
from panelwise.sources.sep import BAR_FIELDS, SEP_SCHEMA, SEP_PANEL_SQL as _PANEL, latest_prices, sep_bundle
from panelwise.sources.store import KeyedTable, read_bundle, write_bundle
from panelwise.streaming.upserts import (FILING_COLUMNS, PRICE_COLUMNS, filings_state_table, latest_filings_stream,
                                         price_deliveries_stream, price_table, read_table_stream)

SEP_BAR_COLUMNS = ["sid", "ticker", "date", *BAR_FIELDS]


# ---------------------------------------------------------------- SEP
def ingest_sep_bundle(spark: SparkSession, tables_dir: str, start=None, end=None,
                      files: Mapping[str, str] | None = None) -> DataFrame:
    """Ingest the SEP dump into a bundle folder and return its bars.

    ``files`` gives the path of the vendor's CSV dump (``{"sep_prices": path}``)
    to read instead of the table; its malformed records go into the bundle's reports.
    """
    t = TableSet(spark, tables_dir, files)
    bundle = sep_bundle(t.table("sep_prices"), t.calendar, start, end, reuse=materialize)
    bundle.reports.update(t.malformed)
    folder = write_bundle(bundle, new_work_dir(spark, "sep-bundle"))
    return read_bundle(spark, folder, SEP_BAR_COLUMNS)["bars"]


def sep_asset_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset master of the SEP bundle."""
    t = TableSet(spark, tables_dir)
    return sep_bundle(t.table("sep_prices"), t.calendar).assets


def abnormal_returns(spark: SparkSession, tables_dir: str, thresh: float = 3.0) -> DataFrame:
    """Close-to-close returns above ``thresh`` in the vendor file, before filling."""
    t = TableSet(spark, tables_dir)
    return _abnormal_returns(latest_prices(t.table("sep_prices")), "ticker", "date", "close", thresh)


def bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the SEP bundle (all tables) and read its bars back unchanged."""
    t = TableSet(spark, tables_dir)
    bundle = sep_bundle(t.table("sep_prices"), t.calendar, reuse=materialize)
    folder = write_bundle(bundle, new_work_dir(spark, "roundtrip"))
    return read_bundle(spark, folder, SEP_BAR_COLUMNS)["bars"]


def sep_revision_upsert(spark: SparkSession, tables_dir: str, cutoff="2017-01-10") -> DataFrame:
    """Load the price file in two deliveries (before and from ``cutoff`` by
    lastupdated) and merge the second into the first by (ticker, date)."""
    t = TableSet(spark, tables_dir)
    prices = t.table("sep_prices").select(*PRICE_COLUMNS)
    table = price_table(spark, new_work_dir(spark, "sep-prices"))
    first = F.col("lastupdated") < F.lit(cutoff).cast("date")
    table.overwrite(prices.where(first))
    table.merge(prices.where(~first | F.col("lastupdated").isNull()))
    return table.read().select(*PRICE_COLUMNS)


# ---------------------------------------------------------------- CRSP
def _crsp(t: TableSet, reuse=as_is, start=None, end=None):
    bundle = crsp.crsp_bundle(t.table("crsp_daily"), t.calendar, reuse, start, end)
    bundle.reports.update(t.malformed)
    return bundle


def calendar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing sessions and off-calendar rows per security, before cleaning."""
    t = TableSet(spark, tables_dir)
    return _calendar_audit(crsp.crsp_rows(t.table("crsp_daily")), "permno", "date", t.calendar)


def ingest_crsp_bundle(spark: SparkSession, tables_dir: str, start=None, end=None,
                       files: Mapping[str, str] | None = None) -> DataFrame:
    """Clean the security file (the table, or a CSV dump in ``files``) into a
    bundle folder and return its bars."""
    folder = _crsp_folder(TableSet(spark, tables_dir, files), start, end)
    cols = ["sid", "permno", "date", *BAR_FIELDS]
    return read_bundle(spark, folder, cols)["bars"]


def _crsp_folder(t: TableSet, start=None, end=None) -> str:
    return write_bundle(_crsp(t, materialize, start, end), new_work_dir(t.spark, "crsp-bundle"))


def crsp_dividends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash dividends of the securities that survive ingestion."""
    return _crsp(TableSet(spark, tables_dir)).dividends


def crsp_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split ratios of the securities that survive ingestion."""
    return _crsp(TableSet(spark, tables_dir)).splits


def extreme_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split ratios above 100 or below 0.01, kept in the split table."""
    return _crsp(TableSet(spark, tables_dir)).reports["extreme_splits"]


def crsp_asset_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset master of the security-keyed bundle."""
    return _crsp(TableSet(spark, tables_dir)).assets


def adjusted_prices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cleaned bars back-adjusted for splits and dividends as of one date."""
    b = _crsp(TableSet(spark, tables_dir), reuse=materialize)
    return adjust_prices(b.bars, b.splits, b.dividends, "permno", as_of)


# ---------------------------------------------------------------- crypto
def every_day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One session per UTC day over the span of the coin price files."""
    return crypto.every_day_sessions(TableSet(spark, tables_dir).table("coin_prices"))


def _coin_bundle(t: TableSet, reuse=as_is, starts=None, start=None, end=None):
    bundle = crypto.crypto_bundle(t.table("coin_prices"), starts, reuse=reuse, start=start, end=end)
    bundle.reports.update(t.malformed)
    return bundle


def ingest_crypto_bundle(spark: SparkSession, tables_dir: str, starts: dict | None = None, start=None, end=None,
                         files: Mapping[str, str] | None = None) -> DataFrame:
    """Coin prices into a bundle folder on an every-day grid; returns the bars.

    ``starts`` maps symbols to the dates from which their prices are real;
    ``files`` can name a folder with one CSV per coin to read instead of the table.
    """
    folder = _coin_folder(TableSet(spark, tables_dir, files), starts, start, end)
    return read_bundle(spark, folder, ["sid", "symbol", "date", *crypto.COIN_FIELDS])["bars"]


def _coin_folder(t: TableSet, starts: dict | None = None, start=None, end=None) -> str:
    return write_bundle(_coin_bundle(t, materialize, starts, start, end), new_work_dir(t.spark, "crypto-bundle"))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every security and coin row that ingestion leaves out, and the rule that rejected it.

    Both bundles are written, each with the table of its rejects beside the bars;
    the bars' source rows and the rejects make up the whole price table.
    """
    t = TableSet(spark, tables_dir)
    parts = [spark.read.parquet(f"{folder}/reports/rejects").select(F.lit(source).alias("source"), "asset", "date", "reason")
             for source, folder in (("crsp", _crsp_folder(t)), ("coin", _coin_folder(t)))]
    return parts[0].unionByName(parts[1])


def _metrics(t: TableSet) -> DataFrame:
    return crypto.coin_metrics(t.table("coin_metrics"), crypto.known_symbols(t.table("coin_prices")))


def ingest_coin_metrics(spark: SparkSession, tables_dir: str, files: Mapping[str, str] | None = None) -> DataFrame:
    """Per-coin metrics (the table, or a folder of CSV files in ``files``) into
    one stored metric table, read back."""
    folder = new_work_dir(spark, "coin-metrics")
    _metrics(TableSet(spark, tables_dir, files)).write.parquet(folder)
    return spark.read.parquet(folder).select("symbol", "ts", "marketcap_dominance")


def densify_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric table made rectangular over observed timestamps."""
    t = TableSet(spark, tables_dir)
    return crypto.densify_metrics(_metrics(t), crypto.known_symbols(t.table("coin_prices")))


def dense_metric_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin bars with the metric of the same day (no carry-forward)."""
    t = TableSet(spark, tables_dir)
    return crypto.dense_metric_lookup(_coin_bundle(t).bars, _metrics(t))


def coin_dominance_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coin market as one index: each day's return over all coins, weighted by the dominance of the day before."""
    return crypto.dominance_index(dense_metric_lookup(spark, tables_dir))


# ---------------------------------------------------------------- listings
def listing_static_codes(spark: SparkSession, tables_dir: str, min_rows: int = 0) -> DataFrame:
    """Sector, exchange and category codes per SEP ticker, stored as the static table."""
    t = TableSet(spark, tables_dir)
    codes = _listing_codes(t.table("ticker_listing"), t.table("sep_prices"), min_rows)
    folder = new_work_dir(spark, "static-codes")
    codes.write.parquet(folder)
    return spark.read.parquet(folder).select("ticker", "sector", "exchange", "category")


def nasdaq_sector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange-listing sector code per SEP ticker."""
    t = TableSet(spark, tables_dir)
    return _nasdaq_codes(t.table("nasdaq_listing"), t.table("sep_prices"))


# ---------------------------------------------------------------- fundamentals
def ingest_sf1_filings(spark: SparkSession, tables_dir: str, fields: Sequence[str] = SF1_FIELDS,
                       dimensions: Sequence[str] = SF1_DIMENSIONS, files: Mapping[str, str] | None = None) -> DataFrame:
    """Stage quarterly fundamentals (the table, or a CSV dump in ``files``) into
    the filings table (stored, with the list of dropped tickers) and return the
    stored filings, with a column per field and dimension."""
    t = TableSet(spark, tables_dir, files)
    filings, dropped = stage_filings(t.table("sf1_fundamentals"), t.table("sep_prices").select("ticker"),
                                      fields, dimensions)
    folder = new_work_dir(spark, "filings")
    filings.write.parquet(f"{folder}/filings")
    dropped.write.parquet(f"{folder}/dropped_tickers")
    return spark.read.parquet(f"{folder}/filings")


def select_quarterly_filings(spark: SparkSession, tables_dir: str, dimension: str = "ARQ",
                             start="2012-01-01", end="2015-12-31") -> DataFrame:
    """One dimension of the fundamentals within a fiscal-period range."""
    t = TableSet(spark, tables_dir)
    f = select_filings(t.table("sf1_fundamentals"), dimension, start, end)
    f = f.select("ticker", "datekey", "calendardate", *SF1_FIELDS, "dimension")
    f = keep_best(f, ["ticker", "dimension", "datekey", "calendardate"], list(SF1_FIELDS))
    return f.select("ticker", "datekey", "calendardate", *SF1_FIELDS)


# ---------------------------------------------------------------- streams
def latest_filings_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the newest-filing stream over the fundamentals table to completion
    and return the stored state table."""
    folder = new_work_dir(spark, "filings-stream")
    stream = read_table_stream(spark, tables_dir, "sf1_fundamentals", SF1_SCHEMA)
    q = latest_filings_stream(stream, f"{folder}/state", f"{folder}/checkpoint")
    q.awaitTermination()
    return filings_state_table(spark, f"{folder}/state").read().select(*FILING_COLUMNS)


def sep_prices_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price-delivery stream over the price table to completion and
    return the stored, upserted bars."""
    folder = new_work_dir(spark, "prices-stream")
    stream = read_table_stream(spark, tables_dir, "sep_prices", SEP_SCHEMA)
    q = price_deliveries_stream(stream, f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{folder}/table", ["ticker", "date"], []).read().select(*PRICE_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named after the tables.
_SEP_SIDS = _PANEL + """,
sids AS (SELECT ticker, (dense_rank() OVER (ORDER BY ticker) - 1)::BIGINT AS sid FROM (SELECT DISTINCT ticker FROM oncal))"""

INGEST_SEP_BUNDLE_SQL = "WITH " + _SEP_SIDS + """
SELECT s.sid, p.ticker, p.date, p.open, p.high, p.low, p.close, p.volume FROM panel p JOIN sids s USING (ticker)"""

BUNDLE_ROUNDTRIP_SQL = INGEST_SEP_BUNDLE_SQL

SEP_ASSET_MASTER_SQL = "WITH " + _SEP_SIDS + """
SELECT s.sid, p.ticker AS symbol, p.ticker AS asset_name, 'NYSE' AS exchange, min(p.date) AS start_date,
       max(p.date) AS end_date, max(p.date) + 1 AS auto_close_date
FROM panel p JOIN sids s USING (ticker) GROUP BY s.sid, p.ticker"""

ABNORMAL_RETURNS_SQL = "WITH " + _PANEL + """,
r AS (SELECT ticker, date, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close, close FROM latest)
SELECT ticker, date, prev_close, close, close / prev_close - 1 AS ret
FROM r WHERE prev_close <> 0 AND close / prev_close - 1 > 3.0"""

SEP_REVISION_UPSERT_SQL = "WITH " + _PANEL + """
SELECT ticker, date, open, high, low, close, volume, dividends, closeunadj, lastupdated FROM latest"""

SEP_PRICES_STREAM_MERGE_SQL = SEP_REVISION_UPSERT_SQL

_SESSIONS = """
sessions AS (
  SELECT date, (row_number() OVER (ORDER BY date) - 1)::INTEGER AS session_idx
  FROM (SELECT DISTINCT date FROM index_quotes))"""

CALENDAR_AUDIT_SQL = "WITH " + _SESSIONS + """,
rows AS (SELECT DISTINCT permno, date FROM crsp_daily),
b AS (SELECT permno, min(date) AS lo, max(date) AS hi FROM rows GROUP BY permno)
SELECT b.permno, s.date, 'missing' AS kind FROM b JOIN sessions s ON s.date BETWEEN b.lo AND b.hi
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.permno = b.permno AND r.date = s.date)
UNION ALL
SELECT r.permno, r.date, 'off_calendar' FROM rows r WHERE r.date NOT IN (SELECT date FROM sessions)"""

_CRSP = _SESSIONS + """,
rows AS (SELECT DISTINCT * FROM crsp_daily),
t1 AS (SELECT *, count(tsymbol) OVER (PARTITION BY permno ORDER BY date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM rows),
t2 AS (SELECT * EXCLUDE (seen) FROM t1 WHERE seen > 0),
t3 AS (SELECT *, first_value(primexch) OVER (PARTITION BY permno ORDER BY date) AS fx FROM t2),
t4 AS (SELECT * EXCLUDE (fx) FROM t3 WHERE fx IS NULL OR fx <> 'X'),
moved AS (
  SELECT a.date, a.permno, a.permco, a.cusip, a.tsymbol, a.primexch, a.prc, a.vol, a.openprc, a.askhi, a.bidlo,
    CASE WHEN b.permno IS NOT NULL THEN b.divamt ELSE a.divamt END AS divamt,
    CASE WHEN b.permno IS NOT NULL THEN b.facpr ELSE a.facpr END AS facpr,
    CASE WHEN b.permno IS NOT NULL THEN b.dclrdt ELSE a.dclrdt END AS dclrdt,
    CASE WHEN b.permno IS NOT NULL THEN b.rcrddt ELSE a.rcrddt END AS rcrddt,
    CASE WHEN b.permno IS NOT NULL THEN b.paydt ELSE a.paydt END AS paydt
  FROM t4 a LEFT JOIN t4 b ON b.permno = a.permno AND b.date = DATE '2012-10-29' AND a.date = DATE '2012-10-31'
  WHERE a.date <> DATE '2012-10-29'),
cov AS (SELECT permno, count(*) AS n, min(date) AS lo, max(date) AS hi FROM moved GROUP BY permno),
covok AS (SELECT c.permno FROM cov c
          WHERE c.n >= 0.5 * (SELECT count(*) FROM sessions s WHERE s.date BETWEEN c.lo AND c.hi)),
t5 AS (SELECT * FROM moved WHERE permno IN (SELECT permno FROM covok)),
g AS (SELECT *, lag(date) OVER (PARTITION BY permno ORDER BY date) AS pd,
             row_number() OVER (PARTITION BY permno ORDER BY date DESC) AS rnd FROM t5),
gg AS (SELECT g.*, (SELECT count(*) FROM sessions s WHERE s.date > g.pd AND s.date < g.date) AS gap FROM g),
runs AS (SELECT permno, sum(CASE WHEN gap > 0 THEN 1 ELSE 0 END) AS runs,
                max(CASE WHEN rnd = 1 THEN gap END) AS lastgap FROM gg GROUP BY permno),
kept AS (SELECT gg.* FROM gg JOIN runs USING (permno) WHERE NOT (runs = 1 AND lastgap > 0 AND rnd <= 2)),
csids AS (SELECT permno, (dense_rank() OVER (ORDER BY permno) - 1)::BIGINT AS sid FROM (SELECT DISTINCT permno FROM kept)),
cbars AS (SELECT s.sid, k.permno, k.date, k.openprc AS open, k.askhi AS high, k.bidlo AS low, abs(k.prc) AS close,
                 k.vol AS volume FROM kept k JOIN csids s USING (permno)),
moved_all AS (
  SELECT a.date, a.permno,
    CASE WHEN b.permno IS NOT NULL THEN b.divamt ELSE a.divamt END AS divamt,
    CASE WHEN b.permno IS NOT NULL THEN b.facpr ELSE a.facpr END AS facpr,
    CASE WHEN b.permno IS NOT NULL THEN b.dclrdt ELSE a.dclrdt END AS dclrdt,
    CASE WHEN b.permno IS NOT NULL THEN b.rcrddt ELSE a.rcrddt END AS rcrddt,
    CASE WHEN b.permno IS NOT NULL THEN b.paydt ELSE a.paydt END AS paydt
  FROM rows a LEFT JOIN rows b ON b.permno = a.permno AND b.date = DATE '2012-10-29' AND a.date = DATE '2012-10-31'
  WHERE a.date <> DATE '2012-10-29' AND a.permno IN (SELECT permno FROM csids)),
cdivs AS (SELECT permno, date AS ex_date, dclrdt AS declared_date, rcrddt AS record_date, paydt AS pay_date,
                 divamt AS amount FROM moved_all WHERE facpr = 0),
csplits AS (SELECT permno, date AS effective_date, 1.0 / (1.0 + facpr) AS ratio FROM moved_all
            WHERE facpr IS NOT NULL AND facpr <> 0 AND facpr <> -1)"""

INGEST_CRSP_BUNDLE_SQL = "WITH " + _CRSP + "\nSELECT * FROM cbars"
CRSP_DIVIDENDS_SQL = "WITH " + _CRSP + "\nSELECT * FROM cdivs"
CRSP_SPLITS_SQL = "WITH " + _CRSP + "\nSELECT * FROM csplits"
EXTREME_SPLITS_SQL = "WITH " + _CRSP + "\nSELECT * FROM csplits WHERE ratio > 100 OR ratio < 0.01"

CRSP_ASSET_MASTER_SQL = "WITH " + _CRSP + """
SELECT s.sid, k.permno, arg_min(k.cusip || '-' || k.tsymbol, k.date) AS symbol, arg_min(k.cusip, k.date) AS asset_name,
       arg_min(k.primexch, k.date) AS exchange, min(k.date) AS start_date, max(k.date) AS end_date,
       max(k.date) + 1 AS auto_close_date
FROM kept k JOIN csids s USING (permno) GROUP BY s.sid, k.permno"""

ADJUSTED_PRICES_SQL = "WITH " + _CRSP + """,
asof_d AS (SELECT max(date) AS d FROM cbars),
dfac AS (
  SELECT v.permno, v.ex_date AS d,
         CASE WHEN v.amount IS NOT NULL AND v.amount <> 0 AND b.close IS NOT NULL AND b.close <> 0
              THEN 1 - v.amount / b.close END AS f
  FROM cdivs v ASOF LEFT JOIN cbars b ON b.permno = v.permno AND v.ex_date > b.date),
fac AS (SELECT permno, effective_date AS d, ratio AS f, ratio AS fs FROM csplits
        UNION ALL SELECT permno, d, f, NULL FROM dfac)
SELECT b.permno, b.date, b.close, b.volume,
  b.close * coalesce((SELECT product(f) FROM fac x WHERE x.permno = b.permno AND x.d > b.date
                        AND x.d <= (SELECT d FROM asof_d) AND x.f IS NOT NULL), 1) AS adj_close,
  b.volume / coalesce((SELECT product(fs) FROM fac x WHERE x.permno = b.permno AND x.d > b.date
                         AND x.d <= (SELECT d FROM asof_d) AND x.fs IS NOT NULL), 1) AS adj_volume
FROM cbars b WHERE b.date <= (SELECT d FROM asof_d)"""

EVERY_DAY_CALENDAR_SQL = """
WITH b AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM coin_prices),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM b)
SELECT date, (date - lo)::INTEGER AS session_idx, CAST(date AS TIMESTAMPTZ) AS open_ts,
       CAST(date AS TIMESTAMPTZ) + INTERVAL 23 HOURS + INTERVAL 59 MINUTES AS close_ts FROM d"""

_COINS = """
r AS (SELECT split_part(file_name, '.', 1) AS symbol, CAST(ts AS DATE) AS date, open, high, low, close, volume
      FROM coin_prices),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY close DESC NULLS LAST, open DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM r) WHERE rn = 1),
cnt AS (SELECT symbol, min(date) AS lo, max(date) AS hi, count(*) AS n FROM best GROUP BY symbol),
keep AS (SELECT * FROM cnt WHERE (hi - lo + 1) - n <= 20),
cgrid AS (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM keep),
cj AS (SELECT g.symbol, g.date, b.open, b.high, b.low, b.close, b.volume
       FROM cgrid g LEFT JOIN best b USING (symbol, date)),
mins AS (SELECT symbol, min(low) AS m FROM cj GROUP BY symbol),
ks AS (SELECT symbol, CASE WHEN m > 0 THEN (SELECT min(i) FROM range(0, 2000) t(i) WHERE m * pow(2, i) >= 10) END AS k
       FROM mins),
coin_sids AS (SELECT symbol, (dense_rank() OVER (ORDER BY symbol) - 1)::BIGINT AS sid FROM keep),
coin_bars AS (
  SELECT s.sid, j.symbol, j.date, j.open * coalesce(pow(2, k.k), 1) AS open, j.high * coalesce(pow(2, k.k), 1) AS high,
         j.low * coalesce(pow(2, k.k), 1) AS low, j.close * coalesce(pow(2, k.k), 1) AS close,
         j.volume / coalesce(pow(2, k.k), 1) AS volume
  FROM cj j JOIN ks k USING (symbol) JOIN coin_sids s USING (symbol)),
known AS (SELECT DISTINCT split_part(file_name, '.', 1) AS symbol FROM coin_prices),
metrics AS (
  SELECT upper(split_part(file_name, '.', 1)) AS symbol, ts, max(marketcap_dominance) AS marketcap_dominance
  FROM coin_metrics WHERE file_name LIKE '%.csv' AND upper(split_part(file_name, '.', 1)) IN (SELECT symbol FROM known)
  GROUP BY 1, 2)"""

INGEST_CRYPTO_BUNDLE_SQL = "WITH " + _COINS + "\nSELECT * FROM coin_bars"
INGEST_COIN_METRICS_SQL = "WITH " + _COINS + "\nSELECT symbol, ts, marketcap_dominance FROM metrics"
DENSIFY_METRICS_SQL = "WITH " + _COINS + """
SELECT k.symbol, t.ts, m.marketcap_dominance
FROM known k CROSS JOIN (SELECT DISTINCT ts FROM metrics) t
LEFT JOIN metrics m ON m.symbol = k.symbol AND m.ts = t.ts"""
DENSE_METRIC_LOOKUP_SQL = "WITH " + _COINS + """
SELECT b.symbol, b.date, b.close, m.marketcap_dominance
FROM coin_bars b LEFT JOIN metrics m ON m.symbol = b.symbol AND m.ts = CAST(b.date AS TIMESTAMPTZ)"""

COIN_DOMINANCE_INDEX_SQL = "WITH d AS (" + DENSE_METRIC_LOOKUP_SQL + """),
p AS (SELECT a.date, a.close / b.close - 1 AS r, b.marketcap_dominance AS m,
        sum(b.marketcap_dominance) OVER (PARTITION BY a.date) AS total
      FROM d a JOIN d b ON a.symbol = b.symbol AND a.date = b.date + 1
      WHERE a.close IS NOT NULL AND b.close > 0 AND b.marketcap_dominance > 0),
i AS (SELECT date, count(*) AS n_coins, sum(m / total * r) AS ret, sum((m / total) ** 2) AS concentration FROM p GROUP BY date)
SELECT date, n_coins, ret, product(1 + ret) OVER (ORDER BY date) AS level, concentration FROM i"""

LISTING_STATIC_CODES_SQL = """
WITH kept AS (SELECT * FROM ticker_listing WHERE vendor_table = 'SEP' AND exchange IS NOT NULL AND exchange <> 'INDEX'),
c AS (
  SELECT ticker,
    max(list_position(['Technology', 'Industrials', 'Energy', 'Utilities', 'Consumer Cyclical', 'Healthcare',
        'Financial Services', 'Basic Materials', 'Consumer Defensive', 'Real Estate', 'Communication Services'],
        sector) - 1) AS sector,
    max(list_position(['NYSE', 'NASDAQ', 'NYSEMKT', 'OTC', 'NYSEARCA', 'BATS'], exchange) - 1) AS exchange,
    max(list_position(['Domestic', 'Canadian', 'Domestic Primary', 'Domestic Secondary', 'Canadian Primary',
        'Domestic Preferred', 'Domestic Warrant', 'Canadian Warrant', 'Canadian Preferred', 'ADR', 'ADR Primary',
        'ADR Warrant', 'ADR Preferred', 'ADR Secondary'], category) - 1) AS category
  FROM kept GROUP BY ticker)
SELECT t.ticker, coalesce(c.sector, -1)::INTEGER AS sector, coalesce(c.exchange, -1)::INTEGER AS exchange,
       coalesce(c.category, -1)::INTEGER AS category
FROM (SELECT DISTINCT ticker FROM sep_prices) t LEFT JOIN c USING (ticker)"""

NASDAQ_SECTOR_CODES_SQL = """
WITH c AS (
  SELECT symbol AS ticker,
    min(list_position(['Basic Industries', 'Capital Goods', 'Consumer Durables', 'Consumer Non-Durables',
        'Consumer Services', 'Energy', 'Finance', 'Health Care', 'Miscellaneous', 'Public Utilities', 'Technology',
        'Transportation'], sector) - 1) AS code
  FROM nasdaq_listing GROUP BY symbol)
SELECT t.ticker, coalesce(c.code, -1)::INTEGER AS sector
FROM (SELECT DISTINCT ticker FROM sep_prices) t LEFT JOIN c USING (ticker)"""

INGEST_SF1_FILINGS_SQL = """
WITH k AS (SELECT * FROM sf1_fundamentals WHERE ticker IN (SELECT DISTINCT ticker FROM sep_prices)
           AND dimension IN ('ARQ', 'ART')),
f AS (
  SELECT ticker, datekey,
    arg_max({'netinc': netinc, 'equity': equity, 'bvps': bvps, 'sps': sps, 'fcfps': fcfps, 'price': price},
            calendardate) FILTER (WHERE dimension = 'ARQ') AS q,
    arg_max({'netinc': netinc, 'equity': equity, 'bvps': bvps, 'sps': sps, 'fcfps': fcfps, 'price': price},
            calendardate) FILTER (WHERE dimension = 'ART') AS t
  FROM k GROUP BY ticker, datekey)
SELECT ticker, datekey, q.netinc AS netinc_arq, t.netinc AS netinc_art, q.equity AS equity_arq,
  t.equity AS equity_art, q.bvps AS bvps_arq, t.bvps AS bvps_art, q.sps AS sps_arq, t.sps AS sps_art,
  q.fcfps AS fcfps_arq, t.fcfps AS fcfps_art, q.price AS price_arq, t.price AS price_art
FROM f"""

SELECT_QUARTERLY_FILINGS_SQL = """
SELECT DISTINCT ticker, datekey, calendardate, netinc, equity, bvps, sps, fcfps, price
FROM sf1_fundamentals
WHERE dimension = 'ARQ' AND calendardate BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'"""

LATEST_FILINGS_STREAM_SQL = """
SELECT ticker, dimension, calendardate, datekey, lastupdated, netinc, equity, bvps, sps, fcfps, price FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, dimension
    ORDER BY datekey DESC NULLS LAST, calendardate DESC NULLS LAST, lastupdated DESC NULLS LAST,
             netinc DESC NULLS LAST, equity DESC NULLS LAST, bvps DESC NULLS LAST, sps DESC NULLS LAST,
             fcfps DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM sf1_fundamentals) WHERE rn = 1"""
