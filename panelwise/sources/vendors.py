"""Further vendor layouts: a ticker-keyed dump with a dividend file,
one-file-per-symbol price folders, and flat fundamentals.

* ``zacks_bundle``: keyed by ``m_ticker``; unused columns, rows before the
  start date and incomplete rows are dropped (in that order), and listings
  whose earliest row is on an excluded exchange are skipped. No calendar check.
* ``iex_bundle``: one CSV per symbol; empty files and files lacking an
  expected column are skipped; the adjusted ``f*`` prices are used and put
  on the session grid with gaps left null.
* ``flat_filings``: a flat fundamentals file keyed by (ticker, date), tickers
  upper-cased, repeated columns dropped, unknown tickers dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from panelwise.operators.align import align_null
from panelwise.operators.calendar import Calendar
from panelwise.operators.cleaning import (between_days, drop_incomplete, exclude_exchanges, keep_best, kept_rows, rejected_rows,
                                          under_review)
from panelwise.sources.sep import BAR_FIELDS, PriceBundle, assign_sids, exchanges_table
from panelwise.sources.tables import read_csv, read_csv_by_header

ZACKS_NAMES = ("m_ticker", "ticker", "comp_name", "comp_name_2", "exchange", "currency_code")
ZACKS_SCHEMA = StructType([*[StructField(c, StringType()) for c in ZACKS_NAMES],
                           StructField("date", DateType()),
                           *[StructField(c, DoubleType()) for c in BAR_FIELDS]])
ZACKS_DIVIDEND_SCHEMA = StructType([*[StructField(c, StringType()) for c in ZACKS_NAMES],
                                    StructField("div_ex_date", DateType()),
                                    StructField("div_amt", DoubleType()),
                                    StructField("per_end_date", DateType())])
# Columns the dump carries but the bundle does not use.
ZACKS_UNUSED = ("comp_name_2", "currency_code")
# Listings on these exchanges (by their earliest row) are not ingested.
ZACKS_EXCLUDED = ("OTC", "OTCBB", "INDX")
ZACKS_START = dt.date(2009, 1, 2)

# The per-symbol price files: the fields used, and the full header every
# file must carry to be read.
IEX_FIELDS = {"symbol": "string", "date": "date", "fOpen": "double", "fHigh": "double", "fLow": "double",
              "fClose": "double", "fVolume": "double"}
IEX_REQUIRED = ("close", "high", "low", "open", "symbol", "volume", "id", "key", "subkey", "date", "updated",
                "changeOverTime", "marketChangeOverTime", "uOpen", "uClose", "uHigh", "uLow", "uVolume",
                "fOpen", "fClose", "fHigh", "fLow", "fVolume", "label", "change", "changePercent")

FLAT_FIELDS = ("Revenue", "Net_Income", "Total_Assets", "Total_Current_Liabilities", "Shareholder_Equity", "roe")


def read_zacks_dump(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, ZACKS_SCHEMA)


def read_zacks_dividends(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, ZACKS_DIVIDEND_SCHEMA)


def zacks_bundle(prices: DataFrame, dividends: DataFrame | None = None, start=ZACKS_START, end=None) -> PriceBundle:
    """Bars (sid, m_ticker, date, OHLCV), assets and dividends of the dump from
    ``start`` to ``end``, and the rows of excluded listings as a report."""
    rows = drop_incomplete(prices, ZACKS_UNUSED, start)
    judged = exclude_exchanges(under_review(between_days(rows, "date", end=end)), "m_ticker", "date", "exchange", ZACKS_EXCLUDED)
    rows = kept_rows(judged)
    rows = keep_best(rows, ["m_ticker", "date"], ["close", "open", "high", "low", "volume"])
    sids = assign_sids(rows, "m_ticker")
    bars = rows.join(sids, "m_ticker").select("sid", "m_ticker", "date", *BAR_FIELDS)
    first = F.min_by(F.struct("ticker", "comp_name", "exchange"), F.col("date"))
    a = rows.groupBy("m_ticker").agg(first.alias("_f"), F.min("date").alias("start_date"),
                                     F.max("date").alias("end_date"))
    assets = a.join(sids, "m_ticker").select(
        "sid", F.col("_f.ticker").alias("symbol"), F.col("_f.comp_name").alias("asset_name"),
        F.col("_f.exchange").alias("exchange"), "start_date", "end_date",
        F.date_add("end_date", 1).alias("auto_close_date"))
    spark = prices.sparkSession
    if dividends is None:
        divs = spark.createDataFrame(
            [], "sid long, ex_date date, declared_date date, record_date date, pay_date date, amount double")
    else:
        d = dividends.where(F.col("div_ex_date") >= F.lit(start).cast("date")).join(sids, "m_ticker")
        divs = d.select("sid", F.col("div_ex_date").alias("ex_date"), F.col("div_ex_date").alias("declared_date"),
                        F.col("div_ex_date").alias("record_date"), F.col("div_ex_date").alias("pay_date"),
                        F.col("div_amt").alias("amount"))
    exch = rows.select("exchange").distinct().select("exchange", F.col("exchange").alias("canonical_name"),
                                                     F.lit("US").alias("country_code"))
    return PriceBundle(bars=bars, assets=assets, dividends=divs, exchanges=exch,
                       reports={"rejects": rejected_rows(judged, "m_ticker", "date").distinct()})


def iex_bundle(spark: SparkSession, folder: str, calendar: Calendar, start=None, end=None) -> PriceBundle:
    """Per-symbol price files from ``start`` to ``end`` on the session grid (gaps
    null, off-calendar rows dropped). Reports the skipped files."""
    rows, bad = read_csv_by_header(spark, folder, IEX_FIELDS, marker="date", required=IEX_REQUIRED)
    sym = F.coalesce(F.col("symbol"), F.upper(F.substring_index("file_name", ".", 1)))
    bars = rows.select(sym.alias("symbol"), "date", F.col("fOpen").alias("open"), F.col("fHigh").alias("high"),
                       F.col("fLow").alias("low"), F.col("fClose").alias("close"), F.col("fVolume").alias("volume"))
    bars = keep_best(bars.where(F.col("date").isNotNull()), ["symbol", "date"], ["close", "open", "high", "low",
                                                                                  "volume"])
    on_cal = calendar.attach_idx(between_days(bars, "date", start, end), "date")
    grid = align_null(on_cal.select("symbol", "session_idx", *BAR_FIELDS), ["symbol"], BAR_FIELDS, calendar)
    sids = assign_sids(on_cal, "symbol")
    out = grid.join(sids, "symbol").select("sid", "symbol", "date", *BAR_FIELDS)
    a = on_cal.groupBy("symbol").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    assets = a.join(sids, "symbol").select("sid", "symbol", F.col("symbol").alias("asset_name"),
                                           F.lit("IEX").alias("exchange"), "start_date", "end_date",
                                           F.date_add("end_date", 1).alias("auto_close_date"))
    divs = spark.createDataFrame(
        [], "sid long, ex_date date, declared_date date, record_date date, pay_date date, amount double")
    return PriceBundle(bars=out, assets=assets, dividends=divs,
                       exchanges=exchanges_table(spark, [("IEX", "IEX", "US")]),
                       reports={"skipped_files": bad})


def flat_filings(spark: SparkSession, path: str, tickers: DataFrame,
                 fields: Sequence[str] = FLAT_FIELDS, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """Filings keyed by (ticker, datekey) from a flat fundamentals file:
    tickers upper-cased, the first of repeated columns kept, rows of tickers
    not in ``tickers`` dropped (returned second)."""
    wanted = {"ticker": "string", "date": "date", **{f: "double" for f in fields}}
    rows, _bad = read_csv_by_header(spark, path, wanted, marker="ticker", required=["ticker", "date"], glob=glob)
    rows = rows.select(F.upper("ticker").alias("ticker"), F.col("date").alias("datekey"), *fields)
    known = tickers.select("ticker").distinct()
    kept = rows.join(known, "ticker", "left_semi")
    dropped = rows.select("ticker").distinct().join(known, "ticker", "left_anti")
    return keep_best(kept, ["ticker", "datekey"], list(fields)), dropped
