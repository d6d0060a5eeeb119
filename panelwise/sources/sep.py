"""Single-file, ticker-keyed split-adjusted price dump (SEP layout).

``sep_panel`` is the daily panel most signals run on: the latest revision
of each (ticker, date), restricted to exchange sessions, with every ticker
on every session from its first to its last row and gaps filled forward
field by field. ``sep_bundle`` adds dense asset ids, the asset master, cash
dividends and the abnormal-return report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from panelwise.operators.align import align_ffill
from panelwise.operators.calendar import Calendar
from panelwise.operators.ids import dense_ids
from panelwise.operators.cleaning import abnormal_returns, keep_best
from panelwise.session import as_is, shuffle_partitions

SEP_SCHEMA = StructType([
    StructField("ticker", StringType()),
    StructField("date", DateType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("dividends", DoubleType()),
    StructField("closeunadj", DoubleType()),
    StructField("lastupdated", DateType()),
])

# A revision wins on the later lastupdated, then the greater close, open,
# high, low and volume (nulls lowest).
REVISION_ORDER = ("lastupdated", "close", "open", "high", "low", "volume")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

# DuckDB statement of the filled panel (reference SQL for tests), as a WITH
# list over the views ``sep_prices`` and ``index_quotes``; it ends with the
# CTE ``panel(ticker, date, session_idx, open, high, low, close, volume)``.
SEP_PANEL_SQL = """
sessions AS (
  SELECT date, (row_number() OVER (ORDER BY date) - 1)::INTEGER AS session_idx
  FROM (SELECT DISTINCT date FROM index_quotes)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY lastupdated DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
               dividends DESC NULLS LAST, closeunadj DESC NULLS LAST) AS rn
    FROM sep_prices)
  WHERE rn = 1
),
oncal AS (SELECT l.*, s.session_idx FROM latest l JOIN sessions s USING (date)),
bounds AS (SELECT ticker, min(session_idx) AS lo, max(session_idx) AS hi FROM oncal GROUP BY ticker),
grid AS (
  SELECT b.ticker, s.date, s.session_idx
  FROM bounds b JOIN sessions s ON s.session_idx BETWEEN b.lo AND b.hi
),
panel AS (
  SELECT g.ticker, g.date, g.session_idx,
         last_value(o.open IGNORE NULLS) OVER w AS open,
         last_value(o.high IGNORE NULLS) OVER w AS high,
         last_value(o.low IGNORE NULLS) OVER w AS low,
         last_value(o.close IGNORE NULLS) OVER w AS close,
         last_value(o.volume IGNORE NULLS) OVER w AS volume
  FROM grid g LEFT JOIN oncal o ON o.ticker = g.ticker AND o.session_idx = g.session_idx
  WINDOW w AS (PARTITION BY g.ticker ORDER BY g.session_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def latest_prices(prices: DataFrame, by_ticker: bool = True) -> DataFrame:
    """One row per (ticker, date): the latest delivered revision.

    The reduction is a partial aggregate, so copies and revisions collapse
    inside each map task before any shuffle: a ticker or a group of copies
    holding a large share of the file never reaches one task whole. The
    reduced rows, at most one per ticker and session, are then
    hash-partitioned by ticker once, and every per-ticker window after it
    (gap filling, returns, factors) reuses that partitioning.

    Rows without a ticker or date belong to no asset session and are
    dropped here, in every plan alike: a job that builds the panel in two
    branches then has two identical reductions, and Spark reuses one shuffle
    of the file for both.

    ``by_ticker=False`` leaves the reduced rows unpartitioned, for a caller
    that stores them first: a stored table does not keep a partitioning, so
    a shuffle before the write would be lost.
    """
    cols = [f.name for f in SEP_SCHEMA.fields if f.name in prices.columns]
    rows = prices.select(*cols).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    latest = keep_best(rows, ["ticker", "date"], REVISION_ORDER)
    # With a set number of partitions, which adaptive execution keeps: merged by their packed size,
    # they would give the sorts and windows of one task many times that in memory.
    return latest.repartition(shuffle_partitions(prices.sparkSession), "ticker") if by_ticker else latest


def assign_sids(keys: DataFrame, key: str, sid_col: str = "sid") -> DataFrame:
    """Dense 0-based ids in ascending key order over the distinct keys,
    numbered in parallel by order-preserving key buckets."""
    return dense_ids(keys, key, sid_col)


def sep_on_calendar(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Latest revisions dated on a session, with ``session_idx``."""
    return calendar.attach_idx(latest_prices(prices), "date", how="inner")


def sep_panel(prices: DataFrame, calendar: Calendar, start=None, end=None,
              extra_fields: tuple[str, ...] = (), tickers: DataFrame | None = None) -> DataFrame:
    """The filled daily panel: ticker, date, session_idx, open, high, low,
    close, volume (one row per ticker and session of its life).

    ``start`` / ``end`` restrict the sessions kept after filling, ``tickers``
    (a column ``ticker``) the assets, before any gap is filled.
    """
    on_cal = sep_on_calendar(prices, calendar)
    if tickers is not None:
        on_cal = on_cal.join(tickers, "ticker", "left_semi")
    fields = (*BAR_FIELDS, *extra_fields)
    panel = align_ffill(on_cal.select("ticker", "session_idx", *fields), ["ticker"], fields, calendar)
    if start is not None:
        panel = panel.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        panel = panel.where(F.col("date") <= F.lit(end).cast("date"))
    return panel.select("ticker", "date", "session_idx", *fields)


def sep_panel_since(prices: DataFrame, calendar: Calendar, since_idx: int, since_date,
                    extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """The filled panel from session ``since_idx`` (dated ``since_date``) on,
    equal to ``sep_panel`` on those sessions, without windowing the history
    before it.

    Only rows dated from ``since_date`` go through the windows. The history
    before it contributes one seed row per ticker, placed on the session
    before ``since_idx``: the last known value of each field, an aggregate
    that reads a few columns and partially aggregates. Filling forward from
    the seed gives the same values as filling over the whole history, and a
    ticker whose rows all precede ``since_date`` leaves only its seed, which
    is dropped.
    """
    fields = (*BAR_FIELDS, *extra_fields)
    since = F.lit(since_date).cast("date")
    recent = calendar.attach_idx(latest_prices(prices.where(F.col("date") >= since)), "date", how="inner")
    old = calendar.attach_idx(latest_prices(prices.where(F.col("date") < since)), "date", how="inner")
    seeds = old.groupBy("ticker").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("session_idx"))).alias(f) for f in fields])
    seeds = seeds.select("ticker", F.lit(since_idx - 1).cast("int").alias("session_idx"), *fields)
    rows = recent.select("ticker", "session_idx", *fields).unionByName(seeds)
    panel = align_ffill(rows, ["ticker"], fields, calendar)
    return panel.where(F.col("session_idx") >= since_idx).select("ticker", "date", "session_idx", *fields)


@dataclass
class PriceBundle:
    """Bars, asset master and corporate actions of one vendor ingest."""

    bars: DataFrame
    assets: DataFrame
    dividends: DataFrame
    splits: DataFrame | None = None
    exchanges: DataFrame | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)


def exchanges_table(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "exchange string, canonical_name string, country_code string")


def sep_assets(on_cal: DataFrame, sids: DataFrame) -> DataFrame:
    """Asset master from the on-calendar rows: the filled panel spans exactly
    the first to the last of them, so the full panel is not needed."""
    a = on_cal.groupBy("ticker").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    a = a.join(sids, "ticker")
    return a.select("sid", F.col("ticker").alias("symbol"), F.col("ticker").alias("asset_name"),
                    F.lit("NYSE").alias("exchange"), "start_date", "end_date",
                    F.date_add("end_date", 1).alias("auto_close_date"))


def sep_bundle(prices: DataFrame, calendar: Calendar, start=None, end=None,
               abnormal_thresh: float = 3.0, reuse: Callable[[DataFrame], DataFrame] = as_is) -> PriceBundle:
    """Ingest the SEP dump into a bundle.

    Bars: sid, ticker, date, open, high, low, close, volume. Assets: sid,
    symbol, asset_name, exchange (always NYSE), start/end date and
    auto-close date (end + 1 day). Dividends: non-zero ``dividends`` with all
    four dates equal to the row date. Reports: close-to-close returns above
    ``abnormal_thresh`` before any filling. ``reuse`` is applied to the
    latest revisions, which every output reads (``session.materialize``
    computes them once).
    """
    # outputs that window by ticker (bars, the report) ask for their own
    # partitioning; the others (ids, dividends) need none
    latest = reuse(latest_prices(prices, by_ticker=False))
    on_cal = calendar.attach_idx(latest, "date", how="inner")
    sids = assign_sids(on_cal, "ticker")
    panel = align_ffill(on_cal.select("ticker", "session_idx", *BAR_FIELDS), ["ticker"], BAR_FIELDS, calendar)
    if start is not None:
        panel = panel.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        panel = panel.where(F.col("date") <= F.lit(end).cast("date"))
    bars = panel.join(sids, "ticker").select("sid", "ticker", "date", *BAR_FIELDS)
    assets = sep_assets(on_cal, sids)
    dividends = (on_cal.where(F.col("dividends").isNotNull() & (F.col("dividends") != 0))
                 .join(sids, "ticker")
                 .select("sid", F.col("date").alias("ex_date"), F.col("date").alias("declared_date"),
                         F.col("date").alias("record_date"), F.col("date").alias("pay_date"),
                         F.col("dividends").alias("amount")))
    spark = prices.sparkSession
    return PriceBundle(
        bars=bars, assets=assets, dividends=dividends,
        exchanges=exchanges_table(spark, [("NYSE", "NYSE", "US")]),
        reports={"abnormal_returns": abnormal_returns(latest, "ticker", "date", "close", abnormal_thresh)})
