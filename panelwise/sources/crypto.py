"""Per-coin price files and per-coin metric files on an every-day calendar.

The symbol is the file name up to its first dot; dates are UTC days. Coins
trade every day, so the session index is simply the day number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.align import align_null
from panelwise.operators.calendar import utc_date, utc_midnight
from panelwise.operators.cleaning import (between_days, day_gap_filter, keep_best, kept_rows, rejected_rows, rescale_prices,
                                          trim_true_start, under_review)
from panelwise.operators.joins import densify
from panelwise.session import as_is
from panelwise.sources.sep import PriceBundle, assign_sids, exchanges_table

COIN_FIELDS = ("open", "high", "low", "close", "volume")


def symbol_of(file_name: str = "file_name"):
    return F.substring_index(F.col(file_name), ".", 1)


def coin_rows(raw: DataFrame) -> DataFrame:
    """One row per (symbol, UTC date): exact repeats once, then the greater
    close wins (nulls lowest). Intraday rows and copies collapse in a
    partial aggregate before the shuffle; the daily rows are then
    partitioned by symbol once for the per-coin windows after it."""
    r = raw.select(symbol_of().alias("symbol"), utc_date("ts").alias("date"), *COIN_FIELDS)
    return keep_best(r, ["symbol", "date"], ["close", "open", "high", "low", "volume"]).repartition("symbol")


def crypto_bundle(raw: DataFrame, starts: Mapping | None = None, max_missing: int = 20,
                  floor: float = 10.0, reuse: Callable[[DataFrame], DataFrame] = as_is,
                  start=None, end=None) -> PriceBundle:
    """Bars on an every-day grid from each coin's first to last day (gaps
    null), gappy coins dropped, tiny prices rescaled by powers of two.
    Only days from ``start`` to ``end`` are ingested; ``starts`` does the same
    for single symbols. ``reuse`` is applied to the judged rows, which bars, ids,
    assets and the report of rejects read."""
    rows = between_days(coin_rows(raw), "date", start, end)
    rows = trim_true_start(under_review(rows), "symbol", "date", starts or {})
    judged = reuse(day_gap_filter(rows, "symbol", "date", max_missing))
    rows = kept_rows(judged)
    rows = rows.withColumn("day_idx", F.unix_date("date"))
    grid = align_null(rows.select("symbol", "day_idx", *COIN_FIELDS), ["symbol"], COIN_FIELDS,
                      calendar=None, idx_col="day_idx", date_col="date")
    grid = rescale_prices(grid, "symbol", "low", ["open", "high", "low", "close"], "volume", floor)
    sids = assign_sids(rows, "symbol")
    bars = grid.join(sids, "symbol").select("sid", "symbol", "date", *COIN_FIELDS)
    a = rows.groupBy("symbol").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    assets = a.join(sids, "symbol").select(
        "sid", "symbol", F.col("symbol").alias("asset_name"), F.lit("CRYPTO").alias("exchange"),
        "start_date", "end_date", F.date_add("end_date", 1).alias("auto_close_date"))
    empty_div = raw.sparkSession.createDataFrame(
        [], "sid long, ex_date date, declared_date date, record_date date, pay_date date, amount double")
    return PriceBundle(bars=bars, assets=assets, dividends=empty_div,
                       exchanges=exchanges_table(raw.sparkSession, [("CRYPTO", "CRYPTO", "US")]),
                       reports={"rejects": rejected_rows(judged, "symbol", "date")})


def every_day_sessions(raw: DataFrame) -> DataFrame:
    """Sessions of the round-the-clock calendar over the span of the files:
    date, session_idx, open_ts (00:00 UTC), close_ts (23:59 UTC)."""
    b = raw.agg(F.min(utc_date("ts")).alias("lo"), F.max(utc_date("ts")).alias("hi"))
    days = b.select("lo", F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select("date", F.datediff("date", "lo").cast("int").alias("session_idx"),
                       utc_midnight("date").alias("open_ts"),
                       (utc_midnight("date") + F.expr("INTERVAL 23 HOURS 59 MINUTES")).alias("close_ts"))


def known_symbols(prices_raw: DataFrame) -> DataFrame:
    """Distinct coin symbols of the price files."""
    return prices_raw.select(symbol_of().alias("symbol")).distinct()


def coin_metrics(metrics_raw: DataFrame, known: DataFrame) -> DataFrame:
    """Dense metric table (symbol, ts, marketcap_dominance) from per-coin
    files: only ``.csv`` files, symbol = upper-cased name before the first
    dot, unknown symbols dropped, a repeated (symbol, ts) keeps the greater value."""
    m = metrics_raw.where(F.col("file_name").endswith(".csv")).select(
        F.upper(symbol_of()).alias("symbol"), "ts", "marketcap_dominance")
    m = m.join(known, "symbol", "left_semi")
    return m.groupBy("symbol", "ts").agg(F.max("marketcap_dominance").alias("marketcap_dominance"))


def densify_metrics(metrics: DataFrame, known: DataFrame) -> DataFrame:
    """Every known coin at every observed timestamp; absent pairs are null."""
    return densify(metrics, known, "symbol", "ts", ["marketcap_dominance"]).select(
        "symbol", "ts", "marketcap_dominance")


def dense_metric_lookup(bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each bar with the metric stamped 00:00 UTC of its date (no carry-forward)."""
    b = bars.select("symbol", "date", "close", utc_midnight("date").alias("ts"))
    return b.join(metrics, ["symbol", "ts"], "left").select("symbol", "date", "close", "marketcap_dominance")


def dominance_index(coins: DataFrame) -> DataFrame:
    """Daily return, level and concentration of all coins together.

    ``coins`` has symbol, date, close and marketcap_dominance. A coin weighs its
    dominance of the calendar day before, and takes part where it had a price
    and a dominance above 0 then and has a close now.
    """
    by_coin = Window.partitionBy("symbol").orderBy("date")
    before = F.lag(F.struct("date", "close", "marketcap_dominance")).over(by_coin)
    p = coins.withColumn("before", before).where(
        "date_add(before.date, 1) = date AND close IS NOT NULL AND before.close > 0 AND before.marketcap_dominance > 0")
    p = p.select("date", F.col("before.marketcap_dominance").alias("m"), (F.col("close") / F.col("before.close") - 1).alias("r"))
    days = p.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_coins"), (F.sum(F.col("m") * F.col("r")) / F.sum("m")).alias("ret"),
        (F.sum(F.col("m") * F.col("m")) / (F.sum("m") * F.sum("m"))).alias("concentration"))
    # one row per calendar day: one ordered partition
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date", "n_coins", "ret", F.product(1 + F.col("ret")).over(so_far).alias("level"), "concentration")
