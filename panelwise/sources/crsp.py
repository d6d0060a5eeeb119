"""Security-keyed daily vendor file (CRSP layout).

Cleaning runs per security (``permno``) in a fixed order, each rule a window
over the security's rows, so the chain shares one shuffle by permno:

1. exact repeats count once
2. rows before the first non-null ticker are dropped
3. a security whose earliest row trades on exchange ``X`` is dropped
4. the closed day's action columns move to the reopening day
5. securities with fewer rows than half their sessions are dropped
6. a single run of missing sessions just before the last row drops the last two rows

Corporate actions are read from the de-duplicated rows after the closed-day
move, for the securities that survive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from panelwise.operators.calendar import Calendar
from panelwise.operators.cleaning import (between_days, calendar_audit, coverage_filter, exclude_exchanges, extract_splits,
                                          extreme_splits, keep_best, kept_rows, rejected_rows, relocate_closed_day,
                                          trim_delisting_tail, trim_unnamed_head, under_review)
from panelwise.session import as_is
from panelwise.sources.sep import PriceBundle, assign_sids, exchanges_table

CRSP_SCHEMA = StructType([
    StructField("date", DateType()),
    StructField("permno", LongType()),
    StructField("permco", LongType()),
    StructField("cusip", StringType()),
    StructField("tsymbol", StringType()),
    StructField("primexch", StringType()),
    StructField("prc", DoubleType()),
    StructField("vol", DoubleType()),
    StructField("openprc", DoubleType()),
    StructField("askhi", DoubleType()),
    StructField("bidlo", DoubleType()),
    StructField("divamt", DoubleType()),
    StructField("facpr", DoubleType()),
    StructField("dclrdt", DateType()),
    StructField("rcrddt", DateType()),
    StructField("paydt", DateType()),
    StructField("shrcd", IntegerType()),
])

# The exchange was closed on these days; their action columns belong to the
# reopening day.
CLOSED_DAY_MOVES = {dt.date(2012, 10, 29): dt.date(2012, 10, 31)}
ACTION_COLS = ("divamt", "facpr", "dclrdt", "rcrddt", "paydt")
# Securities whose earliest row is on these exchanges are not ingested.
EXCLUDED_EXCHANGES = ("X",)
# primexch codes and their exchange names.
CRSP_EXCHANGES = [("N", "NYSE", "US"), ("Q", "NASDAQ", "US"), ("A", "AMEX", "US"), ("X", "OTHER", "US")]


def crsp_rows(raw: DataFrame, by_permno: bool = True) -> DataFrame:
    """One row per (permno, date): exact repeats count once.

    Repeats collapse in a partial aggregate before the shuffle, so a large
    group of copies never reaches one task whole; the reduced rows are then
    partitioned by permno once for all the cleaning rules' per-security
    windows. ``by_permno=False`` leaves them unpartitioned, for a caller
    that stores them first (a stored table does not keep a partitioning)."""
    cols = [f.name for f in CRSP_SCHEMA.fields if f.name in raw.columns]
    rest = [c for c in cols if c not in ("permno", "date")]
    rows = keep_best(raw.select(*cols), ["permno", "date"], rest)
    return rows.repartition("permno") if by_permno else rows


def moved_rows(rows: DataFrame) -> DataFrame:
    """Rows with each closed day's actions moved to the reopening day."""
    return relocate_closed_day(rows, "permno", "date", CLOSED_DAY_MOVES, ACTION_COLS)


def clean_rows(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """The ordered cleaning rules; returns the kept rows with all columns (of
    rows ``under_review`` all, tagged)."""
    r = trim_unnamed_head(rows, "permno", "date", "tsymbol")
    r = exclude_exchanges(r, "permno", "date", "primexch", EXCLUDED_EXCHANGES)
    r = moved_rows(r)
    r = coverage_filter(r, "permno", "date", calendar, 0.5)
    return trim_delisting_tail(r, "permno", "date", calendar)


def crsp_assets(kept: DataFrame, sids: DataFrame) -> DataFrame:
    """Asset master: symbol ``CUSIP-TSYMBOL`` and exchange of the earliest kept row."""
    first = F.min_by(F.struct("cusip", "tsymbol", "primexch"), F.col("date"))
    a = kept.groupBy("permno").agg(first.alias("_f"), F.min("date").alias("start_date"),
                                   F.max("date").alias("end_date"))
    a = a.join(sids, "permno")
    return a.select("sid", "permno", F.concat_ws("-", "_f.cusip", "_f.tsymbol").alias("symbol"),
                    F.col("_f.cusip").alias("asset_name"), F.col("_f.primexch").alias("exchange"),
                    "start_date", "end_date", F.date_add("end_date", 1).alias("auto_close_date"))


def crsp_dividends(actions: DataFrame) -> DataFrame:
    """Cash dividends: ``facpr = 0`` with the amount and three dates."""
    return actions.where(F.col("facpr") == 0).select(
        "permno", F.col("date").alias("ex_date"), F.col("dclrdt").alias("declared_date"),
        F.col("rcrddt").alias("record_date"), F.col("paydt").alias("pay_date"), F.col("divamt").alias("amount"))


def crsp_bundle(raw: DataFrame, calendar: Calendar, reuse: Callable[[DataFrame], DataFrame] = as_is,
                start=None, end=None) -> PriceBundle:
    """Bars (sid, permno, date, OHLCV), assets, dividends, splits and the
    calendar-audit, extreme-split and reject reports. Only rows from ``start``
    to ``end`` are ingested. ``reuse`` is applied to the de-duplicated rows and
    to the judged rows, which several outputs read (``session.materialize``
    computes each once)."""
    rows = reuse(between_days(crsp_rows(raw, by_permno=False), "date", start, end))
    judged = reuse(clean_rows(under_review(rows), calendar))
    kept = kept_rows(judged)
    sids = assign_sids(kept, "permno")
    bars = kept.join(sids, "permno").select(
        "sid", "permno", "date", F.col("openprc").alias("open"), F.col("askhi").alias("high"),
        F.col("bidlo").alias("low"), F.abs("prc").alias("close"), F.col("vol").alias("volume"))
    survivors = kept.select("permno").distinct()
    actions = moved_rows(rows).join(survivors, "permno", "left_semi")
    splits = extract_splits(actions, "permno", "date", "facpr")
    return PriceBundle(
        bars=bars, assets=crsp_assets(kept, sids), dividends=crsp_dividends(actions), splits=splits,
        exchanges=exchanges_table(raw.sparkSession, CRSP_EXCHANGES),
        reports={"calendar_audit": calendar_audit(rows, "permno", "date", calendar),
                 "extreme_splits": extreme_splits(splits),
                 "rejects": rejected_rows(judged, "permno", "date")})
