"""Fundamentals: staging vendor filings and attaching them point-in-time.

A filing is dated by the day it became known (``datekey``), never by the
fiscal period it describes (``calendardate``). Staged filings are keyed by
(ticker, datekey); ``point_in_time`` attaches to each panel row the whole
latest filing known on that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from panelwise.operators.joins import asof_join

SF1_FIELDS = ("netinc", "equity", "bvps", "sps", "fcfps", "price")
SF1_DIMENSIONS = ("ARQ", "ART")
RISK_FIELDS = ("cshoq", "prccq", "seqq", "ps")

SF1_SCHEMA = StructType([
    StructField("ticker", StringType()),
    StructField("dimension", StringType()),
    StructField("calendardate", DateType()),
    StructField("datekey", DateType()),
    StructField("lastupdated", DateType()),
    *[StructField(f, DoubleType()) for f in (*SF1_FIELDS, *RISK_FIELDS)],
])


def filing_columns(fields: Sequence[str], dimensions: Sequence[str]) -> list[str]:
    """``<field>_<dimension>`` names in field-major order."""
    return [f"{f}_{d.lower()}" for f in fields for d in dimensions]


def stage_filings(sf1: DataFrame, tickers: DataFrame, fields: Sequence[str] = SF1_FIELDS,
                  dimensions: Sequence[str] = SF1_DIMENSIONS) -> tuple[DataFrame, DataFrame]:
    """Filings keyed by (ticker, datekey) with one column per field and dimension.

    Only tickers of ``tickers`` (column ``ticker``, exact match) are kept;
    the others are returned as the second frame. When one (ticker,
    dimension, datekey) has several rows, the latest ``calendardate`` wins.
    One partial aggregate per (ticker, datekey) does the pivot.
    """
    known = tickers.select("ticker").distinct()
    rows = sf1.where(F.col("dimension").isin(list(dimensions)))
    kept = rows.join(known, "ticker", "left_semi")
    dropped = sf1.select("ticker").distinct().join(known, "ticker", "left_anti")
    aggs = []
    for d in dimensions:
        hit = F.col("dimension") == d
        aggs.append(F.max_by(F.when(hit, F.struct(*[F.col(f) for f in fields])),
                             F.when(hit, F.col("calendardate"))).alias(f"_d_{d}"))
    g = kept.groupBy("ticker", "datekey").agg(*aggs)
    out_cols = [F.col(f"_d_{d}.{f}").alias(f"{f}_{d.lower()}") for f in fields for d in dimensions]
    return g.select("ticker", "datekey", *out_cols), dropped


def latest_by_datekey(sf1: DataFrame, dimension: str, fields: Sequence[str]) -> DataFrame:
    """One filing per (ticker, datekey) of one dimension: the latest calendardate wins."""
    rows = sf1.where(F.col("dimension") == dimension)
    g = rows.groupBy("ticker", "datekey").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("calendardate")).alias("_f"))
    return g.select("ticker", "datekey", *[F.col(f"_f.{f}").alias(f) for f in fields])


def point_in_time(panel: DataFrame, filings: DataFrame, fields: Sequence[str],
                  key: str = "ticker", date_col: str = "date", filed_col: str = "datekey") -> DataFrame:
    """Attach the whole latest filing with ``datekey <= date`` to each panel row."""
    return asof_join(panel, filings, [key], date_col, filed_col, fields)
