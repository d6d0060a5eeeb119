"""Shared inputs of the jobs: a folder of tables and what derives from it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.calendar import Calendar
from panelwise.sources.intake import take_in
from panelwise.sources.sep import sep_panel, sep_panel_since
from panelwise.sources.tables import read_table


class TableSet:
    """The tables of one folder (``<name>.parquet``) and derived frames.

    The exchange calendar is the ordered distinct dates of ``index_quotes``.
    ``files`` maps table names to vendors' text files that take their place;
    their malformed records are in ``malformed``, by table name.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, files: Mapping[str, str] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        delivered = {name: take_in(spark, name, path) for name, path in (files or {}).items()}
        self.delivered = {name: d.accepted for name, d in delivered.items()}
        self.malformed = {f"malformed_{name}": d.rejected for name, d in delivered.items()}

    def table(self, name: str) -> DataFrame:
        return self.delivered[name] if name in self.delivered else read_table(self.spark, self.tables_dir, name)

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.from_dates(self.table("index_quotes").select("date"))

    def panel(self, start=None, end=None, tickers: DataFrame | None = None) -> DataFrame:
        """The filled SEP panel: ticker, date, session_idx, open, high, low, close, volume."""
        return sep_panel(self.table("sep_prices"), self.calendar, start, end, tickers=tickers)

    def panel_with_history(self, start, history: int) -> DataFrame:
        """The filled panel from ``history`` sessions before the first
        session on or after ``start``: what windows of up to ``history + 1``
        rows need to be exact from ``start`` on. Earlier rows are read only
        to seed the forward fill."""
        cal = self.calendar
        first = cal.between(start).agg(F.min("session_idx")).first()[0]
        since = None if first is None else first - history
        if since is None or since <= 0:
            return self.panel()
        since_date = cal.sessions.where(F.col("session_idx") == since).first()["date"]
        return sep_panel_since(self.table("sep_prices"), cal, since, since_date)

    @property
    def n_sessions(self) -> int:
        return self.calendar.count
