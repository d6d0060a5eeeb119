"""Trading calendars.

A calendar is the ordered set of sessions ``(date, session_idx)``. It is
small by construction (one row per day at most), so it is measured once and
then broadcast into joins: mapping a date to its session, a session index to
its date, or any day to the latest session on or before it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.joins import small_side


@dataclass
class Calendar:
    """Ordered sessions with their 0-based index and measured bounds."""

    sessions: DataFrame  # date date, session_idx int
    first: dt.date | None
    last: dt.date | None
    count: int

    @classmethod
    def from_dates(cls, dates: DataFrame, date_col: str = "date") -> "Calendar":
        """Sessions are the distinct non-null dates of ``dates`` in order."""
        d = dates.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
        # A calendar has at most one row per day: a single ordered partition
        # is fine. It is cached because every job joins it several times;
        # the job measuring its bounds fills the cache.
        sessions = d.select("date", (F.row_number().over(Window.orderBy("date")) - 1)
                            .cast("int").alias("session_idx")).cache()
        row = sessions.agg(F.min("date").alias("lo"), F.max("date").alias("hi"),
                           F.count("*").alias("n")).first()
        return cls(sessions, row["lo"], row["hi"], int(row["n"]))

    @property
    def n_days(self) -> int:
        if self.first is None:
            return 0
        return (self.last - self.first).days + 1

    def broadcast_sessions(self) -> DataFrame:
        return small_side(self.sessions, known_rows=self.count)

    def between(self, start=None, end=None) -> DataFrame:
        """Sessions in the inclusive range ``[start, end]``."""
        s = self.sessions
        if start is not None:
            s = s.where(F.col("date") >= F.lit(start).cast("date"))
        if end is not None:
            s = s.where(F.col("date") <= F.lit(end).cast("date"))
        return s

    def day_map(self) -> DataFrame:
        """One row per calendar day from the first to the last session:
        ``day`` and ``floor_idx``, the index of the latest session on or before it."""
        w = Window.orderBy("session_idx")
        nxt = self.sessions.withColumn("_next", F.lead("date").over(w))
        return nxt.select(
            F.explode(F.sequence(F.col("date"), F.coalesce(F.date_sub("_next", 1), F.col("date")))).alias("day"),
            F.col("session_idx").alias("floor_idx"))

    def broadcast_day_map(self) -> DataFrame:
        return small_side(self.day_map(), known_rows=self.n_days)

    def floor_idx(self, df: DataFrame, date_col: str, out: str = "floor_idx") -> DataFrame:
        """Attach the index of the latest session on or before ``date_col``;
        null before the first session, the last index after the last."""
        if self.first is None:
            return df.withColumn(out, F.lit(None).cast("int"))
        probe = F.least(F.col(date_col), F.lit(self.last))
        dm = self.broadcast_day_map().select(F.col("day").alias("_dm_day"), F.col("floor_idx").alias(out))
        return (df.withColumn("_probe_day", probe)
                .join(dm, F.col("_probe_day") == F.col("_dm_day"), "left")
                .drop("_probe_day", "_dm_day"))

    def attach_idx(self, df: DataFrame, date_col: str = "date", how: str = "inner") -> DataFrame:
        """Join the session index by exact date (``inner`` drops off-calendar rows)."""
        s = self.broadcast_sessions().withColumnRenamed("date", "_cal_date")
        return df.join(s, F.col(date_col) == F.col("_cal_date"), how).drop("_cal_date")

    def attach_date(self, df: DataFrame, idx_col: str, out: str = "date", how: str = "inner") -> DataFrame:
        """Join the session date by index."""
        s = self.broadcast_sessions().select(F.col("session_idx").alias("_cal_idx"), F.col("date").alias(out))
        return df.join(s, F.col(idx_col) == F.col("_cal_idx"), how).drop("_cal_idx")


def sessions_between(calendar: Calendar, start, end) -> DataFrame:
    """Sessions in an inclusive date range with their global index."""
    return calendar.between(start, end).select("date", "session_idx")


def session_offset(calendar: Calendar, days: DataFrame, day_col: str, n: int) -> DataFrame:
    """Map days to the latest session on or before them and to the session
    ``n`` positions later (``n < 0`` goes back); null outside the calendar.

    Output: day, session, shifted.
    """
    d = days.select(F.col(day_col).alias("day")).where(F.col("day").isNotNull()).distinct()
    d = calendar.floor_idx(d, "day", "_idx")
    s = calendar.broadcast_sessions()
    d = d.join(s.select(F.col("session_idx").alias("_idx"), F.col("date").alias("session")), "_idx", "left")
    d = d.withColumn("_sidx", F.col("_idx") + F.lit(n))
    d = d.join(s.select(F.col("session_idx").alias("_sidx"), F.col("date").alias("shifted")), "_sidx", "left")
    return d.select("day", "session", "shifted")


def every_day_calendar(spark: SparkSession, first: Column | str, last: Column | str,
                       bounds: DataFrame) -> DataFrame:
    """Round-the-clock calendar: one session per UTC day between two date
    columns of the one-row ``bounds`` frame, opening 00:00 and closing 23:59 UTC."""
    days = bounds.select(F.col(first).alias("_lo"),
                         F.explode(F.sequence(F.col(first), F.col(last))).alias("date"))
    day_us = F.unix_date("date").cast("long") * F.lit(86_400_000_000)
    return days.select(
        "date",
        F.datediff("date", "_lo").cast("int").alias("session_idx"),
        F.timestamp_micros(day_us).alias("open_ts"),
        F.timestamp_micros(day_us + F.lit((23 * 60 + 59) * 60_000_000)).alias("close_ts"))


def make_calendar(start, end, weekmask: str = "1111100", holidays: DataFrame | None = None,
                  spark: SparkSession | None = None) -> DataFrame:
    """Exchange-style calendar: days in ``[start, end]`` whose weekday is set in
    ``weekmask`` (Monday first) minus a holiday table (column ``date``)."""
    spark = spark or SparkSession.getActiveSession()
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    # dayofweek: 1 = Sunday ... 7 = Saturday; weekmask index 0 = Monday.
    mon0 = (F.dayofweek("date") + 5) % 7
    allowed = [i for i, ch in enumerate(weekmask) if ch == "1"]
    days = days.where(mon0.isin(allowed))
    if holidays is not None:
        # a table from the caller, of unknown size: joined plainly, so adaptive
        # execution broadcasts it only when its measured size allows
        days = days.join(holidays.select("date").distinct(), "date", "left_anti")
    return days.select("date", (F.row_number().over(Window.orderBy("date")) - 1)
                       .cast("int").alias("session_idx"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """00:00 UTC of a date as a timestamp, whatever the session time zone."""
    date = F.col(date) if isinstance(date, str) else date
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(86_400_000_000))
