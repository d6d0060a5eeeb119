"""Calendars, session offsets, alignment on the session grid and side joins."""

from __future__ import annotations

import datetime as dt

from panelwise.operators.align import align_ffill, align_null
from panelwise.operators.calendar import Calendar, make_calendar, session_offset
from panelwise.operators.joins import dense_join, densify

D = dt.date


def calendar(spark, days):
    return Calendar.from_dates(spark.createDataFrame([(d,) for d in days], "date date"))


SESSIONS = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9)]


def test_calendar_from_repeated_unordered_dates(spark):
    cal = calendar(spark, [SESSIONS[3], SESSIONS[0], None, SESSIONS[0], SESSIONS[4], SESSIONS[1], SESSIONS[2]])
    got = sorted(tuple(r) for r in cal.sessions.collect())
    assert got == [(d, i) for i, d in enumerate(SESSIONS)]
    assert (cal.first, cal.last, cal.count) == (SESSIONS[0], SESSIONS[-1], 5)


def test_session_offset_floor_and_shift(spark):
    cal = calendar(spark, SESSIONS)
    days = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 4),), (D(2024, 1, 6),), (D(2024, 1, 9),),
                                  (D(2024, 2, 1),), (None,)], "day date")
    got = {r.day: (r.session, r.shifted) for r in session_offset(cal, days, "day", -2).collect()}
    assert got == {
        D(2024, 1, 1): (None, None),                      # before the first session
        D(2024, 1, 4): (D(2024, 1, 3), None),             # floor is index 1; two back is outside
        D(2024, 1, 6): (D(2024, 1, 5), D(2024, 1, 2)),    # weekend day floors to Friday
        D(2024, 1, 9): (D(2024, 1, 9), D(2024, 1, 5)),
        D(2024, 2, 1): (D(2024, 1, 9), D(2024, 1, 5)),    # after the last session: the last one
    }


def test_make_calendar_weekmask_and_holidays(spark):
    hol = spark.createDataFrame([(D(2024, 1, 3),)], "date date")
    got = [r.date for r in make_calendar("2024-01-01", "2024-01-09", holidays=hol, spark=spark).orderBy("date")
           .collect()]
    assert got == [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 4), D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9)]


def test_align_ffill_fills_each_field_from_its_last_value(spark):
    cal = calendar(spark, SESSIONS)
    rows = [("A", 0, 1.0, None), ("A", 2, None, 5.0), ("A", 4, 3.0, None), ("B", 3, 7.0, 8.0)]
    df = spark.createDataFrame(rows, "ticker string, session_idx int, close double, volume double")
    out = align_ffill(df, ["ticker"], ["close", "volume"], cal)
    got = sorted((r.ticker, r.session_idx, r.date, r.close, r.volume) for r in out.collect())
    assert got == [
        ("A", 0, SESSIONS[0], 1.0, None), ("A", 1, SESSIONS[1], 1.0, None), ("A", 2, SESSIONS[2], 1.0, 5.0),
        ("A", 3, SESSIONS[3], 1.0, 5.0), ("A", 4, SESSIONS[4], 3.0, 5.0), ("B", 3, SESSIONS[3], 7.0, 8.0)]


def test_align_null_leaves_gaps_null(spark):
    cal = calendar(spark, SESSIONS)
    df = spark.createDataFrame([("A", 1, 2.0), ("A", 3, 4.0)], "ticker string, session_idx int, close double")
    got = sorted((r.session_idx, r.close) for r in align_null(df, ["ticker"], ["close"], cal).collect())
    assert got == [(1, 2.0), (2, None), (3, 4.0)]


def test_densify_adds_only_observed_stamps(spark):
    m = spark.createDataFrame([("A", D(2024, 1, 1), 1.0), ("B", D(2024, 1, 2), 2.0), ("A", D(2024, 1, 4), None)],
                              "sym string, d date, v double")
    assets = spark.createDataFrame([("A",), ("B",), ("C",), ("A",)], "sym string")
    got = sorted((r.sym, r.d, r.v) for r in densify(m, assets, "sym", "d", ["v"]).collect())
    stamps = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 4)]
    have = {("A", D(2024, 1, 1)): 1.0, ("B", D(2024, 1, 2)): 2.0}
    assert got == sorted((s, d, have.get((s, d))) for s in "ABC" for d in stamps)


def test_dense_join_has_no_carry_forward(spark):
    left = spark.createDataFrame([("A", D(2024, 1, 1)), ("A", D(2024, 1, 2))], "sym string, d date")
    m = spark.createDataFrame([("A", D(2024, 1, 1), 5.0)], "sym string, d date, v double")
    got = sorted((r.d, r.v) for r in dense_join(left, m, ["sym", "d"], ["v"]).collect())
    assert got == [(D(2024, 1, 1), 5.0), (D(2024, 1, 2), None)]
