"""Golden cases of the cross-sectional operators and the as-of join."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelwise.functions import cross_section as cs
from panelwise.operators.joins import asof_join

D = dt.date(2024, 1, 2)


@pytest.fixture()
def section(spark):
    rows = [("s0", D, 10.0, "A"), ("s1", D, 20.0, "A"), ("s2", D, 20.0, "B"), ("s3", D, None, "B"),
            ("s4", D, -50.0, "B")]
    return spark.createDataFrame(rows, "ticker string, date date, x double, grp string")


def by_ticker(df, col):
    return [r[col] for r in df.orderBy("ticker").collect()]


def test_rank(section):
    out = section.select("ticker", cs.rank("x").alias("r"))
    assert by_ticker(out, "r") == [0.5, 0.875, 0.875, None, 0.25]


def test_scale_sums_to_a(section):
    out = cs.scale(section, "x", "s", 1.0)
    assert by_ticker(out, "s") == [pytest.approx(0.1), pytest.approx(0.2), pytest.approx(0.2), None,
                                   pytest.approx(-0.5)]
    out2 = cs.scale(section, "x", "s", 3.0)
    assert sum(abs(v) for v in by_ticker(out2, "s") if v is not None) == pytest.approx(3.0)


def test_indneutralize(section):
    out = cs.indneutralize(section, "x", "grp", "n")
    assert by_ticker(out, "n") == [-5.0, 5.0, 35.0, None, -35.0]


def test_top_bottom_ties_to_smaller_ticker(section):
    out = section.select("ticker", cs.top("x", 1).alias("t"), cs.bottom("x", 1).alias("b"))
    assert by_ticker(out, "t") == [False, True, False, False, False]
    assert by_ticker(out, "b") == [False, False, False, False, True]


def test_top_with_mask(section):
    out = section.select("ticker", cs.top("x", 1, mask=F.col("grp") == "A").alias("t"))
    assert by_ticker(out, "t") == [False, True, False, False, False]


def test_asof_whole_row(spark):
    filings = spark.createDataFrame(
        [("A", dt.date(2024, 1, 3), 1.0, 10.0), ("A", dt.date(2024, 1, 6), 2.0, 20.0),
         ("A", dt.date(2024, 1, 7), 3.0, None)], "ticker string, datekey date, a double, b double")
    panel = spark.createDataFrame([("A", dt.date(2024, 1, d)) for d in (2, 3, 5, 8)], "ticker string, date date")
    out = asof_join(panel, filings, ["ticker"], "date", "datekey", ["a", "b"]).orderBy("date").collect()
    assert [(r["a"], r["b"]) for r in out] == [(None, None), (1.0, 10.0), (1.0, 10.0), (3.0, None)]


def test_top_bottom_one_sort_matches_separate_flags(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for day in range(4):
        for i in range(40):
            x = rnd.choice([None, 0.0, -0.0, 1.5, 2.0, 2.0, 3.25, -1.0, float(rnd.randint(-3, 3))])
            rows.append((f"t{rnd.randint(0, 999):03d}{i}", D + dt.timedelta(days=day), x, rnd.random() < 0.8))
    df = spark.createDataFrame(rows, "ticker string, date date, x double, live boolean")
    for n in (1, 3, 7, 50):
        both = cs.top_bottom(df, "x", n, "t2", "b2", mask=F.col("live"))
        both = both.select("ticker", "date", "t2", "b2",
                           cs.top("x", n, mask=F.col("live")).alias("t1"),
                           cs.bottom("x", n, mask=F.col("live")).alias("b1"))
        got = {(r.ticker, r.date): (r.t2, r.b2) for r in both.collect()}
        assert got == {(r.ticker, r.date): (r.t1, r.b1) for r in both.collect()}
        # brute force: sort each date's live non-null values in Python
        for day in {r[1] for r in rows}:
            live = [(x, t) for t, d, x, ok in rows if d == day and ok and x is not None]
            tops = {t for _, t in sorted(live, key=lambda p: (-p[0], p[1]))[:n]}
            bottoms = {t for _, t in sorted(live, key=lambda p: (p[0], p[1]))[:n]}
            assert {t for (t, d), (top, _) in got.items() if d == day and top} == tops
            assert {t for (t, d), (_, bot) in got.items() if d == day and bot} == bottoms
