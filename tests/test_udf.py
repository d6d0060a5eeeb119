"""User window factors against a brute-force loop over each asset's rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelwise.functions.udf import block_length, custom_factor, custom_multi_factor, wanted_rows


def panel(spark):
    rows = []
    for t, closes in {"A": [1.0, 2.0, None, 4.0, 5.0, 7.0], "B": [3.0, 3.0, 3.0], "C": [2.0]}.items():
        for i, c in enumerate(closes):
            rows.append((t, dt.date(2024, 1, 1) + dt.timedelta(days=i), i, c))
    return spark.createDataFrame(rows, "ticker string, date date, session_idx int, close double"), rows


def test_custom_factor_matches_loop(spark):
    def spread(close):
        return close.max(axis=0) - close.min(axis=0)

    df, rows = panel(spark)
    out = custom_factor(df, spread, ["close"], 3, "f", mask=F.col("ticker") != "B")
    got = {(r.ticker, r.session_idx): r.f for r in out.collect()}
    expected = {}
    for t in "ABC":
        closes = [c for tt, _, _, c in rows if tt == t]
        for i in range(len(closes)):
            win = closes[max(0, i - 2): i + 1]
            ok = len(win) == 3 and t != "B"
            # a missing value inside the window is NaN for the function
            v = spread(np.array([np.nan if c is None else c for c in win])) if ok else None
            expected[(t, i)] = None if v is None or np.isnan(v) else float(v)
    assert got == expected


def test_custom_multi_factor_named_outputs(spark):
    df, _ = panel(spark)

    def lo_hi(close):
        return {"lo": np.nanmin(close, axis=0), "hi": np.nanmax(close, axis=0)}

    out = custom_multi_factor(df, lo_hi, ["close"], 2, ["lo", "hi"])
    got = {(r.ticker, r.session_idx): (r.lo, r.hi) for r in out.collect()}
    assert got[("A", 0)] == (None, None)
    assert got[("A", 2)] == (2.0, 2.0)
    assert got[("A", 5)] == (5.0, 7.0)
    assert got[("C", 0)] == (None, None)


def test_function_sees_all_assets_of_a_session(spark):
    rng = np.random.default_rng(1)
    closes = {f"T{i:02d}": rng.random(40) for i in range(12)}
    rows = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=i), i, float(c)) for t, cs in closes.items() for i, c in enumerate(cs)]
    df = spark.createDataFrame(rows, "ticker string, date date, session_idx int, close double")

    def above_average(close):
        return close.sum(axis=0) - close.sum(axis=0).mean()

    mask = F.col("ticker") != "T03"
    for parts, block in ((1, 7), (9, 40)):
        out = custom_multi_factor(df.repartition(parts), lambda c: {"f": above_average(c)}, ["close"], 5, ["f"], mask, block=block)
        got = {(r.ticker, r.session_idx): r.f for r in out.collect()}
        for s in range(40):
            sums = {t: cs[s - 4:s + 1].sum() for t, cs in closes.items() if t != "T03"} if s >= 4 else {}
            mean = np.mean(list(sums.values())) if sums else None
            for t in closes:
                assert (got[t, s] is None) if t not in sums else np.isclose(got[t, s], sums[t] - mean)


def test_only_assets_seen_in_a_block_are_grouped(spark):
    # Blocks of ten sessions; "b" is seen only before block 1 and "c" never.
    rows = [(key, session, key == "a" or (key == "b" and session < 10), session // 10 + later)
            for key in "abc" for session in range(5, 20) for later in (0, 1)]
    kept = wanted_rows(spark.createDataFrame(rows, "key string, session long, seen boolean, block long"), 10).collect()
    assert sorted({(r["block"], r["key"]) for r in kept}) == [(0, "a"), (0, "b"), (1, "a")]
    assert len(kept) == 5 + 5 + 15


def test_long_windows_give_many_groups_with_the_same_result(spark):
    rng = np.random.default_rng(2)
    rows = [(t, i, float(rng.normal())) for t in "ABC" for i in range(400)]
    df = spark.createDataFrame(rows, "ticker string, session_idx int, close double")
    assert 1760 / block_length(252) > 24
    results = [{(r.ticker, r.session_idx): r.f for r in custom_multi_factor(
        df, lambda close: {"f": close[0] + close.max(axis=0)}, ["close"], 252, ["f"], block=block).collect()} for block in (None, 252)]
    assert results[0] == results[1]
    assert sum(v is not None for v in results[0].values()) == 3 * (400 - 251)
