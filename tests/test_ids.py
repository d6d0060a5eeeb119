"""Dense ids by key buckets equal a plain sort of the distinct keys."""

from __future__ import annotations

import datetime as dt

from panelwise.operators.ids import dense_ids


def ids(df, key):
    return {r[0]: r[1] for r in dense_ids(df, key).collect()}


def test_string_keys_in_byte_order(spark):
    keys = ["AAPL", "A", "AA", "BRK.B", "zz", "Zeta", "ÄX", "", "B", "AAPL", None, "b", "Ab"]
    df = spark.createDataFrame([(k,) for k in keys], "ticker string")
    expected = sorted({k for k in keys if k is not None}, key=lambda s: s.encode("utf-8"))
    assert ids(df, "ticker") == {k: i for i, k in enumerate(expected)}


def test_integer_keys_across_buckets(spark):
    keys = [5, -3, 10**9, 4096, 4095, 4097, 5, -(2**40), 0, None, 123456]
    df = spark.createDataFrame([(k,) for k in keys], "permno bigint")
    expected = sorted({k for k in keys if k is not None})
    assert ids(df, "permno") == {k: i for i, k in enumerate(expected)}


def test_date_keys(spark):
    keys = [dt.date(2015, 1, 31), dt.date(2014, 12, 1), dt.date(2015, 1, 1), dt.date(2015, 1, 31)]
    df = spark.createDataFrame([(k,) for k in keys], "d date")
    expected = sorted(set(keys))
    assert ids(df, "d") == {k: i for i, k in enumerate(expected)}


def test_empty_input(spark):
    df = spark.createDataFrame([], "ticker string")
    assert ids(df, "ticker") == {}
