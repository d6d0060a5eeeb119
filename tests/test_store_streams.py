"""Keyed table merges, bundle round trips and the two upsert streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelwise.session import new_work_dir
from panelwise.sources.sep import PriceBundle
from panelwise.sources.store import KeyedTable, read_bundle, write_bundle
from panelwise.streaming.upserts import (FILING_COLUMNS, PRICE_COLUMNS, filings_state_table, latest_filings_stream,
                                         price_deliveries_stream, price_table, read_stream)

D = dt.date


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_keyed_table_merge_keeps_best_and_is_idempotent(spark):
    t = KeyedTable(spark, new_work_dir(spark, "keyed"), ["k"], ["v"])
    t.overwrite(spark.createDataFrame([("a", 1), ("b", 5), ("a", 3)], "k string, v int"))
    batch = spark.createDataFrame([("a", 2), ("b", 9), ("c", None)], "k string, v int")
    t.merge(batch)
    once = rows_of(t.read(), ["k", "v"])
    t.merge(batch)  # a replayed delivery changes nothing
    assert once == rows_of(t.read(), ["k", "v"]) == [("a", 3), ("b", 9), ("c", None)]
    assert len(t.versions()) == 3


def test_bundle_round_trip_keeps_rows_and_types(spark):
    bars = spark.createDataFrame(
        [(0, "A", D(2015, 12, 31), 1.0, None), (0, "A", D(2016, 1, 4), 2.0, 10.0), (1, "B", D(2016, 1, 4), None, 0.0)],
        "sid long, ticker string, date date, close double, volume double")
    assets = spark.createDataFrame([(0, "A"), (1, "B")], "sid long, symbol string")
    divs = spark.createDataFrame([], "sid long, ex_date date, amount double")
    folder = write_bundle(PriceBundle(bars=bars, assets=assets, dividends=divs), new_work_dir(spark, "bundle"))
    back = read_bundle(spark, folder, bars.columns)
    assert back["bars"].schema == bars.schema
    assert rows_of(back["bars"], bars.columns) == rows_of(bars, bars.columns)
    assert back["splits"].count() == 0 and back["assets"].count() == 2


def _filing(ticker, datekey, netinc, dim="ARQ"):
    return (ticker, dim, datekey - dt.timedelta(days=40), datekey, datekey, netinc, None, None, None, None, None)


FILING_SCHEMA = ("ticker string, dimension string, calendardate date, datekey date, lastupdated date, "
                 "netinc double, equity double, bvps double, sps double, fcfps double, price double")


def test_latest_filing_stream_ignores_late_older_filing(spark):
    work = new_work_dir(spark, "filing-stream-test")
    inbox = f"{work}/inbox"
    spark.createDataFrame([_filing("A", D(2016, 2, 1), 1.0), _filing("A", D(2016, 5, 1), 2.0),
                           _filing("B", D(2016, 2, 1), None)], FILING_SCHEMA).write.parquet(f"{inbox}/1")
    stream = read_stream(spark, f"{inbox}/*", spark.read.parquet(f"{inbox}/1").schema)
    latest_filings_stream(stream, f"{work}/state", f"{work}/ckpt").awaitTermination()
    # a second delivery: an older filing of A arriving late, and a newer one of B
    spark.createDataFrame([_filing("A", D(2016, 3, 1), 9.0), _filing("B", D(2016, 8, 1), -1.0)],
                          FILING_SCHEMA).write.parquet(f"{inbox}/2")
    stream = read_stream(spark, f"{inbox}/*", spark.read.parquet(f"{inbox}/1").schema)
    latest_filings_stream(stream, f"{work}/state", f"{work}/ckpt").awaitTermination()
    got = rows_of(filings_state_table(spark, f"{work}/state").read(), ["ticker", "datekey", "netinc"])
    assert got == [("A", D(2016, 5, 1), 2.0), ("B", D(2016, 8, 1), -1.0)]
    assert filings_state_table(spark, f"{work}/state").read().columns == list(FILING_COLUMNS)


def test_price_stream_upserts_latest_delivery(spark):
    work = new_work_dir(spark, "price-stream-test")
    inbox = f"{work}/inbox"
    schema = ("ticker string, date date, open double, high double, low double, close double, volume double, "
              "dividends double, closeunadj double, lastupdated date")

    def bar(ticker, day, close, updated):
        return (ticker, day, close, close, close, close, 100.0, 0.0, None, updated)

    spark.createDataFrame([bar("A", D(2016, 1, 4), 10.0, D(2016, 1, 4)), bar("A", D(2016, 1, 4), 10.0, D(2016, 1, 4)),
                           bar("B", D(2016, 1, 4), 5.0, D(2016, 1, 4))], schema).write.parquet(f"{inbox}/1")
    stream = read_stream(spark, f"{inbox}/*", spark.read.parquet(f"{inbox}/1").schema)
    price_deliveries_stream(stream, f"{work}/table", f"{work}/ckpt").awaitTermination()
    spark.createDataFrame([bar("A", D(2016, 1, 4), 11.0, D(2016, 1, 9)), bar("B", D(2016, 1, 4), 4.0, D(2016, 1, 2)),
                           bar("A", D(2016, 1, 5), 12.0, D(2016, 1, 9))], schema).write.parquet(f"{inbox}/2")
    stream = read_stream(spark, f"{inbox}/*", spark.read.parquet(f"{inbox}/1").schema)
    price_deliveries_stream(stream, f"{work}/table", f"{work}/ckpt").awaitTermination()
    table = price_table(spark, f"{work}/table").read()
    assert rows_of(table, ["ticker", "date", "close"]) == [
        ("A", D(2016, 1, 4), 11.0), ("A", D(2016, 1, 5), 12.0), ("B", D(2016, 1, 4), 5.0)]
    assert table.columns == list(PRICE_COLUMNS)
    assert table.where(F.col("ticker") == "A").count() == 2


def test_merge_keeps_files_of_untouched_months(spark):
    table = KeyedTable(spark, new_work_dir(spark, "months"), ["k", "date"], ["v"], part="date_format(date, 'yyyy-MM')")
    frame = lambda *rows: spark.createDataFrame(rows, "k string, date string, v int").withColumn("date", F.to_date("date"))
    table.overwrite(frame(("a", "2020-01-02", 1), ("a", "2020-02-03", 1), ("b", "2020-02-03", 5)))
    before = table.parts()
    late = frame(("a", "2020-02-03", 2), ("b", "2020-02-03", 4), ("c", "2020-03-02", 7), ("d", None, 1))
    for _ in range(2):  # a replayed batch changes nothing
        table.merge(late)
        assert sorted((r.k, str(r.date), r.v) for r in table.read().collect()) == [
            ("a", "2020-01-02", 1), ("a", "2020-02-03", 2), ("b", "2020-02-03", 5), ("c", "2020-03-02", 7), ("d", "None", 1)]
    after = table.parts()
    assert after["2020-01"] == before["2020-01"] and after["2020-02"] != before["2020-02"]
    table.overwrite(frame(("z", "2021-01-04", 1)))
    assert [r.k for r in table.read().collect()] == ["z"]
