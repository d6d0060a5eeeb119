"""Vendor text files, date ranges and rejected rows, on files and rows that the tests write."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelwise.operators.calendar import Calendar
from panelwise.plans import ingest
from panelwise.sources import crsp, crypto

DAY = dt.date


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("table, job", [("sep_prices", ingest.ingest_sep_bundle), ("crsp_daily", ingest.ingest_crsp_bundle),
                                        ("sf1_fundamentals", ingest.ingest_sf1_filings)])
def test_ingest_from_text_equals_ingest_from_table(spark, data_dir, tmp_path, table, job):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    rows.select(*reversed(rows.columns)).write.option("header", True).option("nullValue", "NA").csv(f"{tmp_path}/files")
    from_table, from_text = job(spark, folder), job(spark, folder, files={table: f"{tmp_path}/files"})
    assert from_table.count() > 0
    assert from_table.exceptAll(from_text).isEmpty() and from_text.exceptAll(from_table).isEmpty()


SESSIONS = [DAY(2012, 10, 22) + dt.timedelta(days=i) for i in range(20)]


def test_each_reject_names_its_rule(spark):
    def row(permno, at, name="T", exchange="N"):
        return (permno, SESSIONS[at], name, exchange, 1.0)

    closed = SESSIONS.index(DAY(2012, 10, 29))
    rows = [row(1, i, None if i < 2 else "T") for i in range(6)] + [row(2, i, None) for i in range(3)]
    rows += [row(3, i, None if i == 0 else "T", "X") for i in range(4)] + [row(4, i) for i in range(5, 10)]
    rows += [row(5, 0), row(5, 12), row(5, 19)] + [row(6, i) for i in (0, 1, 2, 3, 4, 6)] + [row(1, 0, None)]
    raw = spark.createDataFrame(rows, "permno long, date date, tsymbol string, primexch string, prc double")
    for name in set(crsp.CRSP_SCHEMA.names) - set(raw.columns):
        raw = raw.withColumn(name, F.lit(None).cast(crsp.CRSP_SCHEMA[name].dataType))
    calendar = Calendar.from_dates(spark.createDataFrame([(d,) for d in SESSIONS if d != SESSIONS[closed]], "date date"))
    bundle = crsp.crsp_bundle(raw, calendar)
    found = {(int(a), SESSIONS.index(d)): r for a, d, r in bundle.reports["rejects"].select("asset", "date", "reason").collect()}
    assert found == ({(1, 0): "unnamed", (1, 1): "unnamed"} | {(2, i): "unnamed" for i in range(3)}
                     | {(3, 0): "unnamed"} | {(3, i): "exchange" for i in range(1, 4)} | {(4, closed): "closed_day"}
                     | {(5, i): "coverage" for i in (0, 12, 19)} | {(6, 4): "delisting_tail", (6, 6): "delisting_tail"})
    kept = {(r["permno"], SESSIONS.index(r["date"])) for r in bundle.bars.collect()}
    assert not kept & found.keys() and kept | found.keys() == {(p, SESSIONS.index(d)) for p, d, *_ in rows}


def test_rejects_and_bars_make_up_the_price_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rejects = ingest.ingest_rejects(spark, folder)
    given = spark.read.parquet(f"{folder}/crsp_daily.parquet").select(F.col("permno").cast("string").alias("asset"), "date").distinct()
    kept = ingest.ingest_crsp_bundle(spark, folder).select(F.col("permno").cast("string").alias("asset"), "date")
    dropped = rejects.where("source = 'crsp'").select("asset", "date")
    assert dropped.count() > 0
    assert given.exceptAll(kept.unionByName(dropped)).isEmpty() and kept.unionByName(dropped).exceptAll(given).isEmpty()


def test_true_starts_and_date_ranges_of_coins(spark):
    rows = [(f"{name}.csv", dt.datetime(2015, 1, day), *[20.0] * 5) for name in ("AA", "BB") for day in range(1, 11)]
    raw = spark.createDataFrame(rows, "file_name string, ts timestamp, open double, high double, low double, close double, volume double")
    bundle = crypto.crypto_bundle(raw, starts={"AA": DAY(2015, 1, 4)}, end="2015-01-08")
    spans = {r["symbol"]: (r["start_date"].day, r["end_date"].day) for r in bundle.assets.collect()}
    assert spans == {"AA": (4, 8), "BB": (1, 8)}
    assert rows_of(bundle.reports["rejects"], "asset", "reason") == [("AA", "before_start")] * 3
