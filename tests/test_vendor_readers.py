"""Readers of vendor files and table streams on files that the tests write."""

from __future__ import annotations

import pytest

from panelwise.plans import ingest, risk
from panelwise.sources.tables import read_csv_by_header


def test_wide_and_reordered_files_are_read_by_name(spark, tmp_path):
    filler = [f"x{i}" for i in range(70)]
    (tmp_path / "a.csv").write_text(",".join(["date", *filler, "value"]) + "\n" + ",".join(["2020-01-02", *["0"] * 70, "5.5"]) + "\n")
    (tmp_path / "b.csv").write_text("value,note,date\n7,\"a date, quoted\",2020-01-03\nNA,date,2020-01-06\n")
    (tmp_path / "c.csv").write_text("date,other\n2020-01-02,1\n")
    rows, _ = read_csv_by_header(spark, str(tmp_path), {"date": "date", "value": "double"}, marker="date")
    assert sorted((r["file_name"], str(r["date"]), r["value"]) for r in rows.collect()) == [
        ("a.csv", "2020-01-02", 5.5), ("b.csv", "2020-01-03", 7.0), ("b.csv", "2020-01-06", None)]


@pytest.mark.parametrize("job, table", [(ingest.latest_filings_stream_job, "sf1_fundamentals"),
                                        (ingest.sep_prices_stream_merge, "sep_prices")])
def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path, job, table):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    as_file, as_folder = job(spark, source), job(spark, str(tmp_path))
    assert as_file.count() > 0
    assert as_file.exceptAll(as_folder).isEmpty() and as_folder.exceptAll(as_file).isEmpty()


def test_fields_and_dimensions_of_filings(spark, data_dir):
    filings = ingest.ingest_sf1_filings(spark, f"{data_dir}/sf0.001", fields=["netinc"], dimensions=["ART"])
    assert [c for c in filings.columns if "netinc" in c.lower()] and not [c for c in filings.columns if "equity" in c.lower()]


def test_risk_model_takes_a_user_signal(spark, data_dir):
    def reversed_rsi(panel):
        return risk.rsi_signal(panel).selectExpr("* except (signal)", "-signal as signal")

    folder = f"{data_dir}/sf0.001"
    usual = {r["date"]: r["ret"] for r in risk.signal_returns(spark, folder, n=2).collect()}
    turned = {r["date"]: r["ret"] for r in risk.signal_returns(spark, folder, n=2, signal=reversed_rsi).collect()}
    assert usual.keys() == turned.keys()
    opposite = sum(abs(usual[d] + turned[d]) < 1e-12 for d in usual)
    assert opposite > 0.8 * len(usual)  # ties go to the smaller ticker on either side


def test_records_are_cut_apart_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("symbol,day,price\nA,2020-01-02,1.5\nB,day off,2.5\n")
    rows, _ = read_csv_by_header(spark, str(tmp_path), {"symbol": "string", "day": "date", "price": "double"}, marker="day")
    dated = rows.where("day IS NOT NULL AND price > 1")
    # Otherwise each condition would read and cut every line again.
    assert "from_csv" not in dated._jdf.queryExecution().executedPlan().toString()
    assert [(r.symbol, r.price) for r in dated.collect()] == [("A", 1.5)]
