"""Incremental upserts driven by Structured Streaming.

Both streams read a folder of Parquet files with a declared schema (new
files are new deliveries) and keep a keyed table current:

* ``latest_filings_stream``: a streaming aggregation keeps, per (ticker,
  dimension), the newest filing in the state store of the checkpoint; each
  micro-batch's updated groups are merged into the stored state table. A
  late, older filing never replaces a newer one because the aggregate is a
  maximum over an explicit order.
* ``price_deliveries_stream``: stateless; each micro-batch is reduced to one
  row per (ticker, date) and merged into the stored price table.

Merges keep the best row per key, so replaying a micro-batch after a crash
changes nothing; the checkpoint makes a restart resume at the first
uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelwise.operators.cleaning import keep_best
from panelwise.sources.fundamentals import SF1_FIELDS
from panelwise.sources.sep import REVISION_ORDER
from panelwise.sources.store import KeyedTable

FILING_COLUMNS = ("ticker", "dimension", "calendardate", "datekey", "lastupdated", *SF1_FIELDS)
# Newest filing: greatest datekey, then calendardate, lastupdated and netinc
# (nulls lowest); the remaining fields only break exact ties.
FILING_ORDER = ("datekey", "calendardate", "lastupdated", "netinc", "equity", "bvps", "sps", "fcfps", "price")
PRICE_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "dividends", "closeunadj",
                 "lastupdated")


def read_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stream over the table ``<tables_dir>/<name>.parquet``, stored as a folder of
    part files or as one file; a single file is no stream source, so its folder is
    read with the file's name as a filter."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), schema)
    return read_stream(spark, tables_dir, schema, glob=f"{name}.parquet")


def filings_state_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["ticker", "dimension"], FILING_ORDER)


def latest_filings_stream(stream: DataFrame, state_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the newest-filing-per-(ticker, dimension) stream."""
    spark = stream.sparkSession
    table = filings_state_table(spark, state_root)
    best = F.max(F.struct(*[F.col(c) for c in FILING_ORDER])).alias("_best")
    agg = stream.groupBy("ticker", "dimension").agg(best).select(
        "ticker", "dimension", *[F.col(f"_best.{c}").alias(c) for c in FILING_ORDER])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*FILING_COLUMNS))

    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def price_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["ticker", "date"], REVISION_ORDER, part="date_format(date, 'yyyy-MM')")


def price_deliveries_stream(stream: DataFrame, table_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream that upserts each delivery into the price table."""
    spark = stream.sparkSession
    table = price_table(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = keep_best(batch.select(*PRICE_COLUMNS), ["ticker", "date"], REVISION_ORDER)
        table.merge(rows)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
