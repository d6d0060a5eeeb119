"""Writing and reading bundles, and a keyed table with merge.

A bundle is one folder of Parquet tables: ``bars`` (partitioned by year,
sorted by asset and date inside each file), ``assets``, ``exchanges``,
``dividends``, ``splits``, ``filings``, ``metrics`` and ``reports/<name>``.

``KeyedTable`` is a Parquet table merged by key. A merge writes a new version
folder with only the parts (say, months) that its rows touch, and each part's
current rows are those of the newest version Spark committed (it has a
``_SUCCESS`` marker). A crash mid-write leaves an uncommitted folder that
readers ignore, and re-running a merge is harmless because merging keeps the
best row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.cleaning import keep_best
from panelwise.sources.sep import PriceBundle

BUNDLE_TABLES = ("assets", "exchanges", "dividends", "splits", "filings", "metrics")


def write_bundle(bundle: PriceBundle, folder: str, filings: DataFrame | None = None,
                 metrics: DataFrame | None = None) -> str:
    """Write every table of the bundle under ``folder``; returns the folder."""
    folder = folder.rstrip("/")
    date_col = "date"
    bars = bundle.bars.withColumn("year", F.year(date_col))
    key = [c for c in ("sid",) if c in bars.columns]
    # Range partitioning by (year, asset, date) gives each task a contiguous
    # slice, so a task writes one or two files instead of one per year, and
    # rows sorted by asset let readers skip row groups by id.
    (bars.repartitionByRange("year", *key, date_col).sortWithinPartitions("year", *key, date_col)
     .write.mode("overwrite").partitionBy("year").parquet(f"{folder}/bars"))
    spark = bundle.bars.sparkSession
    tables = {"assets": bundle.assets, "exchanges": bundle.exchanges, "dividends": bundle.dividends,
              "splits": bundle.splits, "filings": filings, "metrics": metrics}
    empty = {
        "exchanges": "exchange string, canonical_name string, country_code string",
        "splits": "sid long, effective_date date, ratio double",
        "filings": "sid long, date date",
        "metrics": "sid long, date date",
    }
    for name, df in tables.items():
        if df is None:
            df = spark.createDataFrame([], empty[name])
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    for name, df in bundle.reports.items():
        df.write.mode("overwrite").parquet(f"{folder}/reports/{name}")
    return folder


def read_bundle(spark: SparkSession, folder: str, bar_columns: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Read a bundle folder back: ``bars`` (without the year partition
    column) and the other tables by name."""
    folder = folder.rstrip("/")
    bars = spark.read.parquet(f"{folder}/bars")
    cols = list(bar_columns) if bar_columns else [c for c in bars.columns if c != "year"]
    out = {"bars": bars.select(*cols)}
    for name in BUNDLE_TABLES:
        out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class KeyedTable:
    """A Parquet table with one row per ``key``, merged by keeping the row
    with the greatest ``order`` tuple (nulls lowest).

    ``part`` is a SQL expression over the key, such as the month of a date. A
    merge reads and writes only the parts that its batch touches.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str], part: str = "'all'"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.part = F.coalesce(F.expr(part).cast("string"), F.lit("none"))
        self.schema = None

    def versions(self) -> list[str]:
        """Committed version folders, oldest first."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p)
                      if st.isDirectory() and st.getPath().getName().startswith("v") and fs.exists(st.getPath().suffix("/_SUCCESS")))

    def parts(self) -> dict[str, str]:
        """The folder that holds each part's current rows."""
        found: dict[str, str] = {}
        for version in self.versions():
            if version.endswith("-full"):
                found = {}
            fs, p = _fs(self.spark, f"{self.root}/{version}")
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith("_part="):
                    found[name.removeprefix("_part=")] = f"{self.root}/{version}/{name}"
        return found

    def read(self, only: Sequence[str] | None = None) -> DataFrame | None:
        """The current rows, of the parts named in ``only`` if given; None before the first write."""
        folders = [folder for part, folder in self.parts().items() if only is None or part in only]
        if folders:
            return self.spark.read.parquet(*folders)
        return None if self.schema is None else self.spark.createDataFrame([], self.schema)

    def _write(self, df: DataFrame, kind: str) -> str:
        v = self.versions()
        folder = f"{self.root}/v{int(v[-1][1:11]) + 1 if v else 0:010d}-{uuid.uuid4().hex[:8]}-{kind}"
        self.schema = df.schema
        # Contiguous slices of a part: a task writes a file or two, not one per part.
        rows = keep_best(df, self.key, self.order).withColumn("_part", self.part)
        rows.repartitionByRange("_part", *self.key).write.mode("error").partitionBy("_part").parquet(folder)
        return folder

    def overwrite(self, df: DataFrame) -> str:
        """Replace the table by ``df`` (one row per key kept)."""
        return self._write(df, "full")

    def merge(self, batch: DataFrame) -> str:
        """Update and insert ``batch`` rows by key; parts without any of them keep their files."""
        touched = [r[0] for r in batch.select(self.part).distinct().collect()]
        old = self.read(touched)
        both = batch if old is None else old.select(*batch.columns).unionByName(batch)
        return self._write(both, "merge")
