"""Reading tables and vendor files.

Parquet tables are read by name from a folder. Vendor CSV files are read
with a declared schema bound **by column name** (the header is read and each
declared field is selected by name, then cast), so a reordered or extended
header cannot shift values into the wrong field. ``NA`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwise.operators.joins import small_side
from panelwise.session import materialize


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType,
             optional: Sequence[str] = (), null_value: str = "NA",
             date_format: str | None = None, timestamp_format: str | None = None) -> DataFrame:
    """Read vendor CSV with a header, binding ``schema`` fields by name.

    Every declared field must be in the header, except those in
    ``optional``, which become null columns. Values that do not parse as the
    declared type become null rather than failing the job.
    """
    reader = spark.read.option("header", True).option("nullValue", null_value).option("mode", "PERMISSIVE")
    raw = reader.csv(path if isinstance(path, str) else list(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns and f.name not in optional]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        tname = f.dataType.typeName()
        if tname == "date" and date_format:
            cols.append(F.try_to_date(c, F.lit(date_format)).alias(f.name) if hasattr(F, "try_to_date")
                        else F.to_date(c, date_format).alias(f.name))
        elif tname == "timestamp" and timestamp_format:
            cols.append(F.try_to_timestamp(c, F.lit(timestamp_format)).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write vendor-style CSV (header, ``NA`` for null)."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)


@dataclass(frozen=True)
class Delivery:
    """What a vendor's text files hold.

    ``accepted`` has ``file_name`` and the declared columns; ``rejected`` these
    and ``record`` (the source text) and ``faults`` (columns whose value is not
    of their type, or ``separators`` where the record has too few or too many);
    ``skipped`` names the files whose header lacks a column, with what is ``missing``.
    """

    accepted: DataFrame
    rejected: DataFrame
    skipped: DataFrame


def read_delivery(spark: SparkSession, path: str, schema: StructType, required: Sequence[str] | None = None,
                  names: Sequence[str] = (), glob: str = "*", null_value: str = "NA") -> Delivery:
    """Read one CSV dump, or a folder of files whose headers may differ, by the declared ``schema``.

    Columns are matched with each file's header by name, whatever their order
    and case; those not ``required`` (by default all are) may be absent. A
    ``null_value`` is null, but text in the columns ``names``, whose values stay
    as they are. Records are lines: quoted values may hold separators, not line
    breaks. Files without lines give no rows. A line that repeats the header is
    a header.
    """
    fields = {f.name: f.dataType.simpleString() for f in schema.fields}
    required = list(fields if required is None else required)
    records, skipped = _records(spark, path, fields, required[0], required, glob, null_value, names, any_case=True)
    bad = F.size("faults") > 0
    return Delivery(records.where(~bad).drop("faults", "record"), records.where(bad), skipped)


def read_csv_by_header(spark: SparkSession, path: str, fields: dict, marker: str,
                       required: Sequence[str] | None = None, glob: str = "*.csv",
                       null_value: str = "NA") -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files whose headers may differ, binding by name.

    Each file's header is the line holding the column name ``marker`` and, where
    more are wanted, another wanted column's name; every other non-empty line
    is a record. Files may have any number of columns. Each wanted field is taken
    from the position of its **first** occurrence in that file's header, so
    reordered or repeated columns are harmless. Files whose header lacks a
    ``required`` column are set aside; empty files contribute nothing. A value
    that is not of its field's type is null.

    Returns (rows: ``file_name`` plus ``fields`` cast to their types,
    bad_files: ``file_name`` and ``missing`` columns).
    """
    required = list(required if required is not None else fields)
    records, bad = _records(spark, path, fields, marker, required, glob, null_value)
    return records.drop("faults", "record"), bad


def _records(spark: SparkSession, path: str, fields: dict, marker: str, required: Sequence[str], glob: str,
             null_value: str, names: Sequence[str] = (), any_case: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every record with its typed fields, ``record`` (its text) and ``faults``, and the files set aside."""
    def separators(line: str) -> Column:
        return F.length(line) - F.length(F.replace(line, F.lit(",")))

    def header_name(name: Column) -> Column:
        return F.lower(name) if any_case else name

    lines = (spark.read.option("pathGlobFilter", glob).text(path)
             .select("value", F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("file_name"))
             .where(F.length(F.trim("value")) > 0))
    # Few lines but the headers hold the marker's text; the widest of them bounds all records.
    wanted = [n.lower() if any_case else n for n in sorted({marker, *fields, *required})]
    marker = marker.lower() if any_case else marker
    has_marker = header_name(F.col("value")).contains(marker)
    marked = materialize(lines.where(has_marker), "csv-headers")
    width = (marked.agg(F.max(separators("value"))).first()[0] or 0) + 1
    raw_schema = ", ".join(f"c{i} string" for i in range(width))

    def cut(some: DataFrame) -> DataFrame:
        return some.withColumn("_p", F.from_csv("value", raw_schema)).withColumn(
            "_f", F.array(*[F.col(f"_p.c{i}") for i in range(width)])).drop("_p")

    own_names = F.transform("_f", header_name)
    # array_contains is null when the value is absent and the array holds nulls
    named = F.when(F.array_contains(own_names, marker), F.size(F.array_intersect(own_names, F.array(*map(F.lit, wanted)))))
    judged = cut(marked).withColumn("_named", F.coalesce(named, F.lit(0)))

    # The line with most of the wanted names is a file's header, even if it lacks some.
    header = F.struct(F.transform("_f", header_name).alias("names"), separators("value").alias("separators"))
    headers = judged.where("_named > 0").groupBy("_path", "file_name").agg(F.max_by(header, "_named").alias("_h"))
    missing = F.filter(F.array(*[F.lit(c) for c in required]),
                       lambda c: ~F.coalesce(F.array_contains(F.col("_h.names"), header_name(c)), F.lit(False)))
    headers = headers.withColumn("missing", missing)
    # Where each field stands in the file's records, from 0; -1 if it doesn't.
    places = F.array(*[F.array_position("_h.names", n.lower() if any_case else n).cast("int") - 1 for n in fields])
    good = headers.where(F.size("missing") == 0).select("_path", F.col("_h.separators").alias("_separators"), places.alias("_at"))
    bad = headers.where(F.size("missing") > 0).select("file_name", "missing")

    # Only lines with the marker's text can be headers, so all others are cut apart once. The typed
    # records are stored, since a filter on their values would cut every line again for each of them.
    rows = lines.where(~has_marker).unionByName(judged.where(F.col("_named") < min(2, len(wanted))).select(*lines.columns))
    rows = cut(rows.join(small_side(good), "_path", "inner"))
    texts, columns, faults = [], [], []
    for i, (name, dtype) in enumerate(fields.items()):
        texts.append(F.get("_f", F.col("_at")[i]).alias(f"_v{i}"))
        value = F.col(f"_v{i}") if name in names else F.nullif(F.col(f"_v{i}"), F.lit(null_value))
        columns.append(value.try_cast(dtype).alias(name))
        faults.append(F.when(value.isNotNull() & value.try_cast(dtype).isNull(), F.lit(name)))
    more = separators("_line") - F.col("_separators")
    faults.append(F.when((more < 0) | (more > 0) & ~F.col("_line").contains('"'), F.lit("separators")))
    records = rows.select("file_name", F.col("value").alias("_line"), "_separators", *texts).select(
        "file_name", *columns, F.col("_line").alias("record"), F.array_compact(F.array(*faults)).alias("faults"))
    records = records.withColumn("record", F.when(F.size("faults") > 0, F.col("record")))
    return materialize(records, "csv-records"), bad
