"""Spark session defaults and the shared work folder.

Jobs that write tables (bundles, merged price tables, stream state) put them
under the folder the cluster names in ``spark.checkpoint.dir``; on a cluster
that is a shared file system, so any executor can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "panelwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the SparkContext checkpoint dir first, then the
    ``spark.checkpoint.dir`` setting. Raises when neither is set: jobs must
    not fall back to a machine-local folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables")
    return root.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (default parallelism when not a number)."""
    value = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return int(value) if value.isdigit() else spark.sparkContext.defaultParallelism


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/panelwise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage", within: str | None = None):
    """Write ``df`` once as a Parquet table in a fresh folder under the
    session's checkpoint root and return a frame that reads it back.

    With ``within``, a folder of the job's own, the table is written there
    under ``name``, so that the job can remove it with the folder.

    Used where a job reuses one intermediate for several outputs: the
    intermediate is computed once instead of once per output; a lost
    executor re-reads it from the shared folder instead of recomputing the
    whole lineage; and the read-back is a columnar scan whose size adaptive
    execution can see when it picks join strategies. (An eager
    ``checkpoint()`` of an unpersisted frame would compute it twice.)
    """
    spark = df.sparkSession
    folder = f"{within}/{name}" if within else new_work_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def as_is(df):
    """No materialisation: let each output recompute its lineage."""
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``panelwise`` importable by Python workers (once per application).

    Jobs with Pandas UDFs pickle functions of this package by reference, so
    executors must be able to import it; the package is zipped in memory and
    added with ``addPyFile``, which distributes it to every executor. The zip
    is written under the session's shared checkpoint folder; only a session
    without one (a single machine) uses a local scratch folder.
    """
    import io
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    try:
        path = f"{new_work_dir(spark, 'pyfiles')}/panelwise.zip"
    except RuntimeError:
        path = None
    if path is None:
        path = os.path.join(tempfile.mkdtemp(prefix="panelwise-pyfiles-"), "panelwise.zip")
        with open(path, "wb") as fh:
            fh.write(buf.getvalue())
    else:
        jvm = sc._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, False)
        try:
            out.write(bytearray(buf.getvalue()))
        finally:
            out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)
