"""Files that tasks write and read on the shared file system.

Tasks reach them through Arrow's file-system layer, so a folder may be a
local mount, HDFS or an object store; only a local mount is memory-mapped.
"""

from __future__ import annotations

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def open_output(uri: str):
    """A binary output stream for ``uri`` whose parent folder is created."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The flat array stored at ``uri``: memory-mapped where that is possible."""
    system, path = fs.FileSystem.from_uri(uri)
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with system.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)


def broadcast_file(spark: SparkSession, path: str):
    """The bytes of a small local file (a vocabulary), sent to every executor."""
    with open(path, "rb") as source:
        return spark.sparkContext.broadcast(source.read())


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the same run has written and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
