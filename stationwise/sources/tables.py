"""Reading and writing the Parquet tables.

A table named ``name`` lives at ``<root>/<name>.parquet``: a single file or
a folder of files, optionally partitioned.  Tables are always read with
their declared schema, so partition discovery cannot turn a station id such
as ``0007W`` or ``0042`` into a number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationwise.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(root, name)
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (file or folder) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def mark_done(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker that makes a versioned folder count."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, True).close()


def create_new(spark: SparkSession, file: str) -> bool:
    """Create an empty file; False when there is one, so that one caller alone succeeds."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path.getParent())
    return fs.createNewFile(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written itself."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, in one listing call."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return sorted(s.getPath().toString() for s in found) if found is not None else []


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if missing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(os.path.basename(s.getPath().toString()) for s in fs.listStatus(path))
