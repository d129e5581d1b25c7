"""Landed files as a stream.

Raw responses land as Parquet files in a folder.  A file-stream source
picks up every file once, tracking the files it has processed in the query
checkpoint, so a restarted stream resumes where it stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with a declared schema.

    ``path`` is a landing folder, or a single file, in which case its
    folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
