"""Streaming reads of the tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotledger.sources.schema import SCHEMAS
from slotledger.sources.tables import use_utc


def stream_path(spark: SparkSession, path: str, name: str) -> str:
    """The stream source for table ``name`` under ``path``.

    A folder ``<name>.parquet`` is watched for new files; a single file is matched with
    a one-file pattern, because a file stream source needs a folder or a pattern.
    """
    full = f"{path.rstrip('/')}/{name}.parquet"
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return full
    return full[:-1] + "[t]"


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path, name))
