"""Versioned, clustered table snapshots with a completion marker.

A snapshot is a folder ``<root>/v-<time>-<id>/`` holding one Parquet dataset per table
and a ``_COMPLETE`` marker written last. Readers take the newest folder that has a
marker, so a job that dies half-way leaves no visible partial version, and earlier
versions are never touched. Each table is range-partitioned and sorted by its access
keys, so Parquet min/max statistics let lookups by those keys skip most files. Bloom
filters do the same for single values of the other columns that rows are looked up by.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.sources.schema import CLUSTER_KEYS, LOOKUP_KEYS, SCHEMAS

MARKER = "_COMPLETE"
# Tables of a version that are written at the same time.
WRITERS = 4


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def write_marker(spark: SparkSession, folder: str, name: str = MARKER) -> None:
    """Create an empty marker file through the cluster's file system."""
    fs, _ = _fs_and_path(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    fs.create(marker, False).close()


def has_marker(spark: SparkSession, folder: str, name: str = MARKER) -> bool:
    fs, _ = _fs_and_path(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    return bool(fs.exists(marker))


def new_version_dir(root: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def clustered(df: DataFrame, table: str) -> DataFrame:
    """Range-partition and sort a table by its access keys before writing."""
    keys = [k for k in CLUSTER_KEYS.get(table, ()) if k in df.columns]
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table(df: DataFrame, folder: str, table: str) -> str:
    path = f"{folder.rstrip('/')}/{table}.parquet"
    # Adaptive filters are as large as the values in a file need.
    blooms = {f"parquet.bloom.filter.enabled#{key}": "true" for key in LOOKUP_KEYS.get(table, ()) if key in df.columns}
    blooms["parquet.bloom.filter.adaptive.enabled"] = "true"
    clustered(df, table).write.mode("errorifexists").options(**blooms).parquet(path)
    return path


def write_version(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> str:
    """Write all ``frames`` into a new version folder under ``root``; marker last.

    Tables are written side by side, so that small ones don't leave the cluster idle.
    """
    folder = new_version_dir(root)
    write = inheritable_thread_target(spark)(lambda table: write_table(frames[table], folder, table))
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, frames))
    write_marker(spark, folder)
    return folder


def read_version(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of a finished version with its declared schema."""
    if not has_marker(spark, folder):
        raise FileNotFoundError(f"{folder} has no completion marker")
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if table in SCHEMAS:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    return spark.read.parquet(path)


def row_counts(spark: SparkSession, folder: str, tables) -> DataFrame:
    """Rows per table of a written version, counted from the files themselves."""
    parts = [spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
                  .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                  .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
