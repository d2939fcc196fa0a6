"""Exactly-once micro-batch outputs and the state that streams keep in them.

Each micro-batch writes its rows to a new folder ``<folder>/batch=<id>/run-<random>`` and
then a marker file; readers only take runs with a marker. A batch replayed after a crash
leaves finished outputs as they are and writes the missing ones anew. While batch N is
processed, state is read from the batches below N only, so a replay sees exactly what the
first attempt saw. For aggregates in update mode, the current value of a key is its row
from the latest batch.

State that is looked up by key may be stored in parts (``by``), such as days of play. A batch
then opens only the parts that its own rows name (``in_parts_of``), however old the stream is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.session import new_run_dir
from slotledger.sources.snapshot import write_marker

BATCH_MARKER = "_BATCH_COMPLETE"
COMPACT_EVERY = 20
# Parts of a stored state that a batch names one by one; a batch that touches more reads all.
LISTED_PARTS = 2_000


def _finished(spark: SparkSession, folder: str, kind: str) -> dict[int, str]:
    """Finished folders of a ``kind`` (``batch`` or ``compact``) by batch number."""
    pattern = f"{folder.rstrip('/')}/{kind}=*/run?*/{BATCH_MARKER}"
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(st.getPath().getParent().toString() for st in (fs.globStatus(jpath) or []))
    return {int(run.split("/")[-2].split("=")[1]): run for run in runs}


def _write_run(df: DataFrame, folder: str, by: str | None = None) -> None:
    # Spark finds the parts below ``run=...`` only if all folders above are named like columns.
    target = f"{folder}/run{'=' if by else '-'}{uuid.uuid4().hex[:12]}"
    if by:
        df.repartition(by).write.partitionBy(by).parquet(target)
    else:
        df.write.parquet(target)
    write_marker(df.sparkSession, target, BATCH_MARKER)


def write_batch(df: DataFrame, folder: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's rows, in parts by column ``by``, unless an earlier attempt finished them."""
    if not batch_written(df.sparkSession, folder, batch_id):
        _write_run(df, f"{folder.rstrip('/')}/batch={batch_id}", by)


def batch_written(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return batch_id in _finished(spark, folder, "batch")


def read_batches(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """Rows of the finished batches numbered below ``before`` (all by default).

    Their ``batch`` number is a column. Reads the newest compaction that fits, if any, and
    the batches written after it.
    """
    def fits(number: int) -> bool:
        return before is None or number < before

    compactions = {n: p for n, p in _finished(spark, folder, "compact").items() if fits(n)}
    upto = max(compactions, default=-1)
    paths = [p for n, p in _finished(spark, folder, "batch").items() if n > upto and fits(n)]
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    rows = spark.createDataFrame([], with_batch)
    if compactions:
        rows = rows.unionByName(spark.read.schema(with_batch).parquet(compactions[upto]).select(*with_batch.names))
    if paths:
        rows = rows.unionByName(spark.read.schema(with_batch).option("basePath", folder).parquet(*paths)
                                     .select(*with_batch.names))
    return rows


def in_parts_of(batch: DataFrame, part: str) -> Column:
    """Condition on the column ``part`` of a stored state: the values that ``batch`` has.

    It holds literals, so Spark leaves out the folders of other parts before it reads.
    """
    found = batch.select(part).where(F.col(part).isNotNull()).distinct().limit(LISTED_PARTS + 1).collect()
    return F.col(part).isin([row[0] for row in found]) if len(found) <= LISTED_PARTS else F.lit(True)


def read_last_batch(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """Rows of the newest finished batch below ``before``, for state rewritten every batch."""
    done = {n: p for n, p in _finished(spark, folder, "batch").items() if before is None or n < before}
    return (spark.read.schema(schema).parquet(done[max(done)]) if done
            else spark.createDataFrame([], schema))


def compact(spark: SparkSession, folder: str, schema, batch_id: int, keys=None,
            every: int = COMPACT_EVERY, by: str | None = None) -> None:
    """Every ``every`` batches, rewrite a state folder as one compaction.

    With ``keys`` only the latest row per key is kept (for updated states); otherwise
    all rows are kept. Earlier batch folders stay in place and are simply no longer
    read; a compaction is visible only once its marker exists.
    """
    if (batch_id + 1) % every:
        return
    rows = read_batches(spark, folder, schema, before=batch_id + 1)
    if keys:
        last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
        rows = rows.join(last, [*keys, "batch"])
    _write_run(rows, f"{folder.rstrip('/')}/compact={batch_id}", by)


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """The row of the highest ``batch`` per key (the current value of an updated aggregate)."""
    last = df.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return df.join(last, [*keys, "batch"]).drop("batch")


def stream_folders(spark: SparkSession, job: str, folder: str | None) -> tuple[str, str]:
    """``(outputs, checkpoint)`` under ``folder``, or under a new folder if there is none.

    They belong together: a stream started again on the same folder goes on where it stopped.
    """
    base = (folder or new_run_dir(spark, job)).rstrip("/")
    return f"{base}/out", f"{base}/checkpoint"


def run_available(query_builder, checkpoint: str):
    """Start a query that processes all data available now, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
