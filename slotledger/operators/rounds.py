"""States of iterative jobs, stored round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotledger.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once and read back, so that plans know its true size.

    A checkpoint keeps the estimate of the plan that made it, so joining even a few checkpointed
    keys shuffles the other side.
    """
    path = new_run_dir(df.sparkSession, f"rounds/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Stores the state of a loop after each round and drops the one before.

    Like a checkpoint, a stored state cuts the lineage and survives lost executors. Its plan
    also knows the true size: a checkpoint keeps the estimate of the plan that made it, and
    joining a state with itself in every round squares that estimate each time.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, new_run_dir(spark, f"rounds/{job}")
        self.stored = 0

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number}"

    def store(self, state: DataFrame) -> DataFrame:
        """``state`` as stored; the state stored before it must no longer be needed."""
        self.stored += 1
        state.write.parquet(self._path(self.stored))
        if self.stored > 1:
            jvm = self.spark.sparkContext._jvm
            old = jvm.org.apache.hadoop.fs.Path(self._path(self.stored - 1))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(state.schema).parquet(self._path(self.stored))
