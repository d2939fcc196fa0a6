"""Typed scans of the tables and the ``Tables`` namespace the jobs take."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from slotledger.sources.schema import PRIMARY_KEYS, REPEATING_TABLES, SCHEMAS, TABLE_NAMES


def use_utc(spark: SparkSession) -> None:
    """Calendar days, hours and months are defined in UTC; align the session clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema (``<path>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


class Tables(Mapping):
    """An immutable name -> DataFrame mapping over one folder of tables.

    DataFrames are created on first access; nothing is read before an action.
    ``once(name)`` gives the table with repeated deliveries collapsed to one row.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 path: str | None = None):
        self.spark = spark
        self.path = path
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __iter__(self):
        names = list(TABLE_NAMES) if self.path is not None else []
        return iter(names + [n for n in self._frames if n not in names])

    def __len__(self) -> int:
        return len(list(iter(self)))

    def once(self, name: str, *columns: str) -> DataFrame:
        """The table (or some columns of it and its id) with each repeated delivery counted once.

        Only the feeds in ``REPEATING_TABLES`` repeat rows, and a repeat is identical
        in every column, so a row-level ``distinct`` is exact. Hash-partitioning on the
        id first makes the de-duplication a local hash aggregate and leaves the result
        partitioned by id, which later joins and aggregates on that id reuse.
        """
        df, key = self[name], PRIMARY_KEYS[name]
        if columns:
            df = df.select(key, *[c for c in columns if c != key])
        if name in REPEATING_TABLES:
            return df.repartition(key).distinct()
        return df

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, merged, self.path)

    def register_views(self, names=None) -> None:
        for name in names or list(self):
            self[name].createOrReplaceTempView(name)


def load_tables(spark: SparkSession, source) -> Tables:
    """A ``Tables`` over a folder path, or the given ``Tables`` unchanged."""
    use_utc(spark)
    if isinstance(source, Tables):
        return source
    return Tables(spark, path=str(source))
