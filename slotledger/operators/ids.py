"""Increasing surrogate keys in arrival order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.session import checkpoint_dir


def assign_ids(df: DataFrame, order_cols, id_col: str, base=0) -> DataFrame:
    """Number the rows of ``df`` ``base + 1, base + 2, ...`` in ``order_cols`` order.

    ``order_cols`` must identify a row (end them with a unique column). The rows are
    range-partitioned on the order and checkpointed so that the partition layout is
    fixed. Spark numbers the rows of each partition as it writes them, and an offset for
    each partition (one row each) turns those numbers into global ids.
    ``base`` is a number or a one-row, one-column DataFrame (for example the current
    maximum id).
    """
    checkpoint_dir(df.sparkSession)
    if isinstance(base, DataFrame):
        base = base.first()[0]
    base = int(base or 0)
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                .withColumn("_at", F.monotonically_increasing_id())
                .checkpoint())
    # The upper bits of such a number name the partition, the lower 33 the row within it.
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranged.groupBy(part.alias("_part")).count().orderBy("_part").toPandas()
    counts["_offset"] = base + counts["count"].cumsum() - counts["count"]
    offsets = df.sparkSession.createDataFrame(
        list(zip(counts["_part"].tolist(), counts["_offset"].tolist())), "_part long, _offset long")
    return (ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, F.col("_offset") + row + 1).drop("_part", "_offset", "_at"))
