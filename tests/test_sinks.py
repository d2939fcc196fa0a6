"""Batch outputs: idempotent writes, marker-gated reads and compaction."""

from pyspark.sql import types as T
from support import rows_of

from slotledger.streaming.sinks import compact, in_parts_of, latest_per_key, read_batches, write_batch

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def test_compaction_keeps_every_row_and_the_latest_per_key(spark, tmp_path):
    folder = str(tmp_path / "state")
    for batch in range(5):
        rows = [(batch % 2, batch), (10 + batch, batch)]
        write_batch(spark.createDataFrame(rows, SCHEMA), folder, batch)
        compact(spark, folder, SCHEMA, batch, every=2)
    # A replayed batch adds nothing to its finished folder.
    write_batch(spark.createDataFrame([(0, 4), (14, 4)], SCHEMA), folder, 4)
    everything = rows_of(read_batches(spark, folder, SCHEMA))
    assert len(everything) == 10
    latest = rows_of(latest_per_key(read_batches(spark, folder, SCHEMA), ["k"]))
    assert latest[:2] == [(0, 4), (1, 3)]
    assert SCHEMA.names == ["k", "v"]


def test_keyed_compaction_keeps_only_latest_rows(spark, tmp_path):
    folder = str(tmp_path / "accounts")
    for batch in range(4):
        write_batch(spark.createDataFrame([(1, batch), (2, 100 + batch)], SCHEMA), folder, batch)
        compact(spark, folder, SCHEMA, batch, keys=["k"], every=2)
    assert rows_of(read_batches(spark, folder, SCHEMA).select("k", "v")) == [(1, 3), (2, 103)]


def test_a_replay_reads_only_earlier_batches(spark, tmp_path):
    folder = str(tmp_path / "state")
    for batch in range(4):
        write_batch(spark.createDataFrame([(batch, batch)], SCHEMA), folder, batch)
        compact(spark, folder, SCHEMA, batch, every=2)
    assert [len(rows_of(read_batches(spark, folder, SCHEMA, before=n))) for n in range(5)] == [0, 1, 2, 3, 4]


def test_only_the_parts_asked_for_are_opened(spark, tmp_path):
    folder = str(tmp_path / "parts")
    for batch in range(3):
        rows = spark.createDataFrame([(batch, 10 * day) for day in range(batch + 2)], "v long, day long")
        write_batch(rows, folder, batch, by="day")
        compact(spark, folder, rows.schema, batch, every=2, by="day")
    write_batch(rows.limit(0), folder, 3, by="day")
    asked = spark.createDataFrame([(10,), (10,), (None,), (70,)], "day long")
    # Files of other days are overwritten with bytes made up for this test: opening one would fail.
    for path in tmp_path.glob("parts/*/run=*/day=*/*.parquet"):
        if path.parent.name != "day=10":
            path.write_bytes(b"no parquet")
            path.with_name(f".{path.name}.crc").unlink()
    found = read_batches(spark, folder, rows.schema).where(in_parts_of(asked, "day"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 10, 0), (1, 10, 1), (2, 10, 2)]
