"""Live monitors: hourly payment revenue and daily venue demand.

Both are windowed streaming aggregates with a four-day watermark: rows up to four days
behind the newest event still count, copies delivered within that time are dropped by
``dropDuplicatesWithinWatermark``, and state for older windows is released. Results are
emitted in update mode; every micro-batch writes its changed windows to its own batch
folder, so the current value of a window is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.functions import is_paid
from slotledger.sources.tables import read_table
from slotledger.streaming.sinks import (
    latest_per_key,
    read_batches,
    run_available,
    stream_folders,
    write_batch,
)
from slotledger.streaming.sources import read_stream

LATENESS = "4 days"

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("paid_amount", T.DecimalType(20, 2)),
])

DEMAND_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("bookings", T.LongType()),
])


def hourly_revenue(payments: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming ``window_start, attempts, paid_amount`` per UTC hour of payment time."""
    p = (payments.withWatermark("created_at", lateness)
                 .dropDuplicatesWithinWatermark(["payment_id"]))
    return (p.groupBy(F.window("created_at", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.sum(F.when(is_paid("status"), F.col("amount"))).alias("paid_amount"))
             .select(F.col("w.start").alias("window_start"), F.col("attempts").cast("long"),
                     F.col("paid_amount").cast("decimal(20,2)")))


def venue_demand(bookings: DataFrame, slots: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming ``venue_id, day, bookings``: bookings made per venue per UTC day."""
    b = (bookings.withWatermark("created_at", lateness)
                 .dropDuplicatesWithinWatermark(["booking_id"])
                 .where(F.col("slot_id").isNotNull()))
    s = slots.where(F.col("venue_id").isNotNull()).select("slot_id", "venue_id")
    return (b.join(s, "slot_id")
             .groupBy("venue_id", F.window("created_at", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("bookings"))
             .select("venue_id", F.to_date(F.col("w.start")).alias("day"),
                     F.col("bookings").cast("long")))


def run_updates(agg: DataFrame, folder: str, checkpoint: str):
    """Run an update-mode aggregate over all available input into batch folders."""
    writer = (agg.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: write_batch(df, folder, batch_id)))
    return run_available(writer, checkpoint)


def stream_hourly_revenue(spark: SparkSession, source, folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly revenue monitor over the payments available now; return its windows.

    Another call with the same ``folder`` goes on with what has arrived since.
    """
    out, checkpoint = stream_folders(spark, "stream_hourly_revenue", folder)
    payments = read_stream(spark, str(source), "payments", max_files_per_trigger)
    run_updates(hourly_revenue(payments), out, checkpoint)
    return latest_per_key(read_batches(spark, out, HOURLY_SCHEMA), ["window_start"])


def stream_venue_demand(spark: SparkSession, source, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the venue demand board over the bookings available now; return its counts.

    Another call with the same ``folder`` goes on with what has arrived since.
    """
    out, checkpoint = stream_folders(spark, "stream_venue_demand", folder)
    bookings = read_stream(spark, str(source), "bookings", max_files_per_trigger)
    run_updates(venue_demand(bookings, read_table(spark, str(source), "slots")), out, checkpoint)
    return latest_per_key(read_batches(spark, out, DEMAND_SCHEMA), ["venue_id", "day"])


STREAM_HOURLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT date_trunc('hour', created_at) AS window_start, COUNT(*) AS attempts,
  CAST(SUM(CASE WHEN lower(trim(status)) = 'paid' THEN amount END) AS DECIMAL(20,2)) AS paid_amount
FROM p GROUP BY 1
"""

STREAM_VENUE_DEMAND_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT s.venue_id, CAST(b.created_at AS DATE) AS day, COUNT(*) AS bookings
FROM b JOIN slots s ON s.slot_id = b.slot_id WHERE s.venue_id IS NOT NULL
GROUP BY 1, 2
"""
