"""Unpaid-hold expiry on streams of bookings and payments.

Every arriving booking is a hold. If no payment for it, of any status, is created at
or before the booking's creation plus the hold time (ten minutes), a cancellation is
emitted once, with ``cancel_at`` the end of the hold. A payment exactly at the end
still saves the booking; a payment arriving after a cancellation was emitted does not
withdraw it.

Both streams feed one sequence of micro-batches. Beside their outputs they keep the open
holds, the payment times per booking and the newest payment time, so no row is ever too
late to count: a booking may arrive long after its payment. A hold is decided once payments
newer than its end by the ``lateness`` have arrived, which leaves delayed payments time to
come in, or when the feeds are known to have ended. Applying a cancellation only changes a
booking that is still pending.

An open hold is one that no payment so far has saved, so only new payments matter to it. A new
hold is compared with all payments and cancellations so far; they are stored by block of
booking ids, and a batch opens only the blocks of the bookings that arrive in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.functions import canon
from slotledger.session import checkpoint_dir
from slotledger.sources.tables import read_table
from slotledger.streaming.sinks import (
    batch_written,
    compact,
    in_parts_of,
    read_batches,
    read_last_batch,
    run_available,
    stream_folders,
    write_batch,
)
from slotledger.streaming.sources import read_stream

HOLD_MINUTES = 10
LATENESS = "4 days"

# Booking ids stored together in one part of the payment times and cancellations.
ID_BLOCK = 1_000_000

BOOKING, PAYMENT = "booking", "payment"

CANCEL_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("cancel_at", T.TimestampType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("status", T.StringType()),
])
PAID_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("paid_at", T.TimestampType()),
])
BLOCK = T.StructField("id_block", T.LongType())
CLOCK_SCHEMA = T.StructType([T.StructField("newest", T.TimestampType())])


def in_blocks(df: DataFrame) -> DataFrame:
    """``df`` with the block of its ``booking_id``."""
    return df.withColumn("id_block", F.floor(F.col("booking_id") / ID_BLOCK))


def _stored(spark: SparkSession, folder: str, schema: T.StructType, arrived: DataFrame, batch_id: int) -> DataFrame:
    """Rows of the batches before ``batch_id``, from the id blocks of the ``arrived`` bookings."""
    rows = read_batches(spark, folder, T.StructType([*schema.fields, BLOCK]), before=batch_id)
    return rows.where(in_parts_of(in_blocks(arrived), "id_block")).select(*schema.names)


def hold_events(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings and payments in one shape: ``kind, booking_id, at``."""
    b = bookings.select(F.lit(BOOKING).alias("kind"), "booking_id", F.col("created_at").alias("at"))
    p = payments.select(F.lit(PAYMENT).alias("kind"), "booking_id", F.col("created_at").alias("at"))
    return b.unionByName(p)


def apply_cancellations(cancellations: DataFrame, bookings: DataFrame) -> DataFrame:
    """``booking_id, status`` changes: cancellations of bookings that are still pending."""
    pending = bookings.where(canon("status") == "pending").select("booking_id").distinct()
    return (cancellations.join(pending, "booking_id", "left_semi")
                         .select("booking_id", F.lit("cancelled").alias("status")))


def expire_batch(batch: DataFrame, bookings_table: DataFrame, folder: str, batch_id: int,
                 minutes: int = HOLD_MINUTES, lateness: str = LATENESS) -> None:
    """Add one micro-batch to the stored holds and cancel those that ended unpaid, once."""
    spark = batch.sparkSession
    if batch_written(spark, f"{folder}/status_changes", batch_id):
        return
    checkpoint_dir(spark)
    batch = batch.checkpoint()
    payments = batch.where(F.col("kind") == PAYMENT)
    arrived = (batch.where(F.col("kind") == BOOKING)
                    .select("booking_id", (F.col("at") + F.expr(f"INTERVAL {int(minutes)} MINUTES"))
                            .alias("cancel_at")))
    paid = (payments.where(F.col("booking_id").isNotNull()).groupBy("booking_id")
                    .agg(F.min("at").alias("paid_at")))
    clock = (read_last_batch(spark, f"{folder}/clock", CLOCK_SCHEMA, before=batch_id)
             .unionByName(payments.select(F.col("at").alias("newest")))
             .agg(F.max("newest").alias("newest"))).checkpoint()
    cancelled = _stored(spark, f"{folder}/cancellations", CANCEL_SCHEMA, arrived, batch_id)
    holds = (read_last_batch(spark, f"{folder}/open", CANCEL_SCHEMA, before=batch_id)
             .unionByName(arrived).distinct()
             .join(cancelled.select("booking_id"), "booking_id", "left_anti"))
    times = (_stored(spark, f"{folder}/paid", PAID_SCHEMA, arrived, batch_id)
             .unionByName(paid).groupBy("booking_id").agg(F.min("paid_at").alias("paid_at")))
    newest = clock.first()[0]
    due = (F.col("cancel_at") + F.expr(f"INTERVAL {lateness}") < F.lit(newest) if newest
           else F.lit(False))
    unpaid = (holds.join(times, "booking_id", "left")
                   .where(F.col("paid_at").isNull() | (F.col("paid_at") > F.col("cancel_at")))
                   .select("booking_id", "cancel_at", due.alias("_due"))).checkpoint()
    expired = unpaid.where("_due").drop("_due")
    write_batch(clock, f"{folder}/clock", batch_id)
    write_batch(in_blocks(paid), f"{folder}/paid", batch_id, by="id_block")
    write_batch(unpaid.where("NOT _due").drop("_due"), f"{folder}/open", batch_id)
    write_batch(in_blocks(expired), f"{folder}/cancellations", batch_id, by="id_block")
    # Written last: finished status changes mark the whole batch as done.
    write_batch(apply_cancellations(expired, bookings_table), f"{folder}/status_changes", batch_id)
    for name, schema in (("paid", PAID_SCHEMA), ("cancellations", CANCEL_SCHEMA)):
        compact(spark, f"{folder}/{name}", T.StructType([*schema.fields, BLOCK]), batch_id, by="id_block")


def read_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/cancellations", CANCEL_SCHEMA).drop("batch")


def stream_expiry(spark: SparkSession, source, folder: str | None = None,
                  max_files_per_trigger: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """Run the expiry over the bookings and payments available now; return all cancellations.

    Holds that end within ``lateness`` of the newest payment stay open, as they would in a
    live run. Another call with the same ``folder`` goes on with what has arrived since.
    """
    out, checkpoint = stream_folders(spark, "stream_expiry", folder)
    path = str(source)
    events = hold_events(read_stream(spark, path, "bookings", max_files_per_trigger),
                         read_stream(spark, path, "payments", max_files_per_trigger))
    bookings = read_table(spark, path, "bookings")
    run_available(events.writeStream.foreachBatch(
        lambda df, batch_id: expire_batch(df, bookings, out, batch_id, lateness=lateness)), checkpoint)
    return read_cancellations(spark, out)


STREAM_EXPIRY_TO_END_SQL = """
WITH b AS (SELECT DISTINCT booking_id, created_at FROM bookings)
SELECT b.booking_id, b.created_at + INTERVAL 10 MINUTE AS cancel_at FROM b
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = b.booking_id
                  AND p.created_at <= b.created_at + INTERVAL 10 MINUTE)
"""


def stream_expiry_to_end(spark: SparkSession, source, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Like ``stream_expiry`` for feeds that have ended: the holds still open then go too."""
    out, _ = stream_folders(spark, "stream_expiry", folder)
    base = out.removesuffix("/out")
    cancelled = stream_expiry(spark, source, base, max_files_per_trigger)
    still_open = read_last_batch(spark, f"{out}/open", CANCEL_SCHEMA)
    changes = apply_cancellations(still_open, read_table(spark, str(source), "bookings"))
    write_batch(still_open, f"{out}/closing_cancellations", 0)
    write_batch(changes, f"{out}/closing_status_changes", 0)
    return cancelled.unionByName(
        read_batches(spark, f"{out}/closing_cancellations", CANCEL_SCHEMA).drop("batch"))
