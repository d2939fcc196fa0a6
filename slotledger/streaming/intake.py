"""Booking requests as a stream: price, then accept or reject as they arrive.

Each micro-batch is checked and priced against the static dimensions exactly as the
batch intake does, then resolved against the slots held by earlier micro-batches:
requests of an earlier micro-batch take precedence, and within a micro-batch the
order is ``(created_at, booking_id)``. A late request never displaces a holder and no
request is dropped for lateness. A repeated delivery of a holder is accepted again
and a repeat of a rejected request gets the same rejection, so reading outcomes once
per ``booking_id`` is exact.

Held slots are state kept as a table beside the stream's checkpoint: every batch adds
its new holders under its own batch folder, and its outcomes last. A replayed batch
reads only the slots held before it, so it gives the same outcomes as an uninterrupted
run. Held slots are stored by day of play: a batch opens only the days that its requests
ask for, and of those takes only the slots they touch (a semi-join on the batch's keys), so
its work follows the batch and not the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.plans.intake import CREATE_BOOKINGS_SQL, check_and_price, resolve_conflicts
from slotledger.session import checkpoint_dir
from slotledger.sources.tables import read_table
from slotledger.streaming.sinks import (
    batch_written,
    compact,
    in_parts_of,
    read_batches,
    run_available,
    stream_folders,
    write_batch,
)
from slotledger.streaming.sources import read_stream

OUTCOME_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("base_price", T.DecimalType(10, 2)),
    T.StructField("final_price", T.DecimalType(10, 2)),
    T.StructField("offer_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

HELD_SCHEMA = T.StructType([
    T.StructField("slot_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("status", T.StringType()),
])


def slots_held(spark: SparkSession, folder: str, requests: DataFrame, batch_id: int) -> DataFrame:
    """Slots that batches before ``batch_id`` hold, among those that ``requests`` ask for."""
    keys = requests.select("slot_id", "booking_date").distinct()
    return (read_batches(spark, f"{folder}/held", HELD_SCHEMA, before=batch_id).drop("batch")
            .where(in_parts_of(requests, "booking_date"))
            .join(keys, ["slot_id", "booking_date"], "left_semi"))


def place_batch(spark: SparkSession, batch: DataFrame, dims: dict, folder: str,
                batch_id: int) -> None:
    """Decide one micro-batch of requests against the slots already held, once."""
    if batch_written(spark, f"{folder}/outcomes", batch_id):
        return
    checkpoint_dir(spark)
    priced = check_and_price(batch, dims["users"], dims["slots"], dims["pricing_rules"],
                             dims["offers"]).checkpoint()
    held = slots_held(spark, folder, priced, batch_id)
    decided = resolve_conflicts(priced, held).checkpoint()
    new_holders = (decided.where(F.col("accepted") & F.col("slot_id").isNotNull()
                                 & F.col("booking_date").isNotNull())
                          .join(held.select("slot_id", "booking_date"), ["slot_id", "booking_date"],
                                "left_anti")
                          .select("slot_id", "booking_date", F.col("booking_id").alias("holder_id"),
                                  "status")
                          .dropDuplicates(["slot_id", "booking_date"]))
    write_batch(new_holders, f"{folder}/held", batch_id, by="booking_date")
    # Written last: finished outcomes mark the whole batch as done.
    write_batch(decided.select(*OUTCOME_SCHEMA.names), f"{folder}/outcomes", batch_id)
    compact(spark, f"{folder}/held", HELD_SCHEMA, batch_id, by="booking_date")


def run_booking_stream(requests: DataFrame, dims: dict, folder: str, checkpoint: str):
    spark = requests.sparkSession
    writer = requests.writeStream.foreachBatch(
        lambda df, batch_id: place_batch(spark, df, dims, folder, batch_id))
    return run_available(writer, checkpoint)


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes written so far, once per request."""
    return (read_batches(spark, f"{folder}/outcomes", OUTCOME_SCHEMA).drop("batch")
            .dropDuplicates(["booking_id"]))


def booking_dims(spark: SparkSession, path: str) -> dict:
    return {name: read_table(spark, path, name)
            for name in ("users", "slots", "pricing_rules", "offers")}


def stream_bookings(spark: SparkSession, source, folder: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the booking stream over the requests available now; return every outcome so far.

    Another call with the same ``folder`` goes on with what has arrived since.
    """
    out, checkpoint = stream_folders(spark, "stream_bookings", folder)
    path = str(source)
    requests = read_stream(spark, path, "bookings", max_files_per_trigger).drop("final_price")
    run_booking_stream(requests, booking_dims(spark, path), out, checkpoint)
    return read_outcomes(spark, out)


# With the whole table in one micro-batch the stream equals the batch intake.
STREAM_BOOKINGS_SQL = CREATE_BOOKINGS_SQL
