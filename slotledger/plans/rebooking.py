"""Other slots for customers whose slot was taken.

Refused requests are served in order of creation, each with the nearest free slot at the same
venue on the same day. A venue-day can serve no more requests than the venue has slots, so later
ones leave before anything is gathered, and a much wanted day costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotledger.plans.intake import place_requests
from slotledger.session import checkpoint_dir
from slotledger.sources.tables import load_tables

PLACE = ["venue_id", "booking_date"]


def _serve(served: Column, request: Column) -> Column:
    """Give ``request`` the free slot that starts nearest; ties go to the earlier, then the lower id."""
    gaps = F.transform(served["free"], lambda slot: F.struct(
        F.abs(slot["start_time"] - request["start_time"]).alias("gap"), slot["start_time"].alias("start_time"),
        slot["slot_id"].alias("slot_id")))
    given = lambda best: F.struct(
        F.filter(served["free"], lambda slot: slot["slot_id"] != best["slot_id"]).alias("free"),
        F.concat(served["given"], F.array(F.struct(
            request["booking_id"].alias("booking_id"), best["slot_id"].alias("new_slot_id"),
            (best["start_time"] - request["start_time"]).alias("shift")))).alias("given"))
    return F.transform(F.array(F.array_min(gaps)), given)[0]


def nearest_free(requests: DataFrame, slots: DataFrame, held: DataFrame) -> DataFrame:
    """``booking_id, new_slot_id, shift`` of the requests that get another slot.

    ``requests`` have ``booking_id, created_at, start_time, venue_id, booking_date``; ``held`` lists
    the slots taken (``slot_id, booking_date``). ``shift`` is in seconds.
    """
    slots = slots.where("venue_id IS NOT NULL AND start_time IS NOT NULL").select("slot_id", "venue_id", "start_time")
    most = slots.groupBy("venue_id").count().agg(F.max("count")).first()[0] or 0
    turn = F.row_number().over(Window.partitionBy(*PLACE).orderBy("created_at", "booking_id"))
    asked = (requests.where("venue_id IS NOT NULL AND start_time IS NOT NULL").withColumn("turn", turn)
             .where(F.col("turn") <= most).groupBy(*PLACE)
             .agg(F.array_sort(F.collect_list(F.struct("turn", "booking_id", "start_time"))).alias("asked")))
    free = (asked.select(*PLACE).join(slots, "venue_id").join(held, ["slot_id", "booking_date"], "left_anti")
            .groupBy(*PLACE).agg(F.collect_list(F.struct("start_time", "slot_id")).alias("free")))
    none = F.array().cast("array<struct<booking_id:bigint,new_slot_id:bigint,shift:int>>")
    served = F.aggregate(F.slice("asked", F.lit(1), F.size("free")), F.struct("free", none.alias("given")), _serve)
    return asked.join(free, PLACE).select(F.inline(served["given"]))


def rebook_refused(spark: SparkSession, source) -> DataFrame:
    """For every request refused because its slot was taken, the nearest free slot that day.

    Requests that were cancelled anyway are left out. ``new_slot_id`` and ``shift`` (seconds) are
    NULL if nothing is free, or if the venue or hour asked for is unknown. ``price`` is what the
    current rules and offers ask for the request.
    """
    t = load_tables(spark, source)
    checkpoint_dir(spark)
    decided = place_requests(t.once("bookings").drop("final_price"), t["users"], t["slots"], t["pricing_rules"],
                             t["offers"]).checkpoint()
    refused = (decided.where(F.col("reason").isin("slot_reserved", "duplicate_key")
                             & ~F.col("status").eqNullSafe("cancelled"))
               .join(t["slots"].select("slot_id", "venue_id", "start_time"), "slot_id", "left"))
    found = nearest_free(refused, t["slots"], decided.where("accepted").select("slot_id", "booking_date"))
    return refused.join(found, "booking_id", "left").select(
        "booking_id", "slot_id", "new_slot_id", "shift", F.col("final_price").alias("price"))
