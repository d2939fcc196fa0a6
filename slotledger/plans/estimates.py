"""Sketch-based dashboard figures over the full booking history.

Both estimates are mergeable sketches that Spark builds per partition and combines
after the shuffle, so a venue with a large share of bookings never gathers its raw
values in one task: HyperLogLog for distinct customers, and the Greenwald-Khanna
style summary behind ``percentile_approx`` for price quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.operators.facts import bookings_once
from slotledger.sources.tables import load_tables

# log2 of the most registers a distinct-count sketch grows to; 14 gives an error of about
# 0.7%, well inside a 5% bound. Small groups keep small sketches.
DISTINCT_REGISTERS = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(spark: SparkSession, source, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct customers per venue and month of play.

    The set of (venue, month) rows is exact; only the count is estimated. Repeated
    rows cannot change a distinct count, so no de-duplication pass is needed.
    """
    t = load_tables(spark, source)
    b = (t["bookings"].where(F.col("user_id").isNotNull() & F.col("booking_date").isNotNull()
                             & F.col("slot_id").isNotNull())
                      .select("slot_id", "user_id", F.trunc("booking_date", "month").alias("month")))
    s = t["slots"].where(F.col("venue_id").isNotNull()).select("slot_id", "venue_id")
    return (b.join(s, "slot_id").groupBy("venue_id", "month")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(registers))).cast("double").alias("customers")))


def approx_price_quantiles(spark: SparkSession, source,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact booking count and approximate median and 90th percentile of prices per venue."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("slot_id", "final_price"))
    b = b.where(F.col("final_price").isNotNull() & F.col("slot_id").isNotNull())
    s = t["slots"].where(F.col("venue_id").isNotNull()).select("slot_id", "venue_id")
    q = F.percentile_approx("final_price", [0.5, 0.9], accuracy)
    return (b.join(s, "slot_id").groupBy("venue_id")
             .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
             .select("venue_id", "n", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                     F.col("_q")[1].cast("decimal(10,2)").alias("p90")))
