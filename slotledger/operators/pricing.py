"""Quoting a booking request from the current price rules and offers.

Base price: the rule for the slot's venue and the day type of the day of play
(weekend on Saturday and Sunday, weekday otherwise, also for an unknown day; the
rule's day type is compared ignoring case), rounded
to whole units half away from zero. No rule gives no price; two or more rules are
ambiguous and give no price either (callers may reject such requests). The best offer
then takes its percentage off, rounded to cents half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.functions import is_weekend, round_half_up
from slotledger.operators.offers import with_best_offer


def rules_by_day_type(pricing_rules: DataFrame) -> DataFrame:
    """One row per (venue, day type) with the number of rules and the single price."""
    return (pricing_rules.where(F.col("venue_id").isNotNull())
            .groupBy(F.col("venue_id").alias("_rv"), F.lower("day_type").alias("_rt"))
            .agg(F.count(F.lit(1)).alias("rule_count"), F.max("price").alias("_rule_price")))


def quote(requests: DataFrame, slots: DataFrame, pricing_rules: DataFrame,
          offers: DataFrame) -> DataFrame:
    """Add ``venue_id``, ``rule_count``, ``base_price``, ``quote_offer_id``, ``quote_discount``
    and ``quoted_price`` to requests carrying ``slot_id`` and ``booking_date``."""
    s = slots.select(F.col("slot_id").alias("_sid"), F.col("venue_id"))
    r = requests.join(s, F.col("slot_id") == F.col("_sid"), "left").drop("_sid")
    day_type = F.when(is_weekend("booking_date"), F.lit("weekend")).otherwise(F.lit("weekday"))
    r = r.withColumn("_day_type", day_type)
    rules = rules_by_day_type(pricing_rules)
    r = r.join(rules, (F.col("venue_id") == F.col("_rv")) & (F.col("_day_type") == F.col("_rt")),
               "left")
    count = F.coalesce(F.col("rule_count"), F.lit(0)).cast("long")
    base = F.when(count == 1, round_half_up("_rule_price", 0)).cast("decimal(10,2)")
    r = r.withColumn("rule_count", count).withColumn("base_price", base)
    r = with_best_offer(r, offers)
    discounted = round_half_up(F.col("base_price") - F.col("base_price") * F.col("best_discount") / 100, 2)
    quoted = F.when(F.col("best_offer_id").isNull(), F.col("base_price")).otherwise(discounted)
    return (r.withColumn("quoted_price", quoted.cast("decimal(10,2)"))
             .withColumnRenamed("best_offer_id", "quote_offer_id")
             .withColumnRenamed("best_discount", "quote_discount")
             .drop("_day_type", "_rv", "_rt", "_rule_price"))
