"""Price quotes, the promotion calendar and drift between stored and quoted prices."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotledger.operators.offers import with_best_offer
from slotledger.operators.pricing import quote
from slotledger.sources.tables import load_tables

_QUOTE_CTE = """
b AS (SELECT DISTINCT booking_id, slot_id, booking_date, final_price FROM bookings),
r AS (SELECT b.booking_id, b.booking_date, b.final_price AS stored, s.venue_id,
        CASE WHEN dayofweek(b.booking_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS dt
      FROM b LEFT JOIN slots s ON b.slot_id = s.slot_id),
rules AS (SELECT venue_id, lower(day_type) AS dt, COUNT(*) AS n, max(price) AS price
          FROM pricing_rules WHERE venue_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT r.booking_id, o.offer_id, o.discount_percent,
             row_number() OVER (PARTITION BY r.booking_id
                                ORDER BY o.discount_percent DESC, o.offer_id) AS rn
           FROM r JOIN offers o ON (o.venue_id = r.venue_id OR o.venue_id IS NULL)
            AND r.booking_date BETWEEN o.valid_from AND o.valid_to),
q AS (SELECT r.booking_id, r.venue_id, r.stored, COALESCE(rules.n, 0) AS rule_count,
        CASE WHEN rules.n = 1 THEN CAST(round(rules.price) AS BIGINT) END AS base_units,
        ranked.offer_id, ranked.discount_percent
      FROM r LEFT JOIN rules ON rules.venue_id = r.venue_id AND rules.dt = r.dt
      LEFT JOIN ranked ON ranked.booking_id = r.booking_id AND ranked.rn = 1),
quoted AS (SELECT *, CAST(CASE WHEN offer_id IS NULL THEN base_units
                              ELSE base_units * (100 - discount_percent) / 100.0 END
                         AS DECIMAL(10,2)) AS final_price FROM q)
"""

QUOTE_PRICES_SQL = f"""
WITH {_QUOTE_CTE}
SELECT booking_id, rule_count, CAST(base_units AS DECIMAL(10,2)) AS base_price, offer_id, final_price
FROM quoted
"""


def quote_prices(spark: SparkSession, source) -> DataFrame:
    """Price every booking from the current rules and offers (stored prices ignored)."""
    t = load_tables(spark, source)
    b = t.once("bookings", "slot_id", "booking_date")
    q = quote(b, t["slots"], t["pricing_rules"], t["offers"])
    return q.select("booking_id", "rule_count", "base_price",
                    F.col("quote_offer_id").alias("offer_id"),
                    F.col("quoted_price").alias("final_price"))


PRICE_DRIFT_SQL = f"""
WITH {_QUOTE_CTE}
SELECT venue_id, COUNT(*) AS compared, COUNT(*) FILTER (WHERE stored <> final_price) AS differing,
       CAST(SUM(stored - final_price) AS DECIMAL(20,2)) AS total_gap
FROM quoted WHERE venue_id IS NOT NULL AND stored IS NOT NULL AND final_price IS NOT NULL
GROUP BY venue_id
"""


def price_drift(spark: SparkSession, source) -> DataFrame:
    """Per venue: how many stored booking prices differ from today's quote, and by how much."""
    t = load_tables(spark, source)
    b = t.once("bookings", "slot_id", "booking_date", "final_price")
    q = quote(b, t["slots"], t["pricing_rules"], t["offers"])
    q = q.where(F.col("venue_id").isNotNull() & F.col("final_price").isNotNull()
                & F.col("quoted_price").isNotNull())
    gap = F.col("final_price") - F.col("quoted_price")
    return q.groupBy("venue_id").agg(
        F.count(F.lit(1)).cast("long").alias("compared"),
        F.count(F.when(gap != 0, F.lit(1))).cast("long").alias("differing"),
        F.sum(gap).cast("decimal(20,2)").alias("total_gap"))


VENUE_PRICE_INDEX_SQL = f"""
WITH {_QUOTE_CTE},
made AS (SELECT DISTINCT booking_id, created_at FROM bookings)
SELECT venue_id, CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS compared,
  CAST(floor(abs(SUM(stored)) * 100 / COUNT(*) + 0.5) * sign(SUM(stored)) / 100 AS DECIMAL(10,2))
    AS mean_stored,
  CAST(floor(abs(SUM(final_price)) * 100 / COUNT(*) + 0.5) * sign(SUM(final_price)) / 100
       AS DECIMAL(10,2)) AS mean_quoted,
  CAST(SUM(stored) AS DOUBLE) / NULLIF(CAST(SUM(final_price) AS DOUBLE), 0) AS price_index
FROM quoted JOIN made USING (booking_id)
WHERE venue_id IS NOT NULL AND stored IS NOT NULL AND final_price IS NOT NULL
GROUP BY 1, 2
"""


def venue_price_index(spark: SparkSession, source) -> DataFrame:
    """Per venue and month of booking, the mean price charged against the mean of today's quotes.

    An index of 1 means that prices were, in total, as quoted today.
    """
    t = load_tables(spark, source)
    b = t.once("bookings", "slot_id", "booking_date", "final_price", "created_at")
    q = quote(b, t["slots"], t["pricing_rules"], t["offers"])
    q = q.where(F.col("venue_id").isNotNull() & F.col("final_price").isNotNull()
                & F.col("quoted_price").isNotNull())
    sums = q.groupBy("venue_id", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("compared"), F.sum("final_price").alias("_stored"),
        F.sum("quoted_price").alias("_quoted"))

    def mean(total):
        return F.round(F.col(total) / F.col("compared"), 2).cast("decimal(10,2)")

    index = F.try_divide(F.col("_stored").cast("double"), F.col("_quoted").cast("double"))
    return sums.select("venue_id", "month", "compared", mean("_stored").alias("mean_stored"),
                       mean("_quoted").alias("mean_quoted"), index.alias("price_index"))


WINDOW_START = datetime.date(2026, 7, 1)
WINDOW_END = datetime.date(2026, 8, 31)

FREE_SLOTS_SQL = """
WITH d AS (SELECT CAST(d AS DATE) AS day
           FROM range(DATE '2026-07-01', DATE '2026-09-01', INTERVAL 1 DAY) t(d)),
free AS (SELECT s.*, d.day FROM slots s CROSS JOIN d WHERE s.venue_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = s.slot_id AND b.booking_date = d.day)),
rules AS (SELECT venue_id, lower(day_type) AS dt, COUNT(*) AS n, CAST(round(max(price)) AS BIGINT) AS price
          FROM pricing_rules WHERE venue_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT v.venue_id, d.day, o.offer_id, o.discount_percent,
           row_number() OVER (PARTITION BY v.venue_id, d.day
                              ORDER BY o.discount_percent DESC, o.offer_id) AS rn
         FROM (SELECT DISTINCT venue_id FROM slots WHERE venue_id IS NOT NULL) v CROSS JOIN d
         JOIN offers o ON (o.venue_id = v.venue_id OR o.venue_id IS NULL)
          AND d.day BETWEEN o.valid_from AND o.valid_to)
SELECT f.slot_id, f.day, f.venue_id, f.start_time, f.end_time,
  CAST(CASE WHEN r.n = 1 THEN r.price * (100 - COALESCE(best.discount_percent, 0)) / 100.0 END
       AS DECIMAL(10,2)) AS price,
  best.offer_id
FROM free f
LEFT JOIN rules r ON r.venue_id = f.venue_id
  AND r.dt = CASE WHEN dayofweek(f.day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
LEFT JOIN best ON best.venue_id = f.venue_id AND best.day = f.day AND best.rn = 1
"""


def free_slots(spark: SparkSession, source, start: datetime.date = WINDOW_START,
               end: datetime.date = WINDOW_END) -> DataFrame:
    """Every slot no booking holds on each day in ``[start, end]``, with today's price and offer.

    A cancelled booking still holds its slot, since a slot and day can be stored only once.
    """
    t = load_tables(spark, source)
    slots = t["slots"].where(F.col("venue_id").isNotNull())
    days = slots.select("slot_id", "start_time", "end_time",
                        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("booking_date"))
    held = t["bookings"].where(F.col("booking_date").between(start, end)).select("slot_id", "booking_date")
    free = days.join(held, ["slot_id", "booking_date"], "left_anti")
    q = quote(free, slots, t["pricing_rules"], t["offers"])
    return q.select("slot_id", F.col("booking_date").alias("day"), "venue_id", "start_time", "end_time",
                    F.col("quoted_price").alias("price"), F.col("quote_offer_id").alias("offer_id"))


CALENDAR_START = datetime.date(2025, 1, 1)
CALENDAR_END = datetime.date(2026, 8, 31)

OFFER_CALENDAR_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(DATE '2025-01-01', DATE '2026-09-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT v.venue_id, days.day, o.offer_id, o.discount_percent,
        row_number() OVER (PARTITION BY v.venue_id, days.day
                           ORDER BY o.discount_percent DESC, o.offer_id) AS rn
      FROM venues v CROSS JOIN days
      JOIN offers o ON (o.venue_id = v.venue_id OR o.venue_id IS NULL)
       AND days.day BETWEEN o.valid_from AND o.valid_to)
SELECT venue_id, day, offer_id, discount_percent FROM c WHERE rn = 1
"""


def offer_calendar(spark: SparkSession, source, start: datetime.date = CALENDAR_START,
                   end: datetime.date = CALENDAR_END) -> DataFrame:
    """For every venue and day in ``[start, end]``, the best applying offer (days without one are absent).

    Each venue row generates its own days (no join is needed for the calendar), then
    the offer lookup runs as equi-joins on the day.
    """
    t = load_tables(spark, source)
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    venue_days = t["venues"].select("venue_id", days.alias("day"))
    best = with_best_offer(venue_days, t["offers"], venue_col="venue_id", date_col="day")
    return (best.where(F.col("best_offer_id").isNotNull())
                .select("venue_id", "day", F.col("best_offer_id").alias("offer_id"),
                        F.col("best_discount").alias("discount_percent")))


OFFER_UPLIFT_SQL = """
WITH b AS (SELECT DISTINCT b.booking_id, b.booking_date AS day, s.venue_id FROM bookings b JOIN slots s ON s.slot_id = b.slot_id
           WHERE b.booking_date IS NOT NULL AND s.venue_id IS NOT NULL),
d AS (SELECT venue_id, day, COUNT(*) AS n FROM b GROUP BY 1, 2),
o AS (SELECT offer_id, venue_id, valid_from, valid_to, valid_to - valid_from + 1 AS days FROM offers WHERE valid_to >= valid_from),
c AS (SELECT o.offer_id, o.venue_id IS NULL OR o.venue_id = d.venue_id AS own, d.day >= o.valid_from AS ran, d.n
      FROM o JOIN d ON d.day <= o.valid_to AND o.valid_from - d.day <= o.days),
s AS (SELECT o.offer_id, COALESCE(SUM(n) FILTER (WHERE own AND ran), 0) AS during,
        COALESCE(SUM(n) FILTER (WHERE own AND NOT ran), 0) AS before,
        COALESCE(SUM(n) FILTER (WHERE NOT own AND ran), 0) AS other_during,
        COALESCE(SUM(n) FILTER (WHERE NOT own AND NOT ran), 0) AS other_before
      FROM o LEFT JOIN c ON c.offer_id = o.offer_id GROUP BY 1)
SELECT *, (during / NULLIF(before, 0)) / (NULLIF(other_during, 0) / NULLIF(other_before, 0)) AS uplift FROM s
"""


def offer_uplift(spark: SparkSession, source) -> DataFrame:
    """Growth of bookings at an offer's venue while it ran, against growth at all other venues.

    Bookings played from ``valid_from`` to ``valid_to`` are compared with those of the equally many
    days before, whatever offer they carry. An offer for all venues has no others to compare with.
    Counts of a span are differences of running totals by day, so that a long offer costs no
    more than a short one.
    """
    t = load_tables(spark, source)
    # Days are numbers here: the days before a very long offer may reach beyond the calendar.
    daily = (t.once("bookings", "slot_id", "booking_date").where("booking_date IS NOT NULL")
             .join(t["slots"].where("venue_id IS NOT NULL").select("slot_id", "venue_id"), "slot_id")
             .groupBy("venue_id", F.unix_date("booking_date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    everywhere = daily.groupBy("day").agg(F.sum("n").alias("n")).withColumn("venue_id", F.lit(None).cast("long"))
    start, end = F.unix_date("valid_from"), F.unix_date("valid_to")
    # How the running total of each day counts towards the bookings during and before the offer.
    days = [(end, 1, 0), (start - 1, -1, 1), (start * 2 - end - 2, 0, -1)]
    edges = t["offers"].where("valid_to >= valid_from").select("offer_id", F.inline(F.array(*[
        F.struct(venue.alias("venue_id"), F.lit(own).alias("own"), day.alias("day"), F.lit(during).alias("during"),
                 F.lit(before).alias("before"))
        for venue, own in ((F.col("venue_id"), True), (F.lit(None).cast("long"), False)) for day, during, before in days])))
    asked = edges.select("venue_id", "day", F.lit(0).cast("long").alias("n"))
    so_far = Window.partitionBy("venue_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = (daily.unionByName(everywhere).unionByName(asked).groupBy("venue_id", "day").agg(F.sum("n").alias("n"))
              .select(F.col("venue_id").alias("_venue"), F.col("day").alias("_day"), F.sum("n").over(so_far).alias("total")))
    met = edges.join(totals, F.col("venue_id").eqNullSafe(F.col("_venue")) & (F.col("day") == F.col("_day")))

    def count(weight: str, own: bool) -> F.Column:
        return F.sum(F.when(F.col("own") == own, F.col(weight) * F.col("total")))

    counts = met.groupBy("offer_id").agg(
        count("during", True).alias("during"), count("before", True).alias("before"),
        (count("during", False) - count("during", True)).alias("other_during"),
        (count("before", False) - count("before", True)).alias("other_before"))
    elsewhere = F.nullif(F.try_divide("other_during", "other_before"), F.lit(0.0))
    return counts.withColumn("uplift", F.try_divide(F.try_divide("during", "before"), elsewhere))
