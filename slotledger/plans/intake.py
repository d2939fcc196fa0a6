"""Booking intake: validate, price and place booking requests into a booking store.

Requests apply as if inserted one at a time in ``(created_at, booking_id)`` order:

1. Rejected first, in this order: ``invalid_status`` (a status other than pending,
   confirmed or cancelled, after trimming and lower-casing), ``unknown_reference`` (a
   user, slot or offer id naming no row) and ``ambiguous_price`` (two or more price
   rules for the venue and day type).
2. Priced from the current rules and offers; an applied offer replaces the supplied
   ``offer_id``, otherwise the supplied one is kept.
3. Slot conflicts: of the remaining requests for the same non-NULL (slot, day), the
   first holds it and every later one is rejected, as ``slot_reserved`` when the
   holder is pending or confirmed, else ``duplicate_key``.

Rejected rows leave before step 3, so they can never hold a slot. The holder per
(slot, day) is a partial ``min`` aggregate joined back, so a heavily requested slot
is split across tasks rather than sorted in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.functions import canon
from slotledger.operators.pricing import quote
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.schema import BOOKING_STATUSES, SCHEMAS
from slotledger.sources.snapshot import write_version
from slotledger.sources.tables import load_tables

ACTIVE = ("pending", "confirmed")


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(F.col(col).alias(f"_{flag}_id")).distinct().withColumn(flag, F.lit(True))


def check_and_price(requests: DataFrame, users: DataFrame, slots: DataFrame,
                    pricing_rules: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the early rejection reason (``early``, NULL when none) and the quote.

    ``requests`` carry ``booking_id, user_id, slot_id, booking_date, status, offer_id,
    created_at``. Adds ``base_price``, ``final_price`` and replaces ``offer_id`` by the
    applied offer when there is one; ``status`` becomes its canonical form. Only joins
    with dimension tables, so it works on a stream as well as a batch.
    """
    r = requests.withColumn("status", canon("status"))
    for ids, col, flag, key in ((users, "user_id", "_user_ok", "user_id"),
                                (slots, "slot_id", "_slot_ok", "slot_id"),
                                (offers, "offer_id", "_offer_ok", "offer_id")):
        r = r.join(_known(ids, col, flag), F.col(key) == F.col(f"_{flag}_id"), "left")
    priced = quote(r, slots, pricing_rules, offers)
    bad_status = F.col("status").isNotNull() & ~F.col("status").isin(*BOOKING_STATUSES)
    unknown = ((F.col("user_id").isNotNull() & F.col("_user_ok").isNull())
               | (F.col("slot_id").isNotNull() & F.col("_slot_ok").isNull())
               | (F.col("offer_id").isNotNull() & F.col("_offer_ok").isNull()))
    early = (F.when(bad_status, "invalid_status").when(unknown, "unknown_reference")
              .when(F.col("rule_count") >= 2, "ambiguous_price"))
    return priced.select(
        "booking_id", "user_id", "slot_id", "booking_date", "status",
        F.coalesce(F.col("quote_offer_id"), F.col("offer_id")).alias("offer_id"), "created_at",
        "base_price", F.col("quoted_price").alias("final_price"), early.alias("early"))


def resolve_conflicts(priced: DataFrame, held: DataFrame | None = None,
                      allow_rebook: bool = False) -> DataFrame:
    """Let the first valid request per (slot, day) hold it and reject the later ones.

    With ``allow_rebook`` only a pending or confirmed request holds a slot: a request is
    rejected (``slot_reserved``) only when an earlier accepted request on its key is
    active, so cancelled bookings free their slot.

    ``held`` optionally lists slots already held by earlier batches (``slot_id,
    booking_date, holder_id, status``); they take precedence over every request, except
    that a repeated delivery of a holder is accepted again.
    """
    valid = priced.where(F.col("early").isNull())
    keyed = F.col("slot_id").isNotNull() & F.col("booking_date").isNotNull()
    order = F.struct("created_at", "booking_id", "status")
    if allow_rebook:
        return _resolve_rebookable(priced, valid, keyed, order, held)
    holders = (valid.where(keyed).groupBy("slot_id", "booking_date")
                    .agg(F.min(order).alias("_holder"), F.count(F.lit(1)).alias("_n")))
    if held is not None:
        prior = held.select("slot_id", "booking_date", F.col("holder_id").alias("_held_id"),
                            F.lit(True).alias("_is_held"),
                            F.col("status").alias("_held_status"))
        holders = holders.join(prior, ["slot_id", "booking_date"], "left")
    else:
        holders = (holders.withColumn("_held_id", F.lit(None).cast("long"))
                          .withColumn("_is_held", F.lit(None).cast("boolean"))
                          .withColumn("_held_status", F.lit(None).cast("string")))
    holders = holders.where((F.col("_n") > 1) | F.col("_is_held").isNotNull())
    checked = valid.join(holders, ["slot_id", "booking_date"], "left")
    prior_held = F.col("_is_held").isNotNull()
    holder_status = F.when(prior_held, F.col("_held_status")).otherwise(F.col("_holder.status"))
    loses = F.when(prior_held, F.col("_held_id") != F.col("booking_id")).otherwise(
        F.col("_holder").isNotNull() & (F.col("_holder.booking_id") != F.col("booking_id")))
    conflict = F.when(loses, F.when(holder_status.isin(*ACTIVE), "slot_reserved")
                      .otherwise("duplicate_key"))
    cols = ["booking_id", "user_id", "slot_id", "booking_date", "status", "offer_id", "created_at",
            "base_price", "final_price"]
    decided = checked.select(*cols, conflict.alias("reason"))
    invalid = priced.where(F.col("early").isNotNull()).select(*cols, F.col("early").alias("reason"))
    return decided.unionByName(invalid).withColumn("accepted", F.col("reason").isNull())


def _resolve_rebookable(priced, valid, keyed, order, held) -> DataFrame:
    """Conflicts when only active holders block: the first active request holds."""
    active = F.col("status").isin(*ACTIVE)
    firsts = (valid.where(keyed & active).groupBy("slot_id", "booking_date")
                   .agg(F.min(order).alias("_holder")))
    if held is not None:
        blocked = (held.where(F.col("status").isin(*ACTIVE))
                       .select("slot_id", "booking_date", F.col("holder_id").alias("_held_id")))
        firsts = firsts.join(blocked, ["slot_id", "booking_date"], "full_outer")
    else:
        firsts = firsts.withColumn("_held_id", F.lit(None).cast("long"))
    checked = valid.join(firsts, ["slot_id", "booking_date"], "left")
    me = F.struct("created_at", "booking_id", "status")
    loses = (F.col("_held_id").isNotNull() & (F.col("_held_id") != F.col("booking_id"))) | (
        F.col("_holder").isNotNull() & (me > F.col("_holder")))
    cols = ["booking_id", "user_id", "slot_id", "booking_date", "status", "offer_id", "created_at",
            "base_price", "final_price"]
    decided = checked.select(*cols, F.when(loses, F.lit("slot_reserved")).alias("reason"))
    invalid = priced.where(F.col("early").isNotNull()).select(*cols, F.col("early").alias("reason"))
    return decided.unionByName(invalid).withColumn("accepted", F.col("reason").isNull())


def place_requests(requests: DataFrame, users: DataFrame, slots: DataFrame,
                   pricing_rules: DataFrame, offers: DataFrame,
                   held: DataFrame | None = None, allow_rebook: bool = False) -> DataFrame:
    """Decide and price each request: ``check_and_price`` then ``resolve_conflicts``."""
    priced = check_and_price(requests, users, slots, pricing_rules, offers)
    return resolve_conflicts(priced, held, allow_rebook)


def create_bookings(spark: SparkSession, source, out_root: str | None = None,
                    allow_rebook: bool = False) -> DataFrame:
    """Replay the bookings table as requests into an empty booking store.

    Writes the accepted bookings (with computed prices and offers) and the rejected
    requests with their reason as a new version; returns the per-request outcome
    ``booking_id, accepted, reason, base_price, final_price, offer_id, status``.
    """
    t = load_tables(spark, source)
    requests = t.once("bookings").drop("final_price")
    decided = place_requests(requests, t["users"], t["slots"], t["pricing_rules"], t["offers"],
                             allow_rebook=allow_rebook)
    # Materialise the decisions once; the three outputs below are cheap projections.
    checkpoint_dir(spark)
    decided = decided.checkpoint()
    outcome = decided.select("booking_id", "accepted", "reason", "base_price", "final_price",
                             "offer_id", "status")
    stored = decided.where("accepted").select(*SCHEMAS["bookings"].names)
    rejected = decided.where(~F.col("accepted")).select("booking_id", "reason")
    folder = write_version(spark, {"booking_outcomes": outcome, "bookings": stored,
                                   "rejected_bookings": rejected},
                           new_run_dir(spark, "create_bookings", out_root))
    return spark.read.parquet(f"{folder}/booking_outcomes.parquet")


CREATE_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
r AS (SELECT b.booking_id, b.user_id, b.slot_id, b.booking_date, b.created_at,
        b.offer_id AS supplied_offer, lower(trim(b.status)) AS st, s.venue_id,
        CASE WHEN dayofweek(b.booking_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS dt
      FROM b LEFT JOIN slots s ON b.slot_id = s.slot_id),
rules AS (SELECT venue_id, lower(day_type) AS dt, COUNT(*) AS n, max(price) AS price
          FROM pricing_rules WHERE venue_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT r.booking_id, o.offer_id, o.discount_percent,
             row_number() OVER (PARTITION BY r.booking_id
                                ORDER BY o.discount_percent DESC, o.offer_id) AS rn
           FROM r JOIN offers o ON (o.venue_id = r.venue_id OR o.venue_id IS NULL)
            AND r.booking_date BETWEEN o.valid_from AND o.valid_to),
q AS (SELECT r.*, COALESCE(rules.n, 0) AS rule_count,
        CASE WHEN rules.n = 1 THEN CAST(round(rules.price) AS BIGINT) END AS base_units,
        ranked.offer_id AS best_offer, ranked.discount_percent
      FROM r LEFT JOIN rules ON rules.venue_id = r.venue_id AND rules.dt = r.dt
      LEFT JOIN ranked ON ranked.booking_id = r.booking_id AND ranked.rn = 1),
e AS (SELECT q.*,
        CASE WHEN st IS NOT NULL AND st NOT IN ('pending', 'confirmed', 'cancelled')
               THEN 'invalid_status'
             WHEN (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
               OR (slot_id IS NOT NULL AND slot_id NOT IN (SELECT slot_id FROM slots))
               OR (supplied_offer IS NOT NULL AND supplied_offer NOT IN (SELECT offer_id FROM offers))
               THEN 'unknown_reference'
             WHEN rule_count >= 2 THEN 'ambiguous_price' END AS early
      FROM q),
v AS (SELECT booking_id,
        first_value(st) OVER w AS holder_status, row_number() OVER w AS k
      FROM e WHERE early IS NULL AND slot_id IS NOT NULL AND booking_date IS NOT NULL
      WINDOW w AS (PARTITION BY slot_id, booking_date ORDER BY created_at, booking_id))
SELECT e.booking_id,
  (COALESCE(e.early, CASE WHEN v.k > 1 THEN 'x' END) IS NULL) AS accepted,
  COALESCE(e.early, CASE WHEN v.k > 1 THEN
    CASE WHEN v.holder_status IN ('pending', 'confirmed') THEN 'slot_reserved'
         ELSE 'duplicate_key' END END) AS reason,
  CAST(e.base_units AS DECIMAL(10,2)) AS base_price,
  CAST(CASE WHEN e.best_offer IS NULL THEN e.base_units
            ELSE e.base_units * (100 - e.discount_percent) / 100.0 END AS DECIMAL(10,2)) AS final_price,
  COALESCE(e.best_offer, e.supplied_offer) AS offer_id,
  e.st AS status
FROM e LEFT JOIN v ON v.booking_id = e.booking_id
"""
