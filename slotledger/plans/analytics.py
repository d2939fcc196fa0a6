"""Operational analytics: payouts, demand, settlement, loyalty and quality digests.

Same conventions as the reports: repeated deliveries count once, statuses are
compared trimmed and lower-cased, and facts are reduced per join key before meeting
dimension tables. Exact medians are computed from per-key histograms rather than by
collecting each group's values, so a venue holding a large share of bookings is still
reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotledger.functions import booking_status, canon, is_confirmed, is_paid, start_hour
from slotledger.operators.facts import bookings_once, counted_with_booking, payments_by_booking
from slotledger.sources.tables import load_tables

MONEY_SUM = "decimal(20,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def _month(col) -> F.Column:
    return F.trunc(F.to_date(col) if isinstance(col, F.Column) else F.to_date(F.col(col)), "month")


# ---------------------------------------------------------------------------

OWNER_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings),
counted AS (
  SELECT s.venue_id, p.amount FROM p JOIN b ON p.booking_id = b.booking_id
  JOIN slots s ON s.slot_id = b.slot_id
  WHERE lower(trim(p.status)) = 'paid' AND lower(trim(b.status)) = 'confirmed'),
per_venue AS (SELECT venue_id, SUM(amount) AS amount, COUNT(*) AS n FROM counted GROUP BY 1)
SELECT v.owner_id, COUNT(*) AS venues,
  CAST(COALESCE(SUM(pv.amount), 0) AS DECIMAL(20,2)) AS revenue,
  CAST(COALESCE(SUM(pv.n), 0) AS BIGINT) AS payments
FROM venues v LEFT JOIN per_venue pv ON pv.venue_id = v.venue_id
WHERE v.owner_id IS NOT NULL GROUP BY v.owner_id
"""


def _counted_per_venue(t) -> DataFrame:
    pay = counted_with_booking(t, ("slot_id",)).where(F.col("slot_id").isNotNull())
    per_slot = pay.groupBy("slot_id").agg(F.sum("amount").alias("amount"),
                                          F.count(F.lit(1)).alias("n"))
    return (per_slot.join(t["slots"].select("slot_id", "venue_id"), "slot_id")
                    .groupBy("venue_id").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n")))


def owner_revenue(spark: SparkSession, source) -> DataFrame:
    """Counted revenue and payment count per venue owner, across all the owner's venues."""
    t = load_tables(spark, source)
    per_venue = _counted_per_venue(t)
    v = t["venues"].where(F.col("owner_id").isNotNull()).select("venue_id", "owner_id")
    return (v.join(per_venue, "venue_id", "left").groupBy("owner_id").agg(
        F.count(F.lit(1)).cast("long").alias("venues"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("payments")))


# ---------------------------------------------------------------------------

LEAD_TIMES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
l AS (SELECT s.venue_id, CAST(b.booking_date - CAST(b.created_at AS DATE) AS INTEGER) AS lead
      FROM b JOIN slots s ON s.slot_id = b.slot_id
      WHERE b.booking_date IS NOT NULL AND s.venue_id IS NOT NULL),
r AS (SELECT venue_id, lead, row_number() OVER (PARTITION BY venue_id ORDER BY lead) AS rn,
             COUNT(*) OVER (PARTITION BY venue_id) AS n FROM l)
SELECT venue_id, max(n) AS bookings, CAST(min(lead) AS INTEGER) AS min_lead,
  CAST(max(lead) AS INTEGER) AS max_lead,
  CAST(max(CASE WHEN rn = (n + 1) // 2 THEN lead END) AS INTEGER) AS median_lead,
  avg(lead) AS mean_lead, COUNT(*) FILTER (WHERE lead < 0) AS past_dated
FROM r GROUP BY venue_id
"""


def lead_times(spark: SparkSession, source) -> DataFrame:
    """Days between booking and play per venue: count, min, max, lower median, mean, past-dated.

    The median comes from a per-(venue, lead) histogram: a running count over each
    venue's distinct leads (a few hundred values) finds the lower middle value.
    """
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("slot_id", "booking_date", "created_at"))
    b = b.where(F.col("booking_date").isNotNull() & F.col("slot_id").isNotNull())
    s = t["slots"].where(F.col("venue_id").isNotNull()).select("slot_id", "venue_id")
    lead = F.datediff(F.col("booking_date"), F.to_date("created_at"))
    per_slot_lead = b.groupBy("slot_id", lead.alias("lead")).count()
    hist = (per_slot_lead.join(s, "slot_id").groupBy("venue_id", "lead")
                         .agg(F.sum("count").alias("count")))
    w = Window.partitionBy("venue_id")
    running = F.sum("count").over(w.orderBy("lead").rowsBetween(Window.unboundedPreceding, 0))
    hist = hist.withColumn("_cum", running).withColumn("_n", F.sum("count").over(w))
    median_pos = F.floor((F.col("_n") + 1) / 2)
    is_median = (F.col("_cum") >= median_pos) & (F.col("_cum") - F.col("count") < median_pos)
    return hist.groupBy("venue_id").agg(
        F.max("_n").cast("long").alias("bookings"),
        F.min("lead").cast("int").alias("min_lead"),
        F.max("lead").cast("int").alias("max_lead"),
        F.max(F.when(is_median, F.col("lead"))).cast("int").alias("median_lead"),
        (F.sum(F.col("lead") * F.col("count")) / F.sum("count")).cast("double").alias("mean_lead"),
        F.coalesce(F.sum(F.when(F.col("lead") < 0, F.col("count"))), F.lit(0)).cast("long")
         .alias("past_dated"))


# ---------------------------------------------------------------------------

PAYMENT_RETRIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings),
o AS (SELECT p.*, row_number() OVER (PARTITION BY booking_id ORDER BY created_at, payment_id) AS k,
             COUNT(*) OVER (PARTITION BY booking_id) AS n
      FROM p WHERE booking_id IN (SELECT booking_id FROM b)),
first_paid AS (SELECT booking_id, min(k) AS k FROM o WHERE lower(trim(status)) = 'paid' GROUP BY 1)
SELECT o.booking_id, max(o.n) AS attempts,
  COALESCE(max(f.k) - 1, max(o.n)) AS failures_before_paid,
  max(CASE WHEN o.k = f.k THEN
        (epoch_us(o.created_at) - epoch_us(b.created_at)) / 60000000.0 END) AS minutes_to_paid
FROM o LEFT JOIN first_paid f ON f.booking_id = o.booking_id JOIN b ON b.booking_id = o.booking_id
GROUP BY o.booking_id HAVING max(o.n) >= 2
"""


def payment_retries(spark: SparkSession, source) -> DataFrame:
    """Bookings with two or more payment attempts: failures before the first paid one and
    minutes from booking to that payment.

    The first paid attempt per booking is a partial ``min`` aggregate; a second pass
    over the same booking-partitioned payments counts the attempts before it.
    """
    t = load_tables(spark, source)
    pay = payments_by_booking(t, columns=("status", "created_at"))
    b = bookings_once(t, columns=("created_at",)).withColumnRenamed("created_at", "booked_at")
    pay = pay.join(b.select("booking_id"), "booking_id", "left_semi")
    order = F.struct("created_at", "payment_id")
    per = pay.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(is_paid("status"), order)).alias("_first_paid"))
    per = per.where(F.col("attempts") >= 2)
    before = (pay.join(per.select("booking_id", "_first_paid"), "booking_id")
                 .where(F.col("_first_paid").isNull() | (order < F.col("_first_paid")))
                 .groupBy("booking_id").count())
    minutes = ((F.unix_micros(F.col("_first_paid.created_at")) - F.unix_micros("booked_at"))
               / F.lit(60_000_000.0))
    return (per.join(before, "booking_id", "left").join(b, "booking_id")
               .select("booking_id", F.col("attempts").cast("long"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("failures_before_paid"),
                       minutes.cast("double").alias("minutes_to_paid")))


# ---------------------------------------------------------------------------

DOUBLE_SOLD_HOURS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT s.venue_id, b.booking_date, s.start_time, COUNT(*) AS active_bookings,
       COUNT(DISTINCT b.slot_id) AS slot_ids
FROM b JOIN slots s ON s.slot_id = b.slot_id
WHERE lower(trim(b.status)) IN ('pending', 'confirmed') AND b.booking_date IS NOT NULL
  AND s.venue_id IS NOT NULL AND s.start_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""


def double_sold_hours(spark: SparkSession, source) -> DataFrame:
    """Venue hours held by two or more active bookings on the same day."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("slot_id", "booking_date", "status"))
    b = b.where(canon("status").isin("pending", "confirmed") & F.col("booking_date").isNotNull())
    per_slot_day = b.groupBy("slot_id", "booking_date").count()
    s = (t["slots"].where(F.col("venue_id").isNotNull() & F.col("start_time").isNotNull())
                   .select("slot_id", "venue_id", "start_time"))
    return (per_slot_day.join(s, "slot_id")
            .groupBy("venue_id", "booking_date", "start_time")
            .agg(F.sum("count").cast("long").alias("active_bookings"),
                 F.count(F.lit(1)).cast("long").alias("slot_ids"))
            .where(F.col("active_bookings") >= 2))


# ---------------------------------------------------------------------------

WALLET_RECONCILIATION_SQL = """
WITH w AS (SELECT user_id, CAST(SUM(amount) AS BIGINT) AS balance FROM wallets
           WHERE user_id IS NOT NULL GROUP BY 1),
l AS (SELECT user_id, SUM(CASE WHEN lower(trim(type)) = 'credit' THEN amount
                               WHEN lower(trim(type)) = 'debit' THEN -amount END) AS net
      FROM wallet_transactions WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT user_id FROM w UNION SELECT user_id FROM l)
SELECT u.user_id, w.balance, CAST(COALESCE(l.net, 0) AS DECIMAL(20,2)) AS ledger_net,
       CAST(w.balance - COALESCE(l.net, 0) AS DECIMAL(21,2)) AS difference
FROM u LEFT JOIN w ON w.user_id = u.user_id LEFT JOIN l ON l.user_id = u.user_id
"""


def wallet_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Wallet balance against the net of the ledger, per account (balances are the truth).

    Wallet rows and ledger rows are tagged and unioned, so one aggregate on ``user_id``
    replaces a full outer join.
    """
    t = load_tables(spark, source)
    w = (t["wallets"].where(F.col("user_id").isNotNull())
         .select("user_id", F.col("amount").cast("long").alias("w_amount"),
                 F.lit(1).alias("has_wallet"), F.lit(None).cast(MONEY_SUM).alias("signed")))
    kind = canon("type")
    signed = (F.when(kind == "credit", F.col("amount")).when(kind == "debit", -F.col("amount")))
    ledger = (t["wallet_transactions"].where(F.col("user_id").isNotNull())
              .select("user_id", F.lit(None).cast("long").alias("w_amount"),
                      F.lit(0).alias("has_wallet"), signed.cast(MONEY_SUM).alias("signed")))
    g = w.unionByName(ledger).groupBy("user_id").agg(
        F.when(F.max("has_wallet") == 1, F.sum("w_amount")).cast("long").alias("balance"),
        F.coalesce(F.sum("signed"), _zero()).cast(MONEY_SUM).alias("ledger_net"))
    return g.withColumn("difference", (F.col("balance") - F.col("ledger_net")).cast("decimal(21,2)"))


# ---------------------------------------------------------------------------

BOOKING_SETTLEMENT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings),
a AS (SELECT booking_id, COUNT(*) AS attempts,
             SUM(CASE WHEN lower(trim(status)) = 'paid' THEN amount END) AS paid_sum,
             COUNT(*) FILTER (WHERE lower(trim(status)) = 'paid') AS paid_n
      FROM p GROUP BY 1)
SELECT b.booking_id, b.final_price, COALESCE(a.attempts, 0) AS attempts,
  CAST(COALESCE(a.paid_sum, 0) AS DECIMAL(20,2)) AS paid_total,
  CASE WHEN COALESCE(a.paid_n, 0) = 0 THEN 'unpaid'
       WHEN b.final_price IS NULL THEN 'unpriced'
       WHEN COALESCE(a.paid_sum, 0) < b.final_price THEN 'partial'
       WHEN COALESCE(a.paid_sum, 0) = b.final_price THEN 'exact'
       ELSE 'overpaid' END AS settlement
FROM b LEFT JOIN a ON a.booking_id = b.booking_id
"""


def booking_settlement(spark: SparkSession, source) -> DataFrame:
    """Per booking: price charged against amounts paid, as unpaid, unpriced, partial, exact
    or overpaid."""
    t = load_tables(spark, source)
    pay = payments_by_booking(t, columns=("status", "amount"))
    paid = is_paid("status")
    per = pay.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(paid, F.col("amount"))).alias("paid_sum"),
        F.count(F.when(paid, F.lit(1))).alias("paid_n"))
    b = bookings_once(t, columns=("final_price",))
    j = b.join(per, "booking_id", "left")
    total = F.coalesce(F.col("paid_sum"), _zero())
    price = F.col("final_price")
    settlement = (F.when(F.coalesce(F.col("paid_n"), F.lit(0)) == 0, "unpaid")
                   .when(price.isNull(), "unpriced").when(total < price, "partial")
                   .when(total == price, "exact").otherwise("overpaid"))
    return j.select("booking_id", "final_price",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    total.cast(MONEY_SUM).alias("paid_total"), settlement.alias("settlement"))


# ---------------------------------------------------------------------------

SLOT_UTILIZATION_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
vs AS (SELECT venue_id, COUNT(*) AS n_slots FROM slots WHERE venue_id IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT s.venue_id, b.slot_id, b.booking_date
      FROM b JOIN slots s ON s.slot_id = b.slot_id
      WHERE s.venue_id IS NOT NULL AND b.booking_date IS NOT NULL
        AND lower(trim(b.status)) IN ('pending', 'confirmed')),
m AS (SELECT venue_id, CAST(date_trunc('month', booking_date) AS DATE) AS month, COUNT(*) AS booked
      FROM a GROUP BY 1, 2)
SELECT m.venue_id, m.month, m.booked,
  vs.n_slots * CAST(date_part('day', last_day(m.month)) AS BIGINT) AS capacity,
  m.booked / (vs.n_slots * date_part('day', last_day(m.month)))::DOUBLE AS utilization
FROM m JOIN vs ON vs.venue_id = m.venue_id
"""


def slot_utilization(spark: SparkSession, source) -> DataFrame:
    """Share of each venue's sellable slot-days held by active bookings, per month of play."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("slot_id", "booking_date", "status"))
    b = b.where(canon("status").isin("pending", "confirmed") & F.col("booking_date").isNotNull())
    held = b.select("slot_id", "booking_date").distinct()
    slots = t["slots"].where(F.col("venue_id").isNotNull()).select("slot_id", "venue_id")
    per_slot_month = held.groupBy("slot_id", F.trunc("booking_date", "month").alias("month")).count()
    booked = (per_slot_month.join(slots, "slot_id").groupBy("venue_id", "month")
                            .agg(F.sum("count").alias("booked")))
    n_slots = slots.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n_slots"))
    capacity = (F.col("n_slots") * F.dayofmonth(F.last_day("month"))).cast("long")
    return (booked.join(n_slots, "venue_id")
                  .select("venue_id", "month", F.col("booked").cast("long"),
                          capacity.alias("capacity"),
                          (F.col("booked") / capacity).cast("double").alias("utilization")))


# ---------------------------------------------------------------------------

VENUE_SCORECARD_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings),
vb AS (SELECT s.venue_id, COUNT(*) AS bookings,
              COUNT(*) FILTER (WHERE lower(trim(b.status)) = 'confirmed') AS confirmed,
              COUNT(*) FILTER (WHERE lower(trim(b.status)) = 'cancelled') AS cancelled
       FROM b JOIN slots s ON s.slot_id = b.slot_id GROUP BY 1),
vr AS (SELECT s.venue_id, SUM(p.amount) AS revenue
       FROM p JOIN b ON p.booking_id = b.booking_id JOIN slots s ON s.slot_id = b.slot_id
       WHERE lower(trim(p.status)) = 'paid' AND lower(trim(b.status)) = 'confirmed' GROUP BY 1),
rv AS (SELECT venue_id, COUNT(*) AS reviews, avg(rating) AS avg_rating FROM reviews
       WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT v.venue_id, COALESCE(vb.bookings, 0) AS bookings, COALESCE(vb.confirmed, 0) AS confirmed,
  COALESCE(vb.cancelled, 0) AS cancelled, CAST(COALESCE(vr.revenue, 0) AS DECIMAL(20,2)) AS revenue,
  COALESCE(rv.reviews, 0) AS reviews, rv.avg_rating
FROM venues v LEFT JOIN vb ON vb.venue_id = v.venue_id LEFT JOIN vr ON vr.venue_id = v.venue_id
LEFT JOIN rv ON rv.venue_id = v.venue_id
"""


def venue_scorecard(spark: SparkSession, source) -> DataFrame:
    """One line per venue: bookings, confirmed, cancelled, counted revenue, reviews, mean rating."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("slot_id", "status"))
    status = canon("status")
    per_slot = b.where(F.col("slot_id").isNotNull()).groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(status == "confirmed", F.lit(1))).alias("c"),
        F.count(F.when(status == "cancelled", F.lit(1))).alias("x"))
    slots = t["slots"].select("slot_id", "venue_id")
    per_venue = (per_slot.join(slots, "slot_id").groupBy("venue_id")
                         .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("x").alias("x")))
    revenue = _counted_per_venue(t).select("venue_id", F.col("amount").alias("revenue"))
    rating = F.col("rating")
    reviews = (t["reviews"].where(rating.between(1, 5)).groupBy("venue_id")
                           .agg(F.count(F.lit(1)).alias("reviews"), F.avg(rating).alias("avg_rating")))
    out = (t["venues"].select("venue_id").join(per_venue, "venue_id", "left")
                      .join(revenue, "venue_id", "left").join(reviews, "venue_id", "left"))
    zero = F.lit(0)
    return out.select(
        "venue_id",
        F.coalesce(F.col("n"), zero).cast("long").alias("bookings"),
        F.coalesce(F.col("c"), zero).cast("long").alias("confirmed"),
        F.coalesce(F.col("x"), zero).cast("long").alias("cancelled"),
        F.coalesce(F.col("revenue"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.col("reviews"), zero).cast("long").alias("reviews"),
        F.col("avg_rating").cast("double"))


# ---------------------------------------------------------------------------

CUSTOMER_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings),
bu AS (SELECT user_id, COUNT(*) AS bookings,
              COUNT(*) FILTER (WHERE lower(trim(status)) = 'confirmed') AS confirmed,
              min(created_at) AS first_at, max(created_at) AS last_at FROM b GROUP BY 1),
pu AS (SELECT b.user_id, SUM(p.amount) AS paid FROM p JOIN b ON b.booking_id = p.booking_id
       WHERE lower(trim(p.status)) = 'paid' GROUP BY 1),
wu AS (SELECT user_id, SUM(amount) AS bal FROM wallets GROUP BY 1)
SELECT u.user_id, COALESCE(bu.bookings, 0) AS bookings, COALESCE(bu.confirmed, 0) AS confirmed,
  CAST(COALESCE(pu.paid, 0) AS DECIMAL(20,2)) AS paid_total, CAST(wu.bal AS BIGINT) AS wallet_balance,
  bu.first_at AS first_booking_at, bu.last_at AS last_booking_at
FROM users u LEFT JOIN bu ON bu.user_id = u.user_id LEFT JOIN pu ON pu.user_id = u.user_id
LEFT JOIN wu ON wu.user_id = u.user_id
WHERE u.role_id = 2
"""


def customer_profile(spark: SparkSession, source) -> DataFrame:
    """Per customer account: bookings, confirmed bookings, paid total, wallet balance, first
    and last booking time."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("user_id", "status", "created_at"))
    per_user = b.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(is_confirmed("status"), F.lit(1))).alias("confirmed"),
        F.min("created_at").alias("first_booking_at"),
        F.max("created_at").alias("last_booking_at"))
    pay = payments_by_booking(t, paid_only=True, columns=("amount",))
    owner = b.select("booking_id", "user_id").where(F.col("user_id").isNotNull())
    paid = pay.join(owner, "booking_id").groupBy("user_id").agg(F.sum("amount").alias("paid"))
    wallets = (t["wallets"].where(F.col("user_id").isNotNull()).groupBy("user_id")
                           .agg(F.sum("amount").alias("bal")))
    customers = t["users"].where(F.col("role_id") == 2).select("user_id")
    out = (customers.join(per_user, "user_id", "left").join(paid, "user_id", "left")
                    .join(wallets, "user_id", "left"))
    return out.select(
        "user_id", F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"),
        F.coalesce(F.col("confirmed"), F.lit(0)).cast("long").alias("confirmed"),
        F.coalesce(F.col("paid"), _zero()).cast(MONEY_SUM).alias("paid_total"),
        F.col("bal").cast("long").alias("wallet_balance"), "first_booking_at", "last_booking_at")


# ---------------------------------------------------------------------------

REFERRAL_PROGRAM_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE lower(trim(status)) = 'confirmed'),
cu AS (SELECT user_id, SUM(final_price) AS spend FROM b GROUP BY 1)
SELECT r.user_id AS referrer_id, COUNT(*) AS referred_users,
  COUNT(cu.user_id) AS active_referred,
  CAST(COALESCE(SUM(cu.spend), 0) AS DECIMAL(20,2)) AS referred_revenue
FROM users u JOIN users r ON u.referred_by = r.user_id
LEFT JOIN cu ON cu.user_id = u.user_id
GROUP BY r.user_id
"""


def referral_program_summary(spark: SparkSession, source) -> DataFrame:
    """Per referring account: accounts referred, how many booked, and their confirmed value."""
    t = load_tables(spark, source)
    b = bookings_once(t, confirmed_only=True, columns=("user_id", "final_price"))
    spend = (b.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.sum("final_price").alias("spend"), F.lit(1).alias("active")))
    users = t["users"]
    referred = users.where(F.col("referred_by").isNotNull()).select("user_id", "referred_by")
    referrers = users.select(F.col("user_id").alias("referred_by"))
    linked = referred.join(referrers, "referred_by", "left_semi").join(spend, "user_id", "left")
    return linked.groupBy(F.col("referred_by").alias("referrer_id")).agg(
        F.count(F.lit(1)).cast("long").alias("referred_users"),
        F.count("active").cast("long").alias("active_referred"),
        F.coalesce(F.sum("spend"), _zero()).cast(MONEY_SUM).alias("referred_revenue"))


# ---------------------------------------------------------------------------

MONTHLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS attempts,
  COUNT(*) FILTER (WHERE lower(trim(status)) = 'paid') AS paid,
  CAST(COALESCE(SUM(amount) FILTER (WHERE lower(trim(status)) = 'paid'), 0) AS DECIMAL(20,2))
    AS paid_amount
FROM p GROUP BY 1
"""


def monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Attempts, paid attempts and paid amount per UTC calendar month of payment time."""
    t = load_tables(spark, source)
    p = t.once("payments", "created_at", "status", "amount")
    paid = is_paid("status")
    return p.groupBy(_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count(F.when(paid, F.lit(1))).cast("long").alias("paid"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), _zero()).cast(MONEY_SUM).alias("paid_amount"))


# ---------------------------------------------------------------------------

SIGNUP_COHORTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
c AS (SELECT user_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS cohort
      FROM users WHERE role_id = 2),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT DISTINCT c.cohort, c.user_id,
          CAST((year(b.created_at) * 12 + month(b.created_at))
               - (year(c.created_at) * 12 + month(c.created_at)) AS INTEGER) AS months_since
        FROM c JOIN b ON b.user_id = c.user_id)
SELECT act.cohort, act.months_since, sizes.cohort_size, COUNT(*) AS active
FROM act JOIN sizes ON sizes.cohort = act.cohort
WHERE act.months_since >= 0 GROUP BY 1, 2, 3
"""


def signup_cohorts(spark: SparkSession, source) -> DataFrame:
    """Customers of each sign-up month with a booking made N months after signing up."""
    t = load_tables(spark, source)
    c = (t["users"].where(F.col("role_id") == 2)
         .select("user_id", (F.year("created_at") * 12 + F.month("created_at")).alias("_um"),
                 _month("created_at").alias("cohort")))
    sizes = c.groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    b = (t["bookings"].where(F.col("user_id").isNotNull())
         .select("user_id", (F.year("created_at") * 12 + F.month("created_at")).alias("_bm"))
         .distinct())
    act = (b.join(c, "user_id")
            .select("cohort", "user_id", (F.col("_bm") - F.col("_um")).cast("int").alias("months_since"))
            .where(F.col("months_since") >= 0))
    return (act.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active"))
               .join(sizes, "cohort")
               .select("cohort", "months_since", "cohort_size", "active"))


# ---------------------------------------------------------------------------

CANCELLATION_BY_VENUE_HOUR_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT s.venue_id, CAST(floor(s.start_time / 3600) AS INTEGER) AS hour, COUNT(*) AS bookings,
  COUNT(*) FILTER (WHERE lower(trim(b.status)) = 'cancelled') AS cancelled,
  (COUNT(*) FILTER (WHERE lower(trim(b.status)) = 'cancelled'))::DOUBLE / COUNT(*) AS cancel_rate
FROM b JOIN slots s ON s.slot_id = b.slot_id
WHERE s.venue_id IS NOT NULL AND s.start_time IS NOT NULL
  AND lower(trim(b.status)) IN ('pending', 'confirmed', 'cancelled')
GROUP BY 1, 2
"""


def cancellation_by_venue_hour(spark: SparkSession, source) -> DataFrame:
    """Cancellation rate per venue and slot start hour."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("slot_id", "status"))
    status = booking_status("status")
    per_slot = (b.where(status.isNotNull() & F.col("slot_id").isNotNull()).groupBy("slot_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(status == "cancelled", F.lit(1))).alias("x")))
    s = (t["slots"].where(F.col("venue_id").isNotNull() & F.col("start_time").isNotNull())
                   .select("slot_id", "venue_id", start_hour("start_time").alias("hour")))
    return (per_slot.join(s, "slot_id").groupBy("venue_id", "hour")
            .agg(F.sum("n").cast("long").alias("bookings"), F.sum("x").cast("long").alias("cancelled"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("bookings")).cast("double")))


# ---------------------------------------------------------------------------

# A word is a maximal run of characters other than space, tab, line breaks and the
# no-break space.
WORD_PATTERN = "[^ \\t\\n\\r\\x0B\\f\\u00A0]+"

REVIEW_SUMMARY_SQL = """
SELECT venue_id, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating,
  COUNT(*) FILTER (WHERE rating = 5) AS five_star,
  COALESCE(SUM(len(regexp_extract_all(comment, '[^ \\t\\n\\r\\x0B\\f\\xA0]+'))), 0) AS comment_words
FROM reviews WHERE venue_id IS NOT NULL GROUP BY 1
"""


def review_summary(spark: SparkSession, source) -> DataFrame:
    """Per venue: reviews, valid ratings, mean rating, five-star count and comment words."""
    t = load_tables(spark, source)
    r = t["reviews"].where(F.col("venue_id").isNotNull())
    rating = F.col("rating")
    valid = rating.between(1, 5)
    words = F.regexp_count(F.col("comment"), F.lit(WORD_PATTERN))
    return r.groupBy("venue_id").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.count(F.when(valid, F.lit(1))).cast("long").alias("rated"),
        F.avg(F.when(valid, rating)).cast("double").alias("avg_rating"),
        F.count(F.when(rating == 5, F.lit(1))).cast("long").alias("five_star"),
        F.coalesce(F.sum(words), F.lit(0)).cast("long").alias("comment_words"))
