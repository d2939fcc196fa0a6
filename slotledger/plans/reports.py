"""Business reports over bookings, payments, users, venues and wallets.

Revenue has three meanings here, each kept as the report defines it:

* paid payments on confirmed bookings (``total_revenue``, ``revenue_by_venue``);
* every payment attempt on a booking (``weekday_weekend_revenue``, ``top_customers``,
  ``payment_methods``);
* the price of confirmed bookings (``referral_revenue``, ``customer_tiers``,
  ``offer_impact``).

Repeated deliveries of a booking or payment count once. Names are grouped ignoring
case and shown as their least spelling. Fact tables are aggregated by their join key
before meeting the small dimension tables, so the joins to slots, venues, users and
offers carry one row per key instead of one row per booking.

Every function takes ``(spark, source)``, where ``source`` is a folder of tables or a
``Tables``; the ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them in DuckDB to check the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotledger.functions import (
    booking_status,
    is_weekend,
    name_key,
    payment_method,
    percent_text,
    start_hour,
)
from slotledger.operators.facts import (
    bookings_once,
    counted_payments,
    counted_with_booking,
    payments_by_booking,
)
from slotledger.sources.tables import load_tables

MONEY_SUM = "decimal(20,2)"


def _name_groups(df: DataFrame, name_col: str, *aggs) -> DataFrame:
    """Group by name ignoring case; show the least spelling."""
    return (df.groupBy(name_key(name_col).alias("_key"))
              .agg(F.min(name_col).alias(name_col), *aggs)
              .drop("_key"))


# ---------------------------------------------------------------------------
# total_revenue

TOTAL_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings)
SELECT CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_revenue
FROM p JOIN b ON p.booking_id = b.booking_id
WHERE lower(trim(p.status)) = 'paid' AND lower(trim(b.status)) = 'confirmed'
"""


def total_revenue(spark: SparkSession, source) -> DataFrame:
    """Sum of paid payments on confirmed bookings; one row, NULL when nothing counts."""
    t = load_tables(spark, source)
    return counted_payments(t).agg(F.sum("amount").cast(MONEY_SUM).alias("total_revenue"))


# ---------------------------------------------------------------------------
# revenue_by_venue

REVENUE_BY_VENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings),
r AS (
  SELECT v.name, p.amount
  FROM p JOIN b ON p.booking_id = b.booking_id
  JOIN slots s ON s.slot_id = b.slot_id
  JOIN venues v ON v.venue_id = s.venue_id
  WHERE lower(trim(p.status)) = 'paid' AND lower(trim(b.status)) = 'confirmed')
SELECT min(name) AS name, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue
FROM r GROUP BY lower(name)
ORDER BY total_revenue DESC NULLS LAST, name NULLS FIRST
"""


def revenue_by_venue(spark: SparkSession, source) -> DataFrame:
    """Counted revenue per venue name, highest first; venues without revenue are absent."""
    t = load_tables(spark, source)
    pay = counted_with_booking(t, ("slot_id",)).where(F.col("slot_id").isNotNull())
    # Partial sums per slot: one row per slot reaches the slot and venue joins.
    per_slot = pay.groupBy("slot_id").agg(F.sum("amount").alias("amount"))
    per_venue = (per_slot.join(t["slots"].select("slot_id", "venue_id"), "slot_id")
                         .groupBy("venue_id").agg(F.sum("amount").alias("amount")))
    named = per_venue.join(t["venues"].select("venue_id", "name"), "venue_id")
    out = _name_groups(named, "name", F.sum("amount").cast(MONEY_SUM).alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("name").asc_nulls_first())


# ---------------------------------------------------------------------------
# weekday_weekend_revenue

WEEKDAY_WEEKEND_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings)
SELECT
  CAST(SUM(CASE WHEN dayofweek(b.booking_date) IN (1,2,3,4,5) THEN p.amount ELSE 0 END)
       AS DECIMAL(20,2)) AS weekday_revenue,
  CAST(SUM(CASE WHEN dayofweek(b.booking_date) IN (0,6) THEN p.amount ELSE 0 END)
       AS DECIMAL(20,2)) AS weekend_revenue
FROM p JOIN b ON p.booking_id = b.booking_id
"""


def weekday_weekend_revenue(spark: SparkSession, source) -> DataFrame:
    """All payment attempts split by the day of play: Monday-Friday versus weekend."""
    t = load_tables(spark, source)
    pay = payments_by_booking(t, columns=("amount",))
    b = bookings_once(t, columns=("booking_date",))
    d = F.col("booking_date")
    joined = pay.join(b, "booking_id")
    return joined.agg(
        F.sum(F.when(d.isNotNull() & ~is_weekend(d), F.col("amount")).otherwise(F.lit(0)))
         .cast(MONEY_SUM).alias("weekday_revenue"),
        F.sum(F.when(is_weekend(d), F.col("amount")).otherwise(F.lit(0)))
         .cast(MONEY_SUM).alias("weekend_revenue"))


# ---------------------------------------------------------------------------
# top_customers

TOP_CUSTOMERS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), b AS (SELECT DISTINCT * FROM bookings)
SELECT min(u.name) AS name, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_spend
FROM p JOIN b ON p.booking_id = b.booking_id JOIN users u ON u.user_id = b.user_id
WHERE u.role_id = 2
GROUP BY lower(u.name)
ORDER BY total_spend DESC NULLS LAST, name NULLS FIRST
LIMIT 3
"""


def _spend_per_user(t, pay: DataFrame) -> DataFrame:
    b = bookings_once(t, columns=("user_id",)).where(F.col("user_id").isNotNull())
    return pay.join(b, "booking_id").groupBy("user_id").agg(F.sum("amount").alias("amount"))


def top_customers(spark: SparkSession, source, n: int = 3) -> DataFrame:
    """The ``n`` customer names with the largest totals of payment attempts on their bookings."""
    t = load_tables(spark, source)
    per_user = _spend_per_user(t, payments_by_booking(t, columns=("amount",)))
    customers = t["users"].where(F.col("role_id") == 2).select("user_id", "name")
    named = per_user.join(customers, "user_id")
    out = _name_groups(named, "name", F.sum("amount").cast(MONEY_SUM).alias("total_spend"))
    return (out.orderBy(F.col("total_spend").desc_nulls_last(), F.col("name").asc_nulls_first())
               .limit(n))


# ---------------------------------------------------------------------------
# peak_hours / off_peak_hours

PEAK_HOURS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT CAST(floor(s.start_time / 3600) AS INTEGER) AS playing_hour, COUNT(*) AS booking_count
FROM b JOIN slots s ON b.slot_id = s.slot_id
GROUP BY 1 ORDER BY booking_count DESC, playing_hour NULLS FIRST
"""

OFF_PEAK_HOURS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT CAST(floor(s.start_time / 3600) AS INTEGER) AS playing_hour, COUNT(*) AS booking_count
FROM b JOIN slots s ON b.slot_id = s.slot_id
GROUP BY 1 ORDER BY booking_count ASC, playing_hour NULLS FIRST
"""


def _bookings_per_hour(t) -> DataFrame:
    b = bookings_once(t, columns=("slot_id",)).where(F.col("slot_id").isNotNull())
    per_slot = b.groupBy("slot_id").count()
    return (per_slot.join(t["slots"].select("slot_id", "start_time"), "slot_id")
                    .groupBy(start_hour("start_time").alias("playing_hour"))
                    .agg(F.sum("count").cast("long").alias("booking_count")))


def peak_hours(spark: SparkSession, source) -> DataFrame:
    """Bookings of any status per slot start hour, busiest first."""
    t = load_tables(spark, source)
    return _bookings_per_hour(t).orderBy(F.col("booking_count").desc(),
                                         F.col("playing_hour").asc_nulls_first())


def off_peak_hours(spark: SparkSession, source) -> DataFrame:
    """Bookings of any status per slot start hour, quietest first."""
    t = load_tables(spark, source)
    return _bookings_per_hour(t).orderBy(F.col("booking_count").asc(),
                                         F.col("playing_hour").asc_nulls_first())


# ---------------------------------------------------------------------------
# offer_usage

OFFER_USAGE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT min(o.offer_name) AS offer, COUNT(b.booking_id) AS booking_with_offer
FROM offers o LEFT JOIN b ON o.offer_id = b.offer_id
GROUP BY lower(o.offer_name)
"""


def offer_usage(spark: SparkSession, source) -> DataFrame:
    """Bookings carrying each offer name; unused offers show 0."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("offer_id",)).where(F.col("offer_id").isNotNull())
    per_offer = b.groupBy("offer_id").count()
    joined = t["offers"].select("offer_id", "offer_name").join(per_offer, "offer_id", "left")
    return (_name_groups(joined, "offer_name",
                         F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("booking_with_offer"))
            .select(F.col("offer_name").alias("offer"), "booking_with_offer"))


# ---------------------------------------------------------------------------
# referral_revenue / referral_revenue_as_written

REFERRAL_REVENUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT COUNT(DISTINCT u.user_id) AS total_referred_users,
       CAST(SUM(b.final_price) AS DECIMAL(20,2)) AS total_revenue_from_referred
FROM users u JOIN b ON u.user_id = b.user_id
WHERE u.referred_by IS NOT NULL AND lower(trim(b.status)) = 'confirmed'
"""

REFERRAL_REVENUE_AS_WRITTEN_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT COUNT(u.user_id) AS total_referred_users,
       CAST(SUM(b.final_price) AS DECIMAL(20,2)) AS total_revenue_from_referred
FROM users u JOIN b ON u.user_id = b.booking_id
WHERE u.referred_by IS NOT NULL AND lower(trim(b.status)) = 'confirmed'
GROUP BY u.user_id
"""


def referral_revenue(spark: SparkSession, source) -> DataFrame:
    """Referred users with a confirmed booking, and the price of those bookings; one row."""
    t = load_tables(spark, source)
    b = bookings_once(t, confirmed_only=True, columns=("user_id", "final_price"))
    referred = t["users"].where(F.col("referred_by").isNotNull()).select("user_id")
    per_user = (b.join(referred, "user_id", "left_semi")
                 .groupBy("user_id").agg(F.sum("final_price").alias("spend")))
    return per_user.agg(
        F.count(F.lit(1)).cast("long").alias("total_referred_users"),
        F.sum("spend").cast(MONEY_SUM).alias("total_revenue_from_referred"))


def referral_revenue_as_written(spark: SparkSession, source) -> DataFrame:
    """The referral report joining a referred user's id to the booking with the same id.

    One row per referred user whose id equals a confirmed booking's id, with that
    booking's price; this reproduces the original report, which compared the wrong key.
    """
    t = load_tables(spark, source)
    b = bookings_once(t, confirmed_only=True, columns=("final_price",))
    referred = t["users"].where(F.col("referred_by").isNotNull()).select("user_id")
    return (referred.join(b, referred["user_id"] == b["booking_id"])
                    .select(F.lit(1).cast("long").alias("total_referred_users"),
                            F.col("final_price").cast(MONEY_SUM).alias("total_revenue_from_referred")))


# ---------------------------------------------------------------------------
# repeat_bookings

REPEAT_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
per_name AS (
  SELECT lower(u.name) AS k, COUNT(*) AS n
  FROM b JOIN users u ON b.user_id = u.user_id
  WHERE lower(trim(b.status)) = 'confirmed'
  GROUP BY lower(u.name))
SELECT n AS number_of_bookings, COUNT(*) AS number_of_customers
FROM per_name GROUP BY n ORDER BY number_of_customers, number_of_bookings
"""


def repeat_bookings(spark: SparkSession, source) -> DataFrame:
    """Histogram of confirmed bookings per customer name (any role), no zero bucket."""
    t = load_tables(spark, source)
    b = bookings_once(t, confirmed_only=True, columns=("user_id",))
    per_user = b.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    per_name = (per_user.join(t["users"].select("user_id", "name"), "user_id")
                        .groupBy(name_key("name")).agg(F.sum("count").alias("n")))
    return (per_name.groupBy(F.col("n").cast("long").alias("number_of_bookings"))
                    .agg(F.count(F.lit(1)).cast("long").alias("number_of_customers"))
                    .orderBy("number_of_customers", "number_of_bookings"))


# ---------------------------------------------------------------------------
# status_mix

STATUS_MIX_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
c AS (SELECT lower(trim(status)) AS status, COUNT(*) AS count FROM b GROUP BY 1),
tot AS (SELECT COUNT(*) AS n FROM b)
SELECT status, count,
  CAST((2000 * count + n) // (2 * n) // 10 AS VARCHAR) || '.' ||
  CAST(((2000 * count + n) // (2 * n)) % 10 AS VARCHAR) || '%' AS percentage
FROM c, tot WHERE status IN ('pending', 'confirmed', 'cancelled')
"""


def status_mix(spark: SparkSession, source) -> DataFrame:
    """Count and share of bookings per status; the share's denominator is all bookings."""
    t = load_tables(spark, source)
    b = bookings_once(t, columns=("status",))
    counts = b.groupBy(booking_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("count"))
    # The grouped result has at most four rows, so the total is a tiny global window.
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    with_total = counts.withColumn("_total", total)
    return (with_total.where(F.col("status").isNotNull())
                      .select("status", F.col("count").cast("long"),
                              percent_text("count", "_total").alias("percentage")))


# ---------------------------------------------------------------------------
# payment_methods

PAYMENT_METHODS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT CASE WHEN upper(trim(payment_method)) IN ('UPI', 'WALLET', 'CARD')
            THEN upper(trim(payment_method)) END AS payment_method,
       COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM p GROUP BY 1
ORDER BY total_amount DESC NULLS LAST, payment_method NULLS FIRST
"""


def payment_methods(spark: SparkSession, source) -> DataFrame:
    """Payment attempts and their total per method, largest total first."""
    t = load_tables(spark, source)
    p = t.once("payments", "payment_method", "amount")
    return (p.groupBy(payment_method("payment_method").alias("payment_method"))
             .agg(F.count(F.lit(1)).cast("long").alias("transaction_count"),
                  F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
             .orderBy(F.col("total_amount").desc_nulls_last(),
                      F.col("payment_method").asc_nulls_first()))


# ---------------------------------------------------------------------------
# wallet_summary

WALLET_SUMMARY_SQL = """
SELECT COUNT(user_id) AS total_wallet_users, CAST(SUM(amount) AS BIGINT) AS total_balance,
  CAST(CASE WHEN COUNT(amount) = 0 THEN NULL
            ELSE sign(SUM(amount)) * ((2 * abs(SUM(amount)) * 10000 + COUNT(amount))
                                       // (2 * COUNT(amount))) / 10000.0 END
       AS DECIMAL(14,4)) AS avg_balance
FROM wallets
"""


def wallet_summary(spark: SparkSession, source) -> DataFrame:
    """Wallet owners (non-NULL user ids), total balance and mean balance to 4 decimals."""
    t = load_tables(spark, source)
    w = t["wallets"]
    return w.agg(
        F.count("user_id").cast("long").alias("total_wallet_users"),
        F.sum("amount").cast("long").alias("total_balance"),
        F.round(F.avg(F.col("amount").cast("decimal(10,0)")), 4).cast("decimal(14,4)")
         .alias("avg_balance"))


# ---------------------------------------------------------------------------
# bookings_by_weekday

BOOKINGS_BY_WEEKDAY_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT dayname(booking_date) AS week_day, COUNT(*) AS total_bookings
FROM b WHERE lower(trim(status)) = 'confirmed'
GROUP BY 1 ORDER BY total_bookings DESC, week_day NULLS FIRST
"""


def bookings_by_weekday(spark: SparkSession, source) -> DataFrame:
    """Confirmed bookings per English day name of the day of play, busiest first."""
    t = load_tables(spark, source)
    b = bookings_once(t, confirmed_only=True, columns=("booking_date",))
    return (b.groupBy(F.date_format("booking_date", "EEEE").alias("week_day"))
             .agg(F.count(F.lit(1)).cast("long").alias("total_bookings"))
             .orderBy(F.col("total_bookings").desc(), F.col("week_day").asc_nulls_first()))


# ---------------------------------------------------------------------------
# customer_tiers / customer_tiers_all

_TIER_CASE = """CASE WHEN total_spend >= 5000 THEN 'PLATINUM' WHEN total_spend >= 2000 THEN 'GOLD'
       WHEN total_spend >= 500 THEN 'SILVER' ELSE 'BRONZE' END"""

CUSTOMER_TIERS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings),
g AS (
  SELECT min(u.name) AS name, CAST(COALESCE(SUM(b.final_price), 0) AS DECIMAL(20,2)) AS total_spend
  FROM users u JOIN b ON u.user_id = b.user_id
  WHERE u.role_id = 2 AND lower(trim(b.status)) = 'confirmed'
  GROUP BY lower(u.name))
SELECT name, total_spend, {_TIER_CASE} AS tier FROM g
"""

CUSTOMER_TIERS_ALL_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings WHERE lower(trim(status)) = 'confirmed'),
g AS (
  SELECT min(u.name) AS name, CAST(COALESCE(SUM(b.final_price), 0) AS DECIMAL(20,2)) AS total_spend
  FROM users u LEFT JOIN b ON u.user_id = b.user_id
  WHERE u.role_id = 2
  GROUP BY lower(u.name))
SELECT name, total_spend, {_TIER_CASE} AS tier FROM g
"""


def _tier(spend) -> F.Column:
    return (F.when(spend >= 5000, "PLATINUM").when(spend >= 2000, "GOLD")
             .when(spend >= 500, "SILVER").otherwise("BRONZE"))


def _tiers(t, include_inactive: bool) -> DataFrame:
    b = bookings_once(t, confirmed_only=True, columns=("user_id", "final_price"))
    per_user = (b.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.sum("final_price").alias("spend")))
    customers = t["users"].where(F.col("role_id") == 2).select("user_id", "name")
    joined = customers.join(per_user, "user_id", "left" if include_inactive else "inner")
    out = _name_groups(joined, "name",
                       F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("total_spend"))
    return out.withColumn("tier", _tier(F.col("total_spend")))


def customer_tiers(spark: SparkSession, source) -> DataFrame:
    """Spending tier per active customer name, from the price of confirmed bookings."""
    return _tiers(load_tables(spark, source), include_inactive=False)


def customer_tiers_all(spark: SparkSession, source) -> DataFrame:
    """Spending tier per customer name; customers without confirmed bookings are BRONZE."""
    return _tiers(load_tables(spark, source), include_inactive=True)


# ---------------------------------------------------------------------------
# offer_impact

OFFER_IMPACT_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE lower(trim(status)) = 'confirmed'),
k AS (SELECT 'With Offer' AS booking_type UNION ALL SELECT 'Without Offer'),
a AS (
  SELECT CASE WHEN offer_id IS NOT NULL THEN 'With Offer' ELSE 'Without Offer' END AS booking_type,
         SUM(CAST(final_price * 100 AS BIGINT)) AS cents, COUNT(final_price) AS priced,
         COUNT(*) AS n
  FROM b GROUP BY 1)
SELECT k.booking_type,
  CAST(CASE WHEN priced > 0 THEN sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) / 100.0
       END AS DECIMAL(14,2)) AS avg_price_paid,
  COALESCE(n, 0) AS booking_count
FROM k LEFT JOIN a ON k.booking_type = a.booking_type
"""


def offer_impact(spark: SparkSession, source) -> DataFrame:
    """Mean price and count of confirmed bookings with and without an offer; always two rows."""
    t = load_tables(spark, source)
    b = bookings_once(t, confirmed_only=True, columns=("offer_id", "final_price"))
    with_offer = F.col("offer_id").isNotNull()

    price = F.col("final_price")
    # One pass computes both sides, so an empty side still yields its row.
    sums = b.agg(*[f for name, side in (("with", with_offer), ("without", ~with_offer)) for f in (
        (F.sum(F.when(side, price)) * 100).cast("long").alias(f"cents_{name}"),
        F.count(F.when(side, price)).alias(f"priced_{name}"), F.count(F.when(side, F.lit(1))).alias(f"n_{name}"))])
    # The mean in whole cents, rounded once; a rounded average would be rounded twice.
    agg = sums.select("n_with", "n_without", *[F.expr(
        f"CASE WHEN priced_{name} > 0 THEN CAST(sign(cents_{name}) * ((2 * abs(cents_{name}) + priced_{name}) div (2 * priced_{name})) "
        f"AS DECIMAL(18,0)) / 100 END").alias(f"avg_{name}") for name in ("with", "without")])
    return agg.select(F.inline(F.array(
        F.struct(F.lit("With Offer").alias("booking_type"),
                 F.col("avg_with").cast("decimal(14,2)").alias("avg_price_paid"),
                 F.col("n_with").cast("long").alias("booking_count")),
        F.struct(F.lit("Without Offer").alias("booking_type"),
                 F.col("avg_without").cast("decimal(14,2)").alias("avg_price_paid"),
                 F.col("n_without").cast("long").alias("booking_count")))))
