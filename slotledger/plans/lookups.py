"""Support lookups: balances, booking statuses, latest ledger rows and stale holds.

Each lookup runs over all keys at once; callers narrow it with a semi-join on the
keys they care about (``keys`` arguments), which Spark plans as a broadcast when the
key list is small.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.functions import booking_status, canon
from slotledger.sources.tables import load_tables

DEFAULT_AS_OF = datetime.datetime(2026, 6, 30, 18, 0, 0, tzinfo=datetime.timezone.utc)
HOLD_MINUTES = 10


def _narrow(df: DataFrame, keys: DataFrame | None, col: str) -> DataFrame:
    return df if keys is None else df.join(keys.select(col), col, "left_semi")


WALLET_BALANCES_SQL = """
SELECT u.user_id, w.wallet_id, w.amount
FROM users u LEFT JOIN wallets w ON u.user_id = w.user_id WHERE u.role_id = 2
"""


def wallet_balances(spark: SparkSession, source, users: DataFrame | None = None) -> DataFrame:
    """Every customer's wallets; a customer without a wallet gets one row of NULLs."""
    t = load_tables(spark, source)
    customers = _narrow(t["users"].where(F.col("role_id") == 2).select("user_id"), users, "user_id")
    wallets = t["wallets"].where(F.col("user_id").isNotNull())
    return customers.join(wallets, "user_id", "left").select("user_id", "wallet_id", "amount")


BOOKING_STATUSES_SQL = """
SELECT DISTINCT booking_id,
  CASE WHEN lower(trim(status)) IN ('pending', 'confirmed', 'cancelled') THEN lower(trim(status)) END
    AS status, created_at
FROM bookings
"""


def booking_statuses(spark: SparkSession, source, bookings: DataFrame | None = None) -> DataFrame:
    """Canonical status and creation time of every booking."""
    t = load_tables(spark, source)
    b = _narrow(t.once("bookings", "status", "created_at"), bookings, "booking_id")
    return b.select("booking_id", booking_status("status").alias("status"), "created_at")


LATEST_TRANSACTIONS_SQL = """
SELECT user_id, txn_id, amount, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY txn_id DESC) AS rn
  FROM wallet_transactions WHERE lower(trim(type)) = 'debit' AND user_id IS NOT NULL)
WHERE rn = 1
"""


def latest_transactions(spark: SparkSession, source, type: str = "debit") -> DataFrame:
    """Each account's ledger row of the given type with the highest ``txn_id``.

    A ``max`` of ``(txn_id, amount, created_at)`` per user is a partial aggregate, so
    an account with a large share of the ledger is reduced map-side.
    """
    t = load_tables(spark, source)
    ledger = t["wallet_transactions"].where((canon("type") == type.strip().lower())
                                            & F.col("user_id").isNotNull())
    latest = ledger.groupBy("user_id").agg(
        F.max(F.struct("txn_id", "amount", "created_at")).alias("_last"))
    return latest.select("user_id", "_last.txn_id", "_last.amount", "_last.created_at")


def expiry_cutoff(as_of: datetime.datetime, minutes: int):
    return F.lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def is_stale(as_of: datetime.datetime, minutes: int):
    """Pending and created strictly before ``as_of`` minus the hold."""
    return (canon("status") == "pending") & (F.col("created_at") < expiry_cutoff(as_of, minutes))


STALE_BOOKINGS_SQL = """
SELECT DISTINCT booking_id, user_id, created_at FROM bookings
WHERE lower(trim(status)) = 'pending'
  AND created_at < TIMESTAMPTZ '2026-06-30 18:00:00+00' - INTERVAL 10 MINUTE
"""


def stale_bookings(spark: SparkSession, source, as_of: datetime.datetime = DEFAULT_AS_OF,
                   minutes: int = HOLD_MINUTES) -> DataFrame:
    """Pending bookings an expiry sweep at ``as_of`` would cancel."""
    t = load_tables(spark, source)
    b = t["bookings"].where(is_stale(as_of, minutes))
    return b.select("booking_id", "user_id", "created_at").dropDuplicates(["booking_id"])
