"""Batch jobs that change tables: expiry sweep, confirmation repair, top-ups, snapshots.

Parquet tables are not updated in place. Each job writes the changed table as a new
version folder (with a completion marker written last) and returns its summary read
back from what was written, so the result reflects the stored data.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.functions import booking_status, round_half_up
from slotledger.operators.ids import assign_ids
from slotledger.plans.lookups import DEFAULT_AS_OF, HOLD_MINUTES, expiry_cutoff
from slotledger.session import new_run_dir
from slotledger.sources.schema import SCHEMAS, TABLE_NAMES
from slotledger.sources.snapshot import read_version, row_counts, write_version
from slotledger.sources.tables import load_tables

BOOKING_COLUMNS = SCHEMAS["bookings"].names


EXPIRE_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
c AS (SELECT booking_id, created_at,
        CASE WHEN lower(trim(status)) IN ('pending', 'confirmed', 'cancelled')
             THEN lower(trim(status)) END AS status FROM b)
SELECT booking_id,
  CASE WHEN status = 'pending'
        AND created_at < TIMESTAMPTZ '2026-06-30 18:00:00+00' - INTERVAL 10 MINUTE
       THEN 'cancelled' ELSE status END AS status,
  COALESCE(status = 'pending'
        AND created_at < TIMESTAMPTZ '2026-06-30 18:00:00+00' - INTERVAL 10 MINUTE, false) AS expired
FROM c
"""


def expire_bookings(spark: SparkSession, source, as_of: datetime.datetime = DEFAULT_AS_OF,
                    minutes: int = HOLD_MINUTES, out_root: str | None = None) -> DataFrame:
    """Cancel pending bookings created more than ``minutes`` before ``as_of``.

    Payments are not consulted. Writes the new bookings snapshot (canonical statuses,
    plus an ``expired`` audit column) and returns ``booking_id, status, expired``.
    """
    t = load_tables(spark, source)
    b = t.once("bookings")
    status = booking_status("status")
    expired = ((status == "pending") & (F.col("created_at") < expiry_cutoff(as_of, minutes)))
    expired = F.coalesce(expired, F.lit(False))
    new = b.withColumn("expired", expired).withColumn(
        "status", F.when(F.col("expired"), F.lit("cancelled")).otherwise(status))
    folder = write_version(spark, {"bookings": new.select(*BOOKING_COLUMNS, "expired")},
                           new_run_dir(spark, "expire_bookings", out_root))
    written = spark.read.parquet(f"{folder}/bookings.parquet")
    return written.select("booking_id", "status", "expired")


CONFIRM_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id,
             CASE WHEN lower(trim(status)) IN ('pending', 'confirmed', 'cancelled')
                  THEN lower(trim(status)) END AS status FROM bookings),
p AS (SELECT DISTINCT booking_id FROM payments WHERE booking_id IS NOT NULL)
SELECT b.booking_id,
  CASE WHEN p.booking_id IS NOT NULL THEN 'confirmed' ELSE b.status END AS status,
  (p.booking_id IS NOT NULL AND b.status IS DISTINCT FROM 'confirmed') AS changed
FROM b LEFT JOIN p ON b.booking_id = p.booking_id
"""


def confirm_bookings(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Mark every booking with any payment attempt as confirmed.

    The payment's status and amount are not compared with the booking, and a cancelled
    booking is confirmed too. Writes the new bookings snapshot and returns
    ``booking_id, status, changed``.
    """
    t = load_tables(spark, source)
    b = t.once("bookings")
    paid_ids = (t["payments"].where(F.col("booking_id").isNotNull())
                 .select("booking_id").distinct().withColumn("_has_payment", F.lit(True)))
    old = booking_status("status")
    joined = b.join(paid_ids, "booking_id", "left")
    has = F.coalesce(F.col("_has_payment"), F.lit(False))
    new = (joined.withColumn("changed", has & ~F.coalesce(old == "confirmed", F.lit(False)))
                 .withColumn("status", F.when(has, F.lit("confirmed")).otherwise(old)))
    folder = write_version(spark, {"bookings": new.select(*BOOKING_COLUMNS, "changed")},
                           new_run_dir(spark, "confirm_bookings", out_root))
    written = spark.read.parquet(f"{folder}/bookings.parquet")
    return written.select("booking_id", "status", "changed")


TOP_UP_WALLETS_SQL = """
WITH t AS (SELECT DISTINCT * FROM topups WHERE user_id IS NOT NULL AND amount IS NOT NULL),
per_user AS (SELECT user_id, SUM(round(amount)) AS delta FROM t GROUP BY user_id)
SELECT w.wallet_id, w.user_id, CAST(w.amount + COALESCE(p.delta, 0) AS BIGINT) AS amount
FROM wallets w LEFT JOIN per_user p ON w.user_id = p.user_id
"""


def top_up_wallets(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Apply every top-up to its user's wallets and log one ledger credit per top-up.

    Each top-up moves a whole-unit balance by its amount rounded half away from zero;
    the ledger records the full amount. A top-up for a user without a wallet changes
    no balance. Writes new ``wallets`` and ``wallet_transactions`` versions (credits get
    ids after the current maximum) and returns ``wallet_id, user_id, amount``.
    """
    t = load_tables(spark, source)
    topups = t.once("topups").where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    deltas = topups.groupBy("user_id").agg(
        F.sum(round_half_up("amount", 0)).alias("_delta"))
    wallets = t["wallets"]
    new_wallets = (wallets.join(deltas, "user_id", "left")
                          .select("wallet_id", "user_id",
                                  (F.col("amount").cast("long") + F.coalesce(F.col("_delta"), F.lit(0)))
                                  .cast("long").alias("amount")))
    ledger = t["wallet_transactions"]
    base = ledger.agg(F.coalesce(F.max("txn_id"), F.lit(0)).alias("_base"))
    # Ids after the current maximum, in (created_at, topup_id) order.
    credits = assign_ids(topups.select("topup_id", "user_id", "amount", "created_at"),
                         ["created_at", "topup_id"], "txn_id", base)
    credits = credits.select("txn_id", "user_id", "amount", F.lit("credit").alias("type"),
                             F.lit("Wallet Top-up").alias("description"), "created_at")
    folder = write_version(spark, {
        "wallets": new_wallets,
        "wallet_transactions": ledger.unionByName(credits),
    }, new_run_dir(spark, "top_up_wallets", out_root))
    return spark.read.parquet(f"{folder}/wallets.parquet").select("wallet_id", "user_id", "amount")


def write_snapshot(spark: SparkSession, source, out_root: str | None = None,
                   once: bool = False) -> DataFrame:
    """Write all twelve tables, unchanged, as a new clustered version with a marker.

    With ``once`` repeated deliveries of bookings, payments and top-ups are written once,
    giving a clean snapshot that later reports can read without de-duplicating again.
    Returns rows written per table, counted from the written files.
    """
    t = load_tables(spark, source)
    frames = {name: (t.once(name) if once else t[name]) for name in TABLE_NAMES}
    folder = write_version(spark, frames,
                           new_run_dir(spark, "write_snapshot", out_root))
    for name in TABLE_NAMES:
        read_version(spark, folder, name)
    return row_counts(spark, folder, TABLE_NAMES)
