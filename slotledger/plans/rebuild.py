"""The whole business rebuilt from its raw exports, starting empty.

Each stage works on whole tables and on what the stages before it left:

1. Sign-ups are registered; only accepted accounts exist from here on, with wallets that
   hold 0 or the sign-up bonus.
2. Bookings arrive as pending requests and are validated, priced and placed.
3. Top-ups and payments are settled against those wallets, which confirms bookings and
   rewards referrers.
4. Bookings still pending some minutes before ``as_of`` are cancelled.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.plans.intake import place_requests
from slotledger.plans.lookups import DEFAULT_AS_OF, HOLD_MINUTES, expiry_cutoff
from slotledger.plans.referrals import with_rewards
from slotledger.plans.settlement import settled_tables
from slotledger.plans.signups import registered_tables
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.schema import SCHEMAS
from slotledger.sources.snapshot import write_version
from slotledger.sources.tables import load_tables


def rebuilt_tables(t, as_of: datetime.datetime = DEFAULT_AS_OF, minutes: int = HOLD_MINUTES) -> dict[str, DataFrame]:
    """All tables of the rebuilt business, with the rejected rows and the outcome of each booking."""
    checkpoint_dir(t.spark)
    signed = registered_tables(t["users"], t["roles"])
    users = signed["users"].checkpoint()
    requests = t.once("bookings").drop("final_price").withColumn("status", F.lit("pending"))
    placed = place_requests(requests, users, t["slots"], t["pricing_rules"], t["offers"]).checkpoint()
    stored = placed.where("accepted").select(*SCHEMAS["bookings"].names)
    opened = t.replace(users=users, bookings=stored, wallets=signed["wallets"],
                       wallet_transactions=signed["wallet_transactions"])
    settled = settled_tables(opened)
    overdue = (F.col("status") == "pending") & (F.col("created_at") < expiry_cutoff(as_of, minutes))
    bookings = settled["bookings"].withColumn("status", F.when(overdue, "cancelled").otherwise(F.col("status"))).checkpoint()
    left = bookings.select("booking_id", "final_price", "offer_id", "status")
    outcomes = placed.select("booking_id", "accepted", "reason").join(left, "booking_id", "left")
    return {
        "users": users, "wallets": settled["wallets"], "bookings": bookings, "payments": settled["payments"],
        "referrals": with_rewards(signed["referrals"], settled["payment_outcomes"]),
        "wallet_transactions": settled["wallet_transactions"], "booking_outcomes": outcomes,
        "rejected_signups": signed["rejected_signups"], "rejected_payments": settled["rejected_payments"],
        "rejected_bookings": placed.where(~F.col("accepted")).select("booking_id", "reason"),
    }


def rebuild_business(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Rebuild accounts, bookings, payments and ledger from the raw exports as one new version.

    Returns ``booking_id, accepted, reason, final_price, offer_id, status`` for every booking
    request; the last three are NULL for rejected ones.
    """
    folder = write_version(spark, rebuilt_tables(load_tables(spark, source)), new_run_dir(spark, "rebuild_business", out_root))
    return spark.read.parquet(f"{folder}/booking_outcomes.parquet").select(
        "booking_id", "accepted", "reason", "final_price", "offer_id", "status")
