"""Referrals from sign-up to reward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.functions import canon
from slotledger.operators.ids import assign_ids
from slotledger.plans.settlement import REFERRAL_REWARD, settle
from slotledger.plans.signups import REFERRAL_SCHEMA, registration
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.schema import REFERRAL_STATUSES
from slotledger.sources.snapshot import write_version
from slotledger.sources.tables import load_tables

CLOSED_SCHEMA = T.StructType([*REFERRAL_SCHEMA.fields, T.StructField("rewarded_at", T.TimestampType())])


def invalid_referrals(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Referrals that name an account without a row or have an unknown status."""
    accounts = users.select("user_id")
    unknown = [referrals.join(accounts, F.col(column) == F.col("user_id"), "left_anti")
               for column in ("referrer_id", "referred_user_id")]
    bad_status = referrals.where(~F.coalesce(F.col("status").isin(*REFERRAL_STATUSES), F.lit(False)))
    return unknown[0].unionByName(unknown[1]).unionByName(bad_status).distinct()


def with_rewards(referrals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``referrals`` (``referral_id, referrer_id, referred_user_id``) with what settled payments earned them.

    Each rewarded payment on a booking of the referred account adds 100. Adds
    ``reward_amount``, ``status`` and ``rewarded_at``.
    """
    earned = (outcomes.where(F.col("rewarded_user").isNotNull()).groupBy(F.col("payer").alias("referred_user_id"))
              .agg((F.count(F.lit(1)) * REFERRAL_REWARD).cast("int").alias("_earned"),
                   F.min("created_at").alias("rewarded_at")))
    reward = F.coalesce("_earned", F.lit(0))
    return referrals.join(earned, "referred_user_id", "left").select(
        "referral_id", "referrer_id", "referred_user_id", reward.alias("reward_amount"),
        F.when(reward > 0, "rewarded").otherwise("pending").alias("status"), "rewarded_at")


def due_referrals(t) -> DataFrame:
    """Every sign-up that got a bonus as a referral, numbered in sign-up order, with its rewards."""
    signed = (registration(t["users"], t["roles"]).where("bonus > 0").select("user_id")
              .join(t["users"].select("user_id", "referred_by", "created_at"), "user_id"))
    numbered = assign_ids(signed, ["created_at", "user_id"], "referral_id").select(
        "referral_id", F.col("referred_by").alias("referrer_id"), F.col("user_id").alias("referred_user_id"))
    outcomes, _, _ = settle(t)
    return with_rewards(numbered, outcomes).checkpoint()


def close_referrals(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Every referral with the rewards that payments of the referred account earned.

    Writes the referrals
    table, and beside it the rows that break its references or statuses; returns the table
    read back.
    """
    t = load_tables(spark, source)
    referrals = due_referrals(t)
    folder = write_version(spark, {"referrals": referrals,
                                   "invalid_referrals": invalid_referrals(referrals, t["users"])},
                           new_run_dir(spark, "close_referrals", out_root))
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{folder}/referrals.parquet")


def reconciled(stored: DataFrame, due: DataFrame) -> DataFrame:
    """``stored`` referrals and the missing ``due`` ones, each with the ``action`` it needs.

    A stored row matches a due one if both accounts are equal; of several such rows the one with
    the lowest id does. ``kept`` rows agree with it in reward and status (trimmed, ignoring case),
    ``corrected`` ones take its values, ``removed`` ones match nothing and show their own.
    ``added`` ones are numbered on from the highest stored id.
    """
    pair = ["referrer_id", "referred_user_id"]
    due = due.select(*pair, F.col("referral_id").alias("_order"), F.col("reward_amount").alias("_reward"),
                     F.col("status").alias("_status"))
    first = stored.groupBy(*pair).agg(F.min("referral_id").alias("referral_id"))
    matches = first.join(due, pair).select("referral_id", "_reward", "_status")
    agrees = F.col("reward_amount").eqNullSafe(F.col("_reward")) & canon("status").eqNullSafe(F.col("_status"))
    known = stored.join(matches, "referral_id", "left").select(
        "referral_id", *pair, F.coalesce("_reward", "reward_amount").alias("reward_amount"),
        F.coalesce("_status", "status").alias("status"),
        F.when(F.col("_status").isNull(), "removed").when(agrees, "kept").otherwise("corrected").alias("action"))
    missing = assign_ids(due.join(first, pair, "left_anti"), ["_order"], "referral_id",
                         stored.agg(F.max("referral_id")))
    return known.unionByName(missing.select("referral_id", *pair, F.col("_reward").alias("reward_amount"),
                                            F.col("_status").alias("status"), F.lit("added").alias("action")))


def reconcile_referrals(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Bring the stored referrals in line with sign-ups and payments.

    Writes the corrected table and, beside it, the rows removed from it. Returns one row for each
    stored or added referral with its ``action``; see ``reconciled``.
    """
    t = load_tables(spark, source)
    checkpoint_dir(spark)
    rows = reconciled(t["referrals"], due_referrals(t)).checkpoint()
    removed = F.col("action") == "removed"
    write_version(spark, {"referrals": rows.where(~removed).drop("action"),
                          "removed_referrals": rows.where(removed).drop("action")},
                  new_run_dir(spark, "reconcile_referrals", out_root))
    return rows
