"""Sign-ups as a stream, registered with exactly-once effects.

Each micro-batch is screened like the batch registration, with every account accepted
by an earlier micro-batch counting as an earlier sign-up (for duplicate emails and
phones, and as a referrer). The batch writes its outcomes, accepted accounts, wallets,
referrals and bonus credits under its own batch folders and its outcomes last. A batch
replayed after a crash reads only accounts of the batches before it and completes what is
missing, so a restart neither loses nor repeats any effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.plans.signups import BONUS_DESCRIPTION, registration
from slotledger.session import checkpoint_dir
from slotledger.sources.schema import SCHEMAS
from slotledger.sources.tables import read_table
from slotledger.streaming.sinks import (
    batch_written,
    compact,
    read_batches,
    run_available,
    stream_folders,
    write_batch,
)
from slotledger.streaming.sources import read_stream

OUTCOME_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("referral_code", T.StringType()),
    T.StructField("wallet", T.BooleanType()),
    T.StructField("bonus", T.DecimalType(10, 2)),
])


def _prior_accounts(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    users = read_batches(spark, f"{folder}/users", SCHEMAS["users"], before=batch_id)
    return users.select("user_id", "email", "phone", "created_at", "referral_code")


def register_batch(spark: SparkSession, batch: DataFrame, roles: DataFrame, folder: str,
                   batch_id: int) -> None:
    """Register one micro-batch of sign-ups, once."""
    if batch_written(spark, f"{folder}/outcomes", batch_id):
        return
    checkpoint_dir(spark)
    users = batch.checkpoint()
    prior = _prior_accounts(spark, folder, batch_id)
    result = registration(users, roles, prior).checkpoint()
    full = users.join(result.select("user_id", "accepted", "wallet", "bonus",
                                    F.col("referral_code").alias("_stored")), "user_id")
    accepted = full.where("accepted")
    outputs = {
        "users": accepted.withColumn("referral_code", F.col("_stored")).select(*SCHEMAS["users"].names),
        "wallets": accepted.where("wallet").select(
            F.col("user_id").alias("wallet_user"), F.col("bonus").cast("int").alias("amount")),
        "referrals": accepted.where(F.col("bonus") > 0).select(
            F.col("referred_by").alias("referrer_id"), F.col("user_id").alias("referred_user_id"),
            F.lit(0).alias("reward_amount"), F.lit("pending").alias("status")),
        "ledger": accepted.where(F.col("bonus") > 0).select(
            "user_id", F.col("bonus").alias("amount"), F.lit("credit").alias("type"),
            F.lit(BONUS_DESCRIPTION).alias("description"), "created_at"),
        "rejected": result.where(~F.col("accepted")).select("user_id", "reason"),
    }
    for name, df in outputs.items():
        write_batch(df, f"{folder}/{name}", batch_id)
    # Written last: finished outcomes mark the whole batch as done.
    write_batch(result, f"{folder}/outcomes", batch_id)
    compact(spark, f"{folder}/users", SCHEMAS["users"], batch_id)


def run_signup_stream(signups: DataFrame, roles: DataFrame, folder: str, checkpoint: str):
    spark = signups.sparkSession
    writer = signups.writeStream.foreachBatch(
        lambda df, batch_id: register_batch(spark, df, roles, folder, batch_id))
    return run_available(writer, checkpoint)


def read_signup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/outcomes", OUTCOME_SCHEMA).drop("batch")


def stream_signups(spark: SparkSession, source, folder: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Register the sign-ups available now as a stream; return every outcome so far.

    Another call with the same ``folder`` goes on with what has arrived since.
    """
    out, checkpoint = stream_folders(spark, "stream_signups", folder)
    path = str(source)
    signups = read_stream(spark, path, "users", max_files_per_trigger)
    run_signup_stream(signups, read_table(spark, path, "roles"), out, checkpoint)
    return read_signup_outcomes(spark, out)
