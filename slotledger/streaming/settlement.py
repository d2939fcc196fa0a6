"""Payments and top-ups as one stream, settled with exactly-once effects.

Each micro-batch is settled like the batch replay, starting from the account states
(balance and confirmed-booking progress) left by earlier micro-batches, so a late row
applies on arrival: events of an earlier micro-batch apply before those of later
ones, and within a micro-batch in ``(created_at, id)`` order with top-ups first on
equal times. Ids already settled by an earlier micro-batch are skipped, so repeated
deliveries count once even across batches. Every output of a micro-batch goes under its
batch folder, the outcomes last, and a replayed batch reads only what earlier batches
left, so a restart neither loses nor repeats a balance change or ledger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.operators.ids import assign_ids
from slotledger.plans.settlement import (
    LEDGER_COLUMNS,
    LEDGER_ORDER,
    PAYMENT,
    SETTLEMENT_COLUMNS,
    TOPUP,
    _opening_balances,
    accounts_at_start,
    closing_wallets,
    fold_all,
    ledger_entries,
    outcomes_of,
    settlement_events,
)
from slotledger.session import checkpoint_dir
from slotledger.sources.tables import read_table
from slotledger.streaming.sinks import (
    batch_written,
    compact,
    latest_per_key,
    read_batches,
    read_last_batch,
    run_available,
    stream_folders,
    write_batch,
)
from slotledger.streaming.sources import read_stream

OUTCOME_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("rewarded_user", T.LongType()),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("has_wallet", T.BooleanType()),
    T.StructField("opening", T.LongType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("first_booking", T.LongType()),
])

# Balances of wallets whose account had events, one row per wallet and batch.
WALLET_SCHEMA = T.StructType([
    T.StructField("wallet_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("topup_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

# The last ledger position given out, one row per batch.
POSITION_SCHEMA = T.StructType([T.StructField("position", T.LongType())])

SEEN_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), T.StructField("id", T.LongType())])


def money_events(payments: DataFrame, topups: DataFrame) -> DataFrame:
    """Payments and top-ups in one shape, tagged by ``kind``."""
    p = payments.select(F.lit(PAYMENT).alias("kind"), F.col("payment_id").alias("id"), "booking_id",
                        F.lit(None).cast("long").alias("user_id"), "amount", "status",
                        "payment_method", "created_at")
    t = topups.select(F.lit(TOPUP).alias("kind"), F.col("topup_id").alias("id"),
                      F.lit(None).cast("long").alias("booking_id"), "user_id", "amount",
                      F.lit(None).cast("string").alias("status"),
                      F.lit(None).cast("string").alias("payment_method"), "created_at")
    return p.unionByName(t)


def current_wallets(spark: SparkSession, wallets: DataFrame, folder: str, before: int | None = None) -> DataFrame:
    """Every wallet with its balance after the batches numbered below ``before`` (all by default)."""
    changed = latest_per_key(read_batches(spark, f"{folder}/wallets", WALLET_SCHEMA, before=before), ["wallet_id"])
    stored = wallets.select("wallet_id", "user_id", F.col("amount").cast("long").alias("amount"))
    return stored.join(changed, "wallet_id", "left_anti").unionByName(changed)


def settle_batch(spark: SparkSession, batch: DataFrame, dims: dict, folder: str,
                 batch_id: int) -> None:
    """Settle one micro-batch against the account states of earlier ones, once."""
    if batch_written(spark, f"{folder}/outcomes", batch_id):
        return
    checkpoint_dir(spark)
    seen = read_batches(spark, f"{folder}/seen", SEEN_SCHEMA, before=batch_id).drop("batch")
    fresh = batch.distinct().join(seen, ["kind", "id"], "left_anti").checkpoint()
    payments = fresh.where(F.col("kind") == PAYMENT).select(
        F.col("id").alias("payment_id"), "booking_id", "amount", "status", "payment_method",
        "created_at")
    topups = fresh.where(F.col("kind") == TOPUP).select(
        F.col("id").alias("topup_id"), "user_id", "amount", "created_at")
    states = latest_per_key(read_batches(spark, f"{folder}/accounts", ACCOUNT_SCHEMA, before=batch_id),
                            ["user_id"])
    from_wallets = _opening_balances(dims["wallets"]).join(states.select("user_id"), "user_id",
                                                           "left_anti")
    openings = states.unionByName(from_wallets)
    folded = fold_all(settlement_events(payments, topups, dims["bookings"]), accounts_at_start(dims["users"], openings))
    outcomes = outcomes_of(folded)
    accounts = folded.where(F.col("kind") == "closing").select(
        "user_id", F.coalesce(F.col("has_wallet"), F.lit(False)).alias("has_wallet"),
        F.col("balance").alias("opening"), "confirmed", "first_booking")
    confirmed = outcomes.where("accepted").select("booking_id").distinct()
    last = read_last_batch(spark, f"{folder}/last_position", POSITION_SCHEMA, before=batch_id)
    base = last.agg(F.coalesce(F.max("position"), F.lit(0)).alias("position")).first()[0]
    entries = ledger_entries(outcomes, topups, dims["users"])
    moved = current_wallets(spark, dims["wallets"], folder, batch_id).join(accounts.select("user_id"), "user_id", "left_semi")
    ledger = assign_ids(entries, LEDGER_ORDER, "position", base).select(*LEDGER_COLUMNS)
    position = ledger.agg(F.coalesce(F.max("position"), F.lit(base)).cast("long").alias("position"))
    write_batch(accounts, f"{folder}/accounts", batch_id)
    write_batch(closing_wallets(moved, folded, entries), f"{folder}/wallets", batch_id)
    write_batch(confirmed, f"{folder}/confirmed_bookings", batch_id)
    write_batch(ledger, f"{folder}/ledger", batch_id)
    write_batch(position, f"{folder}/last_position", batch_id)
    write_batch(fresh.select("kind", "id").distinct(), f"{folder}/seen", batch_id)
    # Written last: finished outcomes mark the whole batch as done.
    write_batch(outcomes.select(*SETTLEMENT_COLUMNS), f"{folder}/outcomes", batch_id)
    compact(spark, f"{folder}/accounts", ACCOUNT_SCHEMA, batch_id, keys=["user_id"])
    compact(spark, f"{folder}/wallets", WALLET_SCHEMA, batch_id, keys=["wallet_id"])
    compact(spark, f"{folder}/seen", SEEN_SCHEMA, batch_id)


def run_settlement_stream(events: DataFrame, dims: dict, folder: str, checkpoint: str):
    spark = events.sparkSession
    writer = events.writeStream.foreachBatch(
        lambda df, batch_id: settle_batch(spark, df, dims, folder, batch_id))
    return run_available(writer, checkpoint)


def read_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/outcomes", OUTCOME_SCHEMA).select(*SETTLEMENT_COLUMNS)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/ledger", LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def _settle_available(spark: SparkSession, path: str, folder: str | None,
                      max_files_per_trigger: int | None) -> str:
    """Settle what has arrived by now; returns the folder of the outputs."""
    out, checkpoint = stream_folders(spark, "stream_settlement", folder)
    events = money_events(read_stream(spark, path, "payments", max_files_per_trigger),
                          read_stream(spark, path, "topups", max_files_per_trigger))
    dims = {"bookings": read_table(spark, path, "bookings"), "users": read_table(spark, path, "users"),
            "wallets": read_table(spark, path, "wallets")}
    run_settlement_stream(events, dims, out, checkpoint)
    return out


def stream_settlement(spark: SparkSession, source, folder: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle the payments and top-ups available now as a stream; return every outcome so far.

    Another call with the same ``folder`` goes on with what has arrived since.
    """
    return read_settlement(spark, _settle_available(spark, str(source), folder, max_files_per_trigger))


def stream_ledger(spark: SparkSession, source, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle what is available now as ``stream_settlement`` does; return the ledger so far."""
    return read_ledger(spark, _settle_available(spark, str(source), folder, max_files_per_trigger))


def stream_wallet_balances(spark: SparkSession, source, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle what is available now as ``stream_settlement`` does; return the balance of every wallet.

    Each wallet of an account takes every change and carries its own balance from batch to batch.
    """
    out = _settle_available(spark, str(source), folder, max_files_per_trigger)
    return current_wallets(spark, read_table(spark, str(source), "wallets"), out)
