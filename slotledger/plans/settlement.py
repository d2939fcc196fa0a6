"""Payment settlement: wallet guard, confirmation, referral rewards, debits and ledger.

Payments and top-ups apply one at a time in ``(created_at, id)`` order, top-ups first
on equal times, starting from the stored wallet balances with every booking
unconfirmed:

* a payment naming no booking is rejected (``unknown_booking``);
* a WALLET payment above the payer's balance at that moment is rejected
  (``insufficient_balance``); a payer without a wallet, or a NULL balance or amount,
  passes. A rejected payment changes nothing;
* an accepted payment confirms its booking; if the payer (the booking's user) has a
  referrer and now exactly one confirmed booking, the referrer gains 100 (so another
  payment on that same booking rewards again); then a WALLET payment lowers the
  payer's balance;
* a top-up with a user and an amount raises that user's balance.

Each new balance is rounded to whole units half away from zero.

How it runs: the wallet guard is not a running sum (a rejected payment consumes
nothing, and every step rounds), so each account's events are folded in order, with
Arrow batches, on partitions that may end inside an account. Accounts interact only through rewards,
which flow from a payer to its referrer. The fold therefore runs in rounds: round one
assumes no rewards, each later round feeds the previous round's rewards in as timed
credits, and the rounds stop when the reward set repeats (at most the depth of the
referral forest plus one). Each round's rewards are checkpointed. A self-referral is
settled inside the payer's own fold, between the guard and the debit.
"""

from __future__ import annotations

import functools
import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.functions import booking_status, payment_method
from slotledger.operators import balances
from slotledger.operators.balances import SEVERAL, Ways, closing_state
from slotledger.operators.ids import assign_ids
from slotledger.operators.rounds import stored
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.snapshot import write_version
from slotledger.sources.tables import load_tables

REFERRAL_REWARD = 100
REWARD_DESCRIPTION = "Referral reward for referring "
DEBIT_DESCRIPTION = "Payment for Booking"
TOPUP_DESCRIPTION = "Wallet Top-up"

# Event kinds, in the order they apply at equal times.
TOPUP, PAYMENT, REWARD = "topup", "payment", "reward"
# A payment that names no known booking.
UNBOOKED = "unbooked"
# State after a piece of an account that goes on in the next partition.
CARRIED = "carried"
# Stands for a missing time, which comes before all others.
NO_TIME = -2**63

# What the fold hands on of each event, so that its results need no join with the events.
EVENT_FIELDS = [
    T.StructField("t", T.LongType()),
    T.StructField("cents", T.LongType()),
    T.StructField("has_amount", T.BooleanType()),
    T.StructField("booking_id", T.LongType()),
    T.StructField("is_wallet", T.BooleanType()),
]
FOLD_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("rewarded_user", T.LongType()),
    T.StructField("balance", T.LongType()),
    T.StructField("has_wallet", T.BooleanType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("first_booking", T.LongType()),
    *EVENT_FIELDS,
])

# The per-account fold runs in Python workers; shipping this module by value lets
# executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(balances)


def _units(cents: int) -> int:
    """Whole units from cents, rounding half away from zero."""
    return (abs(cents) + 50) // 100 * (1 if cents >= 0 else -1)


class _Account:
    """Running state of one account: balance and confirmed-booking progress.

    ``confirmed`` counts distinct confirmed bookings up to 2 (only "exactly one"
    matters), and ``first_booking`` is the first one confirmed, kept while it is the only one.
    """
    __slots__ = ("user", "unit", "has_wallet", "balance", "first_booking", "confirmed")

    def __init__(self, user, unit, has_wallet, has_opening, opening, confirmed, first_booking):
        self.user = user
        self.unit = unit
        self.has_wallet = has_wallet
        self.balance = int(opening) if has_wallet and has_opening else None
        self.confirmed = int(confirmed)
        self.first_booking = int(first_booking) if self.confirmed else None


def fold_sorted(batches, once: bool = False, pieces: dict | None = None, last: dict | None = None):
    """Fold account events that arrive sorted by account and time.

    ``pieces`` lists the pieces of accounts that are divided between partitions, by account
    and ``part``, with the state they open in, or None for those that don't fold now.
    ``last`` names each such account's last part; earlier ones end in a ``CARRIED`` row with
    the part as id.

    With ``once`` a referrer is rewarded only by the payment that confirms the payer's
    first booking, not by further payments on that booking.

    Consumes Arrow batches as an iterator, keeping only the current account's state
    (balance and confirmed-booking count), so memory does not grow with an account's
    history. Emits one row per event and a closing balance row per account.
    """
    acct, opening_state = None, ()
    pieces, last = pieces or {}, last or {}

    def closed(a):
        part = a.unit[1]
        goes_on = last.get(a.user, part) != part
        if not pieces.get(a.unit, True):
            return []
        return [{"user_id": a.user, "id": part if goes_on else None, "kind": CARRIED if goes_on else "closing",
                 "balance": a.balance, "has_wallet": a.has_wallet, "confirmed": a.confirmed,
                 "first_booking": a.first_booking if a.confirmed == 1 else None}]

    for batch in batches:
        values = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        events = zip(*(values[name].tolist() for name in (
            "user_id", "part", "kind", "cents", "has_amount", "booking_id", "is_wallet", "referrer", "has_referrer")))
        places, accepted, rewarded, balance_after, ends = [], [], [], [], []
        for n, (user, part, kind, cents, has_amount, booking, pays_wallet, referrer, has_referrer) in enumerate(events):
            if acct is None or acct.user != user or acct.unit[1] != part:
                if acct is not None:
                    ends += closed(acct)
                unit = (user, part)
                acct = _Account(user, unit, *(values[name][n].item() for name in (
                    "has_wallet", "has_opening", "opening", "confirmed", "first_booking")))
                opening_state = pieces.get(unit, ())
                if opening_state:
                    acct.balance, acct.confirmed, acct.first_booking = opening_state
            if opening_state is None:
                continue
            balance, passes, reward = acct.balance, True, None
            if kind == TOPUP:
                if balance is not None and has_amount:
                    balance = _units(balance * 100 + cents)
            elif kind == REWARD:
                if balance is not None:
                    balance += REFERRAL_REWARD
            elif pays_wallet and balance is not None and has_amount and cents > balance * 100:
                passes = False
            else:
                first_now = acct.confirmed == 0
                if first_now:
                    acct.first_booking, acct.confirmed = booking, 1
                elif acct.confirmed == 1 and booking != acct.first_booking:
                    acct.confirmed = 2
                if has_referrer and acct.confirmed == 1 and (first_now or not once):
                    reward = referrer
                    if reward == user and balance is not None:
                        balance += REFERRAL_REWARD
                if pays_wallet and balance is not None:
                    balance = _units(balance * 100 - cents) if has_amount else None
            acct.balance = balance
            places.append(n)
            accepted.append(passes)
            rewarded.append(reward)
            balance_after.append(balance)
        if places:
            rows = batch if len(places) == batch.num_rows else batch.take(pa.array(places))
            reasons = [None if passes else "insufficient_balance" for passes in accepted]
            yield _folded({name: rows[name] for name in ("user_id", "id", "kind", *(f.name for f in EVENT_FIELDS))}
                          | {"accepted": accepted, "reason": reasons, "rewarded_user": rewarded,
                             "balance": balance_after}, len(places))
        if ends:
            yield _closings(ends)
    if acct is not None and (ends := closed(acct)):
        yield _closings(ends)


_ARROW_TYPES = {"long": pa.int64(), "integer": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}


def _folded(columns: dict, rows: int) -> pa.RecordBatch:
    """Rows of ``FOLD_SCHEMA``; columns that are not given are NULL."""
    arrays = []
    for field in FOLD_SCHEMA.fields:
        kind, values = _ARROW_TYPES[field.dataType.typeName()], columns.get(field.name)
        if values is None:
            arrays.append(pa.nulls(rows, kind))
        else:
            arrays.append(values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind))
    return pa.RecordBatch.from_arrays(arrays, FOLD_SCHEMA.names)


def _closings(rows: list[dict]) -> pa.RecordBatch:
    return _folded({name: [row[name] for row in rows] for name in rows[0]}, len(rows))


def _opening_balances(wallets: DataFrame) -> DataFrame:
    """Balance of record per account: its lowest-id wallet."""
    w = wallets.where(F.col("user_id").isNotNull())
    first = w.groupBy("user_id").agg(F.min(F.struct("wallet_id", "amount")).alias("_w"))
    return first.select("user_id", F.lit(True).alias("has_wallet"),
                        F.col("_w.amount").cast("long").alias("opening"),
                        F.lit(0).alias("confirmed"), F.lit(None).cast("long").alias("first_booking"))


def accounts_at_start(users: DataFrame, openings: DataFrame) -> DataFrame:
    """What the fold knows of each account before its first event: ``openings`` and the referrer."""
    return users.select("user_id", F.col("referred_by").alias("referrer")).join(openings, "user_id", "full")


def _cents(amount="amount") -> list:
    return [F.coalesce((F.col(amount) * 100).cast("long"), F.lit(0)).alias("cents"),
            F.col(amount).isNotNull().alias("has_amount")]


def settlement_events(payments: DataFrame, topups: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments and top-ups as events of the paying account, each once.

    Payments that no account's state decides have no ``user_id``: those naming no booking (kind
    ``UNBOOKED``, rejected) and those on bookings without a user (accepted: no wallet, no referrer).
    """
    p = payments.select(
        "booking_id", "payment_id", *_cents(), F.coalesce(F.unix_micros("created_at"), F.lit(NO_TIME)).alias("t"),
        F.coalesce(payment_method("payment_method") == "WALLET", F.lit(False)).alias("is_wallet"))
    # Copies of a payment name the same booking, so one shuffle serves to drop them and to find the payer.
    owners = (bookings.select("booking_id", "user_id").repartition("booking_id").distinct()
                      .withColumn("_known", F.lit(True)))
    named = p.where(F.col("booking_id").isNotNull()).repartition("booking_id").distinct().join(owners, "booking_id", "left")
    unnamed = (p.where(F.col("booking_id").isNull()).distinct()
                .withColumns({"user_id": F.lit(None).cast("long"), "_known": F.lit(None).cast("boolean")}))
    pay_events = named.unionByName(unnamed).select(
        "user_id", "t", F.lit(1).alias("rank"), F.col("payment_id").alias("id"),
        F.when(F.col("_known"), F.lit(PAYMENT)).otherwise(F.lit(UNBOOKED)).alias("kind"), "cents", "has_amount",
        F.coalesce("booking_id", F.lit(0)).alias("booking_id"), "is_wallet")
    top_events = (topups.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
                  .select("user_id", F.coalesce(F.unix_micros("created_at"), F.lit(NO_TIME)).alias("t"),
                          F.lit(0).alias("rank"), F.col("topup_id").alias("id"), F.lit(TOPUP).alias("kind"),
                          *_cents(), F.lit(0).cast("long").alias("booking_id"), F.lit(False).alias("is_wallet")))
    return pay_events.unionByName(top_events)


def _decided(events: DataFrame) -> DataFrame:
    """The payments without a paying account, as the fold would return them."""
    known = F.col("kind") == PAYMENT
    values = {"kind": F.lit(PAYMENT), "accepted": known, "reason": F.when(~known, F.lit("unknown_booking"))}
    return events.where(F.col("user_id").isNull()).select(
        *[values.get(f.name, F.col(f.name) if f.name == "id" or f in EVENT_FIELDS else F.lit(None))
          .cast(f.dataType).alias(f.name) for f in FOLD_SCHEMA.fields])


# ---------------------------------------------------------------------------
# Folding in order, on every partition at once

# The order in which events apply; accounts follow one another.
EVENT_ORDER = ("user_id", "t", "rank", "id")
# Events that one task folds at most, and at least while some of the cluster's cores have no task.
MOST_EVENTS, LEAST_EVENTS = 200_000, 5_000

SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("delta", T.LongType()),
    T.StructField("need", T.LongType()),
    T.StructField("nullifies", T.BooleanType()),
    T.StructField("first_paid_booking", T.LongType()),
    T.StructField("other_booking", T.BooleanType()),
    T.StructField("refers_itself", T.BooleanType()),
    T.StructField("balance", T.LongType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("first_booking", T.LongType()),
    T.StructField("ways", T.BinaryType()),
])


def summarize_sorted(batches):
    """Summarise what each (account, part) makes of the balance it opens with.

    ``ways`` is the table of ``operators.balances``, which covers all balances at which an
    account runs low. The other columns assume that every wallet payment is accepted.

    ``delta`` is the whole-unit balance change, and ``need`` the smallest opening
    balance for which that assumption holds: every wallet payment is covered, and no
    step takes the balance below zero before rounding (so each step's rounding does not
    depend on the balance). A wallet payment with no amount makes the balance unknown
    (NULL) from there on, after which nothing constrains the part. The last three
    columns are the account's state before its first event.
    """
    cur = None
    for pdf in batches:
        users, parts = pdf["user_id"].to_numpy(), pdf["part"].to_numpy()
        kinds, cents = pdf["kind"].to_numpy(), pdf["cents"].to_numpy()
        has_amount, wallet = pdf["has_amount"].to_numpy(), pdf["is_wallet"].to_numpy()
        bookings = pdf["booking_id"].to_numpy()
        itself = pdf["has_referrer"].to_numpy() & (pdf["referrer"].to_numpy() == users)
        out = []
        for n in range(len(users)):
            unit = (int(users[n]), int(parts[n]))
            if cur is None or cur["unit"] != unit:
                if cur is not None:
                    out.append(_packed(cur))
                row = pdf.iloc[n]
                start = _Account(unit[0], unit, bool(row["has_wallet"]), bool(row["has_opening"]),
                                 row["opening"], row["confirmed"], row["first_booking"])
                cur = {"unit": unit, "user_id": unit[0], "part": unit[1], "delta": 0, "need": None,
                       "nullifies": False, "first_paid_booking": None, "other_booking": False,
                       "refers_itself": False, "balance": start.balance, "confirmed": start.confirmed,
                       "first_booking": start.first_booking, "ways": Ways()}
            kind = kinds[n]
            if kind == PAYMENT:
                booking = int(bookings[n])
                cur["refers_itself"] |= bool(itself[n])
                if cur["first_paid_booking"] is None:
                    cur["first_paid_booking"] = booking
                elif booking != cur["first_paid_booking"]:
                    cur["other_booking"] = True
            if cur["nullifies"]:
                if kind == PAYMENT:
                    cur["ways"].pay(booking, None)
                continue
            if kind == PAYMENT:
                cur["ways"].pay(booking, int(cents[n]) if wallet[n] and has_amount[n] else None)
            elif kind == REWARD or has_amount[n]:
                cur["ways"].credit(REFERRAL_REWARD * 100 if kind == REWARD else int(cents[n]))
            if kind == REWARD:
                cur["delta"] += REFERRAL_REWARD
            elif kind == TOPUP or wallet[n]:
                if not has_amount[n]:
                    cur["nullifies"] = kind == PAYMENT
                    continue
                change = int(cents[n]) if kind == TOPUP else -int(cents[n])
                bound = -(change // 100) - cur["delta"]
                cur["need"] = bound if cur["need"] is None else max(cur["need"], bound)
                cur["delta"] += (change + 50) // 100
        if out:
            yield _summary_frame(out)
    if cur is not None:
        yield _summary_frame([_packed(cur)])


def _packed(summary: dict) -> dict:
    return summary | {"ways": summary["ways"].packed()}


def _summary_frame(rows) -> pd.DataFrame:
    types = {"long": "Int64", "integer": "Int32", "boolean": "boolean", "binary": "object"}
    return pd.DataFrame({f.name: pd.array([r[f.name] for r in rows], dtype=types[f.dataType.typeName()])
                         for f in SUMMARY_SCHEMA.fields})


def state_after(piece: dict, state: tuple) -> tuple | None:
    """The state after a piece that opens in ``state``, from its summary; None if only folding it tells.

    A state is a balance (None: unknown), how many bookings are confirmed, and the first.
    """
    balance, confirmed, booking = state
    if balance is not None and piece["refers_itself"] and confirmed < SEVERAL:
        return None
    if balance is None or piece["need"] is None or balance >= piece["need"]:
        paid = piece["first_paid_booking"]
        found = 0 if paid is None else SEVERAL if piece["other_booking"] else 1
        closing = None if balance is None or piece["nullifies"] else balance + piece["delta"]
    else:
        way = closing_state(piece["ways"], balance)
        if way is None:
            return None
        closing, found, paid = way
        closing = None if piece["nullifies"] else closing
    if confirmed == 0 or found == 0:
        return (closing, found, paid) if confirmed == 0 else (closing, confirmed, booking)
    return closing, SEVERAL if SEVERAL in (confirmed, found) or paid != booking else 1, booking


def foldable_pieces(waiting: list[dict], states: dict) -> dict:
    """The pieces of divided accounts that can fold now: ``(user, part)`` to opening state.

    ``waiting`` holds summaries in order, ``states`` the state in which each account's next
    piece opens. The summaries give the state after a piece, also of one that refuses
    payments, so that all pieces of an account usually fold at the same time. A piece that
    opens with a balance too high for its table and too low to cover it is folded before
    the next one opens, as is one in which an account may reward itself.
    """
    ready, held = {}, set()
    for piece in waiting:
        user = piece["user_id"]
        if user not in held:
            ready[user, piece["part"]] = states[user]
            after = state_after(piece, states[user])
            if after is None:
                held.add(user)
            else:
                states[user] = after
    return ready


def _with_openings(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events with the account's state at the start, in the flat, NULL-free form the fold reads."""
    e = events.join(accounts, "user_id", "left")
    return e.select(
        "user_id", "t", "rank", "id", "kind", "cents", "has_amount", "booking_id", "is_wallet",
        F.coalesce(F.col("referrer"), F.lit(0)).alias("referrer"),
        F.col("referrer").isNotNull().alias("has_referrer"),
        F.coalesce(F.col("has_wallet"), F.lit(False)).alias("has_wallet"),
        F.coalesce(F.col("opening"), F.lit(0)).alias("opening"),
        F.col("opening").isNotNull().alias("has_opening"),
        F.coalesce(F.col("confirmed"), F.lit(0)).alias("confirmed"),
        F.coalesce(F.col("first_booking"), F.lit(0)).alias("first_booking"))


def _pieces_for(events: DataFrame) -> int:
    """Into how many pieces to cut ``events``, so that one account's many events keep all cores busy."""
    count = events.count()
    return max(1, -(-count // MOST_EVENTS), min(events.sparkSession.sparkContext.defaultParallelism, count // LEAST_EVENTS))


def _fold(events: DataFrame, once: bool, partitions: int) -> DataFrame:
    """Fold every account; returns checkpointed rows of ``FOLD_SCHEMA``.

    Events are sorted over all partitions, whose ends may fall inside an account, so an
    account of any size is spread like all others. At most one account for each end is
    divided; only the summaries and states of its pieces, a few rows for each partition,
    pass through the driver.
    """
    laid = (events.repartitionByRange(partitions, *EVENT_ORDER).sortWithinPartitions(*EVENT_ORDER)
                  .withColumn("part", F.spark_partition_id()).checkpoint())
    ends = laid.groupBy("part").agg(F.array_distinct(F.array(F.min("user_id"), F.max("user_id"))).alias("ends"))
    divided = [r["user_id"] for r in ends.select(F.explode("ends").alias("user_id")).groupBy("user_id").count()
                                         .where("count > 1").collect()]
    waiting, states, last = [], {}, {}
    if divided:
        rows = laid.where(F.col("user_id").isin(divided)).mapInPandas(summarize_sorted, SUMMARY_SCHEMA).collect()
        waiting = sorted((r.asDict() for r in rows), key=lambda r: (r["user_id"], r["part"]))
    for piece in waiting:
        states.setdefault(piece["user_id"], (piece["balance"], piece["confirmed"], piece["first_booking"]))
        last[piece["user_id"]] = piece["part"]
    folded, left, pieces = [], laid, [(p["user_id"], p["part"]) for p in waiting]
    while True:
        ready = foldable_pieces(waiting, states)
        fold = functools.partial(fold_sorted, once=once, pieces={p: ready.get(p) for p in pieces}, last=last)
        done = left.mapInArrow(fold, FOLD_SCHEMA).checkpoint()
        folded.append(done.where(F.col("kind") != CARRIED))
        waiting = [p for p in waiting if (p["user_id"], p["part"]) not in ready]
        if not waiting:
            return functools.reduce(DataFrame.unionByName, folded)
        for r in done.where(F.col("kind") == CARRIED).orderBy("id").collect():
            states[r["user_id"]] = r["balance"], r["confirmed"], r["first_booking"]
        left = laid.where(F.col("user_id").isin(list({p["user_id"] for p in waiting}))
                          & F.col("part").isin(list({p["part"] for p in waiting})))


def _reward_events(folded: DataFrame) -> DataFrame:
    """Rewards paid to other accounts, as timed credit events of the referrer.

    ``payer`` records the account whose payment paid the reward.
    """
    paid = folded.where((F.col("kind") == PAYMENT) & F.col("rewarded_user").isNotNull()
                        & (F.col("rewarded_user") != F.col("user_id")))
    return paid.select(F.col("rewarded_user").alias("user_id"), "t", F.lit(1).alias("rank"), "id",
                       F.lit(REWARD).alias("kind"), F.lit(REFERRAL_REWARD * 100).cast("long").alias("cents"),
                       F.lit(True).alias("has_amount"), F.lit(0).cast("long").alias("booking_id"),
                       F.lit(False).alias("is_wallet"), F.col("user_id").alias("payer"))


def fold_all(events: DataFrame, accounts: DataFrame, once: bool = False,
             partitions: int | None = None) -> DataFrame:
    """Fold every account, repeating until the set of cross-account rewards is stable.

    Round one folds all accounts without rewards. Each later round refolds only the
    accounts whose incoming rewards changed, and only the rewards those accounts pay
    out can change in turn, so the work shrinks round by round. At the end each account
    keeps the rows of the last round that folded it. Payments without a paying account
    are returned with the rest. ``partitions`` is how many pieces
    the events are cut into (default: by their number).
    """
    spark = events.sparkSession
    checkpoint_dir(spark)
    accounts = accounts.checkpoint()
    base = _with_openings(events, accounts).checkpoint()
    decided = _decided(base)
    events = base.where(F.col("user_id").isNotNull())
    partitions = partitions or _pieces_for(events)
    refolded = _fold(events, once, partitions)
    folded, turns = [refolded.withColumn("_round", F.lit(0))], []
    rewards = _reward_events(refolded).checkpoint()
    applied = rewards.limit(0)
    while True:
        key = ["id", "user_id"]
        diff = (rewards.select(*key).exceptAll(applied.select(*key))
                       .unionByName(applied.select(*key).exceptAll(rewards.select(*key))))
        changed = stored(diff.select("user_id").distinct(), "settlement")
        if changed.isEmpty():
            break
        inputs = base.join(changed, "user_id", "left_semi").unionByName(
            _with_openings(rewards.join(changed, "user_id", "left_semi").drop("payer"), accounts))
        refolded = _fold(inputs, once, partitions)
        turns.append(changed.withColumn("_last", F.lit(len(folded))))
        folded.append(refolded.withColumn("_round", F.lit(len(folded))))
        applied = rewards
        payers = changed.select(F.col("user_id").alias("payer"))
        rewards = (rewards.join(payers, "payer", "left_anti")
                          .unionByName(_reward_events(refolded))).checkpoint()
    if not turns:
        return folded[0].drop("_round").unionByName(decided)
    last = functools.reduce(DataFrame.unionByName, turns).groupBy("user_id").agg(F.max("_last").alias("_last"))
    return (functools.reduce(DataFrame.unionByName, folded).join(last, "user_id", "left")
            .where(F.col("_round") == F.coalesce("_last", F.lit(0))).drop("_round", "_last").checkpoint().unionByName(decided))


def outcomes_of(folded: DataFrame) -> DataFrame:
    """One row per payment: ``SETTLEMENT_COLUMNS``, and what later steps need of the payment."""
    amount = F.when(F.col("has_amount"), (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)"))
    return folded.where(F.col("kind") == PAYMENT).select(
        F.col("id").alias("payment_id"), "accepted", "reason", "rewarded_user", F.col("user_id").alias("payer"),
        "booking_id", amount.alias("amount"), "is_wallet",
        F.when(F.col("t") != NO_TIME, F.timestamp_micros("t")).alias("created_at"))


def settle(t, once: bool = False, partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(outcomes, folded, events)`` for the tables in ``t``."""
    events = settlement_events(t["payments"], t.once("topups"), t["bookings"])
    accounts = accounts_at_start(t["users"], _opening_balances(t["wallets"]))
    folded = fold_all(events, accounts, once=once, partitions=partitions)
    return outcomes_of(folded), folded, events


SETTLEMENT_COLUMNS = ("payment_id", "accepted", "reason", "rewarded_user")

# The order in which ledger rows are appended: by event, a reward before its debit.
LEDGER_ORDER = ("created_at", "_rank", "_event", "_step")
LEDGER_ROW = "struct<user_id:bigint,amount:decimal(10,2),type:string,description:string,_step:int>"


def ledger_entries(outcomes: DataFrame, topups: DataFrame, users: DataFrame) -> DataFrame:
    """The ledger rows that settled events append, with the columns of ``LEDGER_ORDER``.

    A top-up with a user and an amount credits its user. An accepted payment first credits
    the referrer it rewards, then, if paid from the wallet, debits the payer (also when the
    booking names none).
    """
    names = users.select(F.col("user_id").alias("payer"), F.col("name").alias("_name"))
    paid = outcomes.where("accepted")
    rewards = paid.where(F.col("rewarded_user").isNotNull()).join(names, "payer", "left").select("*", F.struct(
        "rewarded_user", F.lit(REFERRAL_REWARD), F.lit("credit"),
        F.concat(F.lit(REWARD_DESCRIPTION), "_name"), F.lit(0)).cast(LEDGER_ROW).alias("_entry"))
    debits = paid.where("is_wallet").select("*", F.struct(
        "payer", "amount", F.lit("debit"), F.lit(DEBIT_DESCRIPTION), F.lit(1)).cast(LEDGER_ROW).alias("_entry"))
    from_payments = DataFrame.unionByName(*[rows.select(
        "payment_id", F.lit(None).cast("long").alias("topup_id"), "created_at", F.lit(1).alias("_rank"),
        F.col("payment_id").alias("_event"), "_entry.*") for rows in (rewards, debits)])
    credited = topups.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    from_topups = credited.select(
        F.lit(None).cast("long").alias("payment_id"), "topup_id", "created_at", F.lit(0).alias("_rank"),
        F.col("topup_id").alias("_event"), "user_id", F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.lit("credit").alias("type"), F.lit(TOPUP_DESCRIPTION).alias("description"),
        F.lit(0).alias("_step"))
    return from_payments.unionByName(from_topups)


LEDGER_COLUMNS = ("position", "user_id", "amount", "type", "description", "payment_id", "topup_id",
                  "created_at")


def settlement_ledger(spark: SparkSession, source) -> DataFrame:
    """Every ledger row that settling all payments and top-ups appends, numbered in order."""
    t = load_tables(spark, source)
    outcomes, _, _ = settle(t)
    entries = ledger_entries(outcomes, t.once("topups"), t["users"])
    return assign_ids(entries, LEDGER_ORDER, "position").select(*LEDGER_COLUMNS)


def replay_wallets(batches):
    """Closing balance per wallet from its ledger steps, sorted by wallet and order."""
    wallet = balance = None

    def closed(rows):
        return pd.DataFrame({"wallet_id": pd.array([r[0] for r in rows], dtype="Int64"),
                             "_replayed": pd.array([r[1] for r in rows], dtype="Int64")})

    for pdf in batches:
        rows = []
        for number, opening, cents in zip(pdf["wallet_id"], pdf["_opening"], pdf["_cents"]):
            if number != wallet:
                if wallet is not None:
                    rows.append((wallet, balance))
                wallet, balance = number, None if pd.isna(opening) else int(opening)
            if balance is not None:
                balance = None if pd.isna(cents) else _units(balance * 100 + int(cents))
        yield closed(rows)
    if wallet is not None:
        yield closed([(wallet, balance)])


def closing_wallets(wallets: DataFrame, folded: DataFrame, entries: DataFrame) -> DataFrame:
    """``wallet_id, user_id, amount`` after the last event.

    The first wallet of an account carries the balance that decided its payments. Any
    further wallet takes the same ledger steps from its own stored amount.
    """
    firsts = (wallets.where(F.col("user_id").isNotNull()).groupBy("user_id")
                     .agg(F.min("wallet_id").alias("_first")))
    closing = folded.where(F.col("kind") == "closing").select(
        "user_id", F.col("balance").alias("_closing"), F.lit(True).alias("_settled"))
    w = wallets.join(firsts, "user_id", "left").join(closing, "user_id", "left")
    further = w.where(F.col("_settled") & (F.col("wallet_id") != F.col("_first"))).select(
        "wallet_id", "user_id", F.col("amount").alias("_opening"))
    sign = F.when(F.col("type") == "debit", -1).otherwise(1)
    steps = further.join(entries.withColumn("_cents", (F.col("amount") * 100 * sign).cast("long")),
                         "user_id")
    replayed = (steps.repartition("wallet_id").sortWithinPartitions("wallet_id", *LEDGER_ORDER)
                     .select("wallet_id", "_opening", "_cents")
                     .mapInPandas(replay_wallets, "wallet_id long, _replayed long")
                     .withColumn("_moved", F.lit(True)))
    # A further wallet of an account without ledger rows keeps its amount.
    amount = (F.when(F.col("_settled") & (F.col("wallet_id") == F.col("_first")), F.col("_closing"))
               .when(F.col("_moved"), F.col("_replayed")).otherwise(F.col("amount")))
    return w.join(replayed, "wallet_id", "left").select("wallet_id", "user_id",
                                                        amount.cast("long").alias("amount"))


def wallet_closing_balances(spark: SparkSession, source) -> DataFrame:
    """Balance of every wallet after all payments, rewards and top-ups are settled."""
    t = load_tables(spark, source)
    outcomes, folded, _ = settle(t)
    entries = ledger_entries(outcomes, t.once("topups"), t["users"])
    return closing_wallets(t["wallets"], folded, entries)


def confirmed_statuses(bookings: DataFrame, settled: DataFrame) -> DataFrame:
    """Bookings with an accepted payment in ``settled`` as confirmed, and no others."""
    paid = (settled.where("accepted").select("booking_id").distinct()
                   .withColumn("_confirmed", F.lit(True)))
    status = (F.when(F.col("_confirmed"), F.lit("confirmed"))
               .when(booking_status("status") == "confirmed", F.lit("pending"))
               .otherwise(booking_status("status")))
    return bookings.join(paid, "booking_id", "left").withColumn("status", status).drop("_confirmed")


def settled_tables(t, once: bool = False) -> dict[str, DataFrame]:
    """All tables that settling the payments and top-ups of ``t`` changes or makes."""
    outcomes, folded, _ = settle(t, once)
    payments = t.once("payments").join(outcomes.select(*SETTLEMENT_COLUMNS), "payment_id").checkpoint()
    entries = ledger_entries(outcomes, t.once("topups"), t["users"])
    base = t["wallet_transactions"].agg(F.coalesce(F.max("txn_id"), F.lit(0)))
    appended = assign_ids(entries, LEDGER_ORDER, "txn_id", base)
    ledger = t["wallet_transactions"].unionByName(
        appended.select("txn_id", "user_id", "amount", "type", "description", "created_at"))
    wallets = closing_wallets(t["wallets"], folded, entries)
    return {
        "payment_outcomes": outcomes, "payments": payments,
        "bookings": confirmed_statuses(t.once("bookings"), outcomes),
        "wallets": wallets.withColumn("amount", F.col("amount").cast("int")),
        "wallet_transactions": ledger,
        "rejected_payments": outcomes.where(~F.col("accepted")).select("payment_id", "reason"),
    }


def settle_payments(spark: SparkSession, source, out_root: str | None = None,
                    once: bool = False) -> DataFrame:
    """Replay payments and top-ups against wallet balances and store every effect.

    Writes a new version with the payments and their accepted flag, booking statuses
    after confirmation, closing wallet balances, the ledger with reward credits, debits
    and top-up credits appended, and the rejected payments with their reason; returns
    ``payment_id, accepted, reason, rewarded_user`` read back from it.
    """
    t = load_tables(spark, source)
    tables = settled_tables(t, once)
    tables["payment_outcomes"] = tables["payment_outcomes"].select(*SETTLEMENT_COLUMNS)
    # Clustering reads a table twice: once for the bounds of its files.
    tables["bookings"] = tables["bookings"].checkpoint()
    folder = write_version(spark, tables, new_run_dir(spark, "settle_payments", out_root))
    return spark.read.parquet(f"{folder}/payment_outcomes.parquet").select(*SETTLEMENT_COLUMNS)
