"""Replay pipelines against plain-Python models that apply one row at a time."""

import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from serial_models import referral_code, register_serial, settle_serial
from support import data_dir, make_tables

from slotledger.plans import intake, settlement, signups


def _frame(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registration_matches_serial_model(spark, folder, tmp_path):
    path = data_dir(folder)
    got = {r.user_id: (r.accepted, r.reason, r.referral_code, r.wallet, float(r.bonus))
           for r in signups.register_users(spark, path, out_root=str(tmp_path)).collect()}
    assert got == register_serial(_frame(path, "users"), _frame(path, "roles"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settlement_matches_serial_model(spark, folder, tmp_path):
    path = data_dir(folder)
    got = {r.payment_id: (r.accepted, r.reason, r.rewarded_user)
           for r in settlement.settle_payments(spark, path, out_root=str(tmp_path)).collect()}
    want = settle_serial(*[_frame(path, n) for n in
                           ("payments", "topups", "bookings", "users", "wallets")])
    assert got == want


def test_phones_collide_ignoring_case(spark, tmp_path):
    users = [(1, "Ann", "ext-1a", "x", "a@x", 2, None, None, T0), (2, "Bo", "EXT-1A", "x", "b@x", 2, None, None, T0)]
    t = make_tables(spark, users=users, roles=[(2, "user")])
    got = {r.user_id: r.reason for r in signups.register_users(spark, t, out_root=str(tmp_path)).collect()}
    assert got == {1: None, 2: "duplicate_phone"}


def test_long_referral_chains_are_decided_in_few_steps(spark, monkeypatch):
    """Each account refers the next; one reuses a phone, so it and all after it fall, in a second round."""
    users = [(i, "Ann", "1" if i in (1, 700) else None, "x", f"{i}@x", 2, i - 1 if i > 1 else None, None, _at(i)) for i in range(1, 1001)]
    t = make_tables(spark, users=users, roles=[(2, "user")])
    steps, doubled = [], signups._doubled
    monkeypatch.setattr(signups, "_doubled", lambda links: steps.append(1) or doubled(links))
    got = {r.user_id: r.reason for r in signups.screen_signups(t["users"], t["roles"]).collect()}
    assert got == {i: None if i < 700 else "duplicate_phone" if i == 700 else "unknown_referrer" for i in range(1, 1001)}
    assert len(steps) <= 2 * 10


def test_referral_code_rules(spark):
    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    users = [(1, "Ada King Noel", None, "x", "a@x", 2, None, None, t0),
             (2, "Jo", None, "x", "b@x", 2, None, None, t0),
             (3, None, None, "x", "c@x", 2, None, None, t0),
             (4, " lead space", None, "x", "d@x", 2, None, None, t0),
             (5, "Owner Person", None, "x", "e@x", 3, None, None, t0),
             (6, "Kept Code", None, "x", "f@x", 2, None, "myCode", t0)]
    t = make_tables(spark, users=users)
    got = {r.user_id: (r.referral_code, r.generated) for r in signups.referral_codes(spark, t).collect()}
    assert got == {1: ("ADANO1000", True), 2: ("JOJO1000", True), 3: (None, False),
                   4: ("SP1000", True), 5: (None, False), 6: ("myCode", False)}
    assert referral_code(" lead space", 2, None) == "SP1000"


T0 = datetime.datetime(2025, 6, 1, 10, 0, tzinfo=datetime.timezone.utc)


def _at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def test_wallet_guard_is_not_a_running_sum(spark):
    users = [(1, "Ann", None, "x", "a@x", 2, None, None, T0)]
    bookings = [(i, 1, i, datetime.date(2025, 7, 1), Decimal("10"), "pending", None, T0)
                for i in range(1, 5)]
    payments = [(10 + i, i, Decimal(a), "paid", "WALLET", _at(i)) for i, a in
                [(1, "70"), (2, "50"), (3, "20"), (4, "10")]]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments,
                    wallets=[(1, 1, 100)])
    out, folded, _ = settlement.settle(t)
    got = {r.payment_id: (r.accepted, r.reason) for r in out.collect()}
    assert got == {11: (True, None), 12: (False, "insufficient_balance"),
                   13: (True, None), 14: (True, None)}
    closing = [r.balance for r in folded.where("kind = 'closing'").collect()]
    assert closing == [0]


def test_rewards_fund_the_referrer_in_time_order(spark):
    # A refers B, B refers C; all start at 0. C pays by card, then B and A pay 100 by wallet.
    users = [(1, "A", None, "x", "a@x", 2, None, None, T0),
             (2, "B", None, "x", "b@x", 2, 1, None, T0),
             (3, "C", None, "x", "c@x", 2, 2, None, T0)]
    bookings = [(b, u, b, datetime.date(2025, 7, 1), Decimal("100"), "pending", None, T0)
                for b, u in [(1, 3), (2, 2), (3, 1)]]
    wallets = [(1, 1, 0), (2, 2, 0), (3, 3, 0)]

    def run(order):
        payments = [(pid, b, Decimal("100"), "paid", method, _at(k))
                    for k, (pid, b, method) in enumerate(order)]
        t = make_tables(spark, users=users, bookings=bookings, payments=payments, wallets=wallets)
        return {r.payment_id: r.accepted for r in settlement.settle(t)[0].collect()}

    assert run([(1, 1, "CARD"), (2, 2, "WALLET"), (3, 3, "WALLET")]) == {1: True, 2: True, 3: True}
    assert run([(3, 3, "WALLET"), (2, 2, "WALLET"), (1, 1, "CARD")]) == {3: False, 2: False, 1: True}


def test_repeat_payment_on_first_booking_rewards_again(spark):
    users = [(1, "A", None, "x", "a@x", 2, None, None, T0),
             (2, "B", None, "x", "b@x", 2, 1, None, T0)]
    bookings = [(1, 2, 1, datetime.date(2025, 7, 1), Decimal("100"), "pending", None, T0),
                (2, 2, 2, datetime.date(2025, 7, 2), Decimal("100"), "pending", None, T0)]
    payments = [(1, 1, Decimal("5"), "paid", "CARD", _at(1)),
                (2, 1, Decimal("5"), "failed", "CARD", _at(2)),
                (3, 2, Decimal("5"), "paid", "CARD", _at(3)),
                (4, 1, Decimal("5"), "paid", "CARD", _at(4))]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments)
    got = {r.payment_id: r.rewarded_user for r in settlement.settle(t)[0].collect()}
    assert got == {1: 1, 2: 1, 3: None, 4: None}


def test_reward_once_pays_only_for_the_first_confirmation(spark):
    users = [(1, "A", None, "x", "a@x", 2, None, None, T0),
             (2, "B", None, "x", "b@x", 2, 1, None, T0)]
    bookings = [(1, 2, 1, datetime.date(2025, 7, 1), Decimal("100"), "pending", None, T0)]
    payments = [(1, 1, Decimal("5"), "paid", "CARD", _at(1)),
                (2, 1, Decimal("5"), "paid", "CARD", _at(2))]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments)
    every = {r.payment_id: r.rewarded_user for r in settlement.settle(t)[0].collect()}
    once = {r.payment_id: r.rewarded_user for r in settlement.settle(t, once=True)[0].collect()}
    assert every == {1: 1, 2: 1}
    assert once == {1: 1, 2: None}


def test_codes_from_explicit_ids(spark):
    t = make_tables(spark, users=[(3, "Ada King Noel", None, "x", "a@x", 2, None, None, T0)])
    got = [r.referral_code for r in signups.referral_codes(spark, t, explicit_ids=True).collect()]
    assert got == ["ADANO3217"]


def test_cancelled_holder_blocks_unless_rebooking_is_allowed(spark, tmp_path):
    day = datetime.date(2025, 7, 1)
    users = [(1, "A", None, "x", "a@x", 2, None, None, T0)]
    slots = [(1, 1, 6 * 3600, 7 * 3600)]
    bookings = [(1, 1, 1, day, None, "cancelled", None, _at(1)),
                (2, 1, 1, day, None, "pending", None, _at(2)),
                (3, 1, 1, day, None, "pending", None, _at(3))]
    t = make_tables(spark, users=users, slots=slots, bookings=bookings,
                    venues=[(1, None, "V", None, None, T0)])
    strict = {r.booking_id: r.reason for r in
              intake.create_bookings(spark, t, out_root=str(tmp_path / "a")).collect()}
    rebook = {r.booking_id: r.reason for r in
              intake.create_bookings(spark, t, out_root=str(tmp_path / "b"), allow_rebook=True).collect()}
    assert strict == {1: None, 2: "duplicate_key", 3: "duplicate_key"}
    assert rebook == {1: None, 2: None, 3: "slot_reserved"}


def test_update_where_evaluates_the_condition_once(spark):
    from pyspark.sql import functions as F

    from slotledger.functions import update_where
    df = spark.createDataFrame([(1, "pending"), (2, "confirmed"), (3, None)], "id long, status string")
    out = update_where(df, F.col("status") == "pending", {"status": "cancelled", "id": F.col("id") * 10})
    assert sorted(out.collect()) == sorted([(10, "cancelled"), (2, "confirmed"), (3, None)])


def _fold_rows(folded):
    return sorted((tuple(r) for r in folded.select(
        "user_id", "id", "kind", "accepted", "rewarded_user", "balance", "has_wallet",
        "confirmed", "first_booking").collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_divided_between_partitions_equal_the_ordered_fold(spark, folder):
    from slotledger.sources.tables import load_tables
    t = load_tables(spark, data_dir(folder))
    _, ordered, _ = settlement.settle(t, partitions=1)
    _, divided, _ = settlement.settle(t, partitions=40)
    assert _fold_rows(divided) == _fold_rows(ordered)


@pytest.mark.parametrize("referrer", [None, 1, 2])
def test_divided_account_runs_low_then_loses_track_of_the_balance(spark, referrer):
    users = [(1, "Ann", None, "x", "a@x", 2, referrer, None, T0), (2, "Bo", None, "x", "b@x", 2, None, None, T0)]
    bookings = [(b, 1, b, datetime.date(2025, 7, 1), Decimal("1"), "pending", None, T0)
                for b in range(1, 13)]
    amounts = ["30", "30", "30.50", "20", "5", "60", "10", None, "99", "0.49", "1", "2"]
    payments = [(i + 1, i + 1, None if a is None else Decimal(a), "paid", "WALLET", _at(10 * i))
                for i, a in enumerate(amounts)]
    # A negative top-up and a top-up landing between payments.
    topups = [(1, 1, Decimal("-3.50"), _at(15)), (2, 1, Decimal("40.49"), _at(35))]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments, topups=topups,
                    wallets=[(1, 1, 20 if referrer == 1 else 100)])
    _, ordered, _ = settlement.settle(t, partitions=1)
    _, divided, _ = settlement.settle(t, partitions=7)
    assert _fold_rows(divided) == _fold_rows(ordered)
    refused = [r.id for r in ordered.where("kind = 'payment' AND NOT accepted").collect()]
    assert refused


def test_hot_account_that_keeps_running_low_folds_in_one_pass(spark, monkeypatch):
    """An account refused in every part: no part waits for the one before."""
    draw = np.random.default_rng(6)
    users = [(1, "Ann", None, "x", "a@x", 2, None, None, T0)]
    bookings = [(b, 1, b, datetime.date(2025, 7, 1), Decimal("1"), "pending", None, T0) for b in range(1, 601)]
    payments = [(b, b, Decimal(int(draw.integers(100, 90_000))) / 100, "paid", "WALLET" if b % 5 else "UPI", _at(b)) for b in range(1, 601)]
    topups = [(i, 1, Decimal(int(draw.integers(-500, 40_000))) / 100, _at(4 * i)) for i in range(1, 150)]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments, topups=topups, wallets=[(1, 1, 50)])
    passes, ready = [], settlement.foldable_pieces
    monkeypatch.setattr(settlement, "foldable_pieces", lambda *a: passes.append(1) or ready(*a))
    _, divided, _ = settlement.settle(t, partitions=12)
    assert len(passes) == 1
    _, ordered, _ = settlement.settle(t, partitions=1)
    assert _fold_rows(divided) == _fold_rows(ordered)
    by_part = [r.id // 60 for r in ordered.where("kind = 'payment' AND NOT accepted").collect()]
    assert len(set(by_part)) >= 10
