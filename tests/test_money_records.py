"""Ledger, closing balances, sign-up wallets and referrals agree with each other."""

from collections import defaultdict

import pandas as pd
import pytest
from serial_models import register_serial, settle_serial
from support import data_dir

from slotledger.plans import referrals, settlement, signups
from slotledger.sources.tables import load_tables

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_explains_every_closing_balance(spark, folder):
    path = data_dir(folder)
    frames = {n: pd.read_parquet(f"{path}/{n}.parquet")
              for n in ("payments", "topups", "bookings", "users", "wallets")}
    outcomes = settle_serial(frames["payments"], frames["topups"], frames["bookings"],
                             frames["users"], frames["wallets"])
    rows = settlement.settlement_ledger(spark, path).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    order = [(r.created_at, r.payment_id is not None, r.payment_id or r.topup_id, r.type == "debit")
             for r in rows]
    assert order == sorted(order)
    assert ({r.payment_id: r.user_id for r in rows if r.payment_id is not None and r.type == "credit"}
            == {p: who for p, (_, _, who) in outcomes.items() if who is not None})
    methods = frames["payments"].drop_duplicates().set_index("payment_id")["payment_method"]
    assert {r.payment_id for r in rows if r.type == "debit"} == {
        p for p, (ok, _, _) in outcomes.items()
        if ok and str(methods[p]).strip().upper() == "WALLET"}
    net, steps, unknown = defaultdict(float), defaultdict(int), set()
    for r in rows:
        steps[r.user_id] += 1
        if r.amount is None:
            unknown.add(r.user_id)
        else:
            net[r.user_id] += float(r.amount) * (1 if r.type == "credit" else -1)
    stored = {r.wallet_id: r for r in load_tables(spark, path)["wallets"].collect()}
    closing = settlement.wallet_closing_balances(spark, path).collect()
    assert len(closing) == len(stored)
    for r in closing:
        before = stored[r.wallet_id].amount
        if r.user_id is None or not steps[r.user_id]:
            assert r.amount == before
        elif before is None or r.user_id in unknown:
            assert r.amount is None
        else:
            assert abs(r.amount - before - net[r.user_id]) <= 0.5 * steps[r.user_id]


@pytest.mark.parametrize("folder", FOLDERS)
def test_wallets_and_referrals_follow_registration(spark, folder):
    path = data_dir(folder)
    users = pd.read_parquet(f"{path}/users.parquet").sort_values(["created_at", "user_id"])
    want = register_serial(users, pd.read_parquet(f"{path}/roles.parquet"))
    order = [u for u in users["user_id"] if want[u][0]]
    got = {r.user_id: r for r in signups.registration_wallets(spark, path).collect()}
    with_wallet = [u for u in order if want[u][3]]
    with_bonus = [u for u in order if want[u][4]]
    assert {u: r.wallet_id for u, r in got.items() if r.wallet_id} == {
        u: n for n, u in enumerate(with_wallet, 1)}
    assert {u: r.txn_id for u, r in got.items() if r.txn_id} == {u: n for n, u in enumerate(with_bonus, 1)}
    assert all(r.balance == int(want[u][4]) for u, r in got.items() if r.wallet_id)
    closed = referrals.close_referrals(spark, path).orderBy("referral_id").collect()
    assert [r.referred_user_id for r in closed] == with_bonus
    assert all((r.status == "rewarded") == (r.reward_amount > 0) == (r.rewarded_at is not None)
               for r in closed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_referrals_are_brought_in_line(spark, tmp_path, folder):
    t = load_tables(spark, data_dir(folder))
    due = referrals.due_referrals(t)
    rows = [r.asDict() for r in referrals.reconciled(t["referrals"], due).collect()]
    stored = {r.referral_id: r.asDict() for r in t["referrals"].collect()}
    pair = lambda r: (r["referrer_id"], r["referred_user_id"])
    wanted = {pair(r): (r["reward_amount"], r["status"]) for r in due.collect()}
    first = {}
    for key in sorted(stored):
        first.setdefault(pair(stored[key]), key)
    for r in rows:
        if r["referral_id"] in stored:
            old, match = stored[r["referral_id"]], pair(r) in wanted and first[pair(r)] == r["referral_id"]
            same = match and (old["reward_amount"], (old["status"] or "").strip().lower()) == wanted[pair(r)]
            assert r["action"] == ("kept" if same else "corrected" if match else "removed")
        else:
            assert r["action"] == "added" and r["referral_id"] > max(stored)
    left = [r for r in rows if r["action"] != "removed"]
    assert {pair(r): (r["reward_amount"], r["status"]) for r in left} == wanted and len(left) == len(wanted)
    assert len({r["referral_id"] for r in rows}) == len(rows) == len(stored) + sum(r["action"] == "added" for r in rows)
    again = spark.createDataFrame([{c: r[c] for c in t["referrals"].columns} for r in left], t["referrals"].schema)
    assert {r.action for r in referrals.reconciled(again, due).collect()} == {"kept"}
