"""Streams equal their batch counterparts, across micro-batches and a restart.

Each table is split into time-ordered files in a landing folder. The stream reads one
file per trigger, is stopped after the first part, and restarts from its checkpoint
once the remaining files land.
"""

import datetime
import os
import shutil
import time
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from serial_models import register_serial, settle_serial
from support import data_dir, duck_rows, make_tables, rows_of

from slotledger.plans import intake, settlement
from slotledger.streaming import expiry, monitors
from slotledger.streaming import intake as stream_intake
from slotledger.streaming import settlement as stream_settlement
from slotledger.streaming import signups as stream_signups
from slotledger.streaming.sinks import read_batches
from slotledger.streaming.sources import read_stream

PARTS = 3


def _land(src, landing, name, order, parts=PARTS):
    """Split a table into ``parts`` files ordered by ``order``; return the file paths."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    folder = landing / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    n = table.num_rows
    staged = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = landing.parent / f"staged-{name}-{i}.parquet"
        pq.write_table(chunk, path)
        staged.append((path, folder / f"part-{i}.parquet"))
    return staged


def _release(staged, upto):
    """Land the first ``upto`` files, each with a later modification time than the one
    before, since the file source takes files in modification-time order."""
    base = time.time() - 3600
    for i, (path, target) in enumerate(staged[:upto]):
        if not target.exists():
            shutil.copyfile(path, target)
            os.utime(target, (base + i, base + i))


def _copy_dims(src, landing, names):
    for name in names:
        shutil.copyfile(f"{src}/{name}.parquet", landing / f"{name}.parquet")


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


def test_signup_stream_restart_equals_batch(spark, landing, tmp_path):
    src = data_dir("sf0.001")
    _copy_dims(src, landing, ["roles"])
    staged = _land(src, landing, "users", ["created_at", "user_id"])
    out = str(tmp_path / "run")
    _release(staged, 1)
    stream_signups.stream_signups(spark, str(landing), out, 1)
    _release(staged, PARTS)
    got = {r.user_id: (r.accepted, r.reason, r.referral_code, r.wallet, float(r.bonus))
           for r in stream_signups.stream_signups(spark, str(landing), out, 1).collect()}
    assert got == register_serial(pd.read_parquet(f"{src}/users.parquet"),
                                  pd.read_parquet(f"{src}/roles.parquet"))


def test_settlement_stream_restart_equals_batch(spark, landing, tmp_path):
    src = data_dir("sf0.001")
    _copy_dims(src, landing, ["bookings", "users", "wallets"])
    pay = _land(src, landing, "payments", ["created_at", "payment_id"], parts=1)
    top = _land(src, landing, "topups", ["created_at", "topup_id"], parts=1)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    dims = {n: spark.read.parquet(f"{landing}/{n}.parquet") for n in ("bookings", "users", "wallets")}

    def run():
        events = stream_settlement.money_events(read_stream(spark, str(landing), "payments", 1),
                                                read_stream(spark, str(landing), "topups", 1))
        stream_settlement.run_settlement_stream(events, dims, out, ck)

    _release(pay, 1)
    run()
    _release(top, 1)
    run()
    got = {r.payment_id: (r.accepted, r.reason, r.rewarded_user)
           for r in stream_settlement.read_settlement(spark, out).collect()}
    # Top-ups arrive in a later micro-batch than the payments here, so they apply after them.
    frames = {n: pd.read_parquet(f"{src}/{n}.parquet")
              for n in ("payments", "topups", "bookings", "users", "wallets")}
    late_topups = frames["topups"].assign(created_at=frames["payments"]["created_at"].max()
                                          + pd.Timedelta(days=1))
    assert got == settle_serial(frames["payments"], late_topups, frames["bookings"],
                                frames["users"], frames["wallets"])


def test_streamed_balances_of_further_wallets(spark, landing, tmp_path):
    """Two wallets of one account each carry their own balance over two micro-batches."""
    at = [T0 + datetime.timedelta(hours=h) for h in range(6)]
    t = make_tables(spark, users=[(1, "Ann", None, "x", "a@x", 2, None, None, T0)],
                    bookings=[(b, 1, b, None, None, "pending", None, T0) for b in (1, 2, 3)],
                    wallets=[(1, 1, 100), (2, 1, 7), (3, 2, 5), (4, None, 9)],
                    payments=[(1, 1, Decimal("60.50"), "paid", "WALLET", at[0]), (2, 2, Decimal("70"), "paid", "WALLET", at[3]),
                              (3, 3, Decimal("1"), "paid", "UPI", at[5])],
                    topups=[(1, 1, Decimal("20.25"), at[1]), (2, 1, Decimal("30"), at[4])])
    for name in ("users", "bookings", "wallets"):
        t[name].write.parquet(str(landing / f"{name}.parquet"))
    out, late = str(tmp_path / "run"), F.col("created_at") > at[2]
    for rows, want in ((~late, {1: 60, 2: -34, 3: 5, 4: 9}), (late, {1: 90, 2: -4, 3: 5, 4: 9})):
        for name in ("payments", "topups"):
            t[name].where(rows).coalesce(1).write.mode("append").parquet(str(landing / f"{name}.parquet"))
        got = stream_settlement.stream_wallet_balances(spark, str(landing), out)
        assert {r.wallet_id: r.amount for r in got.collect()} == want
    whole = settlement.wallet_closing_balances(spark, t).collect()
    assert {r.wallet_id: r.amount for r in whole} == want


def test_booking_stream_keeps_held_slots_across_restart(spark, landing, tmp_path):
    src = data_dir("sf0.001")
    _copy_dims(src, landing, ["users", "slots", "pricing_rules", "offers"])
    staged = _land(src, landing, "bookings", ["created_at", "booking_id"])
    out = str(tmp_path / "run")
    _release(staged, 1)
    stream_intake.stream_bookings(spark, str(landing), out, 1)
    _release(staged, PARTS)
    got = {r[0]: r for r in rows_of(stream_intake.stream_bookings(spark, str(landing), out, 1))}
    want = {r[0]: r for r in duck_rows(src, intake.CREATE_BOOKINGS_SQL)}
    assert [(got.get(k), v) for k, v in want.items() if got.get(k) != v] == []
    assert len(got) == len(want)


def test_monitors_restart_equals_batch(spark, landing, tmp_path):
    src = data_dir("sf0.001")
    _copy_dims(src, landing, ["slots"])
    pay = _land(src, landing, "payments", ["created_at", "payment_id"])
    book = _land(src, landing, "bookings", ["created_at", "booking_id"])
    _release(pay, 1)
    _release(book, 1)
    hourly, demand = str(tmp_path / "hourly"), str(tmp_path / "demand")
    monitors.stream_hourly_revenue(spark, str(landing), hourly, 1)
    monitors.stream_venue_demand(spark, str(landing), demand, 1)
    _release(pay, PARTS)
    _release(book, PARTS)
    got_h = monitors.stream_hourly_revenue(spark, str(landing), hourly, 1)
    got_d = monitors.stream_venue_demand(spark, str(landing), demand, 1)
    assert rows_of(got_h) == duck_rows(src, monitors.STREAM_HOURLY_REVENUE_SQL)
    assert rows_of(got_d) == duck_rows(src, monitors.STREAM_VENUE_DEMAND_SQL)


T0 = datetime.datetime(2025, 6, 1, 10, 0, tzinfo=datetime.timezone.utc)


def test_expiry_hold_boundary(spark, tmp_path):
    """Paid exactly at ten minutes, or days before: kept; one second later: cancelled."""
    def at(minutes, seconds=0):
        return T0 + datetime.timedelta(minutes=minutes, seconds=seconds)

    far = T0 + datetime.timedelta(days=30)
    t = make_tables(spark,
                    bookings=[(1, 1, 1, None, None, "pending", None, T0),
                              (2, 1, 2, None, None, "pending", None, T0),
                              (3, 1, 3, None, None, "confirmed", None, T0),
                              (4, 1, 4, None, None, "pending", None, T0),
                              (5, 1, 5, None, None, "pending", None, far)],
                    payments=[(1, 1, Decimal("5"), "paid", "UPI", at(10)),
                              (2, 2, Decimal("5"), "paid", "UPI", at(10, 1)),
                              (4, 4, Decimal("5"), "paid", "UPI", T0 - datetime.timedelta(days=5)),
                              (99, None, None, None, None, far)])
    folder = tmp_path / "in"
    t["bookings"].coalesce(1).write.parquet(str(folder / "bookings.parquet"))
    t["payments"].coalesce(1).write.parquet(str(folder / "payments.parquet"))
    out = str(tmp_path / "run")
    got = sorted(r.booking_id for r in expiry.stream_expiry(spark, str(folder), out).collect())
    assert got == [2, 3]
    changes = read_batches(spark, f"{out}/out/status_changes", expiry.STATUS_SCHEMA).drop("batch")
    assert rows_of(changes) == [(2, "cancelled")]
    ended = sorted(r.booking_id for r in expiry.stream_expiry_to_end(spark, str(folder), out).collect())
    assert ended == [2, 3, 5]


def test_expiry_across_files_and_restarts_equals_one_run(spark, landing, tmp_path):
    src = data_dir("sf0.001")
    pay = _land(src, landing, "payments", ["created_at", "payment_id"])
    book = _land(src, landing, "bookings", ["created_at", "booking_id"])
    out = str(tmp_path / "run")
    _release(pay, 1)
    _release(book, 1)
    expiry.stream_expiry(spark, str(landing), out, 1)
    _release(pay, PARTS)
    _release(book, PARTS)
    got = rows_of(expiry.stream_expiry_to_end(spark, str(landing), out, 1))
    assert got == duck_rows(src, expiry.STREAM_EXPIRY_TO_END_SQL)
