"""A crash before any marker of a micro-batch changes nothing once the batch is replayed."""

import datetime
from decimal import Decimal

import pytest
from support import make_tables, rows_of

from slotledger.plans.settlement import settlement_ledger
from slotledger.streaming import expiry, intake, settlement, signups, sinks
from slotledger.streaming.sinks import read_batches

T0 = datetime.datetime(2025, 6, 2, 10, 0, tzinfo=datetime.timezone.utc)


@pytest.fixture(autouse=True)
def one_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


class Crash(Exception):
    pass


def _at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def _tables(spark):
    # Made-up accounts for the test; passwords are placeholders.
    users = [(1, "Ann Lee", "1", "pw", "a@x", 2, None, "CODE1", _at(0)),
             (2, "Bo Ray", "2", "pw", "b@x", 2, 1, "CODE1", _at(1)),
             (3, "Cy Fox", "2", "pw", "c@x", 2, None, None, _at(2)),
             (4, "Di Orr", "4", "pw", "d@x", 2, 2, None, _at(3))]
    return make_tables(
        spark, users=users, roles=[(2, "user")], slots=[(1, 1, 9, 10), (2, 1, 10, 11)],
        pricing_rules=[(1, 1, "weekday", Decimal("100"))],
        bookings=[(1, 2, 1, T0.date(), None, "pending", None, _at(0)),
                  (2, 1, 1, T0.date(), None, "pending", None, _at(1)),
                  (3, 1, 2, T0.date(), None, "pending", None, _at(2)),
                  (4, 2, 2, T0.date(), None, "pending", None, _at(3))],
        wallets=[(1, 1, 0), (2, 2, 150)],
        payments=[(1, 1, Decimal("100"), "paid", "WALLET", _at(1)),
                  (2, 3, Decimal("90"), "paid", "WALLET", _at(2)),
                  (3, 2, Decimal("60"), "paid", "WALLET", _at(3)),
                  (4, 4, Decimal("50"), "paid", "WALLET", _at(20))],
        topups=[(1, 1, Decimal("55"), _at(3))])


def _signups(t):
    def run(df, folder, n):
        signups.register_batch(df.sparkSession, df, t["roles"], folder, n)
    users = t["users"]
    return run, [users.where("user_id < 3"), users.where("user_id >= 3")], {
        "outcomes": signups.OUTCOME_SCHEMA, "users": t["users"].schema}


def _bookings(t):
    def run(df, folder, n):
        intake.place_batch(df.sparkSession, df, t, folder, n)
    b = t["bookings"].drop("final_price")
    return run, [b.where("booking_id in (1, 2)"), b.where("booking_id > 2")], {
        "outcomes": intake.OUTCOME_SCHEMA, "held": intake.HELD_SCHEMA}


def _settlement(t):
    def run(df, folder, n):
        settlement.settle_batch(df.sparkSession, df, t, folder, n)
    events = settlement.money_events(t["payments"], t["topups"])
    return run, [events.where("id <= 2 AND kind = 'payment'"), events.where("id != 2")], {
        "outcomes": settlement.OUTCOME_SCHEMA, "accounts": settlement.ACCOUNT_SCHEMA,
        "ledger": settlement.LEDGER_SCHEMA}


def _expiry(t):
    def run(df, folder, n):
        expiry.expire_batch(df, t["bookings"], folder, n, lateness="1 minute")
    events = expiry.hold_events(t["bookings"], t["payments"])
    return run, [events.where("booking_id < 4"), events.where("booking_id = 4")], {
        "cancellations": expiry.CANCEL_SCHEMA, "open": expiry.CANCEL_SCHEMA,
        "status_changes": expiry.STATUS_SCHEMA}


@pytest.mark.parametrize("stream", [_signups, _bookings, _settlement, _expiry])
def test_crash_before_every_marker(spark, tmp_path, monkeypatch, stream):
    run, batches, outputs = stream(_tables(spark))
    real, written = sinks.write_marker, []

    def results(folder):
        return {name: rows_of(read_batches(spark, f"{folder}/{name}", schema)) for name, schema in outputs.items()}

    def counted(session, folder, name):
        written.append(folder)
        real(session, folder, name)

    monkeypatch.setattr(sinks, "write_marker", counted)
    run(batches[0], str(tmp_path / "whole"), 0)
    markers = len(written)
    run(batches[1], str(tmp_path / "whole"), 1)
    want = results(str(tmp_path / "whole"))
    assert want["outcomes" if "outcomes" in want else "cancellations"]
    # Each attempt completes one more output than the one before, then crashes.
    folder = str(tmp_path / "crashed")
    for attempt in range(markers):
        left = [min(attempt, 1)]

        def crashing(session, target, name, left=left):
            if left[0] == 0:
                raise Crash
            left[0] -= 1
            real(session, target, name)

        monkeypatch.setattr(sinks, "write_marker", crashing)
        with pytest.raises(Crash):
            run(batches[0], folder, 0)
    monkeypatch.setattr(sinks, "write_marker", real)
    run(batches[0], folder, 0)
    run(batches[1], folder, 1)
    assert results(folder) == want


def test_streamed_ledger_equals_the_batch_ledger_and_keeps_counting(spark, tmp_path):
    t = _tables(spark)
    events = settlement.money_events(t["payments"], t["topups"])
    settlement.settle_batch(spark, events, t, str(tmp_path / "one"), 0)
    want = rows_of(settlement_ledger(spark, t))
    assert [(r[0], r[1], r[2], r[3]) for r in want] == [
        (1, 1, 100.0, "credit"), (2, 2, 100.0, "debit"), (3, 1, 90.0, "debit"),
        (4, 1, 55.0, "credit"), (5, 1, 60.0, "debit"), (6, 2, 50.0, "debit")]
    assert rows_of(settlement.read_ledger(spark, str(tmp_path / "one"))) == want
    two = str(tmp_path / "two")
    settlement.settle_batch(spark, events.where("id = 1 AND kind = 'payment'"), t, two, 0)
    settlement.settle_batch(spark, events, t, two, 1)
    assert rows_of(settlement.read_ledger(spark, two)) == want
