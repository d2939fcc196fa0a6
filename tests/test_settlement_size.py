"""Settlement of accounts with very many events."""

import datetime
from decimal import Decimal

from slotledger.operators.balances import HIGHEST, LOWEST, Ways, closing_state
from slotledger.plans import settlement
from tests.support import make_tables

T0 = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)


def _one_account(spark, payments: int):
    users = [(1, "Ann", None, "x", "a@x", 2, None, None, T0)]
    bookings = [(b, 1, b, datetime.date(2025, 7, 1), Decimal("1"), "pending", None, T0) for b in range(1, payments + 1)]
    paid = [(b, b, Decimal("3"), "paid", "WALLET", T0 + datetime.timedelta(minutes=b)) for b in range(1, payments + 1)]
    return make_tables(spark, users=users, bookings=bookings, payments=paid, wallets=[(1, 1, 50)])


def test_events_of_one_account_are_cut_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(settlement, "MOST_EVENTS", 10)
    parts, fold = [], settlement._fold
    monkeypatch.setattr(settlement, "_fold", lambda events, once, cuts: parts.append(cuts) or fold(events, once, cuts))
    rows = settlement.settle(_one_account(spark, 60))[0].collect()
    assert parts == [6]
    assert sorted(r.payment_id for r in rows if r.accepted) == list(range(1, 17))


def test_table_of_balances_is_small_before_any_have_met():
    ways = Ways()
    ways.pay(7, 250)
    packed = ways.packed()
    assert len(packed) < 5_000
    assert closing_state(packed, 10) == (8, 1, 7) and closing_state(packed, 1) == (1, 0, 0)
    assert closing_state(packed, HIGHEST) is None and closing_state(packed, LOWEST - 1) is None


def test_later_rounds_do_not_shuffle_all_events(spark, monkeypatch):
    users = [(1, "Ann", None, "x", "a@x", 2, None, None, T0), (2, "Bo", None, "x", "b@x", 2, 1, None, T0)]
    bookings = [(b, b, b, datetime.date(2025, 7, 1), Decimal("1"), "pending", None, T0) for b in (1, 2)]
    paid = [(b, b, Decimal("3"), "paid", "WALLET", T0) for b in (1, 2)]
    plans, fold = [], settlement._fold

    def noted(events, once, cuts):
        plans.append(events._jdf.queryExecution().sparkPlan().toString())
        return fold(events, once, cuts)

    monkeypatch.setattr(settlement, "_fold", noted)
    t = make_tables(spark, users=users, bookings=bookings, payments=paid, wallets=[(1, 1, 50), (2, 2, 50)])
    rows = settlement.settle(t)[0].collect()
    assert {r.payment_id: r.rewarded_user for r in rows} == {1: None, 2: 1}
    assert len(plans) == 2 and "BroadcastHashJoin [user_id" in plans[1] and "LeftSemi" in plans[1]
    assert not [line for line in plans[1].splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
