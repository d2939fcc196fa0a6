"""Pricing and payment rules on small hand-built tables."""

import datetime
from decimal import Decimal

from support import make_tables, rows_of

from slotledger.plans import pricing, reports, settlement

UTC = datetime.timezone.utc
T0 = datetime.datetime(2025, 6, 1, 9, 0, tzinfo=UTC)
D = datetime.date


def _quotes(spark, bookings, rules, offers):
    slots = [(1, 1, 6 * 3600, 7 * 3600), (2, 2, 6 * 3600, 7 * 3600)]
    t = make_tables(spark, slots=slots, pricing_rules=rules, offers=offers, bookings=bookings,
                    venues=[(1, None, "A", None, None, T0), (2, None, "B", None, None, T0)])
    return {r.booking_id: (r.rule_count, None if r.base_price is None else float(r.base_price),
                           r.offer_id, None if r.final_price is None else float(r.final_price))
            for r in pricing.quote_prices(spark, t).collect()}


def _b(bid, slot, day):
    return (bid, 1, slot, day, None, "pending", None, T0)


def test_half_units_round_up_before_the_discount(spark):
    got = _quotes(spark, [_b(1, 1, D(2025, 6, 2))],
                  [(1, 1, "weekday", Decimal("499.50"))],
                  [(1, "Season", 15, D(2025, 1, 1), D(2025, 12, 31), None)])
    assert got == {1: (1, 500.0, 1, 425.0)}


def test_offer_applies_on_both_bounds_and_ties_go_to_the_lower_id(spark):
    offers = [(7, "Late", 10, D(2025, 6, 2), D(2025, 6, 3), 1),
              (5, "Early", 10, D(2025, 6, 2), D(2025, 6, 3), None)]
    bookings = [_b(1, 1, D(2025, 6, 2)), _b(2, 1, D(2025, 6, 3)), _b(3, 1, D(2025, 6, 4))]
    got = _quotes(spark, bookings, [(1, 1, "Weekday", Decimal("100"))], offers)
    assert got == {1: (1, 100.0, 5, 90.0), 2: (1, 100.0, 5, 90.0), 3: (1, 100.0, None, 100.0)}


def test_missing_and_duplicate_rules_give_no_price(spark):
    rules = [(1, 1, "weekday", Decimal("100")), (2, 1, "weekday", Decimal("120"))]
    bookings = [_b(1, 1, D(2025, 6, 2)), _b(2, 2, D(2025, 6, 2)), _b(3, 1, None)]
    got = _quotes(spark, bookings, rules, [])
    assert got == {1: (2, None, None, None), 2: (0, None, None, None), 3: (2, None, None, None)}


def test_failed_payment_still_confirms_and_counts_as_an_attempt(spark):
    users = [(1, "Ann", None, "x", "a@x", 2, None, None, T0)]
    bookings = [(1, 1, 1, D(2025, 6, 2), Decimal("500"), "cancelled", None, T0)]
    payments = [(1, 1, Decimal("1"), "failed", "CARD", T0)]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments)
    assert {r.payment_id: r.accepted for r in settlement.settle(t)[0].collect()} == {1: True}
    assert rows_of(reports.total_revenue(spark, t)) == [(None,)]
    assert rows_of(reports.weekday_weekend_revenue(spark, t)) == [(1.0, 0.0)]


def test_owner_without_wallet_pays_by_wallet(spark):
    users = [(2, "Owner", None, "x", "o@x", 3, None, None, T0)]
    bookings = [(1, 2, 1, D(2025, 6, 2), Decimal("500"), "pending", None, T0)]
    payments = [(1, 1, Decimal("500"), "paid", "WALLET", T0)]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments)
    out, folded, _ = settlement.settle(t)
    assert {r.payment_id: (r.accepted, r.reason) for r in out.collect()} == {1: (True, None)}
    closing = folded.where("kind = 'closing'").collect()
    assert [(r.user_id, r.balance, r.has_wallet) for r in closing] == [(2, None, False)]


def test_balances_round_at_every_step(spark):
    users = [(1, "Ann", None, "x", "a@x", 2, None, None, T0)]
    bookings = [(b, 1, b, D(2025, 6, 2), Decimal("1"), "pending", None, T0) for b in (1, 2)]
    payments = [(b, b, Decimal("0.50"), "paid", "WALLET", T0 + datetime.timedelta(minutes=b))
                for b in (1, 2)]
    t = make_tables(spark, users=users, bookings=bookings, payments=payments, wallets=[(1, 1, 100)])
    _, folded, _ = settlement.settle(t)
    assert [r.balance for r in folded.where("kind = 'closing'").collect()] == [100]
