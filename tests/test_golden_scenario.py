"""A week at one venue, replayed through the jobs end to end.

Three customers sign up, one referred by another; two hold paid bookings, one asks for a taken
slot and lets a hold expire, and a wallet payment without cover is refused and paid by card.
Expected values are worked out by hand. People, phones and passwords are made up for the test.
"""

import datetime
import os
from decimal import Decimal

import pytest
from support import make_tables, rows_of

from slotledger.plans import intake, maintenance, reports, settlement, signups
from slotledger.sources.schema import SCHEMAS
from slotledger.sources.tables import Tables

UTC = datetime.timezone.utc
T = datetime.datetime(2025, 3, 3, 12, 0, tzinfo=UTC)
D = datetime.date


def _sec(n):
    return T + datetime.timedelta(seconds=n)


def _folder(df):
    return os.path.dirname(os.path.dirname(df.inputFiles()[0].replace("file://", "")))


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("golden"))
    users = [(10, "Ines Duarte", "5550010", "h10", "ines@courts.test", 3, None, None, _sec(-90)),
             (21, "Mara Lindqvist", "5550021", "h21", "mara@mail.test", 2, None, None, _sec(-80)),
             (22, "Tomas Okafor", "5550022", "h22", "tomas@mail.test", 2, 21, "MARLI1000", _sec(-70)),
             (23, "Yuki Brandt", "5550023", "h23", "yuki@mail.test", 2, None, None, _sec(-60))]
    venues = [(5, 10, "Harbour Courts", "Pier 4", None, _sec(-85))]
    slots = [(51, 5, 9 * 3600, 10 * 3600), (52, 5, 10 * 3600, 11 * 3600), (53, 5, 18 * 3600, 19 * 3600)]
    rules = [(1, 5, "weekday", Decimal("300")), (2, 5, "weekend", Decimal("460"))]
    offers = [(1, "Early spring", 25, D(2025, 3, 1), D(2025, 3, 31), None),
              (2, "Harbour", 10, D(2025, 1, 1), D(2025, 12, 31), 5)]
    roles = [(2, "user"), (3, "owner")]
    requests = [(1, 21, 51, D(2025, 3, 10), 0), (2, 22, 52, D(2025, 3, 15), 1), (3, 22, 53, D(2025, 4, 8), 2),
                (4, 23, 51, D(2025, 3, 10), 3), (5, 23, 52, D(2025, 4, 12), -1200)]
    booking_rows = [(b, u, s, d, None, "pending", None, _sec(at)) for b, u, s, d, at in requests]
    base = make_tables(spark, roles=roles, users=users, venues=venues, slots=slots,
                       pricing_rules=rules, offers=offers, bookings=booking_rows)

    registered = signups.register_users(spark, base, out_root=out)
    reg = _folder(registered)
    wallets = spark.read.schema(SCHEMAS["wallets"]).parquet(f"{reg}/wallets.parquet")
    referrals = spark.read.parquet(f"{reg}/referrals.parquet")

    placed = intake.create_bookings(spark, base, out_root=out)
    stored = spark.read.schema(SCHEMAS["bookings"]).parquet(f"{_folder(placed)}/bookings.parquet")

    pays = [(1, 1, "225", "WALLET", 13), (2, 2, "345", "WALLET", 14), (3, 3, "270", "WALLET", 15),
            (4, 3, "270", "CARD", 16)]
    payments = [(p, b, Decimal(a), "paid", m, _sec(s)) for p, b, a, m, s in pays]
    topups = [(1, 21, Decimal("400"), _sec(11)), (2, 22, Decimal("300"), _sec(12))]
    money = Tables(spark, {**{n: base[n] for n in ("roles", "users", "venues", "slots",
                                                   "pricing_rules", "offers")},
                           "bookings": stored, "wallets": wallets,
                           "payments": spark.createDataFrame(payments, SCHEMAS["payments"]),
                           "topups": spark.createDataFrame(topups, SCHEMAS["topups"]),
                           "wallet_transactions": spark.createDataFrame([], SCHEMAS["wallet_transactions"]),
                           "reviews": spark.createDataFrame([], SCHEMAS["reviews"])})
    settled = settlement.settle_payments(spark, money, out_root=out)
    paid = _folder(settled)
    after_pay = {n: spark.read.parquet(f"{paid}/{n}.parquet")
                 for n in ("payments", "bookings", "wallets", "wallet_transactions")}
    accepted_payments = after_pay["payments"].where("accepted").select(*SCHEMAS["payments"].names)
    swept_tables = Tables(spark, {"bookings": after_pay["bookings"].select(*SCHEMAS["bookings"].names)})
    swept = maintenance.expire_bookings(spark, swept_tables, as_of=T, out_root=out)
    final_bookings = spark.read.parquet(f"{_folder(swept)}/bookings.parquet").select(*SCHEMAS["bookings"].names)
    final = Tables(spark, {**{n: money[n] for n in ("roles", "users", "venues", "slots",
                                                    "pricing_rules", "offers", "topups", "reviews")},
                           "bookings": final_bookings, "payments": accepted_payments,
                           "wallets": after_pay["wallets"].select(*SCHEMAS["wallets"].names),
                           "wallet_transactions": after_pay["wallet_transactions"]})
    return {"registered": registered, "referrals": referrals, "placed": placed,
            "settled": settled, "final": final}


def test_sign_up_bonus_and_referral(scenario):
    got = {r.user_id: (r.accepted, r.referral_code, r.wallet, float(r.bonus))
           for r in scenario["registered"].collect()}
    assert got[21] == (True, "MARLI1000", True, 0.0)
    assert got[22] == (True, "MARLI1000", True, 50.0)
    assert rows_of(scenario["referrals"]) == [(1, 21, 22, 0, "pending")]


def test_booking_prices(scenario):
    got = {r.booking_id: (float(r.final_price), r.offer_id) for r in scenario["placed"].where("accepted").collect()}
    # Booking 4 asks for the slot and day that booking 1 holds.
    assert got == {1: (225.0, 1), 2: (345.0, 1), 3: (270.0, 2), 5: (414.0, 2)}


def test_payments_rewards_and_balances(scenario):
    got = {r.payment_id: (r.accepted, r.reason, r.rewarded_user) for r in scenario["settled"].collect()}
    assert got == {1: (True, None, None), 2: (True, None, 21), 3: (False, "insufficient_balance", None),
                   4: (True, None, None)}
    # 400 - 225 + 100 reward; 50 bonus + 300 - 345; nothing happened to the third wallet.
    assert {r.user_id: r.amount for r in scenario["final"]["wallets"].collect()} == {21: 275, 22: 5, 23: 0}
    statuses = {r.booking_id: r.status for r in scenario["final"]["bookings"].collect()}
    assert statuses == {1: "confirmed", 2: "confirmed", 3: "confirmed", 5: "cancelled"}


def test_reports(scenario, spark):
    t = scenario["final"]
    assert rows_of(reports.total_revenue(spark, t)) == [(840.0,)]
    assert rows_of(reports.revenue_by_venue(spark, t)) == [("Harbour Courts", 840.0)]
    assert rows_of(reports.weekday_weekend_revenue(spark, t)) == [(495.0, 345.0)]
    assert rows_of(reports.top_customers(spark, t), ordered=True) == [("Tomas Okafor", 615.0), ("Mara Lindqvist", 225.0)]
    assert rows_of(reports.peak_hours(spark, t), ordered=True) == [(10, 2), (9, 1), (18, 1)]
    assert rows_of(reports.off_peak_hours(spark, t), ordered=True)[-1] == (10, 2)
    assert rows_of(reports.offer_usage(spark, t)) == [("Early spring", 2), ("Harbour", 2)]
    assert rows_of(reports.referral_revenue(spark, t)) == [(1, 615.0)]
    assert rows_of(reports.repeat_bookings(spark, t), ordered=True) == [(1, 1), (2, 1)]
    assert rows_of(reports.status_mix(spark, t)) == [("cancelled", 1, "25.0%"), ("confirmed", 3, "75.0%")]
    assert rows_of(reports.payment_methods(spark, t), ordered=True) == [("WALLET", 2, 570.0), ("CARD", 1, 270.0)]
    assert rows_of(reports.wallet_summary(spark, t))[0][:2] == (3, 280)
    assert rows_of(reports.bookings_by_weekday(spark, t), ordered=True) == [("Monday", 1), ("Saturday", 1), ("Tuesday", 1)]
    assert [r[:2] for r in rows_of(reports.customer_tiers(spark, t))] == [("Mara Lindqvist", 225.0), ("Tomas Okafor", 615.0)]
    assert rows_of(reports.offer_impact(spark, t))[0] == ("With Offer", 280.0, 3)
