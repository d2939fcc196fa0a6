"""Reports on small hand-built tables: empty input, NULL statuses, tiers, repeats."""

import datetime
from decimal import Decimal

from support import make_tables as _tables
from support import rows_of

from slotledger.plans import reports as R


T = datetime.datetime(2025, 5, 1, 12, 0, tzinfo=datetime.timezone.utc)


def _booking(bid, user, status, price, offer=None, date=datetime.date(2025, 5, 26), slot=1):
    return (bid, user, slot, date, Decimal(price) if price is not None else None, status, offer, T)


def test_empty_tables_give_the_documented_single_rows(spark):
    t = _tables(spark)
    assert rows_of(R.total_revenue(spark, t)) == [(None,)]
    assert rows_of(R.weekday_weekend_revenue(spark, t)) == [(None, None)]
    assert rows_of(R.wallet_summary(spark, t)) == [(0, None, None)]
    assert rows_of(R.offer_impact(spark, t)) == [("With Offer", None, 0), ("Without Offer", None, 0)]


def test_mean_price_is_rounded_once(spark):
    """0.00499995 is under half a cent, but rounded to six decimals first it would be a whole one."""
    free = [_booking(i, 3, "confirmed", "0.01" if i < 99_999 else "0") for i in range(200_000)]
    offered = [_booking(200_000, 3, "confirmed", "-0.01", 1), _booking(200_001, 3, "confirmed", "0", 1)]
    got = rows_of(R.offer_impact(spark, _tables(spark, bookings=free + offered)))
    assert got == [("With Offer", -0.01, 2), ("Without Offer", 0.0, 200_000)]


def test_status_share_counts_null_status_in_the_denominator(spark):
    t = _tables(spark, bookings=[_booking(1, 3, "confirmed", "10"), _booking(2, 3, None, "10")])
    assert rows_of(R.status_mix(spark, t)) == [("confirmed", 1, "50.0%")]


def test_tier_bounds_and_namesakes(spark):
    users = [(i, n, None, "x", f"e{i}", 2, None, None, T) for i, n in
             [(1, "Ann Lee"), (2, "ANN LEE"), (3, "Bo"), (4, "Cy"), (5, "Di"), (6, "Ed")]]
    bookings = [_booking(1, 1, "confirmed", "300"), _booking(2, 2, " Confirmed", "300"),
                _booking(3, 3, "confirmed", "499.99"), _booking(4, 4, "confirmed", "2000"),
                _booking(5, 5, "confirmed", "5000"), _booking(6, 6, "pending", "9000")]
    t = _tables(spark, users=users, bookings=bookings)
    got = rows_of(R.customer_tiers(spark, t))
    assert got == [("ANN LEE", 600.0, "SILVER"), ("Bo", 499.99, "BRONZE"),
                   ("Cy", 2000.0, "GOLD"), ("Di", 5000.0, "PLATINUM")]
    everyone = rows_of(R.customer_tiers_all(spark, t))
    assert ("Ed", 0.0, "BRONZE") in everyone


def test_repeated_deliveries_count_once(spark):
    b = _booking(1, 3, "confirmed", "500")
    pay = (10, 1, Decimal("200"), "paid", "UPI", T)
    failed = (11, 1, Decimal("100"), "failed", "CARD", T)
    t = _tables(spark, bookings=[b, b], payments=[pay, pay, failed],
                users=[(3, "Ram", None, "x", "e", 2, None, None, T)])
    assert rows_of(R.total_revenue(spark, t)) == [(200.0,)]
    assert rows_of(R.top_customers(spark, t)) == [("Ram", 300.0)]
    assert rows_of(R.customer_tiers(spark, t)) == [("Ram", 500.0, "SILVER")]


def test_months_are_utc_whatever_the_session_zone(spark):
    from slotledger.plans import analytics
    late = datetime.datetime(2025, 5, 31, 23, 30, tzinfo=datetime.timezone.utc)
    t = _tables(spark, payments=[(1, 1, Decimal("10"), "paid", "UPI", late)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = rows_of(analytics.monthly_revenue(spark, t))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [("2025-05-01", 1, 1, 10.0)]
