"""Sketch estimates against exact answers computed from the same rows."""

import math

import duckdb
import pytest
from support import data_dir

from slotledger.plans import estimates


def _duck(path):
    con = duckdb.connect()
    for name in ("bookings", "slots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {(v, m.isoformat()): n for v, m, n in _duck(path).execute("""
        SELECT s.venue_id, CAST(date_trunc('month', b.booking_date) AS DATE), COUNT(DISTINCT b.user_id)
        FROM bookings b JOIN slots s ON s.slot_id = b.slot_id
        WHERE b.user_id IS NOT NULL AND b.booking_date IS NOT NULL AND s.venue_id IS NOT NULL
        GROUP BY 1, 2""").fetchall()}
    got = {(r.venue_id, r.month.isoformat()): r.customers
           for r in estimates.approx_distinct_customers(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_fall_in_the_allowed_rank_window(spark, folder):
    path = data_dir(folder)
    rows = _duck(path).execute("""
        WITH b AS (SELECT DISTINCT * FROM bookings)
        SELECT s.venue_id, b.final_price FROM b JOIN slots s ON s.slot_id = b.slot_id
        WHERE b.final_price IS NOT NULL AND s.venue_id IS NOT NULL""").fetchall()
    prices = {}
    for venue, price in rows:
        prices.setdefault(venue, []).append(float(price))
    got = {r.venue_id: (r.n, float(r.p50), float(r.p90))
           for r in estimates.approx_price_quantiles(spark, path).collect()}
    assert set(got) == set(prices)
    for venue, values in prices.items():
        values.sort()
        n = len(values)
        assert got[venue][0] == n
        for q, value in ((0.5, got[venue][1]), (0.9, got[venue][2])):
            target, slack = math.ceil(q * n), 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (venue, q, value)
            assert min(ranks) <= target + slack and max(ranks) >= target - slack
