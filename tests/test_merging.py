"""Merging duplicate accounts loses nothing, and offers are compared with other venues."""

import datetime

import pytest
from support import data_dir, make_tables

from slotledger.plans import merging, pricing
from slotledger.sources.tables import load_tables

DAY = datetime.date(2026, 3, 10)
NOON = datetime.datetime(2026, 3, 1, 12)


def later(days):
    return DAY + datetime.timedelta(days)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_loses_no_row_and_no_money(spark, folder):
    t = load_tables(spark, data_dir(folder))
    merged = {name: df.collect() for name, df in merging.merged_tables(t).items()}
    became = {r.user_id: r.became for r in merged["merged_accounts"]}
    assert not set(became) & set(became.values())
    assert {r.user_id for r in merged["users"]} == {r.user_id for r in t["users"].collect()} - set(became)
    for name, columns in merging.ACCOUNT_COLUMNS.items():
        want = [r.asDict() for r in t.once(name).collect()]
        for row in want:
            row.update({c: became.get(row[c], row[c]) for c in columns})
        key = t[name].columns[0]
        assert sorted((r.asDict() for r in merged[name]), key=lambda r: r[key]) == sorted(want, key=lambda r: r[key])
    owners = [r.user_id for r in merged["wallets"] if r.user_id in {u.user_id for u in merged["users"]}]
    assert len(owners) == len(set(owners))
    assert sum(r.amount or 0 for r in merged["wallets"]) == sum(r.amount or 0 for r in t["wallets"].collect())


def test_values_come_from_the_first_account_that_has_them(spark, tmp_path):
    # Invented accounts: 1, 2 and 3 are linked by a phone and an email, 4 stands alone.
    users = [(3, "Third", "555-01", "pw3", "b@x.test", 2, 4, None, NOON - datetime.timedelta(1)),
             (1, None, "55501", "pw1", None, None, 2, None, NOON),
             (2, "Second", "(555) 01", "pw2", " B@X.test", None, 99, "C2", NOON),
             (4, "Alone", "", "pw4", "", 1, 3, None, NOON)]
    t = make_tables(spark, users=users, wallets=[(1, 3, 40), (2, 2, None), (3, 1, 2), (4, None, 7), (5, 99, 1), (6, 99, 1)],
                    bookings=[(n, user, 1, DAY, None, "pending", None, NOON) for n, user in ((1, 3), (1, 3), (2, 1), (3, 99))])
    rows = {r.user_id: r for r in merging.merge_accounts(spark, t, str(tmp_path)).collect()}
    assert tuple(rows[1]) == (1, 3, "Second", "55501", " B@X.test", 2, NOON - datetime.timedelta(1), 99, 2, 42)
    assert tuple(rows[4]) == (4, 1, "Alone", "", "", 1, NOON, 1, 0, None)
    assert set(rows) == {1, 4}
    folder = next(tmp_path.rglob("wallets.parquet"))
    assert sorted((r.wallet_id, r.amount) for r in spark.read.parquet(str(folder)).collect()) == [
        (1, 42), (4, 7), (5, 1), (6, 1)]


def test_uplift_compares_with_other_venues(spark):
    slots = [(1, 1, 0, 3600), (2, 2, 0, 3600), (3, None, 0, 3600)]
    played = [(1, -1), (1, 0), (1, 1), (1, 1), (2, -2), (2, -1), (2, 1), (2, 2), (3, 0), (9, 0), (1, None)]
    bookings = [(n, 1, slot, None if day is None else later(day), None, "cancelled", None, NOON)
                for n, (slot, day) in enumerate(played)]
    offers = [(1, "two days", 10, DAY, later(1), 1), (2, "all", 10, DAY, later(1), None), (3, "wrong", 10, DAY, later(-1), 1),
              (4, "for ever", 10, DAY, datetime.date(9999, 12, 31), 2), (5, "no bookings", 10, DAY, DAY, 7)]
    t = make_tables(spark, slots=slots, bookings=bookings + bookings[:1], offers=offers)
    rows = {r.offer_id: tuple(r)[1:] for r in pricing.offer_uplift(spark, t).collect()}
    assert rows == {1: (3, 1, 1, 2, 6.0), 2: (4, 3, 0, 0, None), 4: (2, 2, 3, 1, 1 / 3), 5: (0, 0, 1, 2, None)}
