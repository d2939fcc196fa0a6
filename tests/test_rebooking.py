"""Other slots for refused requests, against serving them one at a time."""

import datetime

import pytest
from support import data_dir

from slotledger.plans import intake, rebooking
from slotledger.sources.tables import load_tables


def _one_at_a_time(requests, slots, held) -> dict:
    taken, out = set(held), {}
    for r in sorted(requests, key=lambda r: (r["created_at"], r["booking_id"])):
        hour = slots.get(r["slot_id"], (None, None))
        free = [(abs(start - hour[1]), start, slot) for slot, (venue, start) in slots.items()
                if None not in (*hour, start) and venue == hour[0] and (slot, r["booking_date"]) not in taken]
        _, start, slot = min(free, default=(None, None, None))
        taken.add((slot, r["booking_date"]))
        out[r["booking_id"]] = (slot, None if slot is None else start - hour[1])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refused_requests_get_the_nearest_free_slot(spark, folder):
    t = load_tables(spark, data_dir(folder))
    decided = intake.place_requests(t.once("bookings").drop("final_price"), t["users"], t["slots"],
                                    t["pricing_rules"], t["offers"]).collect()
    slots = {r.slot_id: (r.venue_id, r.start_time) for r in t["slots"].collect()}
    refused = [r for r in decided if r.reason in ("slot_reserved", "duplicate_key") and r.status != "cancelled"]
    want = _one_at_a_time(refused, slots, [(r.slot_id, r.booking_date) for r in decided if r.accepted])
    rows = rebooking.rebook_refused(spark, t).collect()
    assert {r.booking_id: (r.new_slot_id, r["shift"]) for r in rows} == want and len(rows) == len(want)
    assert {r.booking_id: r.price for r in rows} == {r.booking_id: r.final_price for r in refused}


def test_a_full_day_serves_the_first_requests_only(spark):
    day, at = datetime.date(2025, 3, 1), datetime.datetime(2025, 1, 1)
    slots = [(i, 1, 3600 * i) for i in range(1, 6)] + [(9, 1, None), (10, 2, 3600)]
    asked = [(100 + i, at + datetime.timedelta(minutes=i), 3600 * (1 + i % 5), 1, day) for i in range(50)]
    found = rebooking.nearest_free(
        spark.createDataFrame(asked, "booking_id long, created_at timestamp, start_time int, venue_id long, booking_date date"),
        spark.createDataFrame(slots, "slot_id long, venue_id long, start_time int"),
        spark.createDataFrame([(3, day)], "slot_id long, booking_date date"))
    assert sorted(map(tuple, found.collect())) == [(100, 1, 0), (101, 2, 0), (102, 4, 3600), (103, 5, 3600)]
