"""Best offers against a plain search, over ranges that overlap, touch and never end."""

import datetime

import numpy as np

from slotledger.operators.offers import offer_periods, with_best_offer

DAY = datetime.date(2025, 1, 1)
OFFERS = "offer_id long, offer_name string, discount_percent int, valid_from date, valid_to date, venue_id long"


def _day(n):
    return DAY + datetime.timedelta(days=int(n))


def test_best_offer_equals_a_search_of_all_offers(spark):
    draw = np.random.default_rng(8)
    offers = [(i, "x", int(draw.integers(1, 9)) * 5, _day(a), _day(a + draw.integers(-2, 40)), [None, 1, 2][i % 3])
              for i, a in enumerate(draw.integers(0, 120, 60))]
    offers += [(90, "x", 3, _day(50), datetime.date(9999, 12, 31), 3), (91, "x", 1, datetime.date(1, 1, 1), _day(9), None),
               (92, "x", None, _day(0), _day(99), 1), (93, "x", 99, None, _day(99), 1), (94, "x", 99, _day(3), None, None)]
    days = [_day(n) for n in range(-3, 170)] + [datetime.date(1, 1, 1), datetime.date(9999, 12, 31), None]
    requests = [(v, d) for v in (None, 1, 2, 3, 4) for d in days] * 2

    def best(venue, day):
        fits = [(-o[2], o[0]) for o in offers if None not in (o[2], o[3], o[4], day) and o[3] <= day <= o[4] and o[5] in (None, venue)]
        return (min(fits)[1], -min(fits)[0]) if fits else (None, None)

    table = spark.createDataFrame(offers, OFFERS)
    found = with_best_offer(spark.createDataFrame(requests, "venue_id long, booking_date date"), table).collect()
    assert len(found) == len(requests)
    assert [r for r in found if (r.best_offer_id, r.best_discount) != best(r.venue_id, r.booking_date)] == []
    # An endless offer gives one period, however many days it lasts.
    assert offer_periods(table.where("offer_id = 90")).count() == 1
    assert with_best_offer(spark.createDataFrame(requests[:3], "venue_id long, booking_date date"), table.limit(0)).count() == 3
