"""Best applicable offer for a (venue, day): a range lookup without a range join.

An offer applies to a day of play when its venue is the booking's venue or NULL (all
venues) and ``valid_from <= day <= valid_to``. The best is the largest discount, ties
going to the lowest ``offer_id``.

A literal range join plans as a nested-loop join, and listing an offer under each of its
days grows with the length of its range. Instead, offers are swept into disjoint periods
with one best offer each. Requests meet the periods of their venue by equality on spans of
days, and the one that holds their day is picked in the same join. A venue has at most one
period for each calendar day, so what a request meets never grows with the number of offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotledger.session import checkpoint_dir

# Days are numbered from the year 1, so that all dates fit in 2**22 days.
FIRST_DAY, LEVELS = 719_162, 22
# Periods are looked up by spans of this many days.
SPAN = 1024

# A range of days as aligned blocks of 1, 2, 4, ... days, at most two of each size: block
# ``i`` of level ``l`` covers the days from ``i * 2**l`` up to the next block.
_BLOCKS = f"""filter(flatten(transform(sequence(0, {LEVELS}), l -> transform(
    array(struct(shiftright(_from + shiftleft(1, l) - 1, l) AS low, shiftright(_to + 1, l) AS high)), b -> array(
      CASE WHEN b.low < b.high AND b.low % 2 = 1 THEN struct(l AS level, b.low AS block) END,
      CASE WHEN b.low < b.high AND b.high % 2 = 1 THEN struct(l AS level, b.high - 1 AS block) END))[0])), b -> b IS NOT NULL)"""


def _number(day: str) -> Column:
    return F.unix_date(F.col(day)) + FIRST_DAY


def offer_periods(offers: DataFrame) -> DataFrame:
    """``venue_id, first, last, best``: disjoint periods of each venue (NULL: all venues), in day numbers.

    ``best`` is a struct ``(discount, neg_id)`` that orders by preference. Offers whose
    ``valid_to`` precedes ``valid_from``, or with a NULL bound or discount, never apply.
    """
    valid = offers.where((F.col("valid_to") >= F.col("valid_from")) & F.col("discount_percent").isNotNull()).select(
        "venue_id", _number("valid_from").alias("_from"), _number("valid_to").alias("_to"),
        F.struct(F.col("discount_percent").alias("discount"), (-F.col("offer_id")).alias("neg_id")).alias("best"))
    blocks = (valid.select("venue_id", "best", F.inline(F.expr(_BLOCKS)))
                   .groupBy("venue_id", "level", "block").agg(F.max("best").alias("best")))
    starts = valid.select(F.col("venue_id").alias("_venue"), F.explode(F.array("_from", F.col("_to") + 1)).alias("first"))
    # The offers valid on a day are those of the blocks around it, one of each size.
    around = starts.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("_level"))
    found = around.join(blocks, F.col("_venue").eqNullSafe(F.col("venue_id")) & (F.col("_level") == F.col("level"))
                        & (F.expr("shiftright(first, _level)") == F.col("block")), "left")
    best = found.groupBy(F.col("_venue").alias("venue_id"), "first").agg(F.max("best").alias("best"))
    until = F.lead("first").over(Window.partitionBy("venue_id").orderBy("first")) - 1
    return best.select("venue_id", "first", until.alias("last"), "best").where(F.col("best").isNotNull())


def with_best_offer(requests: DataFrame, offers: DataFrame, venue_col: str = "venue_id",
                    date_col: str = "booking_date") -> DataFrame:
    """Add ``best_offer_id`` and ``best_discount`` to each request row."""
    checkpoint_dir(requests.sparkSession)
    periods = offer_periods(offers).checkpoint()
    spans = periods.select("*", F.explode(F.sequence(F.floor(F.col("first") / SPAN), F.floor(F.col("last") / SPAN))).alias("_span"))
    day, joined = _number(date_col), requests
    for name, rows in (("_own", F.col("venue_id").isNotNull()), ("_all", F.col("venue_id").isNull())):
        found = spans.where(rows).select(*[F.col(c).alias(f"{name}_{c}") for c in ("venue_id", "_span", "first", "last")],
                                         F.col("best").alias(name))
        meets = (F.floor(day / SPAN) == F.col(f"{name}__span")) & day.between(F.col(f"{name}_first"), F.col(f"{name}_last"))
        if name == "_own":
            meets &= F.col(venue_col) == F.col("_own_venue_id")
        joined = joined.join(found, meets, "left").drop(*[c for c in found.columns if c != name])
    best = F.greatest("_own", "_all")
    return joined.withColumns({"best_offer_id": -best["neg_id"], "best_discount": best["discount"]}).drop("_own", "_all")
