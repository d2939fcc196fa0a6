"""The valid snapshot against a walk over all references, and against its own audit."""

import pytest
from support import make_tables

from slotledger.plans import admission


def test_long_chains_and_circles_of_referrers(spark):
    users = [(i, None, None, "x", f"{i}@x", None, i - 1 if i > 1 else None, None, None) for i in range(1, 41)]
    users[2] = (*users[2][:4], None, *users[2][5:])  # account 3 has no email
    circle = [(50, 52), (51, 50), (52, 51), (60, 61), (61, 60)]
    users += [(i, None, None, "x", None if i == 51 else f"{i}@x", None, up, None, None) for i, up in circle]
    out = admission.rows_left_out(make_tables(spark, users=users))["users"]
    assert {r.row_key: r.distance for r in out.collect()} == {i: i - 3 for i in range(3, 41)} | {51: 0, 52: 1, 50: 2}
