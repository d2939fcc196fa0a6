"""Graph jobs against walks and union-find done one row at a time."""

import datetime

import pandas as pd
import pytest
from serial_models import contact_clusters, referral_walks
from support import data_dir, make_tables

from slotledger.plans import graphs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_referral_chains_match_walks(spark, folder):
    path = data_dir(folder)
    got = {r.user_id: (r.root_id, r.depth, r.cycle, r.broken)
           for r in graphs.referral_chains(spark, path).collect()}
    assert got == referral_walks(pd.read_parquet(f"{path}/users.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_clusters_match_union_find(spark, folder):
    path = data_dir(folder)
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in graphs.account_clusters(spark, path).collect()}
    assert got == contact_clusters(pd.read_parquet(f"{path}/users.parquet"))


def test_chains_with_long_cycle_self_loop_and_missing_referrer(spark):
    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)

    def user(uid, ref):
        return (uid, "n", None, "x", f"{uid}@x", 2, ref, None, t0)

    # 1 -> 2 -> 3 -> 2 (a two-account cycle), 4 -> 4, 5 -> 99 (missing), 6 -> 5, 7 alone.
    rows = [user(1, 2), user(2, 3), user(3, 2), user(4, 4), user(5, 99), user(6, 5), user(7, None)]
    t = make_tables(spark, users=rows)
    got = {r.user_id: (r.root_id, r.depth, r.cycle, r.broken)
           for r in graphs.referral_chains(spark, t).collect()}
    frame = pd.DataFrame([(r[0], r[6]) for r in rows], columns=["user_id", "referred_by"])
    assert got == referral_walks(frame)
    assert got[1] == (3, 2, True, False) and got[4] == (4, 0, True, False)
    assert got[6] == (5, 1, False, True)
