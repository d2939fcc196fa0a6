"""Writes: snapshots round-trip exactly; top-ups append one credit each after the maximum id."""

import glob
import os

from pyspark.sql import functions as F
from support import data_dir

from slotledger.plans import maintenance
from slotledger.sources.schema import TABLE_NAMES
from slotledger.sources.snapshot import MARKER, read_version
from slotledger.sources.tables import load_tables


def _version(df):
    return os.path.dirname(df.inputFiles()[0].replace("file://", "").rsplit("/", 1)[0])


def test_snapshot_round_trips_every_table_and_keeps_earlier_versions(spark, tmp_path):
    path = data_dir("odd")
    t = load_tables(spark, path)
    counts = {r.table_name: r.rows for r in
              maintenance.write_snapshot(spark, path, out_root=str(tmp_path)).collect()}
    maintenance.write_snapshot(spark, path, out_root=str(tmp_path))
    versions = sorted(glob.glob(f"{tmp_path}/write_snapshot/*/v-*"))
    assert len(versions) == 2 and all(os.path.exists(f"{v}/{MARKER}") for v in versions)
    for name in TABLE_NAMES:
        back = read_version(spark, versions[0], name)
        assert counts[name] == t[name].count()
        assert back.exceptAll(t[name]).isEmpty() and t[name].exceptAll(back).isEmpty()


def test_top_ups_append_one_credit_each(spark, tmp_path):
    path = data_dir("sf0.001")
    t = load_tables(spark, path)
    wallets = maintenance.top_up_wallets(spark, path, out_root=str(tmp_path))
    folder = _version(wallets)
    ledger = read_version(spark, folder, "wallet_transactions")
    old = t["wallet_transactions"]
    applied = (t.once("topups").where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()))
    new = ledger.join(old.select("txn_id"), "txn_id", "left_anti")
    assert new.count() == applied.count()
    assert new.agg(F.min("txn_id")).first()[0] == old.agg(F.max("txn_id")).first()[0] + 1
    assert new.select("txn_id").distinct().count() == new.count()
    assert new.where("type != 'credit' OR description != 'Wallet Top-up'").isEmpty()
    got = new.groupBy("user_id").agg(F.sum("amount").alias("s"))
    want = applied.groupBy("user_id").agg(F.sum("amount").alias("s"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
