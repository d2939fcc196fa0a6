"""Duplicate accounts merged into one, with all that belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotledger.plans.graphs import account_clusters
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.schema import SCHEMAS
from slotledger.sources.snapshot import read_version, write_version
from slotledger.sources.tables import load_tables

#: Tables that name accounts, with the columns that do; accounts and wallets are merged instead.
ACCOUNT_COLUMNS = {
    "venues": ("owner_id",), "bookings": ("user_id",), "wallet_transactions": ("user_id",), "topups": ("user_id",),
    "reviews": ("user_id",), "referrals": ("referrer_id", "referred_user_id"),
}

MERGED_SCHEMA = T.StructType([*SCHEMAS["users"].fields, T.StructField("accounts", T.LongType())])


def moved(rows: DataFrame, became: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the accounts in ``columns`` replaced by those they became (``user_id, became``)."""
    names = rows.columns
    for column in columns:
        new = became.select(F.col("user_id").alias(column), F.col("became").alias("_became"))
        rows = rows.join(new, column, "left").withColumn(column, F.coalesce("_became", column)).drop("_became")
    return rows.select(*names)


def merged_users(users: DataFrame, became: DataFrame) -> DataFrame:
    """One row per account that stays, with the number of ``accounts`` it unites.

    Each value comes from the united account with the smallest id that has one. Referrers are
    replaced first; an account that would refer itself has none.
    """
    stays = users.select("user_id").join(became, "user_id", "left").select(
        "user_id", F.coalesce("became", "user_id").alias("stays"))
    united = moved(users, became, "referred_by").join(stays, "user_id")
    united = united.withColumn("referred_by", F.nullif("referred_by", "stays"))

    def first(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("user_id"))).alias(column)

    taken = [first(c) for c in users.columns if c not in ("user_id", "created_at")]
    return united.groupBy("stays").agg(F.count(F.lit(1)).alias("accounts"), F.min("created_at").alias("created_at"),
                                       *taken).withColumnRenamed("stays", "user_id")


def merged_wallets(wallets: DataFrame, users: DataFrame, became: DataFrame) -> DataFrame:
    """One wallet for each account that has any: the one with the smallest id, holding all their money.

    Wallets without an account, or of one that has no row, stay as they are.
    """
    known = users.select("user_id")
    held = moved(wallets.join(known, "user_id", "left_semi"), became, "user_id")
    one = held.groupBy("user_id").agg(F.min("wallet_id").alias("wallet_id"), F.sum("amount").cast("int").alias("amount"))
    return one.unionByName(wallets.join(known, "user_id", "left_anti")).select(*wallets.columns)


def merged_tables(t) -> dict[str, DataFrame]:
    """All tables that name accounts after merging, and ``merged_accounts``: which account became which."""
    checkpoint_dir(t.spark)
    became = (account_clusters(t.spark, t).where("user_id <> cluster_id")
              .select("user_id", F.col("cluster_id").alias("became")).checkpoint())
    return {"users": merged_users(t["users"], became), "wallets": merged_wallets(t["wallets"], t["users"], became),
            "merged_accounts": became,
            **{name: moved(t.once(name), became, *columns) for name, columns in ACCOUNT_COLUMNS.items()}}


MERGE_ACCOUNTS_SQL = """
WITH RECURSIVE c AS (SELECT user_id, lower(trim(email)) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM users),
k AS (SELECT user_id, 'e:' || email AS key FROM c WHERE email <> ''
      UNION ALL SELECT user_id, 'p:' || phone FROM c WHERE phone <> ''),
e AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM k a JOIN k b ON a.key = b.key),
r AS (SELECT user_id, user_id AS other FROM users UNION SELECT r.user_id, e.other FROM r JOIN e ON e.user_id = r.other),
m AS (SELECT user_id, MIN(other) AS stays FROM r GROUP BY 1),
u AS (SELECT u.*, m.stays, NULLIF(COALESCE(f.stays, u.referred_by), m.stays) AS referrer
      FROM users u JOIN m ON m.user_id = u.user_id LEFT JOIN m f ON f.user_id = u.referred_by),
b AS (SELECT m.stays, COUNT(DISTINCT booking_id) AS n FROM bookings JOIN m USING (user_id) GROUP BY 1),
w AS (SELECT m.stays, SUM(amount) AS balance FROM wallets JOIN m USING (user_id) GROUP BY 1)
SELECT u.stays AS user_id, COUNT(*) AS accounts,
  arg_min(name, user_id) FILTER (WHERE name IS NOT NULL) AS name,
  arg_min(phone, user_id) FILTER (WHERE phone IS NOT NULL) AS phone,
  arg_min(email, user_id) FILTER (WHERE email IS NOT NULL) AS email,
  arg_min(role_id, user_id) FILTER (WHERE role_id IS NOT NULL) AS role_id,
  MIN(created_at) AS created_at,
  arg_min(referrer, user_id) FILTER (WHERE referrer IS NOT NULL) AS referred_by,
  COALESCE(MAX(b.n), 0) AS bookings, CAST(MAX(w.balance) AS BIGINT) AS balance
FROM u LEFT JOIN b ON b.stays = u.stays LEFT JOIN w ON w.stays = u.stays
GROUP BY u.stays
"""


def merge_accounts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Merge accounts that share an email or phone, and move all they own to the one that stays.

    The account with the smallest id of each cluster stays. Writes a new version of every table
    that names accounts, and which account became which. Returns the accounts that stay, each
    with its bookings and balance counted in what was written. Referrals between accounts that
    are now one keep their row.
    """
    t = load_tables(spark, source)
    folder = write_version(spark, merged_tables(t), new_run_dir(spark, "merge_accounts", out_root))
    users = spark.read.schema(MERGED_SCHEMA).parquet(f"{folder}/users.parquet")
    booked = read_version(spark, folder, "bookings").groupBy("user_id").agg(F.count(F.lit(1)).alias("bookings"))
    wallets = read_version(spark, folder, "wallets").select("user_id", F.col("amount").cast("long").alias("balance"))
    return users.join(booked, "user_id", "left").join(wallets, "user_id", "left").select(
        "user_id", "accounts", "name", "phone", "email", "role_id", "created_at", "referred_by",
        F.coalesce("bookings", F.lit(0)).alias("bookings"), "balance")
