"""Account graphs: referral chains and clusters of accounts sharing contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.operators.graph import connected_components, follow_to_end, walk_until_repeat
from slotledger.sources.tables import load_tables


def referral_chains(spark: SparkSession, source) -> DataFrame:
    """For every account, the top of its referral chain, its depth and how the walk ended.

    The walk follows ``referred_by`` while it names an existing account not yet
    visited. ``cycle`` marks walks stopped by a repeat (a self-referral stops at depth
    0), ``broken`` walks stopped by a referrer that names no account.
    """
    t = load_tables(spark, source)
    users = t["users"].select("user_id", "referred_by")
    known = users.select(F.col("user_id").alias("_rid"), F.lit(True).alias("_exists"))
    u = users.join(known, F.col("referred_by") == F.col("_rid"), "left")
    ref, uid = F.col("referred_by"), F.col("user_id")
    follows = ref.isNotNull() & F.col("_exists").isNotNull() & (ref != uid)
    stop = (F.when(ref.isNull(), "root").when(F.col("_exists").isNull(), "broken")
             .when(ref == uid, "cycle"))
    nodes = u.select(F.col("user_id").alias("node"), F.when(follows, ref).alias("next"),
                     F.when(~follows, stop).alias("stop")).checkpoint()
    ends = follow_to_end(nodes)
    finished = ends.where(F.col("end").isNotNull())
    circling = ends.where(F.col("end").isNull()).select("node")
    looped = walk_until_repeat(circling, nodes).withColumn("stop", F.lit("cycle"))
    out = finished.unionByName(looped)
    return out.select(F.col("node").alias("user_id"), F.col("end").alias("root_id"),
                      F.col("steps").cast("int").alias("depth"),
                      (F.col("stop") == "cycle").alias("cycle"),
                      (F.col("stop") == "broken").alias("broken"))


def contact_keys(users: DataFrame) -> DataFrame:
    """``(node, key)`` edges: the normalised email and the digits of the phone."""
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    by_email = users.select(F.col("user_id").alias("node"), F.concat(F.lit("e:"), email).alias("key"))
    by_email = by_email.where(email.isNotNull() & (email != ""))
    by_phone = users.where(digits.isNotNull() & (digits != "")).select(
        F.col("user_id").alias("node"), F.concat(F.lit("p:"), digits).alias("key"))
    return by_email.unionByName(by_phone)


def account_clusters(spark: SparkSession, source) -> DataFrame:
    """Accounts linked, directly or through a chain, by a shared email or phone.

    Emails compare trimmed and case-folded, phones by their digits; empty values link
    nothing. One row per account in a cluster of two or more, with the cluster's
    smallest ``user_id`` as ``cluster_id``.
    """
    t = load_tables(spark, source)
    edges = contact_keys(t["users"])
    # Only keys held by two or more accounts can link anything.
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    linked = edges.join(shared.select("key"), "key")
    comps = connected_components(linked)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component").where(F.col("cluster_size") >= 2)
                 .select(F.col("node").alias("user_id"), F.col("component").alias("cluster_id"),
                         F.col("cluster_size").cast("long")))
