"""A snapshot of the raw exports that meets every declared constraint.

A row stays out if it breaks a constraint or refers, directly or along a chain, to a row that
stays out. Tables come after those they refer to, so one join for each reference carries the
rows left out along; only accounts refer to their own table, and their chains of referrers are
followed by pointer doubling. Work beyond the checks follows the number of rows left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.operators.rounds import Rounds
from slotledger.plans.checks import violations
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.schema import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REFERRAL_FOREIGN_KEYS,
    REFERRAL_STATUSES,
    SCHEMAS,
)
from slotledger.sources.snapshot import write_version
from slotledger.sources.tables import load_tables

REFERENCES = FOREIGN_KEYS + REFERRAL_FOREIGN_KEYS


def _broken_referrals(t) -> list[DataFrame]:
    """Referrals that name an account without a row or have an unknown status."""
    rows = t["referrals"]
    bad = [rows.where(~F.lower("status").isin(*REFERRAL_STATUSES))]
    for _, column, parent, key in REFERRAL_FOREIGN_KEYS:
        known = t[parent].select(F.col(key).alias(column))
        bad.append(rows.where(F.col(column).isNotNull()).join(known, column, "left_anti"))
    return [df.select(F.lit("referrals").alias("table_name"), F.col("referral_id").alias("row_key")) for df in bad]


def nearest_above(nodes: DataFrame) -> DataFrame:
    """``node, distance`` of nodes that have a marked node at or above them.

    ``nodes`` has ``node`` (unique), ``next`` (the node above it, or NULL) and ``distance`` (NULL
    if not marked). After round k the least of ``distance`` plus steps covers 2^k nodes upward,
    also around a cycle; a round that lowers nothing is the last.
    """
    rounds, steps = Rounds(nodes.sparkSession, "nearest_above"), 1
    state = rounds.store(nodes.select("node", "next", F.col("distance").cast("long").alias("distance")))
    while True:
        above = state.select(F.col("node").alias("next"), F.col("next").alias("_next"),
                             F.col("distance").alias("_distance"))
        least = F.least("distance", F.col("_distance") + steps)  # ignores NULLs
        state = rounds.store(state.join(above, "next", "left").select(
            "node", F.col("_next").alias("next"), least.alias("distance"),
            (~least.eqNullSafe(F.col("distance"))).alias("_lowered")))
        if state.where("_lowered").isEmpty():
            return state.where("distance IS NOT NULL").select("node", "distance")
        steps *= 2


def rows_left_out(t) -> dict[str, DataFrame]:
    """For each table, ``row_key, distance`` of the rows that stay out.

    ``distance`` is 0 if the row itself breaks a constraint, else 1 more than the least distance
    among the rows left out that it refers to.
    """
    checkpoint_dir(t.spark)
    broken = violations(t.spark, t).where("detail != 'primary_key'").select("table_name", "row_key")
    broken = reduce(DataFrame.unionByName, [broken, *_broken_referrals(t)]).distinct().checkpoint()
    out: dict[str, DataFrame] = {}
    for table in SCHEMAS:
        key = F.col(PRIMARY_KEYS[table]).alias("row_key")
        found = [broken.where(F.col("table_name") == table).select("row_key", F.lit(0).alias("distance"))]
        for child, column, parent, _ in REFERENCES:
            if child == table != parent:
                above = out[parent].select(F.col("row_key").alias("_parent"), (F.col("distance") + 1).alias("distance"))
                found.append(t[table].select(key, F.col(column).alias("_parent")).join(above, "_parent")
                             .select("row_key", "distance"))
        least = reduce(DataFrame.unionByName, found).groupBy("row_key").agg(F.min("distance").alias("distance"))
        if table == "users":
            least = nearest_above(t["users"].select(key, F.col("referred_by").alias("next")).join(least, "row_key", "left")
                                  .withColumnRenamed("row_key", "node")).withColumnRenamed("node", "row_key")
        out[table] = least.select("row_key", F.col("distance").cast("int").alias("distance")).checkpoint()
    return out


def valid_snapshot(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Write all tables without the rows that break a constraint or depend on such rows.

    Repeated deliveries are written once. The rows left out are written beside the tables as
    ``quarantine``, with their values as JSON. Returns ``table_name, row_key, distance`` of those
    rows; see ``rows_left_out``.
    """
    t = load_tables(spark, source)
    out = rows_left_out(t)
    frames, held = {}, []
    for table, left in out.items():
        key = PRIMARY_KEYS[table]
        rows = t.once(table)
        # Looked up once for both outputs; writing a clustered table reads its rows twice.
        marked = rows.join(left.withColumnRenamed("row_key", key), key, "left").checkpoint()
        frames[table] = marked.where(F.col("distance").isNull()).select(*rows.columns)
        held.append(marked.where(F.col("distance").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "distance",
            F.to_json(F.struct(*rows.columns)).alias("row")))
    frames["quarantine"] = reduce(DataFrame.unionByName, held)
    folder = write_version(spark, frames, new_run_dir(spark, "valid_snapshot", out_root))
    return spark.read.parquet(f"{folder}/quarantine.parquet").select("table_name", "row_key", "distance")
