"""Generic bulk insert: defaults, constraint screening and id assignment.

``append_rows`` takes any of the tables and a batch of new rows that may omit columns:

1. Omitted columns get their defaults: ``created_at`` the supplied clock, wallet
   balances and referral rewards 0, everything else NULL. A column that is present
   but NULL stays NULL.
2. Rows are screened with the table's constraints: required columns, text widths,
   allowed values, the rating range, references (against the parent table, and for
   self-references also against earlier accepted rows of the batch) and unique keys
   (against stored rows and earlier accepted rows of the batch; text keys compare
   ignoring case). The first failing check gives the reason; a rejected row claims no key.
3. Accepted rows get increasing ids after the current maximum, in batch order.

The batch order is a caller-supplied sequence column, since new rows have no id yet.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.operators.ids import assign_ids
from slotledger.session import checkpoint_dir
from slotledger.sources.schema import (
    ENUMS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REFERRAL_ENUMS,
    REFERRAL_FOREIGN_KEYS,
    REQUIRED,
    SCHEMAS,
    UNIQUE_KEYS,
    WIDTHS,
)

ZERO_DEFAULTS = {("wallets", "amount"), ("referrals", "reward_amount")}


def apply_defaults(rows: DataFrame, table: str, as_of: datetime.datetime) -> DataFrame:
    """Fill the columns ``rows`` omits; present columns are kept as they are."""
    out = rows
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns or field.name == PRIMARY_KEYS[table]:
            continue
        if field.name == "created_at":
            value = F.lit(as_of)
        elif (table, field.name) in ZERO_DEFAULTS:
            value = F.lit(0)
        else:
            value = F.lit(None)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out


def _first_failure(reasons) -> F.Column:
    return reduce(lambda acc, r: F.coalesce(acc, r), reasons, F.lit(None).cast("string"))


def screen_rows(batch: DataFrame, table: str, existing: dict, seq: str) -> DataFrame:
    """Add ``reason`` (NULL when the row passes) to each batch row."""
    pk = PRIMARY_KEYS[table]
    reasons = []
    for t, col in REQUIRED:
        if t == table:
            reasons.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    for t, col, width in WIDTHS:
        if t == table:
            reasons.append(F.when(F.char_length(col) > width, F.lit(f"too_long:{col}")))
    for (t, col), allowed in (ENUMS | REFERRAL_ENUMS).items():
        if t == table:
            bad = F.col(col).isNotNull() & ~F.lower(F.col(col)).isin(*[a.lower() for a in allowed])
            reasons.append(F.when(bad, F.lit(f"enum:{col}")))
    if table == "reviews":
        reasons.append(F.when(~F.col("rating").between(1, 5), F.lit("range:rating")))
    b = batch.withColumn("reason", _first_failure(reasons))
    parents = []
    for child, col, parent, pkey in FOREIGN_KEYS + REFERRAL_FOREIGN_KEYS:
        if child != table:
            continue
        keys = (existing[parent].select(F.col(pkey).alias("_fk")).distinct()
                                .withColumn("_fk_ok", F.lit(True)))
        b = b.join(keys, F.col(col) == F.col("_fk"), "left")
        missing = F.col(col).isNotNull() & F.col("_fk_ok").isNull()
        if parent == table and pk in batch.columns:
            # The parent may be an earlier row of the batch, or the row itself.
            parents.append(col)
            b = b.withColumn(f"_parent_{col}", F.when(missing & (F.col(col) != F.col(pk)), F.col(col)))
        else:
            b = b.withColumn("reason", F.coalesce("reason", F.when(missing, F.lit(f"foreign_key:{col}"))))
        b = b.drop("_fk", "_fk_ok")
    keys = [(f"{table}_pkey", (pk,))] if pk in batch.columns else []
    keys += [(name, cols) for t, name, cols in UNIQUE_KEYS if t == table]
    if not keys:
        return b
    decided = _screen_in_order(b, existing[table], pk, keys, parents, seq)
    return b.drop("reason", *[f"_parent_{col}" for col in parents]).join(decided, seq)


def _key(df: DataFrame, cols) -> F.Column:
    """A unique key as one value, NULL when any of its columns is; text ignores case."""
    types = dict(df.dtypes)
    parts = [(F.lower(c) if types[c] == "string" else F.col(c)).alias(f"k{i}") for i, c in enumerate(cols)]
    return F.when(reduce(lambda a, c: a & c, [F.col(c).isNotNull() for c in cols]), F.struct(*parts))


def _screen_in_order(b: DataFrame, stored: DataFrame, pk: str, keys, parents, seq: str) -> DataFrame:
    """``seq, reason`` as if the rows were inserted one at a time in ``seq`` order.

    In each round, a row is decided once no undecided earlier row can change its outcome.
    The earliest undecided row always is, and all later rows on its keys follow at once.
    """
    checkpoint_dir(b.sparkSession)
    own = [F.col(pk).alias("_pk")] if parents else []
    state = b.select(seq, "reason", F.when(F.col("reason").isNull(), "open").otherwise("out").alias("_status"),
                     *own, *[f"_parent_{col}" for col in parents],
                     *[_key(b, cols).alias(name) for name, cols in keys])
    for name, cols in keys:
        taken = (stored.select(_key(stored, cols).alias(name)).where(F.col(name).isNotNull()).distinct()
                       .withColumn(f"_stored_{name}", F.lit(True)))
        state = state.join(taken, name, "left")
    state = state.checkpoint()
    while not state.where("_status = 'open'").isEmpty():
        state = _decide_open(state, keys, parents, seq).checkpoint()
    return state.select(seq, "reason")


def _decide_open(state: DataFrame, keys, parents, seq: str) -> DataFrame:
    """One round over the open rows; see ``_screen_in_order``."""
    def earliest(key: str, name: str) -> DataFrame:
        return (state.where(F.col(key).isNotNull() & (F.col("_status") != "out")).groupBy(F.col(key).alias(name))
                     .agg(F.min(F.when(F.col("_status") == "in", F.col(seq))).alias(f"_in_{name}"),
                          F.min(F.when(F.col("_status") == "open", F.col(seq))).alias(f"_open_{name}")))

    rows, verdict = state.where("_status = 'open'"), F
    for col in parents:
        name = f"_parent_{col}"
        rows = rows.join(earliest("_pk", name), name, "left")
        waits = F.col(f"_open_{name}") < F.col(seq)
        found = F.coalesce(F.col(f"_in_{name}") < F.col(seq), F.lit(False))
        verdict = verdict.when(F.col(name).isNotNull() & ~found & F.coalesce(~waits, F.lit(True)),
                               F.lit(f"foreign_key:{col}"))
        verdict = verdict.when(F.col(name).isNotNull() & ~found, F.lit("wait"))
    for name, _ in keys:
        rows = rows.join(earliest(name, name), name, "left")
        verdict = verdict.when(F.col(f"_stored_{name}") | (F.col(f"_in_{name}") < F.col(seq)),
                               F.lit(f"unique:{name}"))
        verdict = verdict.when(F.col(f"_open_{name}") < F.col(seq), F.lit("wait"))
    decided = rows.withColumn("reason", verdict.otherwise(F.lit(None)))
    status = (F.when(F.col("reason") == "wait", "open").when(F.col("reason").isNull(), "in").otherwise("out"))
    decided = decided.withColumn("_status", status).withColumn(
        "reason", F.when(F.col("_status") == "out", F.col("reason")))
    return state.where("_status != 'open'").unionByName(decided.select(*state.columns))


def append_rows(existing: dict, table: str, rows: DataFrame, seq: str,
                as_of: datetime.datetime) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` into ``table``: returns ``(table after the insert, outcomes)``.

    ``existing`` maps table names to stored DataFrames (a ``Tables`` works). Outcomes
    have one row per batch row: ``seq``, ``accepted``, ``reason`` and the new id.
    """
    pk = PRIMARY_KEYS[table]
    filled = apply_defaults(rows, table, as_of)
    screened = screen_rows(filled, table, existing, seq).checkpoint()
    base = existing[table].agg(F.coalesce(F.max(pk), F.lit(0))).first()[0]
    accepted = screened.where(F.col("reason").isNull())
    if pk in rows.columns:
        with_ids = accepted
    else:
        with_ids = assign_ids(accepted, [seq], pk, base)
    stored = existing[table].unionByName(with_ids.select(*SCHEMAS[table].names))
    outcomes = (screened.where(F.col("reason").isNotNull())
                .select(seq, F.lit(False).alias("accepted"), "reason", F.lit(None).cast("long").alias(pk))
                .unionByName(with_ids.select(seq, F.lit(True).alias("accepted"),
                                             F.lit(None).cast("string").alias("reason"), pk)))
    return stored, outcomes
