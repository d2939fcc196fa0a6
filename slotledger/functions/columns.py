"""Canonical forms of the free-text columns and other shared expressions.

Status and method columns arrive in mixed case and with padding, so every job
compares their trimmed, case-folded form. Names are grouped ignoring case, keeping
white space and accents, and shown as their least spelling in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotledger.sources.schema import BOOKING_STATUSES, PAYMENT_METHODS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canon(col) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(_c(col)))


def booking_status(col="status") -> Column:
    """pending, confirmed or cancelled; anything else is NULL."""
    s = canon(col)
    return F.when(s.isin(*BOOKING_STATUSES), s)


def is_confirmed(col="status") -> Column:
    return canon(col) == F.lit("confirmed")


def is_paid(col="status") -> Column:
    return canon(col) == F.lit("paid")


def payment_method(col="payment_method") -> Column:
    """UPI, WALLET or CARD; anything else is NULL."""
    m = F.upper(F.trim(_c(col)))
    return F.when(m.isin(*PAYMENT_METHODS), m)


def name_key(col="name") -> Column:
    """Grouping key for names: case ignored, white space and accents kept."""
    return F.lower(_c(col))


def is_weekend(date_col) -> Column:
    """Saturday or Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(_c(date_col)).isin(1, 7)


def start_hour(col="start_time") -> Column:
    """Whole hour of a time given in seconds since midnight, rounded down."""
    return F.floor(_c(col) / F.lit(3600)).cast("int")


def round_half_up(col, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``; ``bround`` rounds to even)."""
    return F.round(_c(col), scale)


def percent_text(part, whole) -> Column:
    """``100 * part / whole`` rounded half up to one decimal, as text such as ``55.6%``.

    Computed in exact integer tenths of a percent: (2000 * part + whole) div (2 * whole).
    """
    part, whole = _c(part).cast("long"), _c(whole).cast("long")
    num, den = part * 2000 + whole, whole * 2
    tenths = ((num - F.pmod(num, den)) / den).cast("long")
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."),
                    F.pmod(tenths, F.lit(10)).cast("string"), F.lit("%"))


def referral_code_for(name, role_id, supplied, id_part=None) -> Column:
    """The referral code an account keeps.

    The supplied code is kept exactly. Otherwise a customer (role 2) gets the first 3
    characters of the first piece and the first 2 of the last piece of its upper-cased
    name (split on single spaces; a one-word name serves as both), followed by the
    number ``1000`` (or ``id * 739 + 1000`` when ``id_part`` is given). A NULL name
    gives NULL and other roles get NULL.
    """
    upper = F.upper(_c(name))
    first = F.substring_index(upper, " ", 1)
    last = F.substring_index(upper, " ", -1)
    suffix = F.lit("1000") if id_part is None else (_c(id_part) * 739 + 1000).cast("string")
    built = F.concat(F.left(first, F.lit(3)), F.left(last, F.lit(2)), suffix)
    return F.coalesce(_c(supplied), F.when(_c(role_id) == 2, built))


def update_where(df, cond, assignments: dict):
    """Conditional update of a DataFrame: ``col = value`` where ``cond`` holds.

    A NULL condition leaves the row unchanged, as an SQL ``UPDATE ... WHERE`` does.
    Stored Parquet tables are not updated in place; write the result as a new version.
    """
    # The condition is evaluated once, before any column changes.
    out = df.withColumn("_update_hit", F.coalesce(_c(cond), F.lit(False)))
    new = {name: F.when(F.col("_update_hit"), value if isinstance(value, Column) else F.lit(value))
                  .otherwise(F.col(name)) for name, value in assignments.items()}
    return out.withColumns(new).drop("_update_hit")
