"""Cleaned views of the fact tables that many jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.functions import is_confirmed, is_paid
from slotledger.sources.tables import Tables


def once_clustered(df: DataFrame, id_col: str, cluster_col: str) -> DataFrame:
    """Collapse repeated deliveries (equal ``id_col``) with one shuffle on ``cluster_col``.

    Copies share every column, so hash-partitioning on ``cluster_col`` puts them in one
    partition; a row-level ``distinct`` then runs there as a local hash aggregate, and a
    following join or aggregate on ``cluster_col`` needs no further exchange.
    """
    return df.repartition(cluster_col).distinct()


def payments_by_booking(t: Tables, paid_only: bool = False, columns=None) -> DataFrame:
    """Payments naming a booking, each once, partitioned by ``booking_id``."""
    p = t["payments"].where(F.col("booking_id").isNotNull())
    if paid_only:
        p = p.where(is_paid("status"))
    if columns is not None:
        p = p.select(*sorted(set(columns) | {"payment_id", "booking_id"}))
    return once_clustered(p, "payment_id", "booking_id")


def bookings_once(t: Tables, confirmed_only: bool = False, columns=None) -> DataFrame:
    """Bookings, each once (optionally only confirmed ones), partitioned by ``booking_id``."""
    b = t["bookings"]
    if confirmed_only:
        b = b.where(is_confirmed("status"))
    if columns is not None:
        b = b.select(*sorted(set(columns) | {"booking_id"}))
    return b.repartition("booking_id").distinct()


def counted_payments(t: Tables, columns=("amount",)) -> DataFrame:
    """Paid payments on confirmed bookings: the revenue definition of the reports."""
    pay = payments_by_booking(t, paid_only=True, columns=columns)
    confirmed = t["bookings"].where(is_confirmed("status")).select("booking_id")
    return pay.join(confirmed, "booking_id", "left_semi")


def counted_with_booking(t: Tables, booking_columns, payment_columns=("amount",)) -> DataFrame:
    """Counted payments joined to their confirmed booking's ``booking_columns``.

    One scan of bookings serves both the confirmed filter and the looked-up columns;
    both sides are de-duplicated with a shuffle on ``booking_id``, which the join reuses.
    """
    pay = payments_by_booking(t, paid_only=True, columns=payment_columns)
    b = bookings_once(t, confirmed_only=True, columns=booking_columns)
    return pay.join(b, "booking_id")
