"""Column expressions shared by the jobs (all built-in Spark functions)."""

from slotledger.functions.columns import (
    booking_status,
    canon,
    is_confirmed,
    is_paid,
    is_weekend,
    name_key,
    payment_method,
    percent_text,
    referral_code_for,
    round_half_up,
    start_hour,
    update_where,
)

__all__ = [
    "booking_status", "canon", "is_confirmed", "is_paid", "is_weekend", "name_key",
    "payment_method", "percent_text", "referral_code_for", "round_half_up", "start_hour",
    "update_where",
]
