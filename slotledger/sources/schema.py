"""Declared schemas and constraints of the tables.

Every table is read with its declared schema, never an inferred one. Ids are
``bigint``; money is ``decimal(10,2)``; wallet balances are whole units (``int``);
slot times are seconds since midnight; times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
MONEY = T.DecimalType(10, 2)
TS, DATE = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "roles": _schema(("role_id", L, False), ("role_name", S, True)),
    "users": _schema(
        ("user_id", L, False), ("name", S, True), ("phone", S, True), ("password", S, True),
        ("email", S, True), ("role_id", L, True), ("referred_by", L, True),
        ("referral_code", S, True), ("created_at", TS, True)),
    "venues": _schema(
        ("venue_id", L, False), ("owner_id", L, True), ("name", S, True), ("location", S, True),
        ("description", S, True), ("created_at", TS, True)),
    "slots": _schema(("slot_id", L, False), ("venue_id", L, True), ("start_time", I, True),
                     ("end_time", I, True)),
    "pricing_rules": _schema(("rule_id", L, False), ("venue_id", L, True), ("day_type", S, True),
                             ("price", MONEY, True)),
    "offers": _schema(
        ("offer_id", L, False), ("offer_name", S, True), ("discount_percent", I, True),
        ("valid_from", DATE, True), ("valid_to", DATE, True), ("venue_id", L, True)),
    "bookings": _schema(
        ("booking_id", L, False), ("user_id", L, True), ("slot_id", L, True),
        ("booking_date", DATE, True), ("final_price", MONEY, True), ("status", S, True),
        ("offer_id", L, True), ("created_at", TS, True)),
    "payments": _schema(
        ("payment_id", L, False), ("booking_id", L, True), ("amount", MONEY, True),
        ("status", S, True), ("payment_method", S, True), ("created_at", TS, True)),
    "wallets": _schema(("wallet_id", L, False), ("user_id", L, True), ("amount", I, True)),
    "wallet_transactions": _schema(
        ("txn_id", L, False), ("user_id", L, True), ("amount", MONEY, True), ("type", S, True),
        ("description", S, True), ("created_at", TS, True)),
    "topups": _schema(("topup_id", L, False), ("user_id", L, True), ("amount", MONEY, True),
                      ("created_at", TS, True)),
    "reviews": _schema(
        ("review_id", L, False), ("user_id", L, True), ("venue_id", L, True), ("rating", I, True),
        ("comment", S, True), ("created_at", TS, True)),
    "referrals": _schema(
        ("referral_id", L, False), ("referrer_id", L, True), ("referred_user_id", L, True),
        ("reward_amount", I, True), ("status", S, True)),
}

# The exported tables. Referrals follow from them, so only jobs that need them read them.
TABLE_NAMES = tuple(name for name in SCHEMAS if name != "referrals")

# Tables whose feeds may deliver the same row twice; equal ids mean identical rows.
REPEATING_TABLES = ("bookings", "payments", "topups")

# First column of every table: its primary key.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Allowed values of the enumerated columns (compared ignoring case).
ENUMS = {
    ("roles", "role_name"): ("admin", "user", "owner"),
    ("pricing_rules", "day_type"): ("weekday", "weekend"),
    ("bookings", "status"): ("pending", "confirmed", "cancelled"),
    ("payments", "payment_method"): ("UPI", "WALLET", "CARD"),
    ("wallet_transactions", "type"): ("credit", "debit"),
}

BOOKING_STATUSES = ENUMS[("bookings", "status")]
PAYMENT_METHODS = ENUMS[("payments", "payment_method")]

# Columns that must not be empty, beyond the primary keys.
REQUIRED = (
    ("users", "password"), ("users", "email"), ("venues", "owner_id"),
    ("offers", "discount_percent"), ("offers", "valid_from"), ("offers", "valid_to"),
)

# Declared text widths, in characters.
WIDTHS = (
    ("users", "name", 100), ("users", "phone", 15), ("users", "password", 255),
    ("users", "email", 100), ("users", "referral_code", 20), ("venues", "name", 100),
    ("venues", "location", 255), ("offers", "offer_name", 100), ("payments", "status", 50),
    ("wallet_transactions", "description", 255),
)

# References: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("users", "role_id", "roles", "role_id"),
    ("users", "referred_by", "users", "user_id"),
    ("venues", "owner_id", "users", "user_id"),
    ("bookings", "user_id", "users", "user_id"),
    ("wallets", "user_id", "users", "user_id"),
    ("wallet_transactions", "user_id", "users", "user_id"),
    ("topups", "user_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("slots", "venue_id", "venues", "venue_id"),
    ("pricing_rules", "venue_id", "venues", "venue_id"),
    ("offers", "venue_id", "venues", "venue_id"),
    ("reviews", "venue_id", "venues", "venue_id"),
    ("bookings", "slot_id", "slots", "slot_id"),
    ("bookings", "offer_id", "offers", "offer_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
)

# The same for referrals, whose table need not exist.
REFERRAL_STATUSES = ("pending", "rewarded")
REFERRAL_ENUMS = {("referrals", "status"): REFERRAL_STATUSES}
REFERRAL_FOREIGN_KEYS = (
    ("referrals", "referrer_id", "users", "user_id"),
    ("referrals", "referred_user_id", "users", "user_id"),
)

# Unique keys beyond the primary keys: (table, constraint name, columns).
UNIQUE_KEYS = (
    ("users", "users_phone", ("phone",)),
    ("users", "users_email", ("email",)),
    ("wallets", "wallets_user_id", ("user_id",)),
    ("bookings", "bookings_slot_date", ("slot_id", "booking_date")),
)

# Columns each stored snapshot is clustered by, so that lookups by these keys
# read few files (the role secondary indexes play in a row store).
CLUSTER_KEYS = {
    "roles": ("role_id",),
    "users": ("user_id",),
    "venues": ("venue_id",),
    "slots": ("venue_id", "slot_id"),
    "pricing_rules": ("venue_id", "day_type"),
    "offers": ("venue_id", "valid_from"),
    "bookings": ("booking_id",),
    "payments": ("booking_id", "payment_id"),
    "wallets": ("user_id",),
    "wallet_transactions": ("user_id", "txn_id"),
    "topups": ("user_id", "topup_id"),
    "reviews": ("venue_id", "review_id"),
    "referrals": ("referrer_id", "referral_id"),
}

# Further columns that rows are looked up by, one value at a time. Stored files carry Bloom
# filters for them, since their values lie scattered over all files.
LOOKUP_KEYS = {
    "users": ("email", "phone", "referral_code"),
    "bookings": ("user_id", "slot_id"),
    "payments": ("payment_id",),
    "reviews": ("user_id",),
}
