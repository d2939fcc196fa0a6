"""Sign-ups: referral codes and the registration pipeline.

Registration applies sign-ups as if inserted one at a time in ``(created_at, user_id)``
order into an empty system, but runs as a handful of set-based rounds:

1. Order-free checks reject rows first: ``missing_field`` (NULL email or password),
   ``too_long`` (name or email over 100 characters, phone over 15) and
   ``unknown_role``.
2. The rest depend on earlier decisions: ``duplicate_email`` (an accepted earlier
   email), ``duplicate_phone`` (an accepted earlier phone; case is ignored in both) and
   ``unknown_referrer`` (the referrer is not an accepted earlier sign-up or the row
   itself). Each round points every open row at one earlier open row that it depends on,
   and notes what follows if that one is accepted or rejected. Links are then doubled: a
   row takes over the link of the row it points at, so a chain of referrals is decided in
   as many steps as its length has binary digits. The earliest open row is decided in
   every round, so the rounds end. Rounds are stored, and each keeps per-key minima
   as partial aggregates, so a phone or email shared by many rows never gathers in one
   task. Reasons are found at the end, when all accepted rows are known.

Accepted customers (role 2) get a wallet. A referred row whose stored code equals its
referrer's stored code (case ignored) earns a sign-up bonus of 50, credited to its
wallet and logged in the ledger, and a pending referral with reward 0 is recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.functions import referral_code_for
from slotledger.operators.ids import assign_ids
from slotledger.operators.rounds import Rounds
from slotledger.session import checkpoint_dir, new_run_dir
from slotledger.sources.schema import SCHEMAS
from slotledger.sources.snapshot import write_version
from slotledger.sources.tables import load_tables

SIGNUP_BONUS = 50
BONUS_DESCRIPTION = "Signup bonus from referral"

# What is known of a sign-up; PRIOR ones were accepted by earlier batches.
OPEN, ACCEPTED, REJECTED, PRIOR = "U", "A", "R", "P"

REFERRAL_CODES_SQL = """
SELECT user_id,
  CASE WHEN referral_code IS NOT NULL THEN referral_code
       WHEN role_id = 2 AND name IS NOT NULL THEN
         left(split_part(upper(name), ' ', 1), 3)
         || left(split_part(upper(name), ' ', len(string_split(name, ' '))), 2) || '1000'
  END AS referral_code,
  COALESCE(referral_code IS NULL AND role_id = 2 AND name IS NOT NULL, false) AS generated
FROM users
"""


def stored_codes(users: DataFrame, explicit_ids: bool = False) -> DataFrame:
    """``user_id, referral_code, generated`` for every account.

    A code is built before the account's id is assigned, so its number is always 1000;
    ``explicit_ids`` builds it from the id instead (``id * 739 + 1000``), as for rows
    inserted with their id supplied.
    """
    code = referral_code_for("name", "role_id", "referral_code",
                             F.col("user_id") if explicit_ids else None)
    generated = (F.col("referral_code").isNull() & (F.col("role_id") == 2)
                 & F.col("name").isNotNull())
    return users.select("user_id", code.alias("referral_code"),
                        F.coalesce(generated, F.lit(False)).alias("generated"))


def referral_codes(spark: SparkSession, source, explicit_ids: bool = False) -> DataFrame:
    """The referral code each account keeps: the supplied one, else one built for customers."""
    t = load_tables(spark, source)
    return stored_codes(t["users"], explicit_ids)


def _static_reason(roles: DataFrame) -> F.Column:
    too_long = ((F.char_length("name") > 100) | (F.char_length("email") > 100)
                | (F.char_length("phone") > 15))
    return (F.when(F.col("email").isNull() | F.col("password").isNull(), "missing_field")
             .when(too_long, "too_long")
             .when(F.col("role_id").isNotNull() & F.col("_role_known").isNull(), "unknown_role"))


def screen_signups(users: DataFrame, roles: DataFrame, accepted_before: DataFrame | None = None) -> DataFrame:
    """Decide every sign-up: ``user_id, accepted, reason``.

    ``accepted_before`` optionally holds accounts already registered by earlier batches
    (``user_id, email, phone, created_at``); they count as accepted earlier sign-ups.
    """
    spark = users.sparkSession
    checkpoint_dir(spark)
    known_roles = roles.select(F.col("role_id"), F.lit(True).alias("_role_known")).distinct()
    u = users.join(known_roles, "role_id", "left")
    u = u.withColumn("_static", _static_reason(roles))
    rejected = u.where(F.col("_static").isNotNull()).select(
        "user_id", F.lit(REJECTED).alias("status"), F.col("_static").alias("reason"))
    order = F.struct("created_at", "user_id")
    cand = u.where(F.col("_static").isNull()).select(
        "user_id", order.alias("o"), F.lower("email").alias("ekey"), F.lower("phone").alias("pkey"),
        F.when(F.col("referred_by") != F.col("user_id"), F.col("referred_by")).alias("ref"), F.lit(OPEN).alias("status"))
    if accepted_before is not None:
        # Accounts of earlier batches precede every row of this one.
        first = F.lit("0001-01-01 00:00:00").cast("timestamp")
        prior = accepted_before.select(
            "user_id", F.struct(first.alias("created_at"), "user_id").alias("o"), F.lower("email").alias("ekey"),
            F.lower("phone").alias("pkey"), F.lit(None).cast("long").alias("ref"), F.lit(PRIOR).alias("status"))
        cand = cand.unionByName(prior)
    rounds = Rounds(spark, "signups")
    state = rounds.store(cand)
    while not state.where(F.col("status") == OPEN).isEmpty():
        state = rounds.store(_decide_round(state))
    decided = _checked(state, state.where(F.col("status") != PRIOR)).select(
        "user_id", F.col("status").alias("status"), F.when(F.col("status") == REJECTED,
            F.when(F.col("_ae") < F.col("o"), "duplicate_email").when(F.col("_ap") < F.col("o"), "duplicate_phone")
             .otherwise("unknown_referrer")).alias("reason"))
    out = decided.unionByName(rejected)
    return out.select("user_id", (F.col("status") == ACCEPTED).alias("accepted"), "reason")


def _checked(state: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the first accepted and open holder of their email and phone, and their referrer's place and status."""
    accepted, live = F.col("status").isin(ACCEPTED, PRIOR), state.where(F.col("status") != REJECTED)
    for key, name in (("ekey", "e"), ("pkey", "p")):
        holders = live.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.min(F.when(accepted, F.col("o"))).alias(f"_a{name}"),
            F.min(F.when(F.col("status") == OPEN, F.col("o"))).alias(f"_u{name}"))
        rows = rows.join(holders, key, "left")
    return rows.join(state.select(F.col("user_id").alias("ref"), F.col("o").alias("_ro"), F.col("status").alias("_rs")), "ref", "left")


def _decide_round(state: DataFrame) -> DataFrame:
    """One round: what open rows can know from decided ones, then from each other along their links."""
    o, ref = F.col("o"), F.col("ref")
    waits_email, waits_phone = F.coalesce(F.col("_ue") < o, F.lit(False)), F.coalesce(F.col("_up") < o, F.lit(False))
    waits_key = waits_email | waits_phone
    lost = ((F.col("_ae") < o) | F.coalesce(F.col("_ap") < o, F.lit(False))
            | (ref.isNotNull() & (F.col("_rs").isNull() | (F.col("_rs") == REJECTED) | (F.col("_ro") > o))))
    waits_ref = ref.isNotNull() & (F.col("_rs") == OPEN)
    # A row falls with its referrer, or with the success of an earlier holder of its email or phone.
    status = F.when(lost, REJECTED).when(waits_ref | waits_key, OPEN).otherwise(ACCEPTED)
    link = F.when(status == OPEN, F.when(waits_ref, ref).when(waits_email, F.col("_ue.user_id")).otherwise(F.col("_up.user_id")))
    rounds = Rounds(state.sparkSession, "signup-links")
    links = rounds.store(_checked(state, state.where(F.col("status") == OPEN)).select(
        "user_id", "o", "ekey", "pkey", "ref", link.alias("link"),
        F.when(link.isNull(), status).when(~waits_ref, REJECTED).when(waits_key, OPEN).otherwise(ACCEPTED).alias("if_accepted"),
        F.when(link.isNull(), status).when(waits_ref, REJECTED).otherwise(OPEN).alias("if_rejected")))
    while not links.where(F.col("link").isNotNull()).isEmpty():
        links = rounds.store(_doubled(links))
    return state.where(F.col("status") != OPEN).unionByName(
        links.select("user_id", "o", "ekey", "pkey", "ref", F.col("if_accepted").alias("status")))


def _doubled(links: DataFrame) -> DataFrame:
    """Every row linked to where its link's row is linked, with what follows from there."""
    there = links.select(F.col("user_id").alias("link"), F.col("link").alias("_next"),
                         F.col("if_accepted").alias("_accepted"), F.col("if_rejected").alias("_rejected"))

    def follows(column: str) -> F.Column:
        return (F.when(F.col("link").isNull() | (F.col(column) == ACCEPTED), F.col("if_accepted"))
                 .when(F.col(column) == REJECTED, F.col("if_rejected")).otherwise(OPEN))

    return links.join(there, "link", "left").select(
        "user_id", "o", "ekey", "pkey", "ref", F.col("_next").alias("link"),
        follows("_accepted").alias("if_accepted"), follows("_rejected").alias("if_rejected"))


def bonuses(users: DataFrame, decisions: DataFrame, codes: DataFrame,
            prior_codes: DataFrame | None = None) -> DataFrame:
    """``user_id, bonus``: 50.00 for accepted referred sign-ups whose code matches the referrer's.

    ``prior_codes`` (``user_id, referral_code``) adds the stored codes of accounts
    registered by earlier batches.
    """
    u = (users.select("user_id", "referred_by").join(decisions, "user_id")
              .join(codes.select("user_id", F.col("referral_code").alias("_code")), "user_id"))
    all_codes = codes.select("user_id", "referral_code")
    if prior_codes is not None:
        all_codes = all_codes.unionByName(prior_codes.select("user_id", "referral_code"))
    ref_codes = all_codes.select(F.col("user_id").alias("referred_by"),
                                 F.col("referral_code").alias("_ref_code"))
    u = u.join(ref_codes, "referred_by", "left")
    match = (F.col("accepted") & F.col("referred_by").isNotNull()
             & (F.lower("_code") == F.lower("_ref_code")))
    bonus = F.when(F.coalesce(match, F.lit(False)), F.lit(SIGNUP_BONUS)).otherwise(F.lit(0))
    return u.select("user_id", bonus.cast("decimal(10,2)").alias("bonus"))


def registration(users: DataFrame, roles: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per sign-up: ``user_id, accepted, reason, referral_code, wallet, bonus``.

    ``prior`` optionally holds accounts registered earlier (``user_id, email, phone,
    created_at, referral_code``); they count as accepted sign-ups before this batch.
    """
    decisions = screen_signups(users, roles, accepted_before=prior)
    codes = stored_codes(users)
    b = bonuses(users, decisions, codes, prior)
    role = users.select("user_id", "role_id")
    return (decisions.join(codes, "user_id").join(b, "user_id").join(role, "user_id")
            .select("user_id", "accepted", "reason", "referral_code",
                    (F.col("accepted") & F.coalesce(F.col("role_id") == 2, F.lit(False))).alias("wallet"),
                    "bonus"))


REFERRAL_SCHEMA = SCHEMAS["referrals"]


def registration_wallets(spark: SparkSession, source) -> DataFrame:
    """The wallets and bonus credits that registering all sign-ups creates, one row per account.

    Wallets and credits are numbered from 1 in sign-up order; accounts with neither are absent.
    """
    t = load_tables(spark, source)
    made = (registration(t["users"], t["roles"]).where(F.col("wallet") | (F.col("bonus") > 0))
            .join(t["users"].select("user_id", "created_at"), "user_id")
            .select("user_id", "created_at", "wallet", "bonus")).checkpoint()
    order = ["created_at", "user_id"]
    wallets = assign_ids(made.where("wallet"), order, "wallet_id").select(
        "user_id", "wallet_id", F.col("bonus").cast("int").alias("balance"))
    credits = assign_ids(made.where("bonus > 0"), order, "txn_id").select(
        "user_id", "txn_id", F.col("bonus").alias("credit"), F.lit(BONUS_DESCRIPTION).alias("description"))
    return wallets.join(credits, "user_id", "full_outer").select(
        "user_id", "wallet_id", "balance", "txn_id", "credit", "description")


def registered_tables(users: DataFrame, roles: DataFrame) -> dict[str, DataFrame]:
    """All tables that registering ``users`` in an empty system makes."""
    result = registration(users, roles).checkpoint()
    full = users.join(result.select("user_id", "accepted", "wallet", "bonus",
                                    F.col("referral_code").alias("_stored")), "user_id")
    accepted = full.where("accepted")
    stored_users = accepted.withColumn("referral_code", F.col("_stored")).select(*users.columns)
    wallet_rows = assign_ids(accepted.where("wallet").select("user_id", "created_at", "bonus"),
                             ["created_at", "user_id"], "wallet_id")
    wallets = wallet_rows.select("wallet_id", "user_id", F.col("bonus").cast("int").alias("amount"))
    rewarded = accepted.where(F.col("bonus") > 0).select("user_id", "referred_by", "created_at", "bonus")
    # Referrals and their bonus credits are numbered over the same rows in the same
    # order, and both stores start empty, so one numbering serves both.
    numbered = assign_ids(rewarded, ["created_at", "user_id"], "referral_id")
    referrals = numbered.select(
        "referral_id", F.col("referred_by").alias("referrer_id"),
        F.col("user_id").alias("referred_user_id"), F.lit(0).alias("reward_amount"),
        F.lit("pending").alias("status"))
    ledger = numbered.select(
        F.col("referral_id").alias("txn_id"), "user_id", F.col("bonus").alias("amount"),
        F.lit("credit").alias("type"), F.lit(BONUS_DESCRIPTION).alias("description"), "created_at")
    rejected = result.where(~F.col("accepted")).select("user_id", "reason")
    return {"users": stored_users, "wallets": wallets, "referrals": referrals,
            "wallet_transactions": ledger, "rejected_signups": rejected, "signup_outcomes": result}


def register_users(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Replay the users table as sign-ups into an empty system and store the outcome.

    Writes a new version with the accepted users (stored codes), wallets (balance 0
    plus any bonus), pending referrals, bonus credits in the ledger and the rejected
    sign-ups with their reason; returns the per-sign-up outcome read back from it.
    """
    t = load_tables(spark, source)
    folder = write_version(spark, registered_tables(t["users"], t["roles"]),
                           new_run_dir(spark, "register_users", out_root))
    return spark.read.parquet(f"{folder}/signup_outcomes.parquet")
