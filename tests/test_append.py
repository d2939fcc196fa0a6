"""Bulk insert: defaults, screening, unique keys across stored and new rows, ids."""

import datetime
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T
from support import make_tables

from slotledger.plans.append import append_rows

T0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
AS_OF = datetime.datetime(2025, 2, 1, tzinfo=datetime.timezone.utc)


def test_first_row_on_each_key_wins_and_ids_follow_the_maximum(spark):
    # Made-up accounts for the test; passwords are placeholders.
    stored = [(1, "Old", "999", "pw", "old@x", 2, None, None, T0),
              (7, "Other", "555", "pw", "other@x", 2, None, None, T0)]
    t = make_tables(spark, users=stored, roles=[(1, "admin"), (2, "user"), (3, "owner")])
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("phone", T.StringType()),
                           T.StructField("email", T.StringType()), T.StructField("password", T.StringType()),
                           T.StructField("role_id", T.LongType())])
    batch = spark.createDataFrame([
        (1, "1", "a@x", "pw", 2), (2, "1", "b@x", "pw", 2), (3, "2", "b@x", "pw", 2),
        (4, "3", "OLD@x", "pw", 2), (5, "4", None, "pw", 2), (6, "5", "c@x", "pw", 9)], schema)
    after, outcomes = append_rows(t, "users", batch, "seq", AS_OF)
    got = {r.seq: (r.accepted, r.reason, r.user_id) for r in outcomes.collect()}
    assert got == {1: (True, None, 8), 2: (False, "unique:users_phone", None),
                   3: (True, None, 9), 4: (False, "unique:users_email", None),
                   5: (False, "not_null:email", None), 6: (False, "foreign_key:role_id", None)}
    added = after.where(F.col("user_id") > 7).orderBy("user_id").collect()
    assert [r.created_at for r in added] == [AS_OF.replace(tzinfo=None)] * 2
    assert [r.name for r in added] == [None, None]


def test_omitted_balance_defaults_to_zero_but_explicit_null_stays(spark):
    t = make_tables(spark, users=[(1, "A", None, "pw", "a@x", 2, None, None, T0),
                                  (2, "B", None, "pw", "b@x", 2, None, None, T0)],
                    wallets=[(5, 1, 10)])
    omitted = spark.createDataFrame([(1, 2)], "seq long, user_id long")
    _, out = append_rows(t, "wallets", omitted, "seq", AS_OF)
    after, _ = append_rows(t, "wallets", omitted, "seq", AS_OF)
    assert [(r.wallet_id, r.amount) for r in after.where("wallet_id = 6").collect()] == [(6, 0)]
    explicit = spark.createDataFrame([(1, 2, None)], "seq long, user_id long, amount int")
    after, _ = append_rows(t, "wallets", explicit, "seq", AS_OF)
    assert [r.amount for r in after.where("wallet_id = 6").collect()] == [None]


def test_batch_rows_are_screened_as_if_inserted_one_at_a_time(spark):
    """Accounts with their ids: keys of rejected rows stay free, parents must be accepted earlier."""
    rng = random.Random(7)
    rows = []
    for seq in range(120):
        parent = rng.choice([None, None, rng.randrange(1, 90), 500])
        rows.append((seq, rng.randrange(1, 90), str(rng.randrange(60)), f"{rng.choice('aA')}{rng.randrange(60)}@x",
                     "pw", 2, parent))
    # Made-up accounts for the test; passwords are placeholders.
    t = make_tables(spark, roles=[(2, "user")],
                    users=[(500, "Old", "59", "pw", "a59@x", 2, None, None, T0)])
    batch = spark.createDataFrame(rows, "seq long, user_id long, phone string, email string, "
                                        "password string, role_id long, referred_by long")
    ids, phones, emails, want = {500}, {"59"}, {"a59@x"}, {}
    for seq, user, phone, email, _, _, parent in rows:
        want[seq] = ("foreign_key:referred_by" if parent not in (None, user) and parent not in ids
                     else "unique:users_pkey" if user in ids else "unique:users_phone" if phone in phones
                     else "unique:users_email" if email.lower() in emails else None)
        if want[seq] is None:
            ids.add(user)
            phones.add(phone)
            emails.add(email.lower())
    after, outcomes = append_rows(t, "users", batch, "seq", AS_OF)
    assert {r.seq: r.reason for r in outcomes.collect()} == want
    assert {r.user_id for r in after.collect()} == ids
