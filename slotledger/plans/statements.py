"""Books by month: what each wallet did, and which revenue still has to be earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotledger.functions import canon
from slotledger.operators.facts import counted_with_booking
from slotledger.sources.tables import load_tables

MONEY_SUM = "decimal(20,2)"


def _month(column: str) -> F.Column:
    return F.trunc(F.to_date(column), "month")


def _total(amount: F.Column) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


WALLET_STATEMENTS_SQL = """
WITH w AS (SELECT user_id, SUM(amount) AS balance FROM wallets WHERE user_id IS NOT NULL GROUP BY 1),
m AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS entries,
        COALESCE(SUM(amount) FILTER (WHERE lower(trim(type)) = 'credit'), 0) AS credits,
        COALESCE(SUM(amount) FILTER (WHERE lower(trim(type)) = 'debit'), 0) AS debits
      FROM wallet_transactions WHERE user_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT m.*, w.balance + COALESCE((SELECT SUM(l.debits - l.credits) FROM m l
                                        WHERE l.user_id = m.user_id AND l.month > m.month), 0) AS closing
      FROM m LEFT JOIN w ON w.user_id = m.user_id)
SELECT user_id, month, closing - credits + debits AS opening, credits, debits, closing, entries FROM s
"""


def wallet_statements(spark: SparkSession, source) -> DataFrame:
    """Opening balance, money in, money out and closing balance of every account and month.

    The stored balance is the truth, so statements run backwards from it: the last closing is
    the balance of all wallets of the account, and each opening is the closing before it. Both
    are NULL for accounts without a balance. Months without ledger rows have no statement. The
    ledger is added up by month first, so an account's window holds a row for each month only.
    """
    t = load_tables(spark, source)
    amount, kind = F.col("amount"), canon("type")
    months = (t["wallet_transactions"].where("user_id IS NOT NULL").groupBy("user_id", _month("created_at").alias("month"))
              .agg(_total(F.when(kind == "credit", amount)).alias("credits"),
                   _total(F.when(kind == "debit", amount)).alias("debits"), F.count(F.lit(1)).alias("entries")))
    balances = t["wallets"].groupBy("user_id").agg(F.sum("amount").alias("balance"))
    later = Window.partitionBy("user_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    undone = F.coalesce(F.sum(F.col("debits") - F.col("credits")).over(later), F.lit(0))
    closed = months.withColumn("undone", undone).join(balances, "user_id", "left")
    closing = F.col("balance") + F.col("undone")
    return closed.select("user_id", "month", (closing - F.col("credits") + F.col("debits")).cast(MONEY_SUM).alias("opening"),
                         "credits", "debits", closing.cast(MONEY_SUM).alias("closing"), "entries")


DEFERRED_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT p.payment_id, COALESCE(p.amount, 0) AS amount,
             date_trunc('month', p.created_at) AS paid, date_trunc('month', b.booking_date) AS played
           FROM payments p JOIN bookings b ON b.booking_id = p.booking_id
           WHERE lower(trim(p.status)) = 'paid' AND lower(trim(b.status)) = 'confirmed'),
e AS (SELECT paid, GREATEST(paid, COALESCE(played, paid)) AS earned, amount FROM p),
m AS (SELECT unnest(generate_series((SELECT MIN(paid) FROM e)::TIMESTAMP, (SELECT MAX(earned) FROM e)::TIMESTAMP,
                                    INTERVAL 1 MONTH)) AS month)
SELECT CAST(month AS DATE) AS month,
  COALESCE((SELECT SUM(amount) FROM e WHERE CAST(paid AS DATE) = CAST(month AS DATE)), 0) AS received,
  COALESCE((SELECT SUM(amount) FROM e WHERE CAST(earned AS DATE) = CAST(month AS DATE)), 0) AS earned,
  (SELECT SUM(amount) FROM e WHERE CAST(paid AS DATE) <= CAST(month AS DATE))
    - COALESCE((SELECT SUM(amount) FROM e WHERE CAST(earned AS DATE) <= CAST(month AS DATE)), 0) AS deferred
FROM m
"""


def deferred_revenue(spark: SparkSession, source) -> DataFrame:
    """Money received, earned and still held for days to be played, for every month.

    Revenue is received when it is paid and earned in the month of play, or when paid if that is
    later or the day is unknown. Months without either have a row too, up to the last in which
    something is earned.
    """
    t = load_tables(spark, source)
    paid = counted_with_booking(t, ["booking_date"], ["amount", "created_at"]).select(
        _month("created_at").alias("paid"), _month("booking_date").alias("played"), "amount")
    nothing = F.lit(None).cast("decimal(10,2)")
    moves = paid.select(F.inline(F.array(
        F.struct(F.col("paid").alias("month"), F.col("amount").alias("received"), nothing.alias("earned")),
        F.struct(F.greatest("paid", "played").alias("month"), nothing.alias("received"), F.col("amount").alias("earned")))))
    sums = moves.groupBy("month").agg(_total(F.col("received")).alias("received"), _total(F.col("earned")).alias("earned"))
    months = sums.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    # A row for each calendar month, so one task is enough for the running total.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(sums, "month", "left").fillna(0, ["received", "earned"]).select(
        "month", "received", "earned", F.sum(F.col("received") - F.col("earned")).over(so_far).cast(MONEY_SUM).alias("deferred"))
