"""Predictive jobs: cancellation risk of open holds and venue demand forecasts.

Both are built from DataFrame aggregates and Spark ML, so feature building and
training are distributed: per-account and per-booking statistics are partial
aggregates joined back, and the logistic regression trains with Spark's tree
aggregation.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.functions import canon, is_weekend, start_hour
from slotledger.operators.facts import bookings_once, payments_by_booking
from slotledger.operators.offers import with_best_offer
from slotledger.session import checkpoint_dir
from slotledger.sources.tables import load_tables

# ---------------------------------------------------------------------------
# Cancellation risk

RISK_FEATURES = ["lead_days", "lead_known", "weekend", "hour", "price", "has_offer",
                 "failed_attempts", "account_age_days", "user_history", "user_cancel_rate"]
# Pseudo-count pulling an account's own cancellation rate toward the overall rate.
RATE_PRIOR = 5.0


def booking_features(t) -> DataFrame:
    """One row per booking: status, label (1.0 when cancelled) and the raw features."""
    b = bookings_once(t, columns=("user_id", "slot_id", "booking_date", "final_price", "status",
                                  "offer_id", "created_at"))
    slots = t["slots"].select("slot_id", start_hour("start_time").alias("_hour"))
    users = t["users"].select("user_id", F.col("created_at").alias("_user_created"))
    failed = (payments_by_booking(t, columns=("status",)).where(canon("status") == "failed")
              .groupBy("booking_id").agg(F.count(F.lit(1)).alias("_failed")))
    f = b.join(slots, "slot_id", "left").join(users, "user_id", "left").join(failed, "booking_id", "left")
    lead = F.datediff("booking_date", F.to_date("created_at"))
    age = F.datediff(F.to_date("created_at"), F.to_date("_user_created"))
    return f.select(
        "booking_id", "user_id", "created_at", canon("status").alias("status"),
        (canon("status") == "cancelled").cast("double").alias("label"),
        F.coalesce(F.least(F.greatest(lead, F.lit(-7)), F.lit(120)), F.lit(0)).cast("double").alias("lead_days"),
        lead.isNotNull().cast("double").alias("lead_known"),
        F.coalesce(is_weekend("booking_date"), F.lit(False)).cast("double").alias("weekend"),
        F.coalesce(F.col("_hour"), F.lit(12)).cast("double").alias("hour"),
        F.coalesce(F.col("final_price"), F.lit(0)).cast("double").alias("price"),
        F.col("offer_id").isNotNull().cast("double").alias("has_offer"),
        F.coalesce(F.col("_failed"), F.lit(0)).cast("double").alias("failed_attempts"),
        F.coalesce(F.greatest(age, F.lit(0)), F.lit(0)).cast("double").alias("account_age_days"))


def with_account_history(rows: DataFrame, history: DataFrame, base_rate: float,
                         own: bool = False) -> DataFrame:
    """Add each account's count of resolved bookings and smoothed cancellation rate.

    ``history`` holds resolved bookings (``user_id, label``). With ``own``, ``rows`` are
    those bookings themselves, and each is left out of its own statistics.
    """
    # Checkpointed, so that Spark can divide the rows of an account with very many bookings: it
    # does not do so where an aggregate feeds the join.
    stats = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_c")).checkpoint()
    known = F.lit(own) & F.col("user_id").isNotNull()
    n = F.coalesce(F.col("_n"), F.lit(0)) - known.cast("double")
    c = F.coalesce(F.col("_c"), F.lit(0.0)) - F.when(known, F.col("label")).otherwise(0.0)
    rate = (c + F.lit(RATE_PRIOR * base_rate)) / (n + F.lit(RATE_PRIOR))
    return (rows.join(stats, "user_id", "left").withColumn("user_history", F.log1p(n).cast("double"))
                .withColumn("user_cancel_rate", rate.cast("double")).drop("_n", "_c"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def _resolved(features: DataFrame) -> DataFrame:
    return features.where(F.col("status").isin("confirmed", "cancelled"))


def _fit(train: DataFrame):
    base = train.agg(F.avg("label")).first()[0] or 0.0
    history = train.select("user_id", "label")
    model = _pipeline().fit(with_account_history(train, history, base, own=True))
    return model, history, base


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def cancellation_risk(spark: SparkSession, source) -> DataFrame:
    """Score every pending booking with the probability that it ends cancelled.

    A logistic regression is trained on resolved bookings (confirmed or cancelled)
    with the lead time, day type, hour, price, offer, failed payment attempts, account
    age and the account's own smoothed cancellation history as features.
    """
    t = load_tables(spark, source)
    checkpoint_dir(spark)
    feats = booking_features(t).checkpoint()
    model, history, base = _fit(_resolved(feats))
    pending = with_account_history(feats.where(F.col("status") == "pending"), history, base)
    scored = model.transform(pending)
    return scored.select("booking_id", "user_id", _probability(scored).alias("cancel_probability"))


def cancellation_holdout(spark: SparkSession, source, train_share: float = 0.8) -> DataFrame:
    """Held-out check: train on the earliest resolved bookings, score the latest.

    Returns one row with the held-out log loss of the model and of the constant base
    rate, and the number of held-out bookings.
    """
    t = load_tables(spark, source)
    checkpoint_dir(spark)
    resolved = _resolved(booking_features(t)).checkpoint()
    cut = resolved.select(F.unix_micros("created_at").cast("double").alias("_t")) \
                  .approxQuantile("_t", [train_share], 0.001)[0]
    is_train = F.unix_micros("created_at") <= F.lit(cut)
    model, history, base = _fit(resolved.where(is_train))
    test = with_account_history(resolved.where(~is_train), history, base)
    scored = model.transform(test)
    p = F.least(F.greatest(_probability(scored), F.lit(1e-6)), F.lit(1 - 1e-6))
    q = F.lit(min(max(base, 1e-6), 1 - 1e-6))
    label = F.col("label")
    loss = -(label * F.log(p) + (1 - label) * F.log(1 - p))
    base_loss = -(label * F.log(q) + (1 - label) * F.log(1 - q))
    return scored.agg(F.avg(loss).alias("model_log_loss"), F.avg(base_loss).alias("base_log_loss"),
                      F.count(F.lit(1)).alias("held_out"))


# ---------------------------------------------------------------------------
# Demand forecast

# A day of play counts half as much for every this many weeks of age.
HALF_LIFE_WEEKS = 4
HORIZON_DAYS = 28
ACTIVE = ("pending", "confirmed")


def _venue_days(venues: DataFrame, start, end) -> DataFrame:
    """Every (venue, day) in ``[start, end]``; each venue row generates its own days."""
    return venues.select("venue_id", F.explode(F.sequence(start, end)).alias("day"))


def _daily_active(t) -> DataFrame:
    b = bookings_once(t, columns=("slot_id", "booking_date", "status"))
    b = b.where(canon("status").isin(*ACTIVE) & F.col("booking_date").isNotNull())
    per_slot = b.groupBy("slot_id", "booking_date").count()
    slots = t["slots"].where(F.col("venue_id").isNotNull()).select("slot_id", "venue_id")
    return (per_slot.join(slots, "slot_id").groupBy("venue_id", F.col("booking_date").alias("day"))
                    .agg(F.sum("count").alias("bookings")))


def _seasonal_forecast(t, daily: DataFrame, as_of, target_start, target_end) -> DataFrame:
    """Forecast ``[target_start, target_end]`` from all days of play up to ``as_of``.

    Recent days weigh more, so the forecast follows trends without cutting the history.
    """
    venues = t["slots"].where(F.col("venue_id").isNotNull()).select("venue_id").distinct()
    known = daily.where(F.col("day") <= as_of)
    start = known.agg(F.coalesce(F.min("day"), as_of)).first()[0]
    hist = (_venue_days(venues, F.lit(start), as_of).join(known, ["venue_id", "day"], "left")
            .withColumn("bookings", F.coalesce(F.col("bookings"), F.lit(0)).cast("double"))
            .withColumn("weight", F.pow(F.lit(0.5), F.datediff(as_of, "day") / (7.0 * HALF_LIFE_WEEKS))))
    hist = with_best_offer(hist, t["offers"], "venue_id", "day")
    offered = F.col("best_offer_id").isNotNull()

    def mean(where=F.lit(True)):
        return (F.sum(F.when(where, F.col("bookings") * F.col("weight")))
                / F.sum(F.when(where, F.col("weight"))))

    # One number: mean daily bookings on offer days over days without an offer.
    lift = hist.agg(F.try_divide(mean(offered), mean(~offered))).first()[0]
    lift = 1.0 if lift is None else lift
    weekday = hist.groupBy("venue_id", F.dayofweek("day").alias("_dow")).agg(mean().alias("weekday_mean"))
    target = _venue_days(venues, target_start, target_end)
    target = with_best_offer(target, t["offers"], "venue_id", "day")
    out = target.withColumn("_dow", F.dayofweek("day")).join(weekday, ["venue_id", "_dow"], "left")
    expected = F.coalesce(F.col("weekday_mean"), F.lit(0.0)) * F.when(
        F.col("best_offer_id").isNotNull(), F.lit(lift)).otherwise(F.lit(1.0))
    return out.select("venue_id", "day", F.col("best_offer_id").alias("offer_id"),
                      F.coalesce(F.col("weekday_mean"), F.lit(0.0)).alias("weekday_mean"),
                      expected.cast("double").alias("expected_bookings"))


def _history_end(t):
    last = t["bookings"].agg(F.max(F.to_date("created_at")).alias("_d")).first()[0]
    return last or datetime.date.today()


def demand_forecast(spark: SparkSession, source, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Expected active bookings per venue and day of play for the days after the history.

    The history ends on the last day a booking was made. For each venue the forecast is the
    mean active bookings on the same weekday, recent weeks counting more, scaled by the
    measured uplift on days an offer applies. Bookings already made for a forecast day are
    shown beside it; the forecast never falls below them.
    """
    t = load_tables(spark, source)
    end = _history_end(t)
    as_of = F.lit(end)
    daily = _daily_active(t)
    fc = _seasonal_forecast(t, daily, as_of, F.date_add(as_of, 1), F.date_add(as_of, horizon_days))
    booked = daily.withColumnRenamed("bookings", "already_booked")
    out = fc.join(booked, ["venue_id", "day"], "left").withColumn(
        "already_booked", F.coalesce(F.col("already_booked"), F.lit(0)).cast("long"))
    return out.select("venue_id", "day", "offer_id", "weekday_mean", "already_booked",
                      F.greatest(F.col("expected_bookings"), F.col("already_booked").cast("double"))
                       .alias("forecast_bookings"))


def demand_backtest(spark: SparkSession, source, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Held-out check: forecast the last ``horizon_days`` of play from the weeks before.

    Returns the mean absolute error of the forecast and of the naive forecast that
    repeats the last known week on every day, over all venues and days.
    """
    t = load_tables(spark, source)
    end = _history_end(t)
    cut = F.lit(end - datetime.timedelta(days=horizon_days))
    daily = _daily_active(t)
    fc = _seasonal_forecast(t, daily, cut, F.date_add(cut, 1), F.date_add(cut, horizon_days))
    actual = fc.join(daily, ["venue_id", "day"], "left").withColumn(
        "bookings", F.coalesce(F.col("bookings"), F.lit(0)).cast("double"))
    last_week = daily.select("venue_id", F.col("day").alias("_known"), F.col("bookings").cast("double").alias("_naive"))
    # The same weekday in the last seven days of play up to the cut.
    known = F.date_add(cut, F.pmod(F.datediff("day", cut) - 1, F.lit(7)) - 6)
    scored = actual.withColumn("_known", known).join(last_week, ["venue_id", "_known"], "left")
    return scored.agg(
        F.avg(F.abs(F.col("expected_bookings") - F.col("bookings"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce(F.col("_naive"), F.lit(0.0)) - F.col("bookings")))
         .alias("naive_mae"),
        F.count(F.lit(1)).alias("days"))
