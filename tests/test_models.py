"""Predictive jobs: held-out quality against simple baselines, and output shape."""

import pytest
from pyspark.sql import functions as F
from support import data_dir

from slotledger.functions import canon
from slotledger.plans import models
from slotledger.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_cancellation_model_beats_base_rate_on_held_out_bookings(spark, folder):
    row = models.cancellation_holdout(spark, data_dir(folder)).first()
    assert row.held_out > 0
    assert row.model_log_loss <= row.base_log_loss


def test_every_pending_booking_gets_a_probability(spark):
    path = data_dir("sf0.001")
    scored = models.cancellation_risk(spark, path)
    pending = (load_tables(spark, path).once("bookings").where(canon("status") == "pending")
               .select("booking_id"))
    assert scored.count() == pending.count()
    assert scored.select("booking_id").subtract(pending).isEmpty()
    bad = scored.where(~F.col("cancel_probability").between(0.0, 1.0)).count()
    assert bad == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_demand_forecast_beats_last_week_on_held_out_days(spark, folder):
    row = models.demand_backtest(spark, data_dir(folder)).first()
    assert row.days > 0
    assert row.model_mae <= row.naive_mae


def test_demand_forecast_covers_every_venue_for_the_horizon(spark):
    path = data_dir("sf0.001")
    fc = models.demand_forecast(spark, path)
    venues = (load_tables(spark, path)["slots"].where(F.col("venue_id").isNotNull())
              .select("venue_id").distinct().count())
    assert fc.count() == venues * models.HORIZON_DAYS
    assert fc.where(F.col("forecast_bookings") < F.col("already_booked")).isEmpty()


def test_history_of_one_account_can_be_divided(spark):
    """The join takes its rows straight from a shuffle on both sides, as Spark needs to divide a key."""
    rows = spark.createDataFrame([(1, float(i % 2)) for i in range(50)], "user_id long, label double")
    joined = models.with_account_history(rows, rows, 0.5, own=True)
    assert "Aggregate" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {round(r.user_history, 6) for r in joined.collect()} == {3.912023}
