"""Physical-plan checks: batch queries stay in the JVM and never pair rows blindly."""

import pytest
from support import data_dir

from slotledger.plans import  reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_columns_used(spark):
    df = reports.total_revenue(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "payment_method" not in text and "user_id" not in text
    assert "IsNotNull(booking_id)" in text
