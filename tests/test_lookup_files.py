"""Stored tables answer lookups of single values without reading the rows of every file."""

import pytest

from slotledger.sources.snapshot import read_version, write_version


def rows_read(df) -> int:
    """Rows that the file scan of ``df`` handed on when it ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("key,value", [("user_id", 2 * 7_777 * 5), ("slot_id", 2 * 7_777 * 3)])
def test_lookups_skip_files_without_the_value(spark, tmp_path, key, value):
    # Every file holds low and high values of both columns, so only Bloom filters can tell files apart.
    spread = "pmod(id * 7919, 40000)"
    rows = spark.range(40_000).selectExpr(
        "id AS booking_id", f"2 * {spread} * 5 AS user_id", f"2 * {spread} * 3 AS slot_id", "DATE'2026-01-01' AS booking_date",
        "CAST(1 AS DECIMAL(10,2)) AS final_price", "'pending' AS status", "CAST(NULL AS BIGINT) AS offer_id",
        "TIMESTAMP'2026-01-01' AS created_at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps one file for each shuffle partition
    try:
        folder = write_version(spark, {"bookings": rows}, str(tmp_path))
        stored = read_version(spark, folder, "bookings")
        files = len(stored.inputFiles())
        assert files > 4
        found, missing = stored.where(f"{key} = {value}"), stored.where(f"{key} = {value + 1}")
        assert found.count() == 1 and missing.count() == 0
        assert 0 < rows_read(found) <= 40_000 * 3 / files
        assert rows_read(missing) <= 40_000 * 2 / files
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
