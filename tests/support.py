"""Helpers shared by the tests: result normalisation and running SQL in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from slotledger.sources.schema import SCHEMAS, TABLE_NAMES
from slotledger.sources.tables import Tables


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (for example ``sf0.001``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(value):
    if isinstance(value, (decimal.Decimal, float)):
        if isinstance(value, float) and math.isnan(value):
            return None
        return round(float(value), 4)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, ordered: bool = False) -> list[tuple]:
    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return rows if ordered else sorted(rows, key=_sort_key)


def duck_rows(path: str, sql: str, ordered: bool = False) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    rows = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    return rows if ordered else sorted(rows, key=_sort_key)


def make_tables(spark, **rows) -> Tables:
    """A ``Tables`` of small hand-built frames; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in SCHEMAS.items()}
    return Tables(spark, frames)
