"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ("vendor_invoice", "purchases", "purchase_prices", "begin_inventory", "end_inventory")


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="procurelens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("procurelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("procurelens.store.dir", os.path.join(scratch, "store"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*SOURCE_TABLES, "items_sold"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple(("~" if v is None else (f"{v:.6e}" if isinstance(v, float) else str(v))) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison of two row lists, floats within tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x} vs {y}\n{ra}\n{rb}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{c}: {x} vs {y}\n{ra}\n{rb}"
            elif isinstance(x, Decimal) or isinstance(y, Decimal):
                assert x is not None and y is not None and Decimal(x) == Decimal(y) or x is y, f"{c}: {x} vs {y}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r}\n{ra}\n{rb}"


def compare_with_sql(spark_df, sql: str, root: str, **tol):
    con = duck(root)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert list(spark_df.columns) == duck_cols, f"columns differ: {spark_df.columns} vs {duck_cols}"
    assert_same_rows([tuple(r) for r in spark_df.collect()], duck_rows, duck_cols, **tol)
