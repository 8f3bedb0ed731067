import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "loan_listings", "listing_workflows", "call_attempts", "skill_calls", "review_decisions",
    "second_reviews", "dialer_training", "monthly_series", "plan_forecasts",
    "forecast_publications", "model_registry",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="capstan-test-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime):
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def run_sql(con, statement):
    """Column names and rows of a DuckDB statement."""
    cur = con.execute(statement)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(spark_rows, columns, expected, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison with a float tolerance; ``expected`` is (columns, rows)."""
    names, rows = expected
    assert list(names) == list(columns), (list(names), list(columns))
    left = sorted([tuple(_norm(r[c]) for c in columns) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in row) for row in rows], key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (a, b)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                if isinstance(y, pd.Timestamp):
                    y = y.to_pydatetime()
                if isinstance(x, datetime) and isinstance(y, date) and not isinstance(y, datetime):
                    x = x.date()
                assert x == y, (a, b)
