"""Shared fixtures: one local Spark session, the test-data folders and a
comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "s_vid", "s_hardware", "s_profile", "s_passwd",
    "legacy_profile", "legacy_usernames", "legacy_usernames2",
    "cell_store", "schema_registry", "subscriber_records",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="revcell-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("revcell-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v[0], "asDict"):
            # DuckDB returns MAP values as lists of (key, value) pairs.
            return tuple(sorted((norm(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, sql: str, root: str):
    """The Spark DataFrame and the DuckDB query return the same multiset of
    rows with the same column names."""
    cols, expected = duckdb_rows(sql, root)
    assert list(df.columns) == cols
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    ce, cg = Counter(expected), Counter(got)
    missing = ce - cg
    extra = cg - ce
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
