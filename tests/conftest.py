"""Shared fixtures: one local session, the data folders, and an SQL cross-check."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from opslens.session import build_session

TABLES = [
    "tenant_orders", "order_lines", "order_versions", "probe_latency", "session_samples",
    "lock_samples", "table_stats_samples", "replica_lag", "relation_catalog",
    "namespace_catalog", "workload_log", "fault_plans", "explain_captures",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="opslens-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=_sort_key)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return normalized(con.execute(sql).fetchall())


def assert_same_as_sql(df, data_dir: str, sql: str) -> None:
    got = normalized(df.collect())
    want = duckdb_rows(data_dir, sql)
    assert len(got) == len(want)
    assert got == want
