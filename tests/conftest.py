"""Shared fixtures: one local Spark session, DuckDB views over the same tables, and data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from rollcast.session import build_session

TABLES = (
    "loans", "loan_daily", "repayments", "sms_facts", "app_events", "ledger_entries", "bank_statements",
    "bureau_reports", "mandates", "mandate_history", "notice_log", "calling_rules",
    "leads", "bureau_fallback", "bureau_updates",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rollcast-tests-")
    session = build_session(
        master="local[*]",
        app_name="rollcast-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    return duck_for(mid_dir)
