"""Shared fixtures: one local Spark session and DuckDB views over test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerforge.session import build_session

RAW_TABLES = ["uploads", "upload_log", "km", "kmye", "jzpz", "pzk", "xm", "xmye", "t_itemclass",
              "t_itemdetail", "t_fzye", "statement_templates", "upload_files", "upload_records",
              "publish_requests", "known_companies"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="ledgerforge-test-ckpt-")
    extra.update({"spark.driver.memory": "4g", "spark.sql.ui.retainedExecutions": "20",
                  "spark.ui.showConsoleProgress": "false"})
    session = build_session("local[4]", "ledgerforge-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
