"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2", "extract_lines", "events"]


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from spokehouse.session import build_session

    session = build_session("local[4]", app_name="spokehouse-tests", shuffle_partitions=4,
                            extra={"spark.sql.session.timeZone": "UTC",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    odd = data_root() / "odd"
    if not odd.exists():
        odd = data_root().parent / "odd"
    return str(odd)


def duckdb_over(folder: str):
    """A DuckDB connection with one view per raw table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
