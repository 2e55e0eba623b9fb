"""Successive full extracts: changes, customer history and quality history on made-up lines."""

from __future__ import annotations

from datetime import date

import pytest

from spokehouse.plans import history
from spokehouse.sources.warehouse import Warehouse

ANN, ANN_MARRIED = "1,AW1,Ann,Ash,S,F,2020-01-01", "1,AW1,Ann,Ash,M,F,2020-01-01"
BOB, CAT = "2,AW2,Bob,Bay,M,M,2020-01-01", "3,AW3,Cat,Cox,S,F,2021-01-01"
# made up: Bob leaves and returns, Cat comes twice in one load and leaves, Ann marries
LOADS = {"2024-01": [BOB, ANN], "2024-02": [ANN, CAT, CAT], "2024-03": [ANN_MARRIED, BOB, "x,bad,line"]}
EXPECTED = [
    (1, 1, "Single", "2024-01", "2024-02"), (1, 1, "Married", "2024-03", None),
    (2, 2, "Married", "2024-01", "2024-01"), (2, 2, "Married", "2024-03", None),
    (3, 3, "Single", "2024-02", "2024-02"),
]


def lines_of(spark, *loads):
    rows = [(f"{load}/north/source_crm/cust_info.csv", number, line)
            for load in loads for number, line in enumerate(["header", *LOADS[load]], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def stored_rows(df):
    picked = df.select("customer_key", "customer_id", "marital_status", "valid_from", "valid_to").collect()
    return sorted(map(tuple, picked), key=lambda r: (r[0], r[3]))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_load_changes_count_copies(spark):
    got = {(r[0], r[1]): tuple(r[2:]) for r in history.load_changes(lines_of(spark, *LOADS)).collect()}
    assert len(got) == 18
    assert [got[load, "crm_cust_info"] for load in LOADS] == [(0, 2, 0), (1, 2, 1), (0, 2, 3)]
    assert got["2024-02", "erp_loc_a101"] == (0, 0, 0)


def test_customer_history_at_once(spark, warehouse):
    assert stored_rows(history.update_customer_history(warehouse, lines_of(spark, *LOADS))) == EXPECTED


def test_customer_history_load_by_load(spark, warehouse):
    for load in (*LOADS, "2024-03", "2024-01"):  # the last two are known already
        result = history.update_customer_history(warehouse, lines_of(spark, load))
    assert stored_rows(result) == EXPECTED
    assert spark.table("history.customer_history").count() == len(EXPECTED)


def test_quality_history_keeps_earlier_loads(spark, warehouse):
    first = history.update_quality_history(warehouse, lines_of(spark, "2024-01"))
    before = set(map(tuple, first.collect()))
    both = list(map(tuple, history.update_quality_history(warehouse, lines_of(spark, "2024-01", "2024-02")).collect()))
    assert len(before) == 18 and len(both) == 36 and before < set(both)


# made up: an amount corrected, a line removed, one added, one that moves to another month
SALES = {
    "2024-01": ["S1,P1,1,20240105,20240106,20240107,10,1,10", "S1,P1,1,20240105,20240106,20240107,5,1,5",
                "S2,P1,1,20240110,20240111,20240112,20,1,20", "S3,P2,1,0,20240111,20240112,7,1,7"],
    "2024-02": ["S1,P1,1,20240105,20240106,20240107,12,1,12", "S3,P2,1,20240201,20240211,20240212,7,1,7",
                "S4,,1,20240120,20240211,20240212,3,1,3"],
    "2024-03": ["S1,P1,1,20240105,20240106,20240107,12,1,12", "S4,,1,20240120,20240211,20240212,4,1,4"],
}


def test_sales_restatements(spark):
    rows = [(f"{load}/north/source_crm/sales_details.csv", number, line)
            for load, lines in SALES.items() for number, line in enumerate(["header", *lines], 1)]
    found = history.sales_restatements(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert found.columns == ["load_name", "order_month", "previous_sales", "added_sales", "removed_sales",
                             "corrected_sales", "total_sales"]
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert {tuple(r) for r in found.collect()} == {
        ("2024-01", january, 0, 35, 0, 0, 35), ("2024-01", None, 0, 7, 0, 0, 7),
        ("2024-02", january, 35, 3, 20, -3, 15), ("2024-02", None, 7, 0, 7, 0, 0), ("2024-02", february, 0, 7, 0, 0, 7),
        ("2024-03", january, 15, 0, 0, 1, 16), ("2024-03", february, 7, 0, 7, 0, 0)}
