"""Full extracts that are refused when they are faulty, on made-up lines."""

from __future__ import annotations

from threading import Barrier

import pytest

from spokehouse.plans.guard import guarded_refresh
from spokehouse.plans.history import keep_by_load
from spokehouse.sources.warehouse import Warehouse

CUSTOMERS = [f"{i},AW{i},Ann,Ash,S,F,2020-01-01" for i in range(1, 9)]
PRODUCTS = ["1,CO-RF-P1,Frame,5,R,2020-01-01,", "2,CO-RF-P2,Fork,5,R,2020-01-01,"]
SOUND = ["S1,P1,1,20240105,20240106,20240107,10,1,10", "S2,P2,2,20240105,20240106,20240107,5,1,5"]
BAD_DATES = [f"S{i},P1,1,20240105,20240106,0,10,1,10" for i in range(6)]
# made up: a first load, one that lost most customers, one with bad due dates, one as good as the first, few bad dates
LOADS = {"2024-01": (CUSTOMERS, SOUND), "2024-02": (CUSTOMERS[:3], SOUND), "2024-03": (CUSTOMERS, SOUND + BAD_DATES),
         "2024-04": (CUSTOMERS[:4], SOUND), "2024-05": (CUSTOMERS[:4], SOUND + BAD_DATES[1:])}
EXPECTED = [("2024-01", None, 0, 0, True), ("2024-02", "2024-01", 0, 1, False), ("2024-03", "2024-01", 1, 0, False),
            ("2024-04", "2024-01", 0, 0, True), ("2024-05", "2024-04", 0, 0, True)]


def lines_of(spark, *loads):
    files = [(f"{load}/n/source_crm/{name}.csv", rows) for load in loads
             for name, rows in zip(("cust_info", "sales_details", "prd_info"), (*LOADS[load], PRODUCTS), strict=True)]
    return spark.createDataFrame([(file, n, line) for file, rows in files for n, line in enumerate(["header", *rows], 1)],
                                 "file_name string, line_no bigint, line string")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_all_loads_at_once(spark, warehouse):
    assert sorted(map(tuple, guarded_refresh(warehouse, lines_of(spark, *LOADS)).collect())) == EXPECTED
    assert spark.table("accepted.dim_customers").count() == 4
    assert spark.table("accepted.fact_sales").count() == 7


def test_refused_and_repeated_loads_change_no_published_table(spark, warehouse):
    published = []
    for n, load in enumerate(LOADS, 1):
        for _ in range(2):
            found = guarded_refresh(warehouse, lines_of(spark, load))
            published.append(warehouse.children(f"{warehouse.root}/accepted/fact_sales"))
        assert sorted(map(tuple, found.collect())) == EXPECTED[:n]
        assert warehouse.read_set("accepted")["source_load"].first()[0] == max(d[0] for d in EXPECTED[:n] if d[4])
    assert [len(p) for p in published] == [1, 1, 1, 1, 1, 1, 2, 2, 3, 3]


def test_no_lines(spark, warehouse):
    assert guarded_refresh(warehouse, lines_of(spark)).isEmpty()


def test_loads_are_summarised_side_by_side(spark, warehouse):
    both = Barrier(2, timeout=60)

    def summarise(raw):
        both.wait()  # fails unless the other load is being summarised too
        return raw.crm_cust_info.groupBy().count()

    kept = keep_by_load(warehouse, "customers", lines_of(spark, "2024-01", "2024-02"), "load_name string, count bigint",
                        summarise)
    assert sorted(map(tuple, kept.collect())) == [("2024-01", 8), ("2024-02", 3)]
