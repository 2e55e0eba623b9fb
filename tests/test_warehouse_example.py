"""A small hand-computed warehouse, from raw rows to reports, in both modes.

All rows here are made up for the test; expected values were worked out by
hand from the cleansing, modelling and reporting rules.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from spokehouse.plans import gold, quality, reports, silver
from spokehouse.schemas import BRONZE_DDL
from spokehouse.sources import RawTables

AS_OF = date(2014, 6, 15)
D = date.fromisoformat


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


RAW = {
    "crm_cust_info": [
        (1, "AW1", " Jon ", "Park ", "M", "M", D("2010-01-02")),
        (1, "AW1", "Old", "Park", None, None, D("2010-01-01")),
        (2, "AW2", "Ann", "Lee", " s ", None, D("2010-01-03")),
        (3, "AW3", None, "Roy", None, "x", D("2010-01-04")),
        (None, "BAD", None, None, None, None, None),
    ],
    "crm_prd_info": [
        (10, "BI-RB-BK-R100-62", "Racer", 100, "R ", ts("2011-01-01"), ts("2007-01-01")),
        (11, "BI-RB-BK-R100-62", "Racer", 120, "R", ts("2012-03-01"), None),
        (12, "AC-HE-HL-U509", "Helmet", None, "S", ts("2011-07-01"), None),
    ],
    "crm_sales_details": [
        ("SO1", "BK-R100-62", 1, 20130131, 20130207, 20130212, 6000, 2, 3000),
        ("SO2", "BK-R100-62", 1, 20140101, 20140108, 20140113, None, 1, 4001),
        ("SO3", "HL-U509", 2, 20130110, 20130117, 20130122, 50, 2, None),
        ("SO4", "HL-U509", 2, 20140310, 20140317, 20140322, 35, 1, -35),
        ("SO5", "HL-U509", 3, 0, 20140408, 20140413, 25, 1, 25),
        ("SO6", "HL-U509", 99, 20140501, 20140508, 20140513, 25, 1, 25),
    ],
    "erp_cust_az12": [
        ("NASAW1", D("1984-12-31"), "F"),
        ("AW2", D("2050-01-01"), " female "),
        ("NASAW3", D("1995-01-01"), "M"),
    ],
    "erp_loc_a101": [("AW-1", "DE"), ("AW-2", "  ")],
    "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road Bikes", "Yes")],
}


@pytest.fixture(scope="module")
def raw(spark) -> RawTables:
    return RawTables.from_dict({name: spark.createDataFrame(rows, BRONZE_DDL[name]) for name, rows in RAW.items()})


def build(raw: RawTables, as_written: bool = False):
    cleansed = silver.build_silver(raw, AS_OF, as_written=as_written)
    return cleansed, gold.build_gold(cleansed)


def _sorted(rows_):
    return sorted(rows_, key=lambda r: tuple((v is not None, v) for v in r))


def same(df, expected) -> None:
    assert _sorted(tuple(r) for r in df.collect()) == _sorted(expected)


def test_dimensions_and_fact(raw):
    _, g = build(raw)
    same(g.dim_customers, [
        (1, 1, "AW1", "Jon", "Park", "Germany", "Married", "Male", D("1984-12-31"), D("2010-01-02")),
        (2, 2, "AW2", "Ann", "Lee", "n/a", "Single", "Female", None, D("2010-01-03")),
        (3, 3, "AW3", None, "Roy", None, "n/a", "Male", D("1995-01-01"), D("2010-01-04")),
    ])
    same(g.dim_products, [
        (1, 12, "HL-U509", "Helmet", "AC_HE", None, None, None, 0, "other Sales", D("2011-07-01")),
        (2, 11, "BK-R100-62", "Racer", "BI_RB", "Bikes", "Road Bikes", "Yes", 120, "Road", D("2012-03-01")),
    ])
    same(g.fact_sales, [
        ("SO1", 2, 1, D("2013-01-31"), D("2013-02-07"), D("2013-02-12"), 6000, 2, 3000),
        ("SO2", 2, 1, D("2014-01-01"), D("2014-01-08"), D("2014-01-13"), 4001, 1, 4001),
        ("SO3", 1, 2, D("2013-01-10"), D("2013-01-17"), D("2013-01-22"), 50, 2, 25),
        ("SO4", 1, 2, D("2014-03-10"), D("2014-03-17"), D("2014-03-22"), 35, 1, 35),
        ("SO5", 1, 3, None, D("2014-04-08"), D("2014-04-13"), 25, 1, 25),
        ("SO6", 1, None, D("2014-05-01"), D("2014-05-08"), D("2014-05-13"), 25, 1, 25),
    ])


def test_product_validity_range(raw):
    cleansed, _ = build(raw)
    ends = {r["prd_id"]: r["prd_end_dt"] for r in cleansed.crm_prd_info.collect()}
    assert ends == {10: D("2012-02-29"), 11: None, 12: None}


def test_reports(raw):
    _, g = build(raw)
    customers = reports.report_customers(g.fact_sales, g.dim_customers, AS_OF)
    same(customers, [
        (1, "AW1", "Jon Park", 30, "30-39", "VIP", D("2014-01-01"), 5, 2, 10001, 3, 1, 12, 5000, 833),
        (2, "AW2", "Ann Lee", None, "50 and above", "Regular", D("2014-03-10"), 3, 2, 85, 3, 1, 14, 42, 6),
        (None, None, " ", None, "50 and above", "NEW", D("2014-05-01"), 1, 1, 25, 1, 1, 0, 25, 25),
    ])
    products = reports.report_products(g.fact_sales, g.dim_products, AS_OF)
    same(products, [
        (1, "Helmet", None, None, 0, D("2014-05-01"), 1, "Low-Performer", 16, 3, 110, 4, 1, 28.3, 36, 6),
        (2, "Racer", "Bikes", "Road Bikes", 120, D("2014-01-01"), 5, "MID-Range", 12, 2, 10001, 3, 1, 3500.5,
         5000, 833),
    ])
    spending = reports.customer_spending(g.fact_sales)
    segments = reports.customer_segment_counts(spending)
    assert sorted(tuple(r) for r in segments.collect()) == [("New", 1), ("Regular", 1), ("VIP", 1)]
    by_age = reports.sales_by_age_group(customers)
    assert sorted(tuple(r) for r in by_age.collect()) == [("30-39", 1, 10001), ("50 and above", 1, 110)]


def test_orphans(raw):
    _, g = build(raw)
    orphans = quality.check_fact_orphans(g.fact_sales, g.dim_customers, g.dim_products)
    assert [r["order_number"] for r in orphans.collect()] == ["SO6"]


def test_as_written_mode(raw):
    _, g = build(raw, as_written=True)
    pairs = sorted((r["customer_id"], r["marital_status"], r["gender"]) for r in g.dim_customers.collect())
    assert pairs == [(1, "Male", "Married"), (2, "n/a", "Single"), (3, "n/a", "MALE")]
    unmatched = sorted(r["order_number"] for r in g.fact_sales.where("product_key IS NULL").collect())
    assert unmatched == ["SO1", "SO2"]
    orphans = quality.check_fact_orphans(g.fact_sales, g.dim_customers, g.dim_products)
    assert sorted(r["order_number"] for r in orphans.collect()) == ["SO1", "SO2", "SO6"]
    report = reports.report_customers(g.fact_sales, g.dim_customers, AS_OF, as_written=True)
    assert "total_products" not in report.columns and report.columns[-1] == "lifespan"
    products_per_customer = sorted(((r["customer_key"] or 0), r["lifespan"]) for r in report.collect())
    assert products_per_customer == [(0, 1), (1, 0), (2, 1)]
