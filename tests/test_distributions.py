"""Order values per period against the values themselves, and results that must come in order."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse import jobs
from spokehouse.plans import distributions
from spokehouse.plans.silver import silver_crm_sales_details
from spokehouse.schemas import BRONZE_DDL
from spokehouse.sources.raw_tables import read_raw


def test_order_value_quantiles_stay_within_their_error(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        orders: dict[str, list] = defaultdict(list)
        for r in silver_crm_sales_details(read_raw(spark, folder, "crm_sales_details")).collect():
            if r["sls_ord_num"] is not None and r["sls_order_dt"] is not None:
                orders[r["sls_ord_num"].rstrip(" ").upper()].append((r["sls_order_dt"], r["sls_sales"]))
        values = defaultdict(list)
        for lines in orders.values():
            amounts = [a for _, a in lines if a is not None]
            if amounts:
                day = min(d for d, _ in lines)
                values["month", day.replace(day=1)].append(sum(amounts))
                values["year", day.replace(month=1, day=1)].append(sum(amounts))
        found = {(r["period"], r["period_start"]): r for r in jobs.order_value_quantiles(spark, folder).collect()}
        assert found.keys() == values.keys()
        for key, row in found.items():
            assert row["orders"] == len(values[key])
            for name, q in distributions.QUANTILES.items():
                assert sum(v < row[name] for v in values[key]) <= (q + 0.01) * len(values[key])
                assert sum(v <= row[name] for v in values[key]) >= (q - 0.01) * len(values[key])


def test_no_sales_give_no_periods(spark):
    none = silver_crm_sales_details(spark.createDataFrame([], BRONZE_DDL["crm_sales_details"]))
    assert distributions.order_value_quantiles(distributions.daily_order_values(none)).count() == 0


@pytest.mark.parametrize(("job", "columns", "descending"), [
    ("customer_segment_counts", ["total_customers"], True),
    ("check_sales_amounts", ["sls_sales", "sls_quantity", "sls_price"], False),
    ("profile_country", ["cntry"], False)])
def test_results_come_in_order(spark, sf_odd, job, columns, descending):
    rows = [tuple(r) for r in getattr(jobs, job)(spark, sf_odd).select(*[F.col(c) for c in columns]).collect()]
    assert len(rows) > 1
    assert rows == sorted(rows, key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r], reverse=descending)
