"""Take successive full extracts into the star schema, but refuse faulty ones.

A load is faulty when, beside the last accepted load, a data-quality check finds far more rows or a
raw table has lost more than half of its rows.  The star schema of the newest accepted load is published as
``accepted.dim_customers``, ``accepted.dim_products`` and ``accepted.fact_sales``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from spokehouse import DEFAULT_AS_OF
from spokehouse.operators import store
from spokehouse.plans.checks import summarize, table_checks
from spokehouse.plans.gold import build_gold
from spokehouse.plans.history import keep_by_load, load_names, raw_tables_of, split_by_load
from spokehouse.plans.silver import build_silver
from spokehouse.schemas import RAW_TABLES
from spokehouse.sources import RawTables
from spokehouse.sources.warehouse import Warehouse

LAYER = "accepted"
MEASURES = "load_name string, measure string, rows bigint"
DECISIONS = "load_name string, compared_with string, failed_checks bigint, shrunken_tables bigint, accepted boolean"


def measure_loads(warehouse: Warehouse, lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """(load_name, measure, rows): the rows of each raw table and the offending rows of each check, for all loads.

    A load is measured once and its figures are kept.
    """
    def measure(raw: RawTables) -> DataFrame:
        silver = build_silver(raw, as_of)
        # these two are read by several checks each
        silver = replace(silver, crm_cust_info=store(silver.crm_cust_info), crm_prd_info=store(silver.crm_prd_info))
        return summarize(raw.as_dict() | table_checks(raw, silver, as_of)).toDF("measure", "rows")

    return keep_by_load(warehouse, "load_measures", lines, MEASURES, measure)


def decide(measures: dict[str, dict[str, int]]) -> list[tuple[str, str | None, int, int, bool]]:
    """Accept or refuse each load, oldest first, by its figures beside those of the last accepted one."""
    decisions, last = [], None
    for load in sorted(measures, key=str.encode):
        now, before = measures[load], measures.get(last, {})
        shrunken = sum(2 * now.get(t, 0) < before.get(t, 0) for t in RAW_TABLES)
        failed = sum(n > 2 * before[m] + 5 for m, n in now.items() if m not in RAW_TABLES) if last is not None else 0
        accepted = not failed and not shrunken
        decisions.append((load, last, failed, shrunken, accepted))
        last = load if accepted else last
    return decisions


def guarded_refresh(warehouse: Warehouse, lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Decide on every load and publish the star schema of the newest accepted one; returns the decisions.

    A refused load changes no published table, and neither does a load that comes again.
    """
    measures: dict[str, dict[str, int]] = {}
    for load, measure, rows in measure_loads(warehouse, lines, as_of).collect():  # 17 figures for each load
        measures.setdefault(load, {})[measure] = rows
    decisions = decide(measures)
    newest = max((d[0] for d in decisions if d[4]), key=str.encode, default=None)
    try:
        published = warehouse.read_set(LAYER)["source_load"].first()[0]
    except FileNotFoundError:
        published = None
    if newest != published and newest in load_names(lines):
        source = lines.sparkSession.createDataFrame([(newest,)], "load_name string")
        gold = build_gold(build_silver(raw_tables_of(split_by_load(lines, [newest]), newest), as_of))
        warehouse.publish_set(LAYER, gold.as_dict() | {"source_load": source})
    return lines.sparkSession.createDataFrame(decisions, DECISIONS)
