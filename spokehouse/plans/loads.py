"""Audited loads of the warehouse layers.

``load_bronze`` parses extract lines into the six raw tables,
``load_silver`` cleanses them, ``build_gold`` publishes the star schema as
one set and ``refresh_warehouse`` runs everything in dependency order and
publishes the reports.  Each load returns one audit row per table
(``layer, table_name, status, row_count``) and appends per-table and total
durations, and any error, to the audit log.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import DEFAULT_AS_OF
from spokehouse.plans import reports
from spokehouse.plans.checks import run_checks
from spokehouse.plans.deliveries import quarantine
from spokehouse.plans.gold import build_gold as build_gold_tables
from spokehouse.plans.reconcile import union_all
from spokehouse.plans.silver import SilverTables, build_silver, silver_crm_cust_info
from spokehouse.schemas import EXTRACT_FILES, RAW_TABLES
from spokehouse.sources import RawTables
from spokehouse.sources.extract import REASON, parse_lines, read_extract_files, table_for_file
from spokehouse.sources.warehouse import Warehouse, new_version

REPORTS = ["report_customers", "report_products", "customer_spending", "customer_segment_counts",
           "sales_by_age_group"]


def _ingest(warehouse: Warehouse, table: str, lines: DataFrame) -> int:
    """Parse one file type once: publish its well-formed rows, quarantine the rest.

    The parsed lines are kept on executor disks for the two writes (a lost
    executor only means recomputing its part of the parse).
    """
    parsed = parse_lines(lines, table).persist(StorageLevel.DISK_ONLY)
    try:
        quarantine(warehouse, parsed, table)
        rows = parsed.where(F.col(REASON).isNull()).drop("file_name", "line_no", "line", REASON)
        return warehouse.publish(rows, "bronze", table)
    finally:
        parsed.unpersist()


def ingest_table(warehouse: Warehouse, table: str, lines: DataFrame) -> int:
    """Refresh one raw table from extract lines; without a file for it, it keeps its rows and the load fails."""
    mine = lines.where(F.col("file_name").endswith(EXTRACT_FILES[table]))
    if mine.isEmpty():
        raise FileNotFoundError(f"no extract file for {table}")
    return _ingest(warehouse, table, mine)


def load_bronze(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Refresh the six raw tables from extract lines; quarantine malformed lines.

    The lines are first split by file type into a staging folder, in one pass
    over the input, so each table then reads only its own lines.  A file
    type with no staged lines was not delivered: its table fails the load
    and keeps its previous rows.
    """
    warehouse.create_layers()
    staged = f"{warehouse.root}/staging/extract_lines/{new_version()}"
    lines.select("file_name", "line_no", "line", table_for_file(F.col("file_name")).alias("_table")) \
        .where(F.col("_table").isNotNull()) \
        .write.partitionBy("_table").parquet(staged)

    def ingest(table: str):
        def run() -> int:
            part = f"{staged}/_table={table}"
            if not warehouse.exists(part):
                raise FileNotFoundError(f"no extract file for {table}")
            return _ingest(warehouse, table, warehouse.spark.read.parquet(part))
        return run

    return warehouse.run_stage("bronze", {t: ingest(t) for t in RAW_TABLES})


def load_bronze_from_files(warehouse: Warehouse, deliveries: str) -> DataFrame:
    """Refresh the six raw tables from delivered CSV files.

    ``deliveries`` is the folder holding delivery folders; each table reads
    only its own files (``<deliveries>/*/source_crm/cust_info.csv`` and so
    on), so no table scans another table's data.  A table without files
    fails the load and keeps its previous rows.
    """
    warehouse.create_layers()
    spark = warehouse.spark

    def ingest(table: str):
        def run() -> int:
            pattern = f"{deliveries.rstrip('/')}/*/{EXTRACT_FILES[table]}"
            try:
                lines = read_extract_files(spark, pattern)
            except AnalysisException as exc:
                raise FileNotFoundError(f"no extract file for {table} at {pattern}") from exc
            return _ingest(warehouse, table, lines)
        return run

    return warehouse.run_stage("bronze", {t: ingest(t) for t in RAW_TABLES})


def load_silver(warehouse: Warehouse, raw: RawTables | None = None, as_of: date = DEFAULT_AS_OF,
                loaded_at: datetime | None = None) -> DataFrame:
    """Refresh the six cleansed tables from the raw tables, one load time for all."""
    raw = raw or RawTables.from_dict({t: warehouse.read("bronze", t) for t in RAW_TABLES})
    loaded_at = loaded_at or datetime.now()
    tables = build_silver(raw, as_of, loaded_at).as_dict()
    # deliveries are merged by the ranks of the stored customers
    tables["crm_cust_info"] = silver_crm_cust_info(raw.crm_cust_info, loaded_at, keep_rank=True)
    return warehouse.run_stage("silver", {t: (lambda t=t: warehouse.publish(tables[t], "silver", t))
                                          for t in RAW_TABLES})


def build_gold(warehouse: Warehouse, silver: SilverTables | None = None) -> DataFrame:
    """Publish dimensions and fact of one load together, so their keys agree."""
    if silver is None:
        current = {t: warehouse.read("silver", t) for t in RAW_TABLES}
        silver = SilverTables(**current)
    gold = build_gold_tables(silver)
    counts: dict[str, int] = {}

    def publish_all() -> int:
        counts.update(warehouse.publish_set("gold", gold.as_dict()))
        return counts["dim_customers"]

    # the three tables commit as one set; each is audited with its own count
    return warehouse.run_stage("gold", {"dim_customers": publish_all,
                                        "dim_products": lambda: counts["dim_products"],
                                        "fact_sales": lambda: counts["fact_sales"]})


def publish_reports(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the reports on the current star schema and publish each by name."""
    gold = warehouse.read_set("gold")
    fact, customers, products = gold["fact_sales"], gold["dim_customers"], gold["dim_products"]
    customer_report = reports.report_customers(fact, customers, as_of)
    spending = reports.customer_spending(fact)
    results = {
        "report_customers": customer_report,
        "report_products": reports.report_products(fact, products, as_of),
        "customer_spending": spending,
        "customer_segment_counts": reports.customer_segment_counts(spending),
        "sales_by_age_group": reports.sales_by_age_group(customer_report),
    }

    def publish(name: str):
        def run() -> int:
            rows = warehouse.publish(results[name], "report", name)
            warehouse.spark.table(f"report.{name}").createOrReplaceTempView(name)
            return rows
        return run

    return warehouse.run_stage("report", {name: publish(name) for name in REPORTS})


def run_quality_checks(warehouse: Warehouse, load) -> DataFrame:
    """Run every data-quality check of ``load``; write each non-empty result to
    ``quality.<check>`` and append the summary, stamped with the run time, to
    the quality history.  Returns the summary (check_name, offending_rows).

    Each check is computed once: its rows are counted while they are
    written.  A clean check publishes an empty version, so the current
    quality table always shows the latest run.
    """
    counts = {name: warehouse.publish(rows, "quality", name) for name, rows in run_checks(load).items()}
    run_at = datetime.now().isoformat(sep=" ")
    check_run = uuid.uuid4().hex
    history = warehouse.spark.createDataFrame(
        [(check_run, run_at, name, n) for name, n in counts.items()],
        "run_id string, run_at string, check_name string, offending_rows bigint") \
        .withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))
    history.coalesce(1).write.mode("append").parquet(f"{warehouse.root}/quality/history")
    return history.select("check_name", "offending_rows")


def refresh_warehouse(warehouse: Warehouse, lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Extract lines -> raw -> cleansed -> star schema -> reports, stopping at
    the first failed stage; returns the audit rows of every stage."""
    stages = [load_bronze(warehouse, lines)]
    stages.append(load_silver(warehouse, as_of=as_of))
    stages.append(build_gold(warehouse))
    stages.append(publish_reports(warehouse, as_of))
    return union_all([s.select("layer", "table_name", "status", "row_count") for s in stages])
