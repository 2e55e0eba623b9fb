"""What successive full extracts tell: changes between loads, customers over time, quality over time.

Lines of several loads come in one table; the first folder of ``file_name``
names the load, and loads follow each other in the order of their names.  Only
those names, one for each load, are ever collected.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse import DEFAULT_AS_OF
from spokehouse.operators import materialize, number_rows, store
from spokehouse.plans.checks import run_checks, summarize
from spokehouse.plans.gold import GoldTables, build_gold
from spokehouse.plans.silver import SilverTables, build_silver, silver_crm_cust_info, silver_crm_sales_details
from spokehouse.schemas import BRONZE_DDL, RAW_TABLES, columns_of
from spokehouse.session import scratch_root
from spokehouse.sources import RawTables
from spokehouse.sources.extract import LINE_COLUMNS, REASON, bronze_from_lines, comparable_rows, parse_lines, table_for_file
from spokehouse.sources.warehouse import Warehouse, new_version

DETAILS = {"customer_number": "cst_key", "first_name": "cst_firstname", "last_name": "cst_lastname",
           "marital_status": "cst_material_status", "gender": "cst_gndr", "create_date": "cst_create_date"}
LOADS_AT_A_TIME = 4
LOAD_FOLDER, TABLE_FOLDER = "_of_load", "_of_table"
HISTORY_COLUMNS = ["customer_key", "customer_id", *DETAILS, "valid_from", "valid_to"]


def load_of(file_name: str = "file_name") -> F.Column:
    """The name of the load that a file belongs to."""
    return F.substring_index(file_name, "/", 1)


def load_names(lines: DataFrame) -> list[str]:
    """The loads in ``lines``, oldest first."""
    return [r[0] for r in lines.select(load_of().alias("load")).distinct().orderBy("load").collect()]


def _numbered(lines: DataFrame, names: list[str], first: int = 0) -> DataFrame:
    """(load_name, _load): the loads with their places in time."""
    return lines.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names, first)],
                                              "load_name string, _load int")


def load_changes(lines: DataFrame) -> DataFrame:
    """Rows that each load adds to, removes from and shares with the load before it, per raw table.

    Rows are compared by all their columns, and copies count.  A table without
    a file in a load has no rows there.
    """
    loads = _numbered(lines, load_names(lines))
    counted = comparable_rows(lines).groupBy(load_of().alias("load_name"), "table_name", "row") \
        .agg(F.count(F.lit(1)).alias("_rows")).join(F.broadcast(loads), "load_name")
    # every count is the present of its own load and the past of the next one
    none = F.lit(0).cast("bigint")
    uses = F.array(F.struct(F.col("_load").alias("at"), F.col("_rows").alias("now"), none.alias("before")),
                   F.struct((F.col("_load") + 1).alias("at"), none.alias("now"), F.col("_rows").alias("before")))
    compared = counted.select("table_name", "row", F.inline(uses)).groupBy("at", "table_name", "row") \
        .agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
    changes = compared.groupBy("at", "table_name").agg(
        F.sum(F.least("_now", "_before")).alias("unchanged_rows"),
        F.sum(F.greatest(F.col("_now") - F.col("_before"), none)).alias("added_rows"),
        F.sum(F.greatest(F.col("_before") - F.col("_now"), none)).alias("removed_rows"))
    measures = ["unchanged_rows", "added_rows", "removed_rows"]
    expected = loads.select("load_name", F.col("_load").alias("at"),
                            F.explode(F.array(*map(F.lit, RAW_TABLES))).alias("table_name"))
    return expected.join(changes, ["at", "table_name"], "left") \
        .select("load_name", "table_name", *[F.coalesce(m, none).alias(m) for m in measures])


def sales_restatements(lines: DataFrame) -> DataFrame:
    """How each load changed the sales that the load before it reported for a month.

    An item is an order's product in a month, worth the sum of its lines.  It was added, removed or corrected;
    ``previous_sales + added_sales - removed_sales + corrected_sales`` is always ``total_sales``.  Undated items form
    a month of their own, NULL.
    """
    loads = _numbered(lines, load_names(lines))
    raw = parse_lines(lines, "crm_sales_details").where(F.col(REASON).isNull()).withColumn("load_name", load_of())
    item = ["order_month", "sls_ord_num", "sls_prd_key"]
    worth = silver_crm_sales_details(raw, carry=("load_name",)) \
        .withColumn("order_month", F.trunc("sls_order_dt", "month")) \
        .groupBy("load_name", *item).agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("_worth")) \
        .join(F.broadcast(loads), "load_name")
    # every item is the present of its own load and the past of the next one
    none = F.lit(None).cast("bigint")
    uses = F.array(F.struct(F.col("_load").alias("at"), F.col("_worth").alias("now"), none.alias("before")),
                   F.struct((F.col("_load") + 1).alias("at"), none.alias("now"), F.col("_worth").alias("before")))
    now, before = F.col("_now"), F.col("_before")
    compared = worth.select(*item, F.inline(uses)).groupBy("at", *item) \
        .agg(F.max("now").alias("_now"), F.max("before").alias("_before"))
    sums = {"previous_sales": before, "added_sales": F.when(before.isNull(), now),
            "removed_sales": F.when(now.isNull(), before), "corrected_sales": now - before, "total_sales": now}
    months = compared.groupBy("at", "order_month") \
        .agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])
    return months.join(F.broadcast(loads), months["at"] == loads["_load"]).select("load_name", "order_month", *sums)


def update_customer_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring the loads in ``lines`` that are newer than the stored history into it, and return it.

    One row per customer and unbroken run of loads with the same details.
    Closed rows and customer keys never change; the rows still open are
    compared with the new loads as if they were one more load before them.
    The table is ``history.customer_history``; the loads it covers are
    committed with it, so running a load again changes nothing.
    """
    try:
        stored = warehouse.read_set("history")
        known = [r[0] for r in stored["customer_loads"].orderBy("load_name").collect()]
    except FileNotFoundError:
        stored, known = None, []
    fresh = [n for n in load_names(lines) if not known or n > known[-1]]
    if stored is not None and not fresh:
        return stored["customer_history"].select(*HISTORY_COLUMNS)

    names = known[-1:] + fresh
    loads = _numbered(lines, names)
    new_lines = lines.where(load_of().isin(fresh))
    raw = parse_lines(new_lines, "crm_cust_info").where(F.col(REASON).isNull()) \
        .select(*[name for name, _ in columns_of(BRONZE_DDL["crm_cust_info"])], load_of().alias("load_name"))
    states = silver_crm_cust_info(raw, within=("load_name",)).select(
        F.col("cst_id").alias("customer_id"), *[F.col(c).alias(name) for name, c in DETAILS.items()],
        "load_name", F.col("load_name").alias("valid_from"))
    if stored is not None:
        history = stored["customer_history"]
        still_open = history.where(F.col("valid_to").isNull())
        states = states.unionByName(still_open.select("customer_id", *DETAILS, F.lit(known[-1]).alias("load_name"),
                                                      "valid_from"))

    # a customer has one row per load here
    in_time = Window.partitionBy("customer_id").orderBy("_load")
    details = F.struct(*DETAILS)
    goes_on = (F.lag("_load").over(in_time) == F.col("_load") - 1) & F.lag(details).over(in_time).eqNullSafe(details)
    runs = states.join(F.broadcast(loads), "load_name") \
        .withColumn("_starts", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("_run", F.sum("_starts").over(in_time)) \
        .groupBy("customer_id", "_run", *DETAILS) \
        .agg(F.min("valid_from").alias("valid_from"), F.max("load_name").alias("_last"))
    changed = materialize(runs.select("customer_id", *DETAILS, "valid_from",
                                      F.when(F.col("_last") != names[-1], F.col("_last")).alias("valid_to")))

    firsts = changed.groupBy("customer_id").agg(F.min("valid_from").alias("_first"))
    order = [F.col("_first"), F.col("customer_id")]
    if stored is None:
        keys, _ = number_rows(firsts, order, "customer_key")
        result = changed.join(keys.select("customer_id", "customer_key"), "customer_id")
    else:
        old_keys = history.select("customer_id", "customer_key").distinct()
        highest = old_keys.agg(F.max("customer_key")).first()[0] or 0
        added, _ = number_rows(firsts.join(old_keys, "customer_id", "left_anti"), order, "_place")
        keys = old_keys.unionByName(added.select("customer_id", (F.col("_place") + highest).alias("customer_key")))
        result = changed.join(keys, "customer_id").select(*HISTORY_COLUMNS) \
            .unionByName(history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS))
    covered = lines.sparkSession.createDataFrame([(n,) for n in known + fresh], "load_name string")
    warehouse.publish_set("history", {"customer_history": result.select(*HISTORY_COLUMNS),
                                      "customer_loads": covered})
    return warehouse.read_set("history")["customer_history"].select(*HISTORY_COLUMNS)


@dataclass(frozen=True)
class LoadLayers:
    """The layers of one load, as the data-quality checks read them."""

    raw: RawTables
    silver: SilverTables
    gold: GoldTables
    as_of: date


def raw_tables_of(split: DataFrame, load: str) -> RawTables:
    """The raw tables of one load of ``split_by_load``, parsed once; a table without a file is empty."""
    mine = split.where(F.col(LOAD_FOLDER) == load)
    return RawTables(**{t: store(bronze_from_lines(mine.where(F.col(TABLE_FOLDER) == t), t)) for t in RAW_TABLES})


def split_by_load(lines: DataFrame, loads: list[str]) -> DataFrame:
    """The lines of ``loads``, stored so that reading one load or one table of it leaves out all others."""
    path = scratch_root(lines.sparkSession, "loads")
    lines.where(load_of().isin(loads)).select(*LINE_COLUMNS, load_of().alias(LOAD_FOLDER),
                                              table_for_file(F.col("file_name")).alias(TABLE_FOLDER)) \
        .write.partitionBy(LOAD_FOLDER, TABLE_FOLDER).parquet(path)
    return lines.sparkSession.read.schema(f"file_name string, line_no bigint, line string, {LOAD_FOLDER} string, "
                                          f"{TABLE_FOLDER} string").parquet(path)


def keep_by_load(warehouse: Warehouse, table: str, lines: DataFrame, ddl: str,
                 summarise: Callable[[RawTables], DataFrame]) -> DataFrame:
    """Summarise every load in ``lines`` that ``quality/<table>`` lacks, and return the summaries of all loads.

    A summary is written as one version, and an interrupted one is never read, so each load has exactly one.
    Several loads are summarised at a time, since each of them is a long row of jobs that leave most cores idle.
    """
    root = f"{warehouse.root}/quality/{table}"
    folders = {name: f"{root}/{sha256(name.encode()).hexdigest()[:16]}" for name in load_names(lines)}
    missing = [name for name, folder in folders.items() if not warehouse.latest_version(folder)]
    split = split_by_load(lines, missing) if missing else None

    def keep(name: str) -> None:
        summary = summarise(raw_tables_of(split, name)).select(F.lit(name).alias("load_name"), "*")
        warehouse.write_version(summary.coalesce(1), f"{folders[name]}/{new_version()}")

    with ThreadPoolExecutor(LOADS_AT_A_TIME) as pool:
        list(pool.map(inheritable_thread_target(lines.sparkSession)(keep), missing))
    versions = {f: warehouse.latest_version(f"{root}/{f}") for f in warehouse.children(root)}
    paths = [f"{root}/{folder}/{version}" for folder, version in versions.items() if version]
    return lines.sparkSession.read.schema(ddl).parquet(*paths) if paths else lines.sparkSession.createDataFrame([], ddl)


def update_quality_history(warehouse: Warehouse, lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Check every load that the stored quality history lacks, append its summary, and return the history.

    Each load is cleansed and checked by itself.  What several checks read is computed once.
    """
    def summarise(raw: RawTables) -> DataFrame:
        silver = build_silver(raw, as_of)
        silver = replace(silver, crm_cust_info=store(silver.crm_cust_info), crm_prd_info=store(silver.crm_prd_info))
        gold = build_gold(silver)
        gold = replace(gold, fact_sales=store(gold.fact_sales))
        return summarize(run_checks(LoadLayers(raw, silver, gold, as_of)))

    return keep_by_load(warehouse, "by_load", lines, "load_name string, check_name string, offending_rows bigint", summarise)
