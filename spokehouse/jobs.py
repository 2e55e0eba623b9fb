"""Named warehouse jobs over a folder of raw tables.

Every function takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that publish tables keep them in one warehouse per folder of raw tables,
beside the session's checkpoint folder or under ``spark.spokehouse.root`` when
set, and return the table as stored.

A job builds only the layers it needs, from one load time, so the
dimensions and the fact of one result always agree.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import DEFAULT_AS_OF
from spokehouse.operators import store
from spokehouse.plans import gold as gold_plans
from spokehouse.plans import quality, reconcile, reports
from spokehouse.plans import silver as silver_plans
from spokehouse.plans.gold import GoldTables
from spokehouse.plans.silver import SilverTables
from spokehouse.sources import RawTables, read_raw
from spokehouse.sources.raw_tables import table_path


class Load:
    """Raw, cleansed and star-schema layers of one load, built on first use."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF,
                 as_written: bool = False, loaded_at: datetime | None = None):
        self.spark, self.folder, self.as_of, self.as_written = spark, folder, as_of, as_written
        self.loaded_at = loaded_at or datetime.now()
        self._raw: RawTables | None = None
        self._silver: SilverTables | None = None
        self._gold: GoldTables | None = None
        self._fact_stored = False
        self._customers: tuple[DataFrame, int] | None = None
        self._products: tuple[DataFrame, int] | None = None

    @property
    def raw(self) -> RawTables:
        if self._raw is None:
            self._raw = RawTables.from_folder(self.spark, self.folder)
        return self._raw

    @property
    def silver(self) -> SilverTables:
        if self._silver is None:
            self._silver = silver_plans.build_silver(self.raw, self.as_of, self.loaded_at, self.as_written)
        return self._silver

    @property
    def customers(self) -> tuple[DataFrame, int]:
        """Customer dimension and its row count (built once)."""
        if self._customers is None:
            s = self.silver
            self._customers = gold_plans.dim_customers(s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101)
        return self._customers

    @property
    def products(self) -> tuple[DataFrame, int]:
        """Product dimension and its row count (built once)."""
        if self._products is None:
            self._products = gold_plans.dim_products(self.silver.crm_prd_info, self.silver.erp_px_cat_g1v2)
        return self._products

    @property
    def gold(self) -> GoldTables:
        if self._gold is None:
            (customers, n_customers), (products, n_products) = self.customers, self.products
            fact = gold_plans.fact_sales(self.silver.crm_sales_details, products, customers)
            self._gold = GoldTables(customers, products, fact, n_customers, n_products)
        return self._gold

    def store_fact(self) -> Load:
        """Compute the fact once, for jobs that read it several times."""
        if not self._fact_stored:
            self._gold = replace(self.gold, fact_sales=store(self.gold.fact_sales))
            self._fact_stored = True
        return self

    def store_layers(self) -> Load:
        """Compute the cleansed tables and the fact once, for jobs that read them several times."""
        self._silver = SilverTables(**{name: store(rows) for name, rows in self.silver.as_dict().items()})
        return self.store_fact()

    def report_customers(self) -> DataFrame:
        gold = self.store_fact().gold
        return reports.report_customers(gold.fact_sales, gold.dim_customers, self.as_of, self.as_written)

    def report_products(self) -> DataFrame:
        gold = self.store_fact().gold
        return reports.report_products(gold.fact_sales, gold.dim_products, self.as_of)


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw(spark, folder, name)


# Cleansing -----------------------------------------------------------------

def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    rows = silver_plans.silver_crm_cust_info(_raw(spark, folder, "crm_cust_info"), keep_rank=True)
    return _warehouse(spark, folder).refresh(rows, "silver", "crm_cust_info")


def silver_crm_cust_info_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return silver_plans.silver_crm_cust_info(_raw(spark, folder, "crm_cust_info"), as_written=True)


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    rows = silver_plans.silver_crm_prd_info(_raw(spark, folder, "crm_prd_info"))
    return _warehouse(spark, folder).refresh(rows, "silver", "crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    rows = silver_plans.silver_crm_sales_details(_raw(spark, folder, "crm_sales_details"))
    return _warehouse(spark, folder).refresh(rows, "silver", "crm_sales_details")


def silver_crm_sales_details_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return silver_plans.silver_crm_sales_details(_raw(spark, folder, "crm_sales_details"), as_written=True)


def silver_erp_cust_az12(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    rows = silver_plans.silver_erp_cust_az12(_raw(spark, folder, "erp_cust_az12"), as_of=as_of)
    return _warehouse(spark, folder).refresh(rows, "silver", "erp_cust_az12")


def silver_erp_cust_az12_as_written(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return silver_plans.silver_erp_cust_az12(_raw(spark, folder, "erp_cust_az12"), as_of=as_of, as_written=True)


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    rows = silver_plans.silver_erp_loc_a101(_raw(spark, folder, "erp_loc_a101"))
    return _warehouse(spark, folder).refresh(rows, "silver", "erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    rows = silver_plans.silver_erp_px_cat_g1v2(_raw(spark, folder, "erp_px_cat_g1v2"))
    return _warehouse(spark, folder).refresh(rows, "silver", "erp_px_cat_g1v2")


# Star schema -----------------------------------------------------------------

def _star(spark: SparkSession, folder: str, as_of: date) -> dict[str, DataFrame]:
    """Publish both dimensions and the fact of one load together, so that every sale keeps its customer and product."""
    warehouse = _warehouse(spark, folder)
    warehouse.publish_set("gold", Load(spark, folder, as_of).gold.as_dict())
    return warehouse.read_set("gold")


def dim_customers(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _star(spark, folder, as_of)["dim_customers"]


def dim_customers_as_written(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Load(spark, folder, as_of, as_written=True).customers[0]


def dim_products(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _star(spark, folder, as_of)["dim_products"]


def fact_sales(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _star(spark, folder, as_of)["fact_sales"]


def fact_sales_as_written(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Load(spark, folder, as_of, as_written=True).gold.fact_sales


# Reports -------------------------------------------------------------------------

def _report(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Publish a report as table ``report.<name>`` and as a view of that name."""
    stored = _warehouse(spark, folder).refresh(rows, "report", name)
    stored.createOrReplaceTempView(name)
    return stored


def report_customers(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _report(spark, folder, "report_customers", Load(spark, folder, as_of).report_customers())


def report_customers_as_written(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Load(spark, folder, as_of, as_written=True).report_customers()


def report_products(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _report(spark, folder, "report_products", Load(spark, folder, as_of).report_products())


def customer_spending(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_spending(Load(spark, folder, as_of).gold.fact_sales)


def customer_segment_counts(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_segment_counts(customer_spending(spark, folder, as_of))


def sales_by_age_group(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.sales_by_age_group(Load(spark, folder, as_of).report_customers())


def approx_product_distinct_counts(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    gold = Load(spark, folder, as_of).gold
    return reports.approx_product_distinct_counts(gold.fact_sales, gold.dim_products)


# Data quality -------------------------------------------------------------------

def _silver(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> SilverTables:
    return Load(spark, folder, as_of).silver


def check_customer_pk(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customer_pk(_silver(spark, folder).crm_cust_info)


def check_customer_key_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customer_key_spaces(_silver(spark, folder).crm_cust_info)


def profile_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_marital_status(_silver(spark, folder).crm_cust_info)


def check_product_pk(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_pk(_silver(spark, folder).crm_prd_info)


def check_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_name_spaces(_silver(spark, folder).crm_prd_info)


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_cost(_silver(spark, folder).crm_prd_info)


def profile_product_line(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_product_line(_silver(spark, folder).crm_prd_info)


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_date_order(_silver(spark, folder).crm_prd_info)


def check_raw_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_raw_due_dates(_raw(spark, folder, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_date_order(_silver(spark, folder).crm_sales_details)


def check_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_amounts(_silver(spark, folder).crm_sales_details)


def check_birthdate_range(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_birthdate_range(_silver(spark, folder, as_of).erp_cust_az12, as_of)


def profile_gender(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.profile_gender(_silver(spark, folder, as_of).erp_cust_az12)


def profile_country(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_country(_silver(spark, folder).erp_loc_a101)


def check_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_category_spaces(_silver(spark, folder).erp_px_cat_g1v2)


def profile_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_maintenance(_silver(spark, folder).erp_px_cat_g1v2)


def check_unknown_categories(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unknown_categories(_raw(spark, folder, "crm_prd_info"),
                                            _raw(spark, folder, "erp_px_cat_g1v2"))


def check_unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unsold_products(_raw(spark, folder, "crm_prd_info"),
                                         _raw(spark, folder, "crm_sales_details"))


def check_customer_key_unique(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_customer_key_unique(Load(spark, folder, as_of).customers[0])


def check_product_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_key_unique(Load(spark, folder).products[0])


def check_customer_id_unique_gold(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_customer_id_unique_gold(Load(spark, folder, as_of).customers[0])


def check_product_number_unique_gold(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_number_unique_gold(Load(spark, folder).products[0])


def check_fact_orphans(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    gold = Load(spark, folder, as_of).store_fact().gold
    return quality.check_fact_orphans(gold.fact_sales, gold.dim_customers, gold.dim_products)


def data_quality_summary(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import loads
    warehouse = _warehouse(spark, folder)
    warehouse.create_layers()
    return loads.run_quality_checks(warehouse, Load(spark, folder, as_of).store_layers())


# Reconciliation ----------------------------------------------------------------------

def reconcile_layers(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    load = Load(spark, folder, as_of).store_fact()
    return reconcile.reconcile_layers(load.raw.crm_sales_details, load.silver.crm_sales_details,
                                      load.gold.fact_sales, load.report_customers(), load.report_products())


def sales_repair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.sales_repair_counts(_raw(spark, folder, "crm_sales_details"))


def customer_source_coverage(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    silver = _silver(spark, folder, as_of)
    return reconcile.customer_source_coverage(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)


# Ingest -------------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "extract_lines")).select("file_name", "line_no", "line")


def _bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    from spokehouse.plans import loads
    warehouse = _warehouse(spark, folder)
    loads.ingest_table(warehouse, table, _lines(spark, folder))
    return warehouse.read("bronze", table)


def bronze_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "crm_cust_info")


def bronze_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "crm_prd_info")


def bronze_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "crm_sales_details")


def bronze_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "erp_cust_az12")


def bronze_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "erp_loc_a101")


def bronze_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "erp_px_cat_g1v2")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.sources.extract import rejects_from_lines
    return _warehouse(spark, folder).refresh(rejects_from_lines(_lines(spark, folder)), "quarantine", "rejected_lines")


# Audited loads ------------------------------------------------------------------------

def _warehouse(spark: SparkSession, folder: str):
    from spokehouse.session import source_root
    from spokehouse.sources.warehouse import Warehouse
    return Warehouse(spark, source_root(spark, "warehouse", folder))


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import loads
    return loads.load_bronze(_warehouse(spark, folder), _lines(spark, folder))


def load_silver(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import loads
    return loads.load_silver(_warehouse(spark, folder), RawTables.from_folder(spark, folder), as_of)


def build_gold(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import loads
    warehouse = _warehouse(spark, folder)
    warehouse.create_layers()
    return loads.build_gold(warehouse, Load(spark, folder, as_of).silver)


def refresh_warehouse(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import loads
    return loads.refresh_warehouse(_warehouse(spark, folder), _lines(spark, folder), as_of)


# Incremental deliveries -------------------------------------------------------------

def merge_customer_delivery(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import deliveries
    return deliveries.merge_customer_delivery(_warehouse(spark, folder), _raw(spark, folder, "crm_cust_info"),
                                              _lines(spark, folder))


def append_sales_delivery(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import deliveries
    return deliveries.append_sales_delivery(_warehouse(spark, folder), _raw(spark, folder, "crm_sales_details"),
                                            _lines(spark, folder))


# Streams ---------------------------------------------------------------------------------

def _checkpoint(spark: SparkSession, folder: str, name: str) -> str:
    from spokehouse.session import source_root
    return f"{source_root(spark, 'streams', folder)}/{name}"


def stream_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.streaming import sales
    from spokehouse.streaming.sources import raw_table_stream
    source = raw_table_stream(spark, folder, "crm_sales_details")
    return sales.stream_silver_sales(source, _warehouse(spark, folder), _checkpoint(spark, folder, "silver_sales"))


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.streaming import customers
    from spokehouse.streaming.sources import raw_table_stream
    source = raw_table_stream(spark, folder, "crm_cust_info")
    return customers.stream_latest_customers(source, _warehouse(spark, folder),
                                             _checkpoint(spark, folder, "latest_customers"))


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.streaming import sales
    from spokehouse.streaming.sources import raw_table_stream
    source = raw_table_stream(spark, folder, "crm_sales_details")
    return sales.stream_daily_sales(source, _warehouse(spark, folder), _checkpoint(spark, folder, "daily_sales"))


def stream_ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.streaming import deliveries
    from spokehouse.streaming.sources import table_stream
    return deliveries.stream_ingest_deliveries(table_stream(spark, folder, "extract_lines"),
                                               _warehouse(spark, folder), _checkpoint(spark, folder, "ingest"))


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.streaming import visits
    from spokehouse.streaming.sources import table_stream
    return visits.stream_visits(table_stream(spark, folder, "events"), _warehouse(spark, folder),
                                _checkpoint(spark, folder, "visits"))


# Trends -----------------------------------------------------------------------------------

def sales_by_month(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import trends
    return trends.sales_by_month(Load(spark, folder, as_of).gold.fact_sales)


def category_contribution(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import trends
    gold = Load(spark, folder, as_of).gold
    return trends.category_contribution(gold.fact_sales, gold.dim_products)


def product_yearly_performance(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import trends
    gold = Load(spark, folder, as_of).gold
    return trends.product_yearly_performance(gold.fact_sales, gold.dim_products)


def sales_cube(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import trends
    gold = Load(spark, folder, as_of).gold
    return _report(spark, folder, "sales_cube", trends.sales_cube(gold.fact_sales, gold.dim_customers, gold.dim_products))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of the order values per day, and read the periods from those."""
    from spokehouse.plans import distributions
    daily = distributions.daily_order_values(_silver(spark, folder).crm_sales_details)
    return distributions.order_value_quantiles(
        _warehouse(spark, folder).refresh(daily, "report", "daily_order_values"))


def daily_sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import outliers
    return _report(spark, folder, "daily_sales_outliers",
                   outliers.daily_sales_outliers(_silver(spark, folder).crm_sales_details))


# Commercial analyses -------------------------------------------------------------------------

def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import insights
    return insights.customer_retention(_silver(spark, folder).crm_sales_details)


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import insights
    silver = _silver(spark, folder)
    return insights.product_margins(silver.crm_sales_details, silver.crm_prd_info)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import insights
    return insights.products_bought_together(_silver(spark, folder).crm_sales_details)


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import insights
    silver = _silver(spark, folder)
    return insights.product_version_history(silver.crm_prd_info, silver.erp_px_cat_g1v2)


def report_customers_by_country(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import insights
    gold = Load(spark, folder, as_of).store_fact().gold
    return _report(spark, folder, "report_customers_by_country",
                   insights.report_customers_by_country(gold.fact_sales, gold.dim_customers))


# Successive full extracts ---------------------------------------------------------------------

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "extract_history")).select("file_name", "line_no", "line")


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import history
    return history.load_changes(_history(spark, folder))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import history
    return history.sales_restatements(_history(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    from spokehouse.plans import history
    return history.update_customer_history(_warehouse(spark, folder), _history(spark, folder))


def quality_history(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import history
    return history.update_quality_history(_warehouse(spark, folder), _history(spark, folder), as_of)


def guarded_refresh(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from spokehouse.plans import guard
    return guard.guarded_refresh(_warehouse(spark, folder), _history(spark, folder), as_of)


# Single operators over whole raw tables ----------------------------------------------------

def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with the three integer dates parsed (other columns raw)."""
    from spokehouse.functions import parse_yyyymmdd
    raw = _raw(spark, folder, "crm_sales_details")
    dates = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    return raw.select(*[parse_yyyymmdd(c).alias(c) if c in dates else c for c in raw.columns])


def repair_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with sales amount and unit price repaired (other columns raw)."""
    raw = _raw(spark, folder, "crm_sales_details")
    repaired = {"sls_sales": silver_plans.repaired_sales(), "sls_price": silver_plans.repaired_price()}
    return raw.select(*[repaired[c].alias(c) if c in repaired else c for c in raw.columns])


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest raw customer record per customer id, values unchanged."""
    from spokehouse.operators import newest_per_key
    raw = _raw(spark, folder, "crm_cust_info")
    return newest_per_key(raw.where("cst_id IS NOT NULL"), "cst_id", "cst_create_date",
                          silver_plans.CUSTOMER_TIEBREAK)


def close_validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product versions with the end date rebuilt from the next version's start."""
    from spokehouse.operators import add_validity_end
    raw = _raw(spark, folder, "crm_prd_info")
    ended = add_validity_end(raw, "prd_key", "prd_start_dt", silver_plans.PRODUCT_TIEBREAK, "_end")
    return ended.select(*[F.col("_end").alias(c) if c == "prd_end_dt" else c for c in raw.columns])


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw customer row (copies included) numbered 1..N by all its columns."""
    from spokehouse.operators import number_rows
    raw = _raw(spark, folder, "crm_cust_info")
    keyed, _ = number_rows(raw, [F.col(c).asc_nulls_first() for c in raw.columns], "row_key")
    return keyed


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw sales table twice, as a table of its own; it then holds
    the rows once (a refresh replaces, never appends)."""
    warehouse = _warehouse(spark, folder)
    raw = _raw(spark, folder, "crm_sales_details")
    for _ in range(2):
        warehouse.publish(raw, "bronze", "refreshed_sales_details")
    return warehouse.read("bronze", "refreshed_sales_details")
