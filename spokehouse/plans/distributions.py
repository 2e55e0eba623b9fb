"""How order values are spread, from stored daily summaries.

A day's summary is a quantile sketch.  Sketches merge without losing accuracy, so the
values of any period follow from its days; the sales aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import match_key

# With this many items a sketch's ranks are off by about 0.3 %, merged ones too.
SKETCH_ITEMS = 1_000
QUANTILES = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def daily_order_values(sales: DataFrame) -> DataFrame:
    """One summary per day, ``order_date, orders, order_values``, of cleansed sales lines.

    An order is worth the sum of its lines and belongs to the day of its first one.  Order numbers match ignoring
    case and trailing spaces.  Lines without a number or date, and orders without any amount, are left out.
    """
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull())
    orders = lines.groupBy(match_key("sls_ord_num").alias("_order")) \
        .agg(F.sum("sls_sales").alias("_value"), F.min("sls_order_dt").alias("order_date")).where("_value IS NOT NULL")
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.kll_sketch_agg_double(F.col("_value").cast("double"), F.lit(SKETCH_ITEMS)).alias("order_values"))


def order_value_quantiles(daily: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the order values per month and year, from ``daily_order_values``."""
    periods = F.array(*[F.struct(F.lit(unit).alias("period"), F.trunc("order_date", unit).alias("period_start"))
                        for unit in ("month", "year")])
    merged = daily.select(F.inline(periods), "orders", "order_values").groupBy("period", "period_start").agg(
        F.sum("orders").alias("orders"),
        F.kll_merge_agg_double("order_values", F.lit(SKETCH_ITEMS)).alias("_values"))
    return merged.select("period", "period_start", "orders",
                         *[F.kll_sketch_get_quantile_double("_values", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
