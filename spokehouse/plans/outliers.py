"""Days whose sales depart strongly from the four weeks before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_BEFORE = 28
TOLERANCE = 5  # spreads


def _median(values: Column) -> Column:
    """The median of an array of ``DAYS_BEFORE`` numbers, the mean of the two middle ones."""
    ordered = F.array_sort(values)
    return (F.get(ordered, DAYS_BEFORE // 2 - 1) + F.get(ordered, DAYS_BEFORE // 2)) / F.lit(2.0)


def daily_sales_outliers(sales: DataFrame) -> DataFrame:
    """Days whose sales differ from the median of the 28 days before by more than 5 spreads.

    The spread is the median distance of those days from their own median.  Every calendar day from the first order
    to the last takes part, with 0 if nothing was sold.  Once sales are summed per day, the data is as
    small as the calendar, and each day only meets the 28 days before it.
    """
    sold = sales.where(F.col("sls_order_dt").isNotNull()) \
        .groupBy(F.col("sls_order_dt").alias("order_date")).agg(F.sum("sls_sales").alias("_sales"))
    calendar = sold.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last")) \
        .where("_first IS NOT NULL").select(F.explode(F.sequence("_first", "_last")).alias("order_date"))
    days = calendar.join(sold, "order_date", "left") \
        .select("order_date", F.coalesce("_sales", F.lit(0)).cast("bigint").alias("total_sales"))
    later = F.explode(F.sequence(F.date_add("order_date", 1), F.date_add("order_date", DAYS_BEFORE)))
    before = days.select(later.alias("order_date"), "total_sales") \
        .groupBy("order_date").agg(F.collect_list("total_sales").alias("_before")).where(F.size("_before") == DAYS_BEFORE)
    expected = before.withColumn("expected_sales", _median(F.col("_before")))
    spread = _median(F.transform("_before", lambda s: F.abs(s - F.col("expected_sales"))))
    return days.join(expected.withColumn("spread", spread), "order_date") \
        .where(F.abs(F.col("total_sales") - F.col("expected_sales")) > TOLERANCE * F.col("spread")) \
        .select("order_date", "total_sales", "expected_sales", "spread")
