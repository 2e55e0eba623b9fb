"""Read the raw (bronze) tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.schemas import BRONZE_DDL, columns_of


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns_of(ddl)])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``<folder>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(folder, name)), BRONZE_DDL[name])


@dataclass(frozen=True)
class RawTables:
    """The six raw tables of one load."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(**{name: read_raw(spark, folder, name) for name in BRONZE_DDL})

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame]) -> "RawTables":
        return cls(**{name: conform(tables[name], BRONZE_DDL[name]) for name in BRONZE_DDL})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BRONZE_DDL}
