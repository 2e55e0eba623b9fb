"""Warehouse storage: versioned Parquet tables published by full refresh.

Layout under one root folder (any Hadoop-compatible file system)::

    <root>/<layer>/<table>/<version>/_part=<name>/   one complete copy of a table
    <root>/gold/<table>/_load=<version>/             the star schema, one set per load
    <root>/gold/committed_loads/                     one row per complete load
    <root>/audit/                                    one row per table and load

A refresh writes a new version next to the old one.  Spark's commit
protocol marks a finished write with ``_SUCCESS``; readers use the newest
version so marked, so a failed write leaves the previous rows in place and a
re-run never duplicates.  Deliveries and streams add parts to the current
version; a part that is written again replaces itself.

Every table has a named view ``<layer>.<table>``.  The views of the star schema
select the newest committed load, so one appended row switches all of them.
Columns that begin with an underscore serve the loads; views and readers leave
them out.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokehouse.schemas import AUDIT_DDL

LAYERS = ("bronze", "silver", "gold", "report", "quality", "quarantine")
SUCCESS = "_SUCCESS"
PART = "_part"
REFRESHED = "refreshed"  # the part that a full refresh writes
LOAD = "_load"
COMMITS = "committed_loads"
AUDIT_COLUMNS = ["layer", "table_name", "status", "row_count"]
AUDIT_LOG_DDL = AUDIT_DDL + ", seconds double, error string, run_id string, logged_at string"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"v{time.time_ns() // 1000:017d}_{uuid.uuid4().hex[:8]}"


@dataclass
class AuditRow:
    layer: str
    table_name: str
    status: str
    row_count: int | None
    seconds: float
    error: str | None = None


class TableWriteError(RuntimeError):
    """A table could not be refreshed; its previous version stays current."""


class Warehouse:
    """Versioned tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex

    # File system ---------------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    # Namespaces and tables --------------------------------------------------------

    def create_layers(self) -> None:
        """Create the layer namespaces (folders and catalog databases) if missing."""
        for layer in LAYERS:
            fs, p = self._fs(f"{self.root}/{layer}")
            fs.mkdirs(p)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def _name_view(self, layer: str, table: str, columns: list[str], source: str) -> None:
        """Let the view ``<layer>.<table>`` show the visible ones of ``columns``."""
        shown = ", ".join(f"`{c}`" for c in columns if not c.startswith("_"))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT {shown} FROM {source}")

    def write_version(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as Parquet to a new folder; returns the rows written.

        Rows are counted while writing (no second pass over the data).
        """
        seen = Observation("rows_written")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .partitionBy(*partition_by).parquet(path)
        return int(seen.get["rows"])

    def latest_version(self, path: str, marker: str = SUCCESS) -> str | None:
        """Newest child folder of ``path`` that holds ``marker``."""
        for name in reversed(self.children(path)):
            if self.exists(f"{path}/{name}/{marker}"):
                return name
        return None

    def current_version(self, layer: str, table: str) -> str | None:
        """Folder of a table's newest complete version; None before the first."""
        folder = f"{self.root}/{layer}/{table}"
        version = self.latest_version(folder, f"{PART}={REFRESHED}/{SUCCESS}")
        return version and f"{folder}/{version}"

    def publish(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> int:
        """Full refresh of one table: write a new version, then make it current."""
        location = f"{self.root}/{layer}/{table}/{new_version()}"
        rows = self.write_version(df, f"{location}/{PART}={REFRESHED}", partition_by)
        self._name_view(layer, table, df.columns, f"parquet.`{location}`")
        return rows

    def add_parts(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows to the current version of a table without rewriting it.

        Column ``_part`` of ``df`` names the part of each row.  Adding a part again replaces it, so a repeated or
        restarted load never duplicates.
        """
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(PART, *partition_by).parquet(self.current_version(layer, table))

    def refresh(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Publish ``df`` and return the table as stored."""
        self.publish(df, layer, table)
        return self.read(layer, table)

    def read(self, layer: str, table: str, hidden: bool = False) -> DataFrame:
        """Current version of a table; ``hidden`` adds the columns that serve the loads."""
        location = self.current_version(layer, table)
        if location is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        rows = self.spark.read.parquet(location)
        return rows if hidden else rows.select(*[c for c in rows.columns if not c.startswith("_")])

    # Star schema as one set -------------------------------------------------------------

    def publish_set(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write several tables as one load and commit them together.

        The commit is one row in a table of complete loads, and every view selects the newest of them.
        """
        folder, load = f"{self.root}/{layer}", new_version()
        counts = {name: self.write_version(df, f"{folder}/{name}/{LOAD}={load}") for name, df in tables.items()}
        self.spark.createDataFrame([(load,)], "load string").coalesce(1) \
            .write.mode("append").parquet(f"{folder}/{COMMITS}")
        newest = f"(SELECT max(load) FROM parquet.`{folder}/{COMMITS}`)"
        for name, df in tables.items():  # the same text every time, unless a table's columns change
            self._name_view(layer, name, df.columns, f"parquet.`{folder}/{name}` WHERE {LOAD} = {newest}")
        return counts

    def read_set(self, layer: str) -> dict[str, DataFrame]:
        """The tables of the newest committed load of a layer."""
        folder = f"{self.root}/{layer}"
        if not self.exists(f"{folder}/{COMMITS}"):
            raise FileNotFoundError(f"no committed {layer} load under {folder}")
        load = self.spark.read.schema("load string").parquet(f"{folder}/{COMMITS}").agg(F.max("load")).first()[0]
        paths = {name: f"{folder}/{name}/{LOAD}={load}" for name in self.children(folder)}
        return {name: self.spark.read.parquet(path) for name, path in paths.items() if self.exists(path)}

    # Audit ---------------------------------------------------------------------------

    def record(self, rows: list[AuditRow]) -> DataFrame:
        """Append audit rows to the audit log; returns them as a DataFrame."""
        now = datetime.now().isoformat(sep=" ")
        data = [(r.layer, r.table_name, r.status, r.row_count, float(r.seconds), r.error, self.run_id, now)
                for r in rows]
        log = self.spark.createDataFrame(data, AUDIT_LOG_DDL) \
            .withColumn("logged_at", F.col("logged_at").cast("timestamp_ntz"))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/audit")
        return log.select(*AUDIT_COLUMNS)

    def audit_log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/audit")

    def run_stage(self, layer: str, jobs: dict[str, Callable[[], int]]) -> DataFrame:
        """Refresh tables one by one, timing each; stop at the first failure.

        ``jobs`` maps a table name to a function that publishes it and
        returns its row count.  A failed table keeps its previous version;
        the failure is recorded with its error and raised.
        """
        rows: list[AuditRow] = []
        start = time.monotonic()
        for table, job in jobs.items():
            t0 = time.monotonic()
            try:
                count = job()
            except Exception as exc:
                rows.append(AuditRow(layer, table, "failed", None, time.monotonic() - t0, str(exc)[:2000]))
                rows.append(AuditRow(layer, "_total", "failed", None, time.monotonic() - start))
                self.record(rows)
                raise TableWriteError(f"{layer}.{table} failed: {exc}") from exc
            rows.append(AuditRow(layer, table, "ok", count, time.monotonic() - t0))
        total = AuditRow(layer, "_total", "ok", sum(r.row_count or 0 for r in rows), time.monotonic() - start)
        return self.record(rows + [total]).where(F.col("table_name") != "_total")
