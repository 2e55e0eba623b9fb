"""Sources: raw tables stored as Parquet, and extract files delivered as CSV
lines (see ``extract``)."""

from spokehouse.sources.raw_tables import RawTables, read_raw

__all__ = ["RawTables", "read_raw"]
