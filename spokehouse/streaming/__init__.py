"""Continuous versions of the warehouse loads (Structured Streaming).

- ``stream_silver_sales``: cleanse raw sales lines as they arrive and append
  them to the cleansed table (file sink, exactly once).
- ``stream_latest_customers``: keep the newest cleansed record per customer,
  upserted per micro-batch (an older record arriving later never wins).
- ``stream_daily_sales``: running daily totals; late lines update their own
  day, and distinct orders stay exact.
- ``stream_ingest_deliveries``: parse arriving extract files into the six raw
  tables, quarantining malformed lines, each file exactly once.
- ``stream_visits``: group users' events into visits; late events join or
  unite them.

Every stream keeps a checkpoint, and every per-batch write is idempotent, so
a restart neither loses nor double-counts lines.
"""

from spokehouse.streaming.customers import stream_latest_customers
from spokehouse.streaming.deliveries import stream_ingest_deliveries
from spokehouse.streaming.sales import stream_daily_sales, stream_silver_sales
from spokehouse.streaming.sources import file_stream, table_stream
from spokehouse.streaming.visits import stream_visits

__all__ = ["file_stream", "stream_daily_sales", "stream_ingest_deliveries", "stream_latest_customers",
           "stream_silver_sales", "stream_visits", "table_stream"]
