"""Visits from a stream of events that come late, twice and out of order."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming import stream_visits, table_stream

DDL = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def at(minutes: float) -> datetime:
    return datetime(2024, 1, 31, 23, 0) + timedelta(minutes=minutes)


# made up: each list is one delivery
DELIVERIES = [
    [(1, at(0), 7, "view"), (2, at(60.5), 7, "purchase"), (3, at(0), 8, None), (4, None, 8, "view"), (5, at(1), None, "view")],
    [(6, at(30), 7, "click"), (2, at(60.5), 7, "purchase")],  # exactly 30 minutes after the first, 30.5 before the second
    [(7, at(45), 7, "Purchase"), (1, at(46), 7, "view")],  # unites both visits, across the end of a month
    [(8, at(-20_000), 8, "purchase")],
]
EXPECTED = [
    [(7, at(0), at(0), 1, 0), (7, at(60.5), at(60.5), 1, 1), (8, at(0), at(0), 1, 0)],
    [(7, at(0), at(30), 2, 0), (7, at(60.5), at(60.5), 1, 1), (8, at(0), at(0), 1, 0)],
    [(7, at(0), at(60.5), 4, 1), (8, at(0), at(0), 1, 0)],
    [(7, at(0), at(60.5), 4, 1), (8, at(-20_000), at(-20_000), 1, 1), (8, at(0), at(0), 1, 0)],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_late_events_join_and_unite_visits(spark, tmp_path, order):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for n, delivery in enumerate(order):
        spark.createDataFrame(DELIVERIES[delivery], DDL).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events.parquet")
        for _ in range(2):  # a restart without new events changes nothing
            found = stream_visits(table_stream(spark, str(tmp_path), "events"), warehouse, f"{tmp_path}/checkpoint")
            rows = sorted(map(tuple, found.collect()))
            if order[0] == 0:
                assert rows == EXPECTED[n]
    assert rows == EXPECTED[-1]


def test_replayed_batch_counts_nothing_twice(spark, tmp_path):
    """The commit of the last micro-batch is lost, so the stream runs it again."""
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for n in (0, 1):
        spark.createDataFrame(DELIVERIES[n], DDL).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events.parquet")
        stream_visits(table_stream(spark, str(tmp_path), "events"), warehouse, f"{tmp_path}/checkpoint")
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    found = stream_visits(table_stream(spark, str(tmp_path), "events"), warehouse, f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, found.collect())) == EXPECTED[1]
