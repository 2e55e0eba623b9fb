"""Visits of users, built from their events as these stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators import materialize
from spokehouse.sources.warehouse import PART, Warehouse
from spokehouse.streaming.sources import publish_batch, run_to_end

VISIT_COLUMNS = ["user_id", "session_start", "session_end", "events", "purchases"]
GAP = "30 minutes"
_MONTH = "_month"


def _slot(time: str) -> Column:
    """The half hour that a time falls into.  One user's events in the same half hour always share a visit."""
    return F.window(time, GAP)["start"]


def _by_slot(events: DataFrame) -> DataFrame:
    """Events reduced to one row for each user, half hour and event id."""
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return known.select("user_id", "event_id", "ts", purchase.alias("purchase"), _slot("ts").alias("slot")) \
        .groupBy("user_id", "slot", "event_id") \
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.bool_or("purchase").alias("purchase")) \
        .withColumn(_MONTH, F.date_format("slot", "yyyy-MM"))


def _unite(spans: DataFrame) -> DataFrame:
    """Unite each user's spans that lie no further apart than the gap.

    A user has at most one span for each half hour, however many events there are.
    """
    in_time = Window.partitionBy("user_id").orderBy("session_start")
    latest_end = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > latest_end + F.expr(f"INTERVAL {GAP}"), F.lit(True))
    return spans.withColumn("_opens", F.when(opens, F.col("session_start"))) \
        .withColumn("_visit", F.max("_opens").over(in_time)) \
        .groupBy("user_id", F.col("_visit").alias("session_start")) \
        .agg(F.max("session_end").alias("session_end"), F.max("events").alias("events"),
             F.max("purchases").alias("purchases"), F.bool_or("fresh").alias("fresh"))


def _counted(visits: DataFrame, events: DataFrame) -> DataFrame:
    """``visits`` with their distinct events and purchases, looked up by half hour."""
    slots = F.explode(F.sequence("_first", "session_end", F.expr(f"INTERVAL {GAP}"))).alias("slot")
    return visits.withColumn("_first", _slot("session_start")).select("user_id", "session_start", "session_end", slots) \
        .join(events, ["user_id", "slot"]) \
        .groupBy("user_id", "session_start", "session_end", "event_id").agg(F.bool_or("purchase").alias("_purchase")) \
        .groupBy("user_id", "session_start", "session_end") \
        .agg(F.count("event_id").alias("events"), F.count_if("_purchase").alias("purchases"))


def stream_visits(events: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Keep ``report.event_sessions`` up to date with a stream of events, and return it.

    A visit is a longest run of one user's events without a gap of more than 30 minutes.  Events may come late
    and in any order: each micro-batch is added to ``silver.visit_events``, and visits that it touches are united
    and counted again from there.  Only the months of those visits are read.  An event id counts once in each visit.
    Events without a user or time are left out.

    A replayed batch replaces its own events and finds its visits again, so a restart counts nothing twice.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        publish_batch(warehouse, _by_slot(batch), batch_id, "visit_events", (_MONTH,))
        stored = warehouse.read("silver", "visit_events", hidden=True)
        mine = stored if batch_id == 0 else stored.where(F.col(PART) == f"batch-{batch_id}")
        none = F.lit(None).cast("bigint")
        spans = mine.groupBy("user_id", "slot") \
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end")) \
            .select("user_id", "session_start", "session_end", none.alias("events"), none.alias("purchases"),
                    F.lit(True).alias("fresh"))
        if batch_id > 0:
            spans = spans.unionByName(warehouse.read("report", "event_sessions").withColumn("fresh", F.lit(False)))
        visits = materialize(_unite(spans))
        touched = visits.where("fresh")
        days = F.sequence(F.trunc("session_start", "month"), F.to_date("session_end"), F.expr("INTERVAL 1 MONTH"))
        months = [r[0] for r in touched.select(F.explode(days).alias("day"))
                  .select(F.date_format("day", "yyyy-MM")).distinct().collect()]
        counted = _counted(touched, stored.where(F.col(_MONTH).isin(months)))
        warehouse.publish(visits.where(~F.col("fresh")).select(*VISIT_COLUMNS).unionByName(counted.select(*VISIT_COLUMNS)),
                          "report", "event_sessions")

    query = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(query)
    return warehouse.read("report", "event_sessions")
