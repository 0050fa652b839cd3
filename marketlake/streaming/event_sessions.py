"""Sessions of user events that arrive as a stream, whatever the order in which they land.

Each micro-batch adds its events to a table of its own batch number, so a replayed batch replaces itself, and notes how
many of them were late: older than the latest event of all batches before it. Nothing is dropped for being late.
Sessions follow from the table of events, so a late event may extend a session or join two into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import ntz_micros
from marketlake.plans.sinks import read_written
from marketlake.streaming.ingest import FILES_PER_BATCH, landed_files, write_batch

GAP = dt.timedelta(hours=6)
EVENTS, ARRIVALS = "session_events", "session_arrivals"


class EventIntake:
    """``foreachBatch`` processor: keeps the usable events of a batch and counts the late ones."""

    def __init__(self, warehouse: str):
        self.warehouse = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
        write_batch(events, self.warehouse, EVENTS, batch_id)
        kept = read_written(batch.sparkSession, self.warehouse, EVENTS)
        arrivals = read_written(batch.sparkSession, self.warehouse, ARRIVALS)
        latest = None if arrivals is None else arrivals.where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        if kept is not None:
            late = F.count_if(F.col("ts") < F.lit(latest).cast("timestamp_ntz"))
            counts = kept.where(F.col("batch_id") == batch_id).agg(
                F.count(F.lit(1)).alias("events"), late.alias("late"), F.max("ts").alias("latest"))
            write_batch(counts, self.warehouse, ARRIVALS, batch_id)


def run_event_intake(spark: SparkSession, events_path: str, warehouse: str, checkpoint: str,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Take in every event file that is there now, then stop; a restart goes on after the last finished batch."""
    query = (landed_files(spark, events_path, max_files_per_trigger).writeStream.foreachBatch(EventIntake(warehouse))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def event_sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per user and session: a session ends where the next event is more than ``gap`` away.

    Equal rows count once. Events of one user within an aligned span as long as ``gap`` always belong together, so they are
    summed up per span first, within each task; a user with very many events leaves a few rows a day for the window
    that joins spans.
    """
    micros = int(gap.total_seconds() * 1_000_000)
    span = F.floor(ntz_micros(F.col("ts")) / micros)
    spans = events.distinct().groupBy("user_id", span.alias("span")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value_sum"))
    own = Window.partitionBy("user_id").orderBy("span")
    away = ntz_micros(F.col("first")) - ntz_micros(F.lag("last").over(own))
    numbered = spans.withColumn("starts", F.coalesce(away > micros, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.sum("value_sum").alias("value_sum")).drop("session")


def streamed_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessions of all events taken in so far."""
    events = read_written(spark, warehouse, EVENTS)
    if events is None:
        return spark.createDataFrame([], "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, value_sum double")
    return event_sessions(events.drop("batch_id"))


def arrivals(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """``batch_id, events, late, latest`` of every batch."""
    return read_written(spark, warehouse, ARRIVALS)


# Reference SQL (DuckDB) over the events.
EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 6 HOUR, true) AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, sum(coalesce(value, 0)) AS value_sum
FROM s GROUP BY user_id, session
"""
