"""Sinks are idempotent and validated; the streaming ingest equals the batch plan across restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import sinks
from marketlake.sources.holiday_pages import holiday_calendar
from marketlake.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_facts_refuses_other_tables(spark, scratch):
    df = spark.createDataFrame([("r1", 1)], "load_id string, x int")
    with pytest.raises(sinks.RefusedTarget):
        sinks.append_facts(df, scratch, "listing_quarantine")


def test_append_same_run_twice_equals_once(spark, scratch):
    first = spark.createDataFrame([("r1", 1), ("r1", 2), ("r2", 3)], "load_id string, x int")
    sinks.append_facts(first, scratch, "bars")
    sinks.append_facts(first.where("load_id = 'r1'"), scratch, "bars")
    got = sinks.read_facts(spark, scratch, "bars")
    assert _rows(got.select("load_id", "x")) == [("r1", 1), ("r1", 2), ("r2", 3)]


def test_rerun_replaces_all_rows_of_its_run_in_every_partition(spark, scratch):
    schema = "load_id string, frequency string, x int"
    assert sinks.read_facts(spark, scratch, "bars") is None
    first = spark.createDataFrame([("r1", "daily", 1), ("r1", "minute", 2), ("r2", "daily", 3)], schema)
    sinks.append_facts(first, scratch, "bars", ("frequency",))
    sinks.append_facts(spark.createDataFrame([("r1", "daily", 4)], schema), scratch, "bars", ("frequency",))
    read = sinks.read_facts(spark, scratch, "bars").select("load_id", "frequency", "x")
    assert _rows(read) == [("r1", "daily", 4), ("r2", "daily", 3)]
    # No rows and no named run: nothing changes. A named run without rows: its rows go.
    none = spark.createDataFrame([], schema)
    sinks.append_facts(none, scratch, "bars", ("frequency",))
    assert _rows(sinks.read_facts(spark, scratch, "bars").select("load_id", "frequency", "x")) == _rows(read)
    sinks.append_facts(none, scratch, "bars", ("frequency",), runs=first.where("load_id = 'r2'"))
    assert _rows(sinks.read_facts(spark, scratch, "bars").select("load_id", "x")) == [("r1", 4)]


def test_appended_table_replaces_only_new_runs(spark):
    existing = spark.createDataFrame([("old", 1), ("old", 1), ("r1", 9)], "load_id string, x int")
    new = spark.createDataFrame([("r1", 2)], "load_id string, x int")
    assert _rows(sinks.appended_table(existing, new)) == [("old", 1), ("old", 1), ("r1", 2)]


def test_replace_snapshot_validates_first(spark, scratch):
    good = spark.createDataFrame([("A", 1), ("B", 0)], "symbol_primary string, dji int")
    sinks.replace_snapshot(good, scratch, "membership", "symbol_primary", "2024-01-19")
    bad = spark.createDataFrame([("A", 1), ("A", 0)], "symbol_primary string, dji int")
    with pytest.raises(sinks.DuplicateKeys):
        sinks.replace_snapshot(bad, scratch, "membership", "symbol_primary", "2024-01-22")
    current = sinks.read_snapshot(spark, scratch, "membership")
    assert _rows(current.select("symbol_primary", "dji")) == [("A", 1), ("B", 0)]
    newer = spark.createDataFrame([("C", 1)], "symbol_primary string, dji int")
    sinks.replace_snapshot(newer, scratch, "membership", "symbol_primary", "2024-01-22")
    assert _rows(sinks.read_snapshot(spark, scratch, "membership").select("symbol_primary", "dji")) == [("C", 1)]


def test_price_history_reload_appends_nothing(spark, sf001):
    landed = jobs.Landed(spark, sf001)
    new = jobs.price_history_load(spark, sf001)
    after = landed.tables.stored_bars.select("symbol", "frequency", "datetime").unionByName(
        new.select("symbol", "frequency", "datetime"))
    from marketlake.plans.loads import new_bars

    again = new_bars(landed.responses, landed.calendar, after.withColumn("x", F.lit(1)))
    assert again.count() == 0


def _split_by_run(spark, tables_dir, scratch):
    """Land the responses as one file per run (made up here to drive several micro-batches)."""
    responses = read_table(spark, tables_dir, "api_responses")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    runs = [r.run_id for r in responses.select("run_id").distinct().orderBy("run_id").collect()]
    for i, run in enumerate(runs):
        staging = f"{scratch}/staging/{i:03d}"
        responses.where(F.col("run_id") == run).coalesce(1).write.parquet(staging)
        part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
        os.rename(f"{staging}/{part}", f"{landing}/run_{i:03d}.parquet")
    return landing


RESPONSE_SCHEMA = ("response_id bigint, run_id string, dataset string, symbol string, frequency string, "
                   "attempt int, http_status int, fetched_at timestamp, body string")
BAR_SCHEMA = ("symbol string, frequency string, datetime bigint, open double, high double, low double, "
              "close double, volume bigint, load_id string, loaded_at timestamp")


def _bar_body(symbol, ms):
    candle = {"open": 1.0, "high": 1.5, "low": 0.5, "close": 1.2, "volume": 10, "datetime": ms}
    return json.dumps({"candles": [candle], "symbol": symbol, "empty": False})
