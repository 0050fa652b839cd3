"""Plan properties: no Python evaluation in any job, filters and column pruning reach the scan."""

import inspect
import os

import pytest

from marketlake import jobs
from marketlake.operators.feed import feed_bars, row_arity_filter
from marketlake.operators.sessions import open_market_responses
from marketlake.plans.feed import run_feed_load
from marketlake.sources.tables import read_table
from tests.conftest import data_root

WRITING_JOBS = {"stream_ingest", "stream_incremental_candles", "end_of_day_refresh", "feed_bar_load", "daily_fact_loads"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
              and not n.startswith("_") and n not in WRITING_JOBS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_freshness_filter_reaches_scan(spark):
    df = jobs.freshness_filter(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(updated" in plan


def test_high_water_marks_reads_three_columns(spark):
    plan = _plan(jobs.high_water_marks(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<symbol:string,frequency:string,datetime:bigint>" in plan


def test_gate_never_shuffles_bodies(spark):
    # With the limit for automatic broadcasts far below the size of the run table, as for a large landed table.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        landed = jobs.Landed(spark, os.path.join(data_root(), "sf0.01"))
        gated = open_market_responses(landed.tables.api_responses, landed.calendar)
        plan = _plan(gated.select("run_id", "body"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "body" in line]


def test_feed_load_splits_rows(spark, scratch):
    tables_dir = os.path.join(data_root(), "odd")
    feed, stored = read_table(spark, tables_dir, "feed_rows"), read_table(spark, tables_dir, "stored_bars")
    bars = run_feed_load(feed, stored.limit(0), scratch, "feed-test")
    kept = feed.where("size(fields) = 8").count()
    rejects = spark.read.parquet(f"{scratch}/feed_rejects")
    assert rejects.where("reason = 'field count'").count() == feed.count() - kept
    valid = feed_bars(row_arity_filter(feed))
    assert valid.count() == feed.count() - rejects.count()
    assert bars.count() == valid.select("symbol", "frequency", "datetime").distinct().count() > 0
