"""The daily sequence writes every table, and running it twice leaves the facts as after one run."""

import datetime as dt
import os

from marketlake import jobs
from marketlake.plans.end_of_day import run_end_of_day
from marketlake.plans.sinks import read_facts, read_snapshot, table_location
from tests.conftest import data_root

FACTS = ("movers", "quotes", "options", "fundamentals", "bars")


def _counts(spark, wh):
    return {t: read_facts(spark, wh, t).count() for t in FACTS}


def test_daily_sequence_is_idempotent(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.01")
    as_of = dt.datetime(2024, 1, 22, 12, 0)
    wh = f"{scratch}/wh"
    history = run_end_of_day(spark, tables_dir, wh, as_of)
    assert history.count() > 0
    first = _counts(spark, wh)
    assert all(n > 0 for n in first.values())
    run_end_of_day(spark, tables_dir, wh, as_of)
    assert _counts(spark, wh) == first
    snapshot = read_snapshot(spark, wh, "membership").drop("added")
    expected = jobs.membership_table(spark, tables_dir, as_of).drop("added")
    assert sorted(map(tuple, snapshot.select(*expected.columns).collect())) == sorted(
        map(tuple, expected.collect()))
    for table in ("listing_quarantine", "listing_duplicates", "raw_nasdaq_listed", "raw_other_listed",
                  "raw_market_participants", "raw_mutual_funds", "symbol_master", "holiday_calendar",
                  "retry_worklist", "fundamentals_worklist", "backfill_ranges", "refresh_worklist", "response_outcomes", "run_history"):
        assert os.path.isdir(table_location(wh, table)), table


def test_two_consecutive_days(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.01")
    wh = f"{scratch}/wh2"
    friday, monday = dt.datetime(2024, 1, 19, 22, 0), dt.datetime(2024, 1, 22, 12, 0)
    run_end_of_day(spark, tables_dir, wh, friday)
    run_end_of_day(spark, tables_dir, wh, monday)
    bars = read_facts(spark, wh, "bars")
    assert bars.count() == bars.select("symbol", "frequency", "datetime").distinct().count() > 0
    stored = spark.read.parquet(table_location(wh, "membership"))
    assert {r.added for r in stored.select("added").distinct().collect()} == {friday.date(), monday.date()}
    current = read_snapshot(spark, wh, "membership")
    assert {r.added for r in current.select("added").distinct().collect()} == {monday.date()}
    expected = jobs.membership_table(spark, tables_dir, monday).drop("added")
    assert sorted(map(tuple, current.select(*expected.columns).collect())) == sorted(
        map(tuple, expected.collect()))
