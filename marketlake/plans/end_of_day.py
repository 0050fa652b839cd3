"""The daily sequence: symbol master, movers, quotes and options, fundamentals, price history.

Membership is refreshed after the movers load (movers feed it) and before the work lists that
depend on scores. Each step is an ordinary batch plan writing to the warehouse. The fact loads take the
runs that landed since the last day's loads; a closed market day leaves the membership snapshot unchanged
and closed-day runs are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import bars as B
from marketlake.operators import membership as M
from marketlake.operators import worklists as W
from marketlake.plans import loads
from marketlake.plans.listings import run_symbol_master
from marketlake.plans.membership import MembershipInputs, run_membership
from marketlake.plans.sinks import read_facts, read_latest, table_location, write_table
from marketlake.sources.holiday_pages import holiday_calendar
from marketlake.sources.tables import Tables

# Datasets of the full-market request list.
REQUESTED = ["quote", "options", "minute", "daily"]


def run_end_of_day(spark: SparkSession, tables_dir: str, warehouse: str, as_of: dt.datetime) -> DataFrame:
    """Run the day's jobs in order at ``as_of`` and return the run history they recorded."""
    t = Tables(spark, tables_dir)
    version = as_of.strftime("%Y%m%d%H%M")
    calendar = holiday_calendar(t.holiday_pages)
    write_table(calendar, warehouse, "holiday_calendar", version)
    responses = loads.unloaded_responses(t.api_responses, calendar, warehouse, as_of)

    run_symbol_master(t.listing_files, warehouse, version, up_to=as_of.date())
    new_movers = loads.run_movers_load(responses, calendar, warehouse)
    master = read_latest(spark, warehouse, "symbol_master")
    movers = read_facts(spark, warehouse, "movers")
    inputs = MembershipInputs(master, t.scan_lists, new_movers if movers is None else movers, as_of)
    table = run_membership(inputs, calendar, warehouse)
    if table is None:
        table = inputs.table()
    write_table(W.refresh_worklist(M.ranked_universe(table), REQUESTED), warehouse, "refresh_worklist", version)

    loads.run_quotes_options_load(responses, calendar, warehouse, version)
    loads.run_fundamentals_load(responses, calendar, M.scored_universe(table), t.event_calendar, warehouse, as_of)
    bars, stored = read_facts(spark, warehouse, "bars"), t.stored_bars.select(*loads.BAR_KEY)
    kept = stored if bars is None else stored.unionByName(bars.select(*loads.BAR_KEY))
    ranges = W.backfill_ranges(table.where("optionable = 1"), B.high_water_marks(kept), t.service_hours, as_of)
    loads.run_price_history_load(responses, calendar, t.stored_bars, ranges, warehouse, version)
    return spark.read.parquet(table_location(warehouse, "run_history"))
