"""Ready-to-run research jobs over a folder of landed tables; see :mod:`marketlake.jobs`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import Landed, written
from marketlake.operators.history import membership_history
from marketlake.plans import loads
from marketlake.research import (
    asof, coverage, cube, earnings_windows, equity, indicators, overlap, performance, rollup, settled, sketches, volatility,
)
from marketlake.session import materialize, run_folder
from marketlake.sources.tables import table_path
from marketlake.streaming import event_sessions as sessions


# Start of the day from which the research snapshot looks for the next earnings report.
RESEARCH_DAY = dt.datetime(2024, 1, 23)


def _settled(landed: Landed, frequency: str | None = None) -> DataFrame:
    stored = landed.tables.stored_bars
    bars = settled.settled_bars(stored, settled.landed_bars(landed.responses, stored, landed.calendar))
    return bars if frequency is None else bars.where(f"frequency = '{frequency}'")


def settled_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the settled bar table: one bar per symbol, frequency and time."""
    return written(_settled(Landed(spark, tables_dir)), "settled_bars")


def quote_asof_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded quote beside the latest minute bar at its time."""
    landed = Landed(spark, tables_dir)
    return asof.quote_asof_bars(loads.quote_rows(landed.responses, landed.calendar), _settled(landed, "minute"))


def earnings_bar_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of the week before and after each earnings report."""
    landed = Landed(spark, tables_dir)
    return earnings_windows.earnings_bar_windows(landed.tables.event_calendar, _settled(landed, "daily"))


def bar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute, hourly and daily bars built from all minute bars."""
    return rollup.bar_rollup(_settled(Landed(spark, tables_dir), "minute"))


def moving_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, moving averages and one-year range of every settled bar."""
    return indicators.moving_indicators(_settled(Landed(spark, tables_dir)))


def list_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily performance of every membership list with the members it had at the time."""
    landed = Landed(spark, tables_dir)
    changes = materialize(performance.daily_changes(_settled(landed, "daily")))
    return performance.list_performance(changes, membership_history(landed.tables.membership_snapshots))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten greatest price moves of each day within every index list."""
    landed = Landed(spark, tables_dir)
    changes = materialize(performance.daily_changes(_settled(landed, "daily")))
    return performance.top_movers(changes, membership_history(landed.tables.membership_snapshots))


def list_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that each two membership lists share at every published snapshot."""
    return overlap.list_overlap(membership_history(Landed(spark, tables_dir).tables.membership_snapshots))


def activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume by market, membership list and month with all subtotals."""
    landed = Landed(spark, tables_dir)
    return cube.activity_cube(_settled(landed, "daily"), landed.listings().master(), landed.membership().table())


def daily_activity_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one sketch row a day, then answer days, months and everything from these rows."""
    stored = written(sketches.daily_sketches(_settled(Landed(spark, tables_dir), "minute")), "activity_sketches")
    return sketches.activity_summaries(stored)


def implied_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility that each landed option price implies, beside the broker's."""
    landed = Landed(spark, tables_dir)
    return volatility.implied_volatility(loads.option_rows(landed.responses, landed.calendar)).select(
        "response_id", "underlying_symbol", "side", "expiration_date", "strike", "mid", "volatility", "implied_volatility")


def event_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed events through the streaming intake; returns the sessions of each user."""
    folder = run_folder(spark, "event-sessions")
    sessions.run_event_intake(spark, table_path(tables_dir, "events"), f"{folder}/warehouse", f"{folder}/checkpoint")
    return sessions.streamed_sessions(spark, f"{folder}/warehouse")


def bar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span and missing sessions of every bar series; the gaps are written as ranges for the fetcher."""
    landed = Landed(spark, tables_dir)
    found = materialize(coverage.bar_coverage(_settled(landed), landed.calendar))
    written(coverage.missing_session_ranges(found), "missing_sessions")
    return found.drop("open_days")


def equity_snapshot(spark: SparkSession, tables_dir: str, since: dt.datetime = RESEARCH_DAY) -> DataFrame:
    """Write one research row per universe symbol, and return them."""
    landed = Landed(spark, tables_dir)
    rows = equity.equity_snapshot(
        landed.scored(), loads.quote_rows(landed.responses, landed.calendar),
        loads.fundamentals_rows(landed.responses, landed.calendar), _settled(landed, "daily"), landed.tables.event_calendar, since)
    return written(rows, "equity_snapshot")
