"""Earnings-driven work lists for the fundamentals refresh.

Event times are New York wall clock (``TIMESTAMP_NTZ``); instants are converted before comparing.
Null event times mean "not yet scheduled" and sort last ascending and first descending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ordering import global_positions, group_positions
from marketlake.functions.times import ntz_literal, start_of_day, wall_clock

EARNINGS = "Earnings"
# Days back used as the last fundamentals load when nothing was ever loaded.
DEFAULT_LOOKBACK_DAYS = 180


def earnings_events(events: DataFrame) -> DataFrame:
    """Calendar rows whose event is exactly ``Earnings``: ``symbol, event_time``."""
    return events.where(F.col("event") == EARNINGS).select("symbol", F.col("time").alias("event_time"))


def last_load_date(fundamentals_accepted: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row ``last_load``: latest accepted fundamentals fetch before ``as_of`` (New York wall clock).

    ``fundamentals_accepted`` holds accepted responses of runs not on closed days. With none, the
    default is the start of today minus 180 days.
    """
    fetched = wall_clock(F.col("fetched_at"))
    default = start_of_day(as_of.date() - dt.timedelta(days=DEFAULT_LOOKBACK_DAYS))
    return fundamentals_accepted.where(fetched < ntz_literal(as_of)).agg(
        F.coalesce(F.max(fetched), ntz_literal(default)).alias("last_load"))


def look_ahead_days(as_of: dt.datetime) -> int:
    """One day ahead, or over the weekend (three days) on a Friday."""
    return 3 if as_of.weekday() == 4 else 1


def earnings_due(ranked: DataFrame, events: DataFrame, last_load: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Symbols with earnings since the last load or within the look-ahead, one row per event.

    The time filter runs after the left join, so a symbol with no event at all is kept (null time)
    while one whose events all fall outside both ranges is dropped. ``last_load`` is a one-row frame
    used as a scalar subquery.
    """
    lower = last_load.select("last_load").scalar()
    now = ntz_literal(as_of)
    ahead = ntz_literal(as_of + dt.timedelta(days=look_ahead_days(as_of)))
    ev = earnings_events(events).withColumnRenamed("symbol", "symbol_primary")
    t = F.col("event_time")
    joined = ranked.select("symbol_primary", "symbol", "symbol_alt", "freq").join(ev, "symbol_primary", "left")
    keep = t.isNull() | t.between(lower, now) | t.between(now, ahead)
    return joined.where(keep)


def earnings_priority(due: DataFrame) -> DataFrame:
    """Positions by event time (nulls last), then score descending, then symbol."""
    return global_positions(due, [F.col("event_time").asc_nulls_last(), F.col("freq").desc(),
                                  F.col("symbol_primary").asc()])


def latest_earnings(ranked: DataFrame, events: DataFrame) -> DataFrame:
    """Each symbol's latest earnings event; a null (unscheduled) time ranks above every date."""
    latest = earnings_events(events).groupBy("symbol").agg(
        F.when(F.bool_or(F.col("event_time").isNull()), F.lit(None)).otherwise(F.max("event_time"))
        .alias("event_time"))
    return ranked.select("symbol_primary", "symbol", "symbol_alt", "freq").join(
        latest.withColumnRenamed("symbol", "symbol_primary"), "symbol_primary", "left")


def earnings_sequence(events: DataFrame) -> DataFrame:
    """Each symbol's earnings events numbered from the oldest (null times last)."""
    return group_positions(earnings_events(events), ["symbol"], [F.col("event_time").asc_nulls_last()], "seq")


# Reference SQL (DuckDB) over the landed tables.
EARNINGS_SEQUENCE_SQL = """
SELECT symbol, time AS event_time,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY time ASC NULLS LAST) AS INTEGER) AS seq
FROM event_calendar
WHERE event = 'Earnings'
"""
