"""Daily bars around earnings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


WINDOW_DAYS = 7


def earnings_bar_windows(events: DataFrame, daily_bars: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """One row per earnings report and daily bar at most ``days`` calendar days from it, set against the last close before.

    Time is cut into spans as long as a window, so a window touches two of them at most. An event is listed under both
    and a bar under its own, which makes the interval join one on equal symbols and spans. Bars near several reports
    appear with each. Reports without bars give no row.
    """
    length = 2 * days + 1
    reports = events.where((F.col("event") == "Earnings") & F.col("time").isNotNull()).select(
        "symbol", F.col("time").alias("event_time"), F.to_date("time").alias("event_date")).distinct()

    def span(day):
        return F.floor(F.unix_date(day) / length)

    spans = F.array_distinct(F.array(*[span(F.date_add("event_date", d)) for d in (-days, days)]))
    offset = F.date_diff("bar_date", "event_date")
    near = daily_bars.withColumn("span", span(F.col("bar_date"))).join(
        reports.withColumn("span", F.explode(spans)), ["symbol", "span"]).where(F.abs(offset) <= days)
    own = Window.partitionBy("symbol", "event_time")
    base = F.max_by("close", F.when(offset < 0, F.col("datetime"))).over(own)
    return near.withColumn("base_close", base).select(
        "symbol", "event_time", "datetime", offset.alias("day_offset"), "close", "volume", "base_close",
        (F.try_divide("close", "base_close") - 1).alias("reaction"))


# Reference SQL (DuckDB) over the landed tables and the settled bars.
EARNINGS_BAR_WINDOWS_SQL = f"""
WITH e AS (SELECT DISTINCT symbol, time AS event_time FROM event_calendar WHERE event = 'Earnings' AND time IS NOT NULL),
w AS (SELECT symbol, event_time, datetime, CAST(bar_date - CAST(event_time AS DATE) AS INTEGER) AS day_offset, close, volume
      FROM e JOIN settled USING (symbol) WHERE frequency = 'daily' AND abs(bar_date - CAST(event_time AS DATE)) <= {WINDOW_DAYS}),
b AS (SELECT DISTINCT ON (symbol, event_time) symbol, event_time, close AS base_close FROM w WHERE day_offset < 0
      ORDER BY symbol, event_time, datetime DESC)
SELECT w.*, base_close, CASE WHEN base_close <> 0 THEN close / base_close - 1 END AS reaction
FROM w LEFT JOIN b USING (symbol, event_time)
"""
