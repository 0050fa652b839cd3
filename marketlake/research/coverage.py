"""Which sessions each symbol's bar history lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.holiday_pages import HOLIDAY_CALENDAR_SQL

SERIES = ["symbol", "frequency"]
COVERED = ["minute", "daily"]


def bar_coverage(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Span, repeated rows and missing sessions of every symbol and frequency of the settled ``bars``.

    Sessions are weekdays that the calendar doesn't close. Bars are reduced to one row a day first; the days of a
    series and the closed dates are at most a few hundred a year, so both fit into one row each.
    """
    days = bars.where(F.col("frequency").isin(COVERED)).groupBy(*SERIES, "bar_date").agg(
        F.count(F.lit(1)).alias("bars"), F.sum(F.col("copies") - 1).alias("repeated"))
    spans = days.groupBy(*SERIES).agg(
        F.sum("bars").alias("bars"), F.sum("repeated").alias("repeated"), F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"), F.collect_list("bar_date").alias("held"))
    closed = calendar.agg(F.collect_set("closed_date").alias("closed")).select("closed").scalar()
    every_day = F.sequence("first_date", "last_date", F.expr("INTERVAL 1 DAY"))
    open_days = F.array_except(F.filter(every_day, lambda d: F.weekday(d) < 5), closed)
    return spans.withColumn("open_days", open_days).select(
        *SERIES, "bars", "repeated", "first_date", "last_date", F.size("open_days").alias("sessions"),
        F.array_except("open_days", "held").alias("missing"), "open_days")


def missing_session_ranges(coverage: DataFrame) -> DataFrame:
    """``symbol, frequency, from_date, to_date`` of each run of sessions that are missing one after another."""
    place = F.array_position("open_days", F.col("day")) - F.col("n")
    gaps = coverage.select(*SERIES, "open_days", F.posexplode("missing").alias("n", "day"))
    return gaps.groupBy(*SERIES, place.alias("run")).agg(F.min("day").alias("from_date"), F.max("day").alias("to_date")).drop("run")


# Reference SQL (DuckDB) over the landed tables and the settled bars.
BAR_COVERAGE_SQL = f"""
WITH c AS ({HOLIDAY_CALENDAR_SQL}),
s AS (SELECT symbol, frequency, count(*) AS bars, CAST(sum(copies - 1) AS BIGINT) AS repeated, min(bar_date) AS first_date,
             max(bar_date) AS last_date FROM settled WHERE frequency IN ('minute', 'daily') GROUP BY ALL),
d AS (SELECT symbol, frequency, CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP), last_date, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
o AS (SELECT * FROM d WHERE isodow(day) < 6 AND day NOT IN (SELECT closed_date FROM c)),
m AS (SELECT symbol, frequency, count(*) AS sessions,
             list(day ORDER BY day) FILTER ((symbol, frequency, day) NOT IN (SELECT (symbol, frequency, bar_date) FROM settled)) AS missing
      FROM o GROUP BY ALL)
SELECT symbol, frequency, bars, repeated, first_date, last_date, CAST(coalesce(sessions, 0) AS INTEGER) AS sessions, coalesce(missing, []) AS missing
FROM s LEFT JOIN m USING (symbol, frequency)
"""
