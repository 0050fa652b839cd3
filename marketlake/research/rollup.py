"""Longer bars from minute bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_wall_clock, wall_clock_to_epoch_ms

MINUTE_MS = 60 * 1000


def new_york_midnight(ms: Column) -> Column:
    """Epoch milliseconds at which the New York day of ``ms`` began; days may last 23 or 25 hours."""
    return wall_clock_to_epoch_ms(F.to_timestamp_ntz(F.to_date(epoch_ms_to_wall_clock(ms))))


def _merged(parts: DataFrame, start: Column) -> DataFrame:
    return parts.groupBy("symbol", start.alias("datetime")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("volume").alias("volume"), F.sum("bars").alias("bars"))


def bar_rollup(minute_bars: DataFrame) -> DataFrame:
    """Five-minute, hourly and daily bars by the New York clock, each built from the next shorter ones.

    New York is whole hours from UTC, so shorter periods start at whole multiples of their length also where a clock
    change repeats an hour, which then gives its periods twice. Open and close are those of the earliest and the
    latest minute bar as they stand, even null; the other columns skip nulls. Empty periods give no row.
    """
    at = F.col("datetime")
    minutes = minute_bars.select(
        "symbol", "datetime", F.struct("datetime", F.col("open").alias("price")).alias("first"),
        F.struct("datetime", F.col("close").alias("price")).alias("last"), "high", "low", "volume", F.lit(1).alias("bars"))
    five = _merged(minutes, at - F.pmod(at, F.lit(5 * MINUTE_MS)))
    hourly = _merged(five, at - F.pmod(at, F.lit(60 * MINUTE_MS)))
    daily = _merged(hourly, new_york_midnight(at))
    levels = [level.withColumn("frequency", F.lit(name)) for name, level in (("5minute", five), ("hourly", hourly), ("daily", daily))]
    return levels[0].union(levels[1]).union(levels[2]).select(
        "symbol", "frequency", "datetime", F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "volume", "bars")


# Reference SQL (DuckDB) over the landed tables and the settled bars.
BAR_ROLLUP_SQL = """
WITH p AS (SELECT *, unnest(['5minute', 'hourly', 'daily']) AS period,
             unnest([datetime // 300000 * 300000, datetime // 3600000 * 3600000,
                     epoch_ms(timezone('America/New_York', CAST(bar_date AS TIMESTAMP)))]) AS start
      FROM settled WHERE frequency = 'minute')
SELECT symbol, period AS frequency, start AS datetime, arg_min_null(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, datetime) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM p GROUP BY symbol, period, start
"""
