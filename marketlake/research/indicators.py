"""Returns, moving averages and price ranges of every bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "frequency"]
AVERAGE_BARS = 20
RANGE_DAYS = 365
DAY_MS = 24 * 3600 * 1000
#: Bars that one window computes, and earlier ones it reads first. The weight of what lies before those in an
#: exponential average of 20 bars is below 1e-17.
BLOCK_BARS, CONTEXT_BARS = 2000, 400
_DECAY = 1 - 2 / (AVERAGE_BARS + 1)


def trailing_range(bars: DataFrame, days: int = RANGE_DAYS) -> DataFrame:
    """``bars`` with ``high_year`` and ``low_year`` over the last ``days`` times 24 hours, and their place in the series.

    A frame of a year of minute bars is never scanned. It consists of whole UTC days in between, the bar's own day up
    to it, and the end of the day on which the frame begins. The first comes from one row a day, the second is a
    running maximum, and for the third each bar is listed again on the day ``days`` later, at the same time of day.
    """
    own = bars.withColumn("day", F.floor(F.col("datetime") / DAY_MS))
    # Nothing is listed again behind the last bar of all, so a table of less than a year is not doubled.
    last = own.agg(F.max("day").alias("last_day"))
    listed = F.when(F.col("day") + days <= F.col("last_day"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    later = F.when(F.col("now"), 0).otherwise(days).cast("long")
    both = own.crossJoin(F.broadcast(last)).withColumn("now", F.explode(listed)).drop("last_day").withColumns(
        {"datetime": F.col("datetime") + later * DAY_MS, "day": F.col("day") + later})
    keys = [*SERIES, "day"]
    up_to = Window.partitionBy(*keys).orderBy("datetime").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = Window.partitionBy(*keys).orderBy("datetime").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    now, before = F.col("now"), ~F.col("now")
    ranged = both.select(
        "*", F.count_if(now).over(up_to).alias("in_day"),
        F.max(F.when(now, F.col("high"))).over(up_to).alias("day_high"), F.min(F.when(now, F.col("low"))).over(up_to).alias("day_low"),
        F.max(F.when(before, F.col("high"))).over(onwards).alias("old_high"),
        F.min(F.when(before, F.col("low"))).over(onwards).alias("old_low")).where("now")

    by_day = own.groupBy(*keys).agg(F.count(F.lit(1)).alias("bars"), F.max("high").alias("high"), F.min("low").alias("low"))
    series = Window.partitionBy(*SERIES).orderBy("day")
    between = series.rangeBetween(1 - days, -1)
    days_before = by_day.select(
        *keys, F.coalesce(F.sum("bars").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("bars_before"),
        F.max("high").over(between).alias("between_high"), F.min("low").over(between).alias("between_low"))
    # The few rows by day move to the bars, which stay where their day was put together.
    return ranged.join(days_before.repartition(*keys), keys).select(
        *bars.columns, (F.col("bars_before") + F.col("in_day")).alias("place"),
        F.greatest("day_high", "old_high", "between_high").alias("high_year"),
        F.least("day_low", "old_low", "between_low").alias("low_year"))


def moving_indicators(bars: DataFrame) -> DataFrame:
    """Change, 20-bar simple and exponential averages and one-year range of every bar with a close above 0.

    Each series is cut into blocks that overlap, so one with very many bars is computed by many tasks. The exponential
    average is a weighted running sum within a block: by the end of the overlap its start no longer shows.
    """
    ranged = trailing_range(bars.where("close > 0").select(*SERIES, "datetime", "high", "low", "close"))
    block = F.floor((F.col("place") - 1) / BLOCK_BARS)
    in_block = F.pmod(F.col("place") - 1, F.lit(BLOCK_BARS))
    blocks = F.when(in_block >= BLOCK_BARS - CONTEXT_BARS, F.array(block, block + 1)).otherwise(F.array(block))
    rows = ranged.withColumn("own_block", block).withColumn("block", F.explode(blocks))
    order = Window.partitionBy(*SERIES, "block").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_bars = order.rowsBetween(1 - AVERAGE_BARS, Window.currentRow)
    close = F.col("close")
    rows = rows.withColumn("n", F.row_number().over(order))
    # The first bar of a block stands for all before it; later ones weigh 2 / 21, and all fade with distance.
    weight = F.when(F.col("n") == 1, 1.0).otherwise(1 - _DECAY) * F.pow(F.lit(1 / _DECAY), F.col("n") - 1)
    computed = rows.select(
        *SERIES, "datetime", "own_block", "block", (close / F.lag("close").over(order) - 1).alias("change"),
        F.when(F.col("place") >= AVERAGE_BARS, F.avg("close").over(last_bars)).alias("sma_20"),
        (F.sum(close * weight).over(so_far) * F.pow(F.lit(_DECAY), F.col("n") - 1)).alias("ema_20"), "high_year", "low_year")
    return computed.where("block = own_block").drop("block", "own_block")


# Reference SQL (DuckDB) over the settled bars.
MOVING_INDICATORS_SQL = """
WITH RECURSIVE b AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY symbol, frequency ORDER BY datetime) AS n FROM settled WHERE close > 0),
e AS (SELECT symbol, frequency, n, close AS ema FROM b WHERE n = 1
      UNION ALL SELECT b.symbol, b.frequency, b.n, e.ema + (b.close - e.ema) * 2 / 21
      FROM e JOIN b ON b.symbol = e.symbol AND b.frequency = e.frequency AND b.n = e.n + 1)
SELECT symbol, frequency, datetime, close / lag(close) OVER w - 1 AS change,
       CASE WHEN n >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_20, ema AS ema_20,
       max(high) OVER (w RANGE 31536000000 PRECEDING) AS high_year, min(low) OVER (w RANGE 31536000000 PRECEDING) AS low_year
FROM b JOIN e USING (symbol, frequency, n)
WINDOW w AS (PARTITION BY symbol, frequency ORDER BY datetime)
"""
