"""As-of joins: give each row the latest row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.plans.loads import QUOTES_OPTIONS_LOAD_SQL

DAY_MS = 24 * 3600 * 1000


def asof_join(left: DataFrame, right: DataFrame, by: str, time: str, values: list[str], name: str = "latest",
              chunk: int = DAY_MS) -> DataFrame:
    """``left`` with a struct ``name`` of the ``values`` of the latest ``right`` row of equal ``by`` whose ``time`` is
    at or before its own, or null where there is none.

    ``time`` is a whole number in both tables, and unique within ``by`` in ``right``. Both tables are sorted together
    and each row takes the last value seen. Time is cut into chunks so that a key with very many rows is merged by many
    tasks: a small table of one row per key and chunk carries the last value over to later chunks. A null key or time
    matches nothing. Columns of ``left`` named ``_latest``, ``_chunk`` or ``_is_left`` are not supported.
    """
    at = F.floor(F.col(time) / chunk).alias("_chunk")
    event = F.struct(F.col(time).alias("_at"), *values)
    rows = left.select("*", at, F.lit(True).alias("_is_left"), F.lit(None).cast(right.select(event).schema[0].dataType).alias("_latest"))
    events = right.where(F.col(by).isNotNull() & F.col(time).isNotNull()).select(by, time, at, F.lit(False).alias("_is_left"), event.alias("_latest"))
    keys = [by, "_chunk"]
    both = rows.unionByName(events, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(time, "_is_left").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = both.withColumn("_latest", F.last("_latest", ignorenulls=True).over(so_far)).where("_is_left")

    earlier = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy(*keys).agg(F.max("_latest").alias("_end"))
    chunks = ends.unionByName(rows.select(*keys).distinct(), allowMissingColumns=True).groupBy(*keys).agg(F.max("_end").alias("_end"))
    carried = chunks.select(*keys, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = F.coalesce("_latest", "_carried")
    return merged.join(carried, keys, "left").select(
        *left.columns, F.when(found.isNotNull(), F.struct(*[found[v].alias(v) for v in values])).alias(name))


def _change(price: Column, base: Column) -> Column:
    return F.try_divide(price, base) - 1


def quote_asof_bars(quotes: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Each quote beside the latest minute bar at its time, however old, and its deviation from that bar's close.

    Symbols match once upper-cased; of bars at the same time the one with the smallest symbol counts.
    """
    bars = minute_bars.groupBy(F.upper("symbol").alias("symbol"), F.col("datetime").alias("at")).agg(
        F.min_by(F.struct("close"), "symbol").alias("bar"))
    timed = quotes.select("response_id", "symbol", "fetched_at", "last", F.unix_millis("fetched_at").alias("at"))
    bars = bars.select("symbol", "at", F.col("at").alias("bar_datetime"), "bar.close")
    joined = asof_join(timed, bars, "symbol", "at", ["bar_datetime", "close"], "bar")
    return joined.select(
        "response_id", "symbol", "fetched_at", "last", F.col("bar.bar_datetime").alias("bar_datetime"),
        F.col("bar.close").alias("bar_close"), (F.col("at") - F.col("bar.bar_datetime")).alias("age_ms"),
        _change(F.col("last"), F.col("bar.close")).alias("deviation"))


# Reference SQL (DuckDB) over the landed tables and the settled bars.
QUOTE_ASOF_BARS_SQL = f"""
WITH q AS (SELECT response_id, symbol, fetched_at, last, epoch_us(fetched_at) // 1000 AS at FROM ({QUOTES_OPTIONS_LOAD_SQL})),
b AS (SELECT DISTINCT ON (upper(symbol), datetime) upper(symbol) AS symbol, datetime, close FROM settled
      WHERE frequency = 'minute' ORDER BY upper(symbol), datetime, settled.symbol)
SELECT q.response_id, q.symbol, q.fetched_at, q.last, b.datetime AS bar_datetime, b.close AS bar_close,
       q.at - b.datetime AS age_ms, CASE WHEN b.close <> 0 THEN q.last / b.close - 1 END AS deviation
FROM q ASOF LEFT JOIN b ON q.symbol = b.symbol AND q.at >= b.datetime
"""
