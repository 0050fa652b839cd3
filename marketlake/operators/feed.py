"""Second bar feed delivered as untyped field lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.symbols import listing_to_primary
from marketlake.functions.times import wall_clock_to_epoch_ms
from marketlake.operators.bars import incremental_candles

FEED_ARITY = 8
NULL_TEXT = "NULL"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIME_TEXT = r"^\d{2}:\d{2}(:\d{2})?$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
WHOLE_TEXT = r"^[+-]?\d+$"


def row_arity_filter(feed_rows: DataFrame) -> DataFrame:
    """Add ``n_fields`` (null elements counted, null list gives null) and ``kept`` (exactly eight)."""
    n = F.when(F.col("fields").isNotNull(), F.size("fields"))
    return feed_rows.withColumns({
        "n_fields": n.cast("int"),
        "kept": F.coalesce(n == FEED_ARITY, F.lit(False)),
    })


def _number(text: Column, pattern: str, kind: str) -> tuple[Column, Column]:
    """The typed value of a price or volume text, and whether the text is none (nor missing)."""
    given = F.when(text != NULL_TEXT, text)
    return F.when(given.rlike(pattern), given.try_cast(kind)), F.coalesce(~given.rlike(pattern), F.lit(False))


def typed_feed_rows(checked: DataFrame) -> DataFrame:
    """Rows of the second feed as bars of the bar table, with ``reason`` where a row can't be one.

    Symbols take the primary spelling; a daily bar starts at New York midnight of its date, a minute bar at its
    date and time. ``checked`` comes from :func:`row_arity_filter`. A null or ``NULL`` price or volume is null.
    """
    f = F.col("fields")
    date = F.when(F.get(f, 1).rlike(DATE_TEXT), F.get(f, 1))
    time = F.when(F.get(f, 2).rlike(TIME_TEXT), F.get(f, 2))
    wall = F.when(F.col("feed") == "daily", date.try_cast("timestamp_ntz")).when(
        F.col("feed") == "minute", F.concat(date, F.lit(" "), time).try_cast("timestamp_ntz"))
    values = {c: _number(F.get(f, i), DECIMAL_TEXT, "double") for i, c in enumerate(("open", "high", "low", "close"), 3)}
    values["volume"] = _number(F.get(f, 7), WHOLE_TEXT, "bigint")
    symbol = listing_to_primary(F.get(f, 0))
    reason = (F.when(~F.col("kept"), "field count")
              .when(~F.col("feed").isin("daily", "minute"), "feed")
              .when(F.coalesce(symbol, F.lit("")) == "", "symbol")
              .when(wall.isNull(), "time"))
    for name, (_, wrong) in values.items():
        reason = reason.when(wrong, name)
    return checked.select(
        symbol.alias("symbol"), F.col("feed").alias("frequency"), wall_clock_to_epoch_ms(wall).alias("datetime"),
        *[value.alias(name) for name, (value, _) in values.items()],
        "row_id", "received_at", "n_fields", "fields", reason.alias("reason"))


def feed_bars(checked: DataFrame) -> DataFrame:
    """The rows that are bars: symbol, frequency, epoch-ms ``datetime``, prices, volume, row and arrival."""
    return typed_feed_rows(checked).where(F.col("reason").isNull()).drop("n_fields", "fields", "reason")


def new_feed_bars(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Bars later than their symbol's mark, one per symbol, frequency and time: the latest received, then greatest row."""
    values = ["open", "high", "low", "close", "volume", "row_id", "received_at"]
    best = incremental_candles(bars, marks).groupBy("symbol", "frequency", "datetime").agg(
        F.max_by(F.struct(*values), F.struct("received_at", "row_id")).alias("b"))
    return best.select("symbol", "frequency", "datetime", "b.*")


# Reference SQL (DuckDB) for the arity report.
ROW_ARITY_FILTER_SQL = """
SELECT row_id, CAST(len(fields) AS INTEGER) AS n_fields, coalesce(len(fields) = 8, false) AS kept
FROM feed_rows
"""

# Reference SQL (DuckDB) for the typed bars of rows with exactly eight valid fields.
FEED_BARS_SQL = """
WITH r AS (
  SELECT replace(fields[1], '.', '/') AS symbol, feed AS frequency,
         CASE feed WHEN 'daily' THEN TRY_CAST(fields[2] AS TIMESTAMP)
                   WHEN 'minute' THEN TRY_CAST(fields[2] || ' ' || fields[3] AS TIMESTAMP) END AS wall,
         list_transform(fields[4:8], lambda x: CASE WHEN x <> 'NULL' THEN x END) AS v, row_id, received_at
  FROM feed_rows WHERE len(fields) = 8)
SELECT symbol, frequency, epoch_ms(timezone('America/New_York', wall)) AS datetime,
       TRY_CAST(v[1] AS DOUBLE) AS open, TRY_CAST(v[2] AS DOUBLE) AS high, TRY_CAST(v[3] AS DOUBLE) AS low,
       TRY_CAST(v[4] AS DOUBLE) AS close, TRY_CAST(v[5] AS BIGINT) AS volume, row_id, received_at
FROM r
WHERE symbol <> '' AND wall IS NOT NULL
  AND len(list_filter(v, lambda x: x IS NOT NULL AND TRY_CAST(x AS DOUBLE) IS NULL)) = 0
"""

# Reference SQL (DuckDB) for the bars of the second feed that the stored bars don't reach yet.
FEED_BAR_LOAD_SQL = f"""
SELECT DISTINCT ON (b.symbol, b.frequency, b.datetime) b.* EXCLUDE (received_at)
FROM ({FEED_BARS_SQL}) b
LEFT JOIN (SELECT symbol, frequency, max(datetime) AS mark_ms FROM stored_bars GROUP BY ALL) m
  ON m.symbol = b.symbol AND m.frequency = b.frequency
WHERE m.mark_ms IS NULL OR b.datetime > m.mark_ms
ORDER BY b.symbol, b.frequency, b.datetime, b.received_at DESC, b.row_id DESC
"""
