"""One settled bar per symbol, frequency and time, from everything stored and landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_wall_clock
from marketlake.operators import bars as B
from marketlake.operators import flatten as FL
from marketlake.operators import responses as R
from marketlake.plans.loads import CANDLES_OF_SQL, gated, gated_accepted_sql

SETTLED_COLUMNS = ["symbol", "frequency", "datetime", "bar_date", "open", "high", "low", "close", "volume", "copies"]
#: Of several rows for one bar the greatest wins, compared in this order; a null is below every number.
_PREFERENCE = ["loaded_at", "close", "volume", "open", "high", "low"]


def landed_bars(responses: DataFrame, stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Bars of landed responses later than what was stored or came with an earlier run.

    Run starts are broadcast: one row for each scheduled run, a few a day.
    """
    candles = FL.candle_flatten(R.accepted(gated(responses, calendar, ("bars",)), "bars"), dedupe=False)
    starts = responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    return B.carried_mark_cut(candles.join(F.broadcast(starts), "run_id"), B.high_water_marks(stored))


def settled_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored and landed bars with one whole row each, its New York date and the number of rows it had.

    Landed bars are later than all stored ones, so only stored rows compete. The best row of a bar is a maximum,
    taken within each task first.
    """
    columns = [*B.BAR_COLUMNS, "loaded_at"]
    rows = stored.select(*columns).unionByName(
        landed.select(*B.BAR_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at")))
    best = rows.where("frequency IS NOT NULL AND datetime IS NOT NULL").groupBy("symbol", "frequency", "datetime").agg(
        F.max(F.struct(*_PREFERENCE)).alias("b"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        "symbol", "frequency", "datetime", F.to_date(epoch_ms_to_wall_clock(F.col("datetime"))).alias("bar_date"),
        "b.open", "b.high", "b.low", "b.close", "b.volume", "copies")


# Reference SQL (DuckDB) over the landed tables.
LANDED_BARS_SQL = f"""
WITH r AS ({gated_accepted_sql('bars')}), c AS ({CANDLES_OF_SQL}),
starts AS (SELECT run_id, min(fetched_at) AS run_start FROM api_responses GROUP BY run_id),
tops AS (SELECT symbol, frequency, run_id, run_start, max(datetime) AS top FROM c JOIN starts USING (run_id) GROUP BY ALL),
earlier AS (SELECT symbol, frequency, run_id, max(top) OVER (PARTITION BY symbol, frequency ORDER BY run_start, run_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM tops),
stored_marks AS (SELECT symbol, frequency, max(datetime) AS top FROM stored_bars GROUP BY ALL),
latest AS (SELECT DISTINCT ON (symbol, frequency, run_id, datetime) * FROM c
           ORDER BY symbol, frequency, run_id, datetime, fetched_at DESC, position DESC, response_id DESC)
SELECT l.symbol, l.frequency, l.datetime, l.open, l.high, l.low, l.close, l.volume, l.run_id
FROM latest l JOIN earlier e USING (symbol, frequency, run_id) LEFT JOIN stored_marks m USING (symbol, frequency)
WHERE greatest(e.top, m.top) IS NULL OR l.datetime > greatest(e.top, m.top)
"""

SETTLED_BARS_SQL = f"""
SELECT DISTINCT ON (symbol, frequency, datetime) symbol, frequency, datetime,
       CAST(timezone('America/New_York', make_timestamptz(datetime * 1000)) AS DATE) AS bar_date,
       open, high, low, close, volume, count(*) OVER (PARTITION BY symbol, frequency, datetime) AS copies
FROM (SELECT symbol, frequency, datetime, open, high, low, close, volume, loaded_at FROM stored_bars
      UNION ALL SELECT symbol, frequency, datetime, open, high, low, close, volume, NULL FROM ({LANDED_BARS_SQL}) n)
WHERE frequency IS NOT NULL AND datetime IS NOT NULL
ORDER BY symbol, frequency, datetime, loaded_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
         open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
"""


def over_settled_bars(sql: str) -> str:
    """``sql`` over the landed tables and a table ``settled`` of the settled bars."""
    return f"WITH settled AS MATERIALIZED ({SETTLED_BARS_SQL})\nSELECT * FROM ({sql}) s"
