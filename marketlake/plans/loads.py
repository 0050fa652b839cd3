"""Fact loads from landed broker responses: movers, quotes and options, fundamentals, price history.

Every load follows the same plan: take the runs that no earlier load took, drop those on closed days,
triage each response, flatten the accepted ones, clean text, and append by run. Triage and flattening are
narrow (no shuffle); the only shuffles are the per-run calendar gate (a small run table), replay removal on
narrow rows and, for bars, the mark join and the per-bar de-duplication.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import bars as B
from marketlake.operators import earnings as E
from marketlake.operators import flatten as FL
from marketlake.operators import responses as R
from marketlake.operators import runs as RUNS
from marketlake.functions.times import local_date, ny_instant
from marketlake.operators.sessions import open_market_responses
from marketlake.plans.sinks import (
    append_bars, append_facts, read_facts, read_latest, read_written, table_location, write_by_run, write_table,
)
from marketlake.session import materialize, run_folder
from marketlake.sources.holiday_pages import HOLIDAY_CALENDAR_SQL

MOVERS_COLUMNS = ["run_id", "response_id", "position", "index_symbol", "symbol", "description", "direction",
                  "change", "last", "total_volume", "date_added"]
QUOTE_COLUMNS = ["run_id", "response_id", "symbol", "description", "cusip", "exchange", "bid", "ask", "last",
                 "total_volume", "quote_time_ms", "fetched_at"]
FUNDAMENTALS_COLUMNS = ["run_id", "response_id", "symbol", "eps", "pe_ratio", "market_cap", "dividend_yield",
                        "high52", "low52", "shares_outstanding", "fetched_at"]
BAR_LOAD_COLUMNS = ["symbol", "frequency", "datetime", "open", "high", "low", "close", "volume", "run_id",
                    "response_id"]


def gated(responses: DataFrame, calendar: DataFrame, datasets: tuple[str, ...]) -> DataFrame:
    """Responses of the given datasets from runs that were not on a closed day.

    A run's date comes from its earliest response of any dataset; that aggregate reads two columns.
    """
    return open_market_responses(responses, calendar).where(F.col("dataset").isin(*datasets))


def movers_rows(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cleaned movers of accepted index responses; each index stands on its own."""
    return _movers_rows(gated(responses, calendar, ("movers",)))


def _movers_rows(responses: DataFrame) -> DataFrame:
    flat = FL.movers_flatten(R.accepted(responses, "movers"))
    clean = FL.text_normalize(FL.null_sentinels(flat))
    return clean.withColumnRenamed("fetched_at", "date_added").select(*MOVERS_COLUMNS)


def quote_rows(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    return FL.quote_flatten(R.accepted(gated(responses, calendar, ("quote",)), "quote")).select(*QUOTE_COLUMNS)


def option_rows(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    return FL.option_chain_flatten(R.accepted(gated(responses, calendar, ("options",)), "options"))


def fundamentals_rows(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    return FL.fundamentals_flatten(
        R.accepted(gated(responses, calendar, ("fundamentals",)), "fundamentals")).select(*FUNDAMENTALS_COLUMNS)


def accepted_fundamentals(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    return R.accepted(gated(responses, calendar, ("fundamentals",)), "fundamentals")


def new_bars(responses: DataFrame, calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Bars to append: accepted candles later than their stored mark, one row per symbol/frequency/time."""
    return _new_bars(gated(responses, calendar, ("bars",)), stored)


def _new_bars(responses: DataFrame, stored: DataFrame) -> DataFrame:
    candles = FL.candle_flatten(R.accepted(responses, "bars"), dedupe=False)
    fresh = B.incremental_candles(candles, B.high_water_marks(stored))
    return B.latest_per_bar(fresh).select(*BAR_LOAD_COLUMNS)


BAR_KEY = ["symbol", "frequency", "datetime"]
FACT_TABLE_OF = {"bars": "bars", "quote": "quotes", "fundamentals": "fundamentals", "options": "options", "movers": "movers"}


def unloaded_responses(responses: DataFrame, calendar: DataFrame, warehouse: str, as_of: dt.datetime) -> DataFrame:
    """Responses fetched up to ``as_of`` whose run no earlier load took, or took before its latest fetch.

    The run history tells what was loaded. Only responses since the first such run are read; of those, the runs
    to leave out are the loaded ones that overlap it, a few, which are broadcast so that no body is shuffled.
    """
    landed = responses.where(F.col("fetched_at") <= F.lit(ny_instant(as_of)).cast("timestamp"))
    history = read_written(responses.sparkSession, warehouse, "run_history")
    if history is None:
        return landed
    runs = open_market_responses(landed.select("run_id", "fetched_at"), calendar).groupBy("run_id").agg(
        F.min("fetched_at").alias("started"), F.max("fetched_at").alias("latest"))
    known = history.select("run_id", F.col("ended").alias("_ended"))
    waiting = runs.join(known, "run_id", "left").where(F.col("_ended").isNull() | (F.col("latest") > F.col("_ended")))
    first = waiting.agg(F.min("started").alias("started")).first()["started"]
    if first is None:
        return landed.where(F.lit(False))
    since = F.lit(first).cast("timestamp")
    loaded = runs.where(F.col("latest") >= since).join(known, "run_id").where(F.col("latest") <= F.col("_ended"))
    # Kept apart from the run history, which the loads of this day are about to change.
    overlapping = materialize(loaded.select("run_id"))
    return landed.where(F.col("fetched_at") >= since).join(F.broadcast(overlapping), "run_id", "left_anti")


def staged(responses: DataFrame, calendar: DataFrame, datasets: tuple[str, ...]) -> DataFrame:
    """Triaged responses of open market runs with typed payloads instead of bodies, kept in a table of their own.

    This is the only time a load reads bodies: facts, outcomes, retry list and run history all follow from the table.
    ``loaded_at`` is the run's latest fetch; run times are broadcast, being one row for each scheduled run, a few a day.
    """
    spark = responses.sparkSession
    loaded = responses.groupBy("run_id").agg(F.max("fetched_at").alias("loaded_at"))
    rows = FL.parse_payloads(R.triage_columns(gated(responses, calendar, datasets)), datasets)
    folder = run_folder(spark, "staged-responses")
    rows.join(F.broadcast(loaded), "run_id").write.parquet(folder)
    return spark.read.parquet(folder)


def _as_facts(rows: DataFrame, stage: DataFrame) -> DataFrame:
    """Fact rows stamped with ``load_id`` = run and ``loaded_at`` = the run's latest fetch."""
    loaded = stage.groupBy("run_id").agg(F.max("loaded_at").alias("loaded_at"))
    return rows.join(F.broadcast(loaded), "run_id").withColumn("load_id", F.col("run_id"))


def record_runs(stage: DataFrame, warehouse: str) -> None:
    """Write triage outcomes of every response and one run-history row per run."""
    outcomes = RUNS.response_outcomes(stage)
    write_by_run(outcomes, warehouse, "response_outcomes")
    write_by_run(RUNS.run_summary(outcomes), warehouse, "run_history")


def run_movers_load(responses: DataFrame, calendar: DataFrame, warehouse: str) -> DataFrame:
    stage = staged(responses, calendar, ("movers",))
    rows = _movers_rows(stage)
    append_facts(_as_facts(rows, stage), warehouse, "movers")
    record_runs(stage, warehouse)
    return rows


def run_quotes_options_load(responses: DataFrame, calendar: DataFrame, warehouse: str, version: str) -> DataFrame:
    stage = staged(responses, calendar, ("quote", "options"))
    quotes = FL.quote_flatten(R.accepted(stage, "quote")).select(*QUOTE_COLUMNS)
    append_facts(_as_facts(quotes, stage), warehouse, "quotes")
    append_facts(_as_facts(FL.option_chain_flatten(R.accepted(stage, "options")), stage), warehouse, "options")
    write_table(R.retry_worklist(stage), warehouse, "retry_worklist", version)
    record_runs(stage, warehouse)
    return quotes


def run_fundamentals_load(responses: DataFrame, calendar: DataFrame, ranked: DataFrame, events: DataFrame,
                          warehouse: str, as_of: dt.datetime) -> DataFrame:
    """Append fundamentals, then write the work list that follows from the latest load before ``as_of``."""
    stage = staged(responses, calendar, ("fundamentals",))
    rows = FL.fundamentals_flatten(R.accepted(stage, "fundamentals")).select(*FUNDAMENTALS_COLUMNS)
    append_facts(_as_facts(rows, stage), warehouse, "fundamentals")
    loaded = read_facts(responses.sparkSession, warehouse, "fundamentals")
    last = E.last_load_date(rows if loaded is None else loaded, as_of)
    write_table(E.earnings_priority(E.earnings_due(ranked, events, last, as_of)), warehouse,
                "fundamentals_worklist", as_of.strftime("%Y%m%d%H%M"))
    record_runs(stage, warehouse)
    return rows


def bars_elsewhere(spark: SparkSession, stored: DataFrame, warehouse: str, runs: DataFrame,
                   since: dt.datetime | None) -> tuple[DataFrame, DataFrame | None]:
    """Keys of the bars that other loads than ``runs`` (``load_id``) hold: those before ``since``, those after.

    The first part, with the landed history, sets the marks of a load. The second is there when an older run is
    loaded again: its bars must not be cut at later marks, but a bar that a later run holds stays there.
    """
    table = read_facts(spark, warehouse, "bars")
    before = stored.select(*BAR_KEY)
    if table is None or since is None:
        return before, None
    others = table.join(runs, "load_id", "left_anti")
    start = F.lit(since).cast("timestamp")
    return (before.unionByName(others.where(F.col("loaded_at") < start).select(*BAR_KEY)),
            others.where(F.col("loaded_at") >= start).select(*BAR_KEY))


def run_price_history_load(responses: DataFrame, calendar: DataFrame, stored: DataFrame, ranges: DataFrame,
                           warehouse: str, version: str) -> DataFrame:
    """Append bars later than their mark, earlier loads included, and write the missing ranges.

    Loading the same runs again replaces their rows; a bar is in the table once, whichever runs fetched it.
    """
    spark = responses.sparkSession
    write_table(ranges, warehouse, "backfill_ranges", version)
    stage = staged(responses, calendar, ("bars",))
    runs = R.accepted(stage, "bars").select(F.col("run_id").alias("load_id")).distinct()
    since = responses.where(F.col("dataset") == "bars").agg(F.min("fetched_at").alias("at")).first()["at"]
    before, after = bars_elsewhere(spark, stored, warehouse, runs, since)
    rows = _new_bars(stage, before)
    if after is not None:
        rows = rows.join(after, BAR_KEY, "left_anti")
    append_bars(_as_facts(rows, stage).withColumn("source_id", F.col("response_id")), warehouse, runs)
    record_runs(stage, warehouse)
    return rows


def run_daily_fact_loads(responses: DataFrame, calendar: DataFrame, stored: DataFrame, warehouse: str, version: str) -> DataFrame:
    """Load all runs that were not loaded before into the five fact tables; returns how each day made them grow.

    Bodies are read once for all tables. Runs build on each other only through the bar marks, which are carried from run
    to run in one plan, so many days load at once with the result of loading them one by one. Loaded runs are listed at
    the end: a load that failed half-way is repeated and replaces its own rows. Run tables hold a few rows a day.
    """
    spark = responses.sparkSession
    known, before = read_written(spark, warehouse, "loaded_runs"), read_written(spark, warehouse, "load_history")
    if known is not None:
        responses = responses.join(F.broadcast(known.select("run_id")), "run_id", "left_anti")
    stage = staged(responses, calendar, tuple(FACT_TABLE_OF))
    runs = stage.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    table = read_facts(spark, warehouse, "bars")
    held = stored.select(*BAR_KEY) if table is None else stored.select(*BAR_KEY).unionByName(table.select(*BAR_KEY))
    candles = FL.candle_flatten(R.accepted(stage, "bars"), dedupe=False).join(F.broadcast(runs), "run_id")
    facts = {
        "bars": B.carried_mark_cut(candles, B.high_water_marks(held)),
        "quote": FL.quote_flatten(R.accepted(stage, "quote")),
        "fundamentals": FL.fundamentals_flatten(R.accepted(stage, "fundamentals")),
        "options": FL.option_chain_flatten(R.accepted(stage, "options")),
        "movers": FL.movers_flatten(R.accepted(stage, "movers")),
    }
    added = []
    for dataset, rows in facts.items():
        stamped = _as_facts(rows, stage)
        if dataset == "bars":
            append_bars(stamped.withColumn("source_id", F.col("response_id")), warehouse, runs.select(F.col("run_id").alias("load_id")))
        else:
            append_facts(stamped, warehouse, FACT_TABLE_OF[dataset])
        now = read_facts(spark, warehouse, FACT_TABLE_OF[dataset])
        if now is not None:
            added.append(now.groupBy(F.col("load_id").alias("run_id")).count().withColumn("dataset", F.lit(dataset)))

    dated = runs.select("run_id", local_date(F.col("run_start")).alias("load_date"))
    seen = stage.groupBy("run_id", "dataset").agg(
        F.count_distinct(F.when(F.col("outcome") == R.ACCEPT, F.col("response_id"))).alias("accepted"))
    grown = seen.join(reduce(DataFrame.union, added), ["run_id", "dataset"], "left") if added else seen.withColumn("count", F.lit(0))
    days = grown.join(dated, "run_id").groupBy("load_date", "dataset").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("accepted").alias("accepted"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows_added"))
    first = spark.createDataFrame([("bars", stored.count())], "dataset string, rows_held long")
    if before is not None:
        earlier = before.groupBy("dataset").agg(F.sum("rows_added").alias("rows_held"))
        first = first.union(earlier.select("dataset", "rows_held")).groupBy("dataset").agg(F.sum("rows_held").alias("rows_held"))
    so_far = Window.partitionBy("dataset").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.coalesce("rows_held", F.lit(0)) + F.sum("rows_added").over(so_far)
    history = days.join(F.broadcast(first), "dataset", "left").select(
        "load_date", "dataset", "runs", "accepted", (after - F.col("rows_added")).alias("rows_before"), "rows_added", after.alias("rows_after"))
    write_table(history, warehouse, "load_history", version)
    dated.write.mode("append").parquet(table_location(warehouse, "loaded_runs"))
    return read_latest(spark, warehouse, "load_history", history)


# Reference SQL (DuckDB) for the movers load; ``{calendar}`` is the holiday calendar statement.
MOVERS_LOAD_SQL_TEMPLATE = """
WITH cal AS ({calendar}),
runs AS (SELECT run_id, CAST(timezone('America/New_York', min(fetched_at)) AS DATE) AS run_date
         FROM api_responses GROUP BY run_id),
open_runs AS (SELECT run_id FROM runs WHERE run_date NOT IN (SELECT closed_date FROM cal)),
r AS (SELECT DISTINCT ON (response_id) * FROM ({triaged}) t
      WHERE dataset = 'movers' AND outcome = 'accept' AND run_id IN (SELECT run_id FROM open_runs)),
m AS (SELECT r.run_id, r.response_id, r.symbol AS index_symbol, r.fetched_at, i AS position,
             json_extract(r.body, '$[' || i || ']') AS m
      FROM r, range(CAST(json_array_length(r.body) AS BIGINT)) t(i)),
f AS (SELECT run_id, response_id, CAST(position AS INTEGER) AS position, index_symbol,
             json_extract_string(m, '$.symbol') AS symbol, json_extract_string(m, '$.description') AS description,
             json_extract_string(m, '$.direction') AS direction,
             TRY_CAST(json_extract_string(m, '$.change') AS DOUBLE) AS change,
             TRY_CAST(json_extract_string(m, '$.last') AS DOUBLE) AS last,
             TRY_CAST(json_extract_string(m, '$.totalVolume') AS BIGINT) AS total_volume, fetched_at
      FROM m)
SELECT run_id, response_id, position, index_symbol,
       CASE WHEN symbol IN (' ', 'Null', 'NULL', '') THEN NULL ELSE symbol END AS symbol,
       CASE WHEN description IN (' ', 'Null', 'NULL', '') THEN NULL ELSE description END AS description,
       CASE WHEN direction IN ('up', 'down') THEN upper(direction)
            WHEN direction IN (' ', 'Null', 'NULL', '') THEN NULL ELSE direction END AS direction,
       change, last, total_volume, fetched_at AS date_added
FROM f
"""

MOVERS_LOAD_SQL = MOVERS_LOAD_SQL_TEMPLATE.format(calendar=HOLIDAY_CALENDAR_SQL, triaged=R.TRIAGED_RESPONSES_SQL)


def gated_accepted_sql(dataset: str) -> str:
    """Reference SQL (DuckDB): accepted responses of ``dataset`` from runs not on a closed day, replays removed."""
    return f"""
SELECT * FROM (
  WITH cal AS ({HOLIDAY_CALENDAR_SQL}),
  runs AS (SELECT run_id, CAST(timezone('America/New_York', min(fetched_at)) AS DATE) AS run_date
           FROM api_responses GROUP BY run_id)
  SELECT DISTINCT ON (response_id) t.* FROM ({R.TRIAGED_RESPONSES_SQL}) t
  WHERE dataset = '{dataset}' AND outcome = 'accept'
    AND run_id IN (SELECT run_id FROM runs WHERE run_date NOT IN (SELECT closed_date FROM cal))
) g"""


QUOTES_OPTIONS_LOAD_SQL = f"""
WITH r AS ({gated_accepted_sql('quote')}),
q AS (SELECT run_id, response_id, upper(symbol) AS symbol, fetched_at,
             json_extract(body, '$."' || upper(symbol) || '"') AS q FROM r)
SELECT run_id, response_id, symbol,
       CASE WHEN json_extract_string(q, '$.description') IN (' ', 'Null', 'NULL', '') THEN NULL
            ELSE json_extract_string(q, '$.description') END AS description,
       CASE WHEN json_extract_string(q, '$.cusip') IN (' ', 'Null', 'NULL', '') THEN NULL
            ELSE json_extract_string(q, '$.cusip') END AS cusip,
       CASE WHEN json_extract_string(q, '$.exchange') IN (' ', 'Null', 'NULL', '') THEN NULL
            ELSE json_extract_string(q, '$.exchange') END AS exchange,
       TRY_CAST(json_extract_string(q, '$.bid') AS DOUBLE) AS bid,
       TRY_CAST(json_extract_string(q, '$.ask') AS DOUBLE) AS ask,
       TRY_CAST(json_extract_string(q, '$.last') AS DOUBLE) AS last,
       TRY_CAST(json_extract_string(q, '$.totalVolume') AS BIGINT) AS total_volume,
       TRY_CAST(json_extract_string(q, '$.quoteTimeInLong') AS BIGINT) AS quote_time_ms,
       fetched_at
FROM q WHERE json_type(q) = 'OBJECT'
"""

FUNDAMENTALS_LOAD_SQL = f"""
WITH r AS ({gated_accepted_sql('fundamentals')}),
f AS (SELECT run_id, response_id, upper(symbol) AS symbol, fetched_at,
             json_extract(body, '$."' || upper(symbol) || '".fundamental') AS f FROM r)
SELECT run_id, response_id, symbol,
       TRY_CAST(json_extract_string(f, '$.eps') AS DOUBLE) AS eps,
       TRY_CAST(json_extract_string(f, '$.peRatio') AS DOUBLE) AS pe_ratio,
       TRY_CAST(json_extract_string(f, '$.marketCap') AS DOUBLE) AS market_cap,
       TRY_CAST(json_extract_string(f, '$.dividendYield') AS DOUBLE) AS dividend_yield,
       TRY_CAST(json_extract_string(f, '$.high52') AS DOUBLE) AS high52,
       TRY_CAST(json_extract_string(f, '$.low52') AS DOUBLE) AS low52,
       TRY_CAST(json_extract_string(f, '$.sharesOutstanding') AS BIGINT) AS shares_outstanding,
       fetched_at
FROM f WHERE json_type(f) = 'OBJECT'
"""

CANDLES_OF_SQL = """
  SELECT r.run_id, r.response_id, r.symbol, r.frequency, r.fetched_at, CAST(i AS INTEGER) AS position,
         TRY_CAST(json_extract_string(r.body, '$.candles[' || i || '].datetime') AS BIGINT) AS datetime,
         TRY_CAST(json_extract_string(r.body, '$.candles[' || i || '].open') AS DOUBLE) AS open,
         TRY_CAST(json_extract_string(r.body, '$.candles[' || i || '].high') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(r.body, '$.candles[' || i || '].low') AS DOUBLE) AS low,
         TRY_CAST(json_extract_string(r.body, '$.candles[' || i || '].close') AS DOUBLE) AS close,
         TRY_CAST(json_extract_string(r.body, '$.candles[' || i || '].volume') AS BIGINT) AS volume
  FROM r, range(CAST(coalesce(json_array_length(json_extract(r.body, '$.candles')), 0) AS BIGINT)) t(i)
"""

PRICE_HISTORY_LOAD_SQL = f"""
WITH r AS ({gated_accepted_sql('bars')}),
c AS ({CANDLES_OF_SQL}),
marks AS (SELECT symbol, frequency, max(datetime) AS mark_ms FROM stored_bars GROUP BY symbol, frequency),
kept AS (SELECT c.* FROM c LEFT JOIN marks m ON m.symbol = c.symbol AND m.frequency = c.frequency
         WHERE m.mark_ms IS NULL OR c.datetime > m.mark_ms)
SELECT symbol, frequency, datetime, open, high, low, close, volume, run_id, response_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, frequency, datetime
                               ORDER BY fetched_at DESC, position DESC, response_id DESC) AS rn FROM kept)
WHERE rn = 1
"""

INCREMENTAL_CANDLES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM ({R.TRIAGED_RESPONSES_SQL}) t
           WHERE dataset = 'bars' AND outcome = 'accept'),
c AS ({CANDLES_OF_SQL}),
marks AS (SELECT symbol, frequency, max(datetime) AS mark_ms FROM stored_bars GROUP BY symbol, frequency)
SELECT c.response_id, c.position, c.symbol, c.frequency, c.datetime, c.open, c.high, c.low, c.close, c.volume
FROM c LEFT JOIN marks m ON m.symbol = c.symbol AND m.frequency = c.frequency
WHERE m.mark_ms IS NULL OR c.datetime > m.mark_ms
"""

APPEND_FACTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM ({R.TRIAGED_RESPONSES_SQL}) t
           WHERE dataset = 'bars' AND outcome = 'accept'),
c AS ({CANDLES_OF_SQL}),
loaded AS (SELECT run_id, max(fetched_at) AS loaded_at FROM api_responses GROUP BY run_id),
new_rows AS (SELECT c.symbol, c.frequency, c.datetime, c.open, c.high, c.low, c.close, c.volume,
                    c.run_id AS load_id, l.loaded_at FROM c JOIN loaded l USING (run_id))
SELECT symbol, frequency, datetime, open, high, low, close, volume, load_id, loaded_at FROM stored_bars
WHERE load_id NOT IN (SELECT load_id FROM new_rows)
UNION ALL
SELECT * FROM new_rows
"""

# Last fundamentals load before Friday 2024-01-19 22:00, else 180 days before that day's start.
LAST_LOAD_DATE_SQL = f"""
SELECT coalesce(max(timezone('America/New_York', fetched_at)), TIMESTAMP '2023-07-23 00:00:00') AS last_load
FROM ({gated_accepted_sql('fundamentals')}) a
WHERE timezone('America/New_York', fetched_at) < TIMESTAMP '2024-01-19 22:00:00'
"""
