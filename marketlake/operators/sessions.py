"""Market calendar and broker session rules: holiday gate, session cutoffs, labels, service hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.holiday_pages import HOLIDAY_CALENDAR_SQL

from marketlake.functions.times import (
    FIXED_EASTERN, NEW_YORK, local_date, wall_clock, wall_clock_to_epoch_ms,
)

# Every bar request is governed by this broker service's hours.
BAR_SERVICE = "QUOTE"


def run_dates(responses: DataFrame) -> DataFrame:
    """One row per run: the New York date of its earliest ``fetched_at``."""
    return responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_start")).select(
        "run_id", local_date(F.col("run_start")).alias("run_date"), "run_start")


def gate_runs(runs: DataFrame, calendar: DataFrame) -> DataFrame:
    """``run_id, run_date, kept`` for a table of ``run_id, run_start``: kept unless the date is closed.

    The closed dates are distinct calendar days (at most 366 per year of pages), so they are
    broadcast; the run table has one row per scheduled run.
    """
    closed = calendar.select(F.col("closed_date").alias("run_date"), F.lit(True).alias("_closed")).distinct()
    dated = runs.select("run_id", local_date(F.col("run_start")).alias("run_date"))
    return dated.join(F.broadcast(closed), "run_date", "left").select(
        "run_id", "run_date", F.col("_closed").isNull().alias("kept"))


def holiday_gate(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """``run_id, run_date, kept``: a run is kept unless the date of its earliest fetch is closed."""
    return gate_runs(run_dates(responses), calendar)


def open_market_responses(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Responses of runs that were not on a closed day.

    The runs to leave out are broadcast, so response bodies are never shuffled: they are the scheduled runs
    of closed market days, about ten days a year, whatever the number of responses.
    """
    closed = holiday_gate(responses, calendar).where(~F.col("kept")).select("run_id")
    return responses.join(F.broadcast(closed), "run_id", "left_anti")


def _time_of_day_seconds(hhmmss: Column) -> Column:
    parts = F.split(hhmmss, ":")
    return (F.get(parts, 0).try_cast("int") * 3600 + F.get(parts, 1).try_cast("int") * 60
            + F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0)))


def _at(day: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(day))


def bar_service_hours(requests: DataFrame, hours: DataFrame) -> DataFrame:
    """Attach ``service_name``, ``open_time`` and ``close_time`` of the bar service to each request.

    Only the bar service's rows of the hours table are broadcast (one per service in practice), so the
    broadcast does not grow with the number of services or requests.
    """
    h = hours.where(F.col("service_name") == BAR_SERVICE).select(
        F.col("service_name"), F.col("start_time").alias("open_time"), F.col("end_time").alias("close_time"))
    return requests.withColumn("service_name", F.lit(BAR_SERVICE)).join(F.broadcast(h), "service_name", "left")


def session_cutoff(requests: DataFrame, hours: DataFrame, at: str = "fetched_at") -> DataFrame:
    """Add ``cutoff_ms``: end of the last finished session before ``at`` (New York, DST applied).

    At or after the close it is today's close, otherwise yesterday's; weekends and holidays are ignored.
    """
    r = bar_service_hours(requests, hours)
    t = wall_clock(F.col(at), NEW_YORK)
    close_s = _time_of_day_seconds(F.col("close_time"))
    today_close = _at(F.to_date(t), close_s)
    cutoff = F.when(t >= today_close, today_close).otherwise(_at(F.date_sub(F.to_date(t), 1), close_s))
    return r.withColumn("cutoff_ms", wall_clock_to_epoch_ms(cutoff, NEW_YORK))


def weekly_cutoff(requests: DataFrame, hours: DataFrame, at: str = "fetched_at", zone: str = FIXED_EASTERN) -> DataFrame:
    """Add ``cutoff_ms``: on a Friday that day's close, else the close on the previous week's Monday.

    Uses a fixed UTC-05:00 offset by default, as the weekly bar rule does.
    """
    r = bar_service_hours(requests, hours)
    d = F.to_date(wall_clock(F.col(at), zone))
    day = F.when(F.weekday(d) == 4, d).otherwise(F.date_sub(d, F.weekday(d) + 7))
    close = _at(day, _time_of_day_seconds(F.col("close_time")))
    return r.withColumn("cutoff_ms", wall_clock_to_epoch_ms(close, zone))


def prior_close_label(df: DataFrame, at: str = "fetched_at") -> DataFrame:
    """Add ``label``: the previous New York calendar day as ``yyyyMMdd 1600``."""
    prev = F.date_sub(local_date(F.col(at), NEW_YORK), 1)
    return df.withColumn("label", F.concat(F.date_format(prev, "yyyyMMdd"), F.lit(" 1600")))


# Reference SQL (DuckDB) over the landed tables.
PRIOR_CLOSE_LABEL_SQL = """
SELECT DISTINCT response_id,
       strftime(CAST(timezone('America/New_York', fetched_at) AS DATE) - INTERVAL 1 DAY, '%Y%m%d') || ' 1600' AS label
FROM api_responses
"""

SESSION_HOURS_LOOKUP_SQL = """
SELECT DISTINCT r.response_id, 'QUOTE' AS service_name, h.start_time AS open_time, h.end_time AS close_time
FROM api_responses r LEFT JOIN service_hours h ON h.service_name = 'QUOTE'
WHERE r.dataset = 'bars'
"""

SESSION_CUTOFF_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, timezone('America/New_York', fetched_at) AS t FROM api_responses WHERE dataset = 'bars'
), c AS (
  SELECT r.*, CAST(r.t AS DATE) + CAST(h.end_time AS TIME) AS close_today
  FROM r LEFT JOIN service_hours h ON h.service_name = 'QUOTE'
)
SELECT response_id,
       epoch_ms(timezone('America/New_York',
         CASE WHEN t >= close_today THEN close_today ELSE close_today - INTERVAL 1 DAY END)) AS cutoff_ms
FROM c
"""

WEEKLY_CUTOFF_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, CAST(timezone('UTC', fetched_at) - INTERVAL 5 HOUR AS DATE) AS d
  FROM api_responses WHERE dataset = 'bars'
), c AS (
  SELECT r.response_id,
         CASE WHEN isodow(d) = 5 THEN d ELSE d - CAST(6 + isodow(d) AS INTEGER) END AS cutoff_day,
         h.end_time
  FROM r LEFT JOIN service_hours h ON h.service_name = 'QUOTE'
)
SELECT response_id, epoch_ms(cutoff_day + CAST(end_time AS TIME) + INTERVAL 5 HOUR) AS cutoff_ms
FROM c
"""

HOLIDAY_GATE_SQL_TEMPLATE = """
WITH cal AS ({calendar}), runs AS (
  SELECT run_id, CAST(timezone('America/New_York', min(fetched_at)) AS DATE) AS run_date
  FROM api_responses GROUP BY run_id
)
SELECT run_id, run_date, cal.closed_date IS NULL AS kept
FROM runs LEFT JOIN cal ON cal.closed_date = runs.run_date
"""

HOLIDAY_GATE_SQL = HOLIDAY_GATE_SQL_TEMPLATE.format(calendar=HOLIDAY_CALENDAR_SQL)
