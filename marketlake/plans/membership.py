"""Membership snapshot job: fresh universe + fresh lists + fresh movers -> one replaced table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import date_literal
from marketlake.operators import membership as M
from marketlake.operators.listings import SYMBOL_MASTER_SQL
from marketlake.plans.loads import LAST_LOAD_DATE_SQL, MOVERS_LOAD_SQL
from marketlake.plans.sinks import replace_snapshot
from marketlake.session import materialize

SNAPSHOT_COLUMNS = ["symbol_primary", "symbol", "symbol_alt", "asset_type", "security_name", "sector", "industry",
                    "sub_industry", *M.FLAG_COLUMNS, "added"]


class MembershipInputs:
    """Fresh inputs of the snapshot at ``as_of`` and the shared per-symbol aggregate."""

    def __init__(self, master: DataFrame, scan_lists: DataFrame, movers: DataFrame, as_of: dt.datetime):
        self.as_of = as_of
        self.master = M.fresh_master(master, as_of)
        self.lists = M.freshness_filter(scan_lists, as_of)
        self.movers = M.fresh_movers(movers, as_of)
        self.candidates = M.list_candidates(self.lists, self.movers)

    def wide(self) -> DataFrame:
        return M.membership_wide(self.master, self.candidates)

    def table(self) -> DataFrame:
        return M.membership_table(self.wide(), self.as_of).select(*SNAPSHOT_COLUMNS)


def is_closed_day(calendar: DataFrame, day: dt.date) -> bool:
    """Whether ``day`` is a closed market date (a lookup in the small calendar table)."""
    return calendar.where(F.col("closed_date") == date_literal(day)).limit(1).count() > 0


def run_membership(inputs: MembershipInputs, calendar: DataFrame, warehouse: str) -> DataFrame | None:
    """Replace the membership snapshot unless today is a closed day; returns the new snapshot."""
    if is_closed_day(calendar, inputs.as_of.date()):
        return None
    # Kept, since the key check and the write both read it.
    table = materialize(inputs.table())
    replace_snapshot(table.drop("added"), warehouse, "membership", "symbol_primary", inputs.as_of.date())
    return table


# Reference SQL (DuckDB) for the snapshot at Monday 2024-01-22 12:00: master and lists fresh since
# Friday 2024-01-19 00:00, movers since Thursday 2024-01-18 00:00. ``{master}`` and ``{movers}`` are the
# symbol master and movers load statements.
MEMBERSHIP_CTES_TEMPLATE = """
WITH fm AS (SELECT * FROM ({master}) m WHERE timezone('America/New_York', updated) >= TIMESTAMP '2024-01-19 00:00:00'),
mv AS (SELECT * FROM ({movers}) v WHERE timezone('America/New_York', date_added) >= TIMESTAMP '2024-01-18 00:00:00'),
cand AS (
  SELECT list_name, symbol, description, updated, sector, industry, sub_industry
  FROM scan_lists WHERE updated >= TIMESTAMP '2024-01-19 00:00:00'
  UNION ALL
  SELECT 'Movers', symbol, description, NULL, NULL, NULL, NULL FROM mv),
c AS (
  SELECT *, list_position(['Dji', 'Nasd100', 'Optionable', 'PennyOptions', 'Russell', 'Sp400', 'Sp500',
                           'WeeklyOptions', 'Movers', 'Sectors'], list_name) AS rank
  FROM cand WHERE symbol IS NOT NULL AND NOT starts_with(symbol, '/')),
c2 AS (SELECT * FROM c WHERE rank > 0),
mrow AS (SELECT DISTINCT ON (symbol_primary) symbol_primary, symbol, symbol_alt, security_name
         FROM fm ORDER BY symbol_primary, symbol),
first_list AS (
  SELECT symbol, min(rank) AS rank FROM c2 WHERE symbol NOT IN (SELECT symbol_primary FROM fm) GROUP BY symbol),
off AS (
  SELECT f.symbol AS symbol_primary, replace(f.symbol, '/', '.') AS symbol,
         replace(replace(replace(f.symbol, '/WS', ' WAR'), '/U', ' U'), 'p', ' PR') AS symbol_alt,
         (SELECT min(c2.description) FROM c2 WHERE c2.symbol = f.symbol AND c2.rank = f.rank) AS security_name,
         f.rank
  FROM first_list f),
u AS (SELECT * FROM mrow UNION ALL SELECT symbol_primary, symbol, symbol_alt, security_name FROM off),
sec AS (
  SELECT symbol, sector, industry, sub_industry FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated DESC, sector ASC NULLS LAST,
                                 industry ASC NULLS LAST, sub_industry ASC NULLS LAST) AS rn
    FROM c2 WHERE list_name = 'Sectors') WHERE rn = 1),
fl AS (
  SELECT symbol,
    max(CASE WHEN list_name = 'Dji' THEN 1 ELSE 0 END) AS dji,
    max(CASE WHEN list_name = 'Nasd100' THEN 1 ELSE 0 END) AS nasd100,
    max(CASE WHEN list_name = 'Optionable' THEN 1 ELSE 0 END) AS optionable,
    max(CASE WHEN list_name = 'PennyOptions' THEN 1 ELSE 0 END) AS penny_options,
    max(CASE WHEN list_name = 'Russell' THEN 1 ELSE 0 END) AS russell,
    max(CASE WHEN list_name = 'Sp400' THEN 1 ELSE 0 END) AS sp400,
    max(CASE WHEN list_name = 'Sp500' THEN 1 ELSE 0 END) AS sp500,
    max(CASE WHEN list_name = 'WeeklyOptions' THEN 1 ELSE 0 END) AS weekly_options,
    max(CASE WHEN list_name = 'Movers' THEN 1 ELSE 0 END) AS movers,
    max(CASE WHEN list_name = 'Sectors' THEN 1 ELSE 0 END) AS sectors
  FROM c2 GROUP BY symbol),
mt AS (
  SELECT u.symbol_primary, u.symbol, u.symbol_alt, 'EQUITY' AS asset_type, u.security_name,
         sec.sector, sec.industry, sec.sub_industry,
         coalesce(dji, 0) AS dji, coalesce(nasd100, 0) AS nasd100, coalesce(optionable, 0) AS optionable,
         coalesce(penny_options, 0) AS penny_options, coalesce(russell, 0) AS russell, coalesce(sp400, 0) AS sp400,
         coalesce(sp500, 0) AS sp500, coalesce(weekly_options, 0) AS weekly_options, coalesce(movers, 0) AS movers,
         coalesce(sectors, 0) AS sectors, DATE '2024-01-22' AS added
  FROM u LEFT JOIN sec ON sec.symbol = u.symbol_primary LEFT JOIN fl ON fl.symbol = u.symbol_primary),
scored AS (
  SELECT *, CAST(dji + nasd100 + optionable + penny_options + russell + sp400 + sp500 + weekly_options + movers
                 + sectors AS INTEGER) AS freq FROM mt),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY freq DESC, symbol_primary) AS INTEGER) AS position FROM scored)
"""

MEMBERSHIP_CTES = MEMBERSHIP_CTES_TEMPLATE.format(master=SYMBOL_MASTER_SQL, movers=MOVERS_LOAD_SQL)

MEMBERSHIP_TABLE_SQL = MEMBERSHIP_CTES + "SELECT * FROM mt"

MEMBERSHIP_FLAGS_SQL = MEMBERSHIP_CTES + """
SELECT symbol_primary, dji, nasd100, optionable, penny_options, russell, sp400, sp500, weekly_options, movers, sectors
FROM mt"""

EXTEND_UNIVERSE_SQL = MEMBERSHIP_CTES + "SELECT symbol_primary, symbol, symbol_alt, security_name, asset_type FROM mt"

OFF_UNIVERSE_SYMBOLS_SQL = MEMBERSHIP_CTES + """
SELECT symbol_primary,
       ['Dji', 'Nasd100', 'Optionable', 'PennyOptions', 'Russell', 'Sp400', 'Sp500', 'WeeklyOptions', 'Movers',
        'Sectors'][rank] AS first_list,
       security_name AS description
FROM off"""

MEMBERSHIP_COUNTS_SQL = MEMBERSHIP_CTES + """
SELECT symbol_primary, list_occurrences, universe_count,
       list_occurrences + CASE WHEN universe_count = 1 THEN 0 ELSE universe_count END AS total
FROM (
  SELECT symbol_primary, CAST(sum(is_list) AS BIGINT) AS list_occurrences,
         CAST(sum(1 - is_list) AS BIGINT) AS universe_count
  FROM (SELECT symbol_primary, 0 AS is_list FROM fm WHERE NOT starts_with(symbol_primary, '/')
        UNION ALL SELECT symbol, 1 FROM c2)
  GROUP BY symbol_primary)"""

MEMBERSHIP_SCORE_SQL = MEMBERSHIP_CTES + """
SELECT 'listing' AS spelling, symbol AS lookup_symbol, symbol_primary, freq FROM scored
UNION ALL SELECT 'primary', symbol_primary, symbol_primary, freq FROM scored
UNION ALL SELECT 'alternate', symbol_alt, symbol_primary, freq FROM scored"""

RANKED_UNIVERSE_SQL = MEMBERSHIP_CTES + "SELECT symbol_primary, symbol, symbol_alt, freq, position FROM ranked"

OPTIONABLE_UNIVERSE_SQL = MEMBERSHIP_CTES + """
SELECT symbol_primary, symbol, symbol_alt, freq,
       CAST(row_number() OVER (ORDER BY freq DESC, symbol_primary) AS INTEGER) AS position
FROM scored WHERE optionable = 1"""

TRACKED_UNIVERSE_SQL = MEMBERSHIP_CTES + """
SELECT symbol_primary, symbol, symbol_alt, freq,
       CAST(row_number() OVER (ORDER BY freq DESC, symbol_primary) AS INTEGER) AS position
FROM scored
WHERE freq > 0 AND greatest(dji, nasd100, optionable, penny_options, russell, sp400, sp500, weekly_options, movers) = 1"""

ASSET_TYPE_CLASSIFY_SQL = MEMBERSHIP_CTES + """
SELECT 'Universe' AS source, symbol, CASE WHEN starts_with(symbol, '/') THEN 'FUTURE' ELSE 'EQUITY' END AS asset_type
FROM fm
UNION ALL
SELECT list_name, symbol, CASE WHEN starts_with(symbol, '/') THEN 'FUTURE' ELSE 'EQUITY' END
FROM scan_lists WHERE updated >= TIMESTAMP '2024-01-19 00:00:00'
UNION ALL
SELECT 'Movers', symbol, CASE WHEN starts_with(symbol, '/') THEN 'FUTURE' ELSE 'EQUITY' END FROM mv"""

OPTION_ELIGIBILITY_SQL = MEMBERSHIP_CTES + "SELECT symbol_primary, freq FROM ranked WHERE optionable = 1"

# Full-market request list for quotes, option chains, minute and daily bars.
REFRESH_WORKLIST_SQL = MEMBERSHIP_CTES + """
SELECT r.symbol_primary, d.dataset, d.frequency, r.position AS priority
FROM ranked r, (VALUES ('quote', NULL), ('options', NULL), ('bars', 'minute'), ('bars', 'daily')) d(dataset, frequency)
WHERE d.dataset <> 'options' OR r.optionable = 1"""

LAST_DATE_BY_SYMBOL_SQL = MEMBERSHIP_CTES + """
SELECT r.symbol_primary, CAST(timezone('America/New_York', to_timestamp(b.ms / 1000.0)) AS DATE) AS last_date
FROM ranked r LEFT JOIN (SELECT symbol, max(datetime) AS ms FROM stored_bars WHERE frequency = 'daily'
                         GROUP BY symbol) b ON b.symbol = r.symbol_primary"""

LATEST_EARNINGS_SQL = MEMBERSHIP_CTES + """
SELECT r.symbol_primary, r.symbol, r.symbol_alt, r.freq, e.event_time
FROM ranked r LEFT JOIN (
  SELECT symbol, CASE WHEN bool_or(time IS NULL) THEN NULL ELSE max(time) END AS event_time
  FROM event_calendar WHERE event = 'Earnings' GROUP BY symbol) e ON e.symbol = r.symbol_primary"""

# Missing bar ranges at Tuesday 2024-01-23 00:50: the cutoff is Monday's 20:00 close (QUOTE hours).
BACKFILL_RANGES_SQL = MEMBERSHIP_CTES + """
, opt AS (SELECT symbol_primary FROM scored WHERE optionable = 1),
marks AS (SELECT symbol, frequency, max(datetime) AS mark_ms FROM stored_bars GROUP BY symbol, frequency),
cut AS (SELECT epoch_ms(timezone('America/New_York', DATE '2024-01-22' + CAST(end_time AS TIME))) AS end_ms
        FROM service_hours WHERE service_name = 'QUOTE')
SELECT o.symbol_primary, f.frequency, m.mark_ms AS start_ms,
       CASE WHEN m.mark_ms IS NULL THEN CASE f.frequency WHEN 'minute' THEN 10 ELSE 6 END END AS period,
       CASE WHEN m.mark_ms IS NULL THEN CASE f.frequency WHEN 'minute' THEN 'day' ELSE 'month' END END AS period_type,
       (SELECT end_ms FROM cut) AS end_ms
FROM opt o CROSS JOIN (VALUES ('minute'), ('daily')) f(frequency)
LEFT JOIN marks m ON m.symbol = o.symbol_primary AND m.frequency = f.frequency"""

# Earnings work list of the Friday 2024-01-19 22:00 fundamentals run (look-ahead to Monday 22:00).
EARNINGS_DUE_SQL = MEMBERSHIP_CTES + f"""
, last AS ({LAST_LOAD_DATE_SQL})
SELECT r.symbol_primary, r.symbol, r.symbol_alt, r.freq, e.time AS event_time
FROM ranked r LEFT JOIN (SELECT * FROM event_calendar WHERE event = 'Earnings') e ON e.symbol = r.symbol_primary
WHERE e.time IS NULL
   OR e.time BETWEEN (SELECT last_load FROM last) AND TIMESTAMP '2024-01-19 22:00:00'
   OR e.time BETWEEN TIMESTAMP '2024-01-19 22:00:00' AND TIMESTAMP '2024-01-22 22:00:00'"""

EARNINGS_PRIORITY_SQL = f"""
SELECT symbol_primary, freq, event_time,
       CAST(row_number() OVER (ORDER BY event_time ASC NULLS LAST, freq DESC, symbol_primary) AS INTEGER) AS position
FROM ({EARNINGS_DUE_SQL}) d"""

# A validated replace publishes exactly the candidate snapshot.
REPLACE_SNAPSHOT_SQL = MEMBERSHIP_TABLE_SQL
