"""Exchange listing records: typing, keep-first, raw dimensions, active listings and the symbol master.

Raw dimensions are upserted day by day in the landed order. Because every upsert overwrites all
columns of a key and never deletes, replaying all days is one grouped aggregate per key: values from
the key's last landing day, ``added`` from its first and ``updated`` from its last. That keeps the
whole history load a single shuffle on the key, with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import symbols as sym
from marketlake.functions.ordering import group_positions
from marketlake.functions.times import date_literal, wall_clock_to_instant, window_start_date
from marketlake.sources.listing_files import DIRECTORY_COLUMNS, DIRECTORY_KEYS

# Column widths by name; a value longer than its width is rejected.
KEY_COLUMNS = ("Symbol", "NASDAQ Symbol", "MPID", "Fund Symbol", "ACT Symbol", "CQS Symbol")
KEY_WIDTH = 14
NAME_COLUMNS = ("Security Name", "Name", "Location", "Phone Number", "Fund Name", "Fund Family Name",
                "Pricing Agent")
NAME_WIDTH = 255
TWO_CHAR_COLUMNS = ("Type",)
NUMERIC_COLUMNS = ("Round Lot Size",)
DEFAULT_WIDTH = 1
# Hour of the day (New York) at which a landing day's files are loaded.
LOAD_HOUR = 6


def snake(name: str) -> str:
    """Column name in snake case: ``NextShares`` -> ``next_shares``, ``NASDAQ BX Member *`` -> ``nasdaq_bx_member``."""
    name = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", name).strip("_").lower()


def _width(header_name: Column) -> Column:
    return (
        F.when(header_name.isin(*KEY_COLUMNS), F.lit(KEY_WIDTH))
        .when(header_name.isin(*NAME_COLUMNS), F.lit(NAME_WIDTH))
        .when(header_name.isin(*TWO_CHAR_COLUMNS), F.lit(2))
        .when(header_name.isin(*NUMERIC_COLUMNS), F.lit(None))
        .otherwise(F.lit(DEFAULT_WIDTH))
    )


def field(name: str) -> Column:
    """Value of the header column ``name`` in a record (null when the header lacks it)."""
    pos = F.array_position("header", F.lit(name))
    return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))


def _directory_key() -> Column:
    key = F.lit(None).cast("string")
    for directory, column in DIRECTORY_KEYS.items():
        key = F.when(F.col("directory") == directory, field(column)).otherwise(key)
    return key


def conform_schema(records: DataFrame) -> DataFrame:
    """Label each scanned record with ``key`` and a reject ``reason`` (null when accepted).

    Rules, first failure wins: field count differs from the header (``arity``); a value wider than its
    column (``width:<column>``, in header order); ``Round Lot Size`` not a number (``type:Round Lot Size``).
    Empty strings pass every rule.
    """
    width_fail = F.get(
        F.filter(
            F.zip_with(
                "header",
                "fields",
                lambda h, v: F.when(F.char_length(v) > _width(h), F.concat(F.lit("width:"), h)),
            ),
            lambda x: x.isNotNull(),
        ),
        0,
    )
    type_fail = F.lit(None).cast("string")
    for name in NUMERIC_COLUMNS:
        v = field(name)
        type_fail = F.coalesce(
            type_fail,
            F.when((v != "") & v.try_cast("double").isNull(), F.lit(f"type:{name}")),
        )
    reason = F.when(~F.col("arity_ok"), F.lit("arity")).otherwise(F.coalesce(width_fail, type_fail))
    return records.withColumns({
        "key": F.when(F.col("arity_ok"), _directory_key()),
        "reason": reason,
    })


def accepted(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reason").isNull())


def rejected(conformed: DataFrame) -> DataFrame:
    """Quarantine rows: file, line, directory, key and reason of each rejected record."""
    return conformed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "directory", "landing_date", "key", "reason", "fields")


def dedup_keep_first(accepted_records: DataFrame) -> DataFrame:
    """One record per directory, landing day and key: the smallest ``file_name``, then ``line_no``.

    A grouped ``min`` over a struct ordered by (file_name, line_no) combines map-side, so a key that
    repeats very often does not load a single task.
    """
    first = accepted_records.groupBy("directory", "landing_date", "key").agg(
        F.min(F.struct("file_name", "line_no", "fields", "header")).alias("r"))
    return first.select("directory", "landing_date", "key", "r.file_name", "r.line_no", "r.fields", "r.header")


def duplicate_report(accepted_records: DataFrame) -> DataFrame:
    """The second and later records of each directory, landing day and key, with their 1-based place.

    Only keys counted more than once are numbered, with :func:`group_positions`, so even a key repeated a
    great many times is spread over many tasks instead of one window partition.
    """
    group = ["directory", "landing_date", "key"]
    rows = accepted_records.select(*group, "file_name", "line_no")
    repeated = rows.groupBy(*group).count().where(F.col("count") > 1).select(*[F.col(c).alias(f"_{c}") for c in group])
    again = rows.join(repeated, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group], "left_semi")
    numbered = group_positions(again, group, [F.col("file_name").asc(), F.col("line_no").asc()], "occurrence")
    return numbered.where(F.col("occurrence") > 1)


def typed_columns(directory: str) -> list[Column]:
    cols = []
    for name in DIRECTORY_COLUMNS[directory]:
        value = field(name)
        if name in NUMERIC_COLUMNS:
            value = value.try_cast("double")
        cols.append(value.alias(snake(name)))
    return cols


def typed_supplies(kept: DataFrame, directory: str) -> DataFrame:
    """Kept records of one directory as typed columns plus ``key`` and ``landing_date``."""
    return kept.where(F.col("directory") == directory).select("key", "landing_date", *typed_columns(directory))


# Exchange directories merged into the symbol master, with their source label.
LISTING_SOURCES = {"otherlisted": "other", "nasdaqlisted": "nasdaq"}


def listing_supplies(records: DataFrame) -> DataFrame:
    """Nasdaq and other-exchange records under one set of column names, in one pass.

    Nasdaq rows: ``symbol`` = Symbol, no ``nasdaq_symbol``, ``market`` = Market Category. Other-exchange
    rows: ``symbol`` = CQS Symbol, ``nasdaq_symbol`` = NASDAQ Symbol, ``market`` = Exchange. The file
    position (``file_name``, ``line_no``) is carried when the input has it.
    """
    nasdaq = F.col("directory") == "nasdaqlisted"
    position = [c for c in ("file_name", "line_no") if c in records.columns]
    return records.where(F.col("directory").isin(*LISTING_SOURCES)).select(
        "directory", "key", "landing_date", *position,
        F.when(nasdaq, F.lit("nasdaq")).otherwise(F.lit("other")).alias("source"),
        F.when(nasdaq, field("Symbol")).otherwise(field("CQS Symbol")).alias("symbol"),
        F.when(~nasdaq, field("NASDAQ Symbol")).alias("nasdaq_symbol"),
        field("ETF").alias("etf"),
        field("Round Lot Size").try_cast("double").alias("round_lot_size"),
        F.when(nasdaq, field("Market Category")).otherwise(field("Exchange")).alias("market"),
        field("Test Issue").alias("test_issue"),
        field("Security Name").alias("security_name"),
    )


def load_instant(day: Column) -> Column:
    """Load instant of a landing day: that day at 06:00 New York."""
    return wall_clock_to_instant(F.timestamp_add("HOUR", F.lit(LOAD_HOUR), F.to_timestamp_ntz(day)))


def audit_stamp(rows: DataFrame, stamp: Column) -> DataFrame:
    """Give a whole load one ``updated`` value; ``added`` keeps a supplied value and defaults to it.

    ``stamp`` is usually a literal load instant, or a per-row expression of the load a row belongs to
    (such as :func:`load_instant` of its landing day) when several loads are stamped together.
    """
    added = F.coalesce(F.col("added"), stamp) if "added" in rows.columns else stamp
    return rows.withColumns({"added": added, "updated": stamp})


def replay_upserts(supplies: DataFrame, up_to: dt.date | None = None, keys: tuple[str, ...] = ("key",)) -> DataFrame:
    """The raw dimension after upserting every landing day (up to ``up_to``) in date order.

    Returns ``keys``, the typed columns, ``added``/``updated`` instants and ``first_day``/``last_day``.
    """
    if up_to is not None:
        supplies = supplies.where(F.col("landing_date") <= date_literal(up_to))
    values = [c for c in supplies.columns if c not in (*keys, "landing_date")]
    dim = supplies.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "landing_date").alias("v"),
        F.min("landing_date").alias("first_day"),
        F.max("landing_date").alias("last_day"),
    )
    return dim.select(
        *[k for k in keys if k != "key"],
        "v.*",
        load_instant(F.col("first_day")).alias("added"),
        load_instant(F.col("last_day")).alias("updated"),
        "first_day",
        "last_day",
    )


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str, stamp: Column) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` on ``key``.

    New keys are inserted with ``added = updated = stamp``. Existing keys take every incoming column,
    nulls and empty strings included (the side is chosen by a presence marker, not ``coalesce``), keep
    ``added`` and get ``updated = stamp``. Keys absent from ``incoming`` are unchanged; nothing is deleted.
    """
    values = [c for c in incoming.columns if c not in (key, "added", "updated")]
    e = existing.withColumn("_in_existing", F.lit(True)).alias("e")
    i = incoming.withColumn("_in_incoming", F.lit(True)).alias("i")
    j = e.join(i, F.col(f"e.{key}") == F.col(f"i.{key}"), "full_outer")
    fresh = F.col("i._in_incoming").isNotNull()
    out = [F.when(fresh, F.col(f"i.{key}")).otherwise(F.col(f"e.{key}")).alias(key)]
    out += [F.when(fresh, F.col(f"i.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in values]
    out += [
        F.when(F.col("e._in_existing").isNotNull(), F.col("e.added")).otherwise(stamp).alias("added"),
        F.when(fresh, stamp).otherwise(F.col("e.updated")).alias("updated"),
    ]
    return j.select(*out)


def active_listings(supplies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Non-test rows of both raw dimensions last supplied today (on a Monday, since Friday).

    ``supplies`` are :func:`listing_supplies` rows; both dimensions are replayed in one aggregate.
    """
    today = as_of.date()
    start = today - dt.timedelta(days=3 if today.weekday() == 0 else 0)
    dims = replay_upserts(supplies, today, keys=("directory", "key"))
    return dims.where((F.col("test_issue") == "N") & (F.col("last_day") >= date_literal(start))).select(
        "source", "symbol", "nasdaq_symbol", "etf", "round_lot_size", "market", "test_issue", "security_name")


def with_spellings(rows: DataFrame) -> DataFrame:
    """Primary and alternate spellings by source: Nasdaq tickers are unchanged."""
    nasdaq = F.col("source") == "nasdaq"
    return rows.withColumns({
        "symbol_primary": F.when(nasdaq, F.col("symbol")).otherwise(sym.listing_to_primary(F.col("symbol"))),
        "symbol_alt": F.when(nasdaq, F.col("symbol")).otherwise(sym.listing_to_alternate(F.col("symbol"))),
    })


def _winner_order() -> Column:
    # Other-exchange rows first, then the smallest non-null nasdaq_symbol.
    return F.struct(
        F.when(F.col("source") == "other", 0).otherwise(1),
        F.col("nasdaq_symbol").isNull(),
        F.col("nasdaq_symbol"),
    )


LISTING_COLUMNS = ["source", "nasdaq_symbol", "etf", "round_lot_size", "market", "test_issue", "security_name"]


def listing_union(active: DataFrame, extra_group: tuple[str, ...] = ()) -> DataFrame:
    """One row per symbol (and ``extra_group``): the other-exchange row wins a clash.

    Nasdaq rows carry their own symbol as ``nasdaq_symbol``.
    """
    rows = active.withColumn(
        "nasdaq_symbol",
        F.when(F.col("source") == "nasdaq", F.col("symbol")).otherwise(F.col("nasdaq_symbol")),
    )
    won = rows.groupBy("symbol", *extra_group).agg(
        F.min_by(F.struct(*LISTING_COLUMNS), _winner_order()).alias("w"))
    return with_spellings(won.select("symbol", *extra_group, "w.*"))


def symbol_crosswalk(records: DataFrame) -> DataFrame:
    """Distinct listed tickers of well-formed records with their broker spellings."""
    nasdaq = records.where((F.col("directory") == "nasdaqlisted") & F.col("arity_ok")).select(
        F.lit("nasdaq").alias("source"), field("Symbol").alias("symbol"))
    other = records.where((F.col("directory") == "otherlisted") & F.col("arity_ok")).select(
        F.lit("other").alias("source"), field("CQS Symbol").alias("symbol"))
    return with_spellings(nasdaq.unionByName(other).distinct())


SUPPLY_VALUES = ["source", "symbol", "nasdaq_symbol", "etf", "round_lot_size", "market", "test_issue",
                 "security_name"]


def daily_active_supplies(supplies: DataFrame, landing_days: DataFrame) -> DataFrame:
    """Per load day D, directory and key: the row current in the raw dimension if supplied in D's window.

    ``supplies`` are accepted :func:`listing_supplies` records with their file position. A record
    landed on day s is current on the load days D >= s whose window (D, or Friday to Monday) still
    reaches s, so it meets at most four candidate days; an equi-join on the candidate day replaces a
    range join. One ``min_by`` per (D, directory, key) picks the latest landing day and, within it,
    the first record in file order, which is keep-first and the dimension upsert in a single shuffle.
    """
    candidates = supplies.select(
        "*", F.explode(F.sequence(F.col("landing_date"), F.date_add("landing_date", 3))).alias("day"))
    days = landing_days.select(F.col("landing_date").alias("day")).distinct()
    in_window = candidates.join(days, "day").where(window_start_date(F.col("day")) <= F.col("landing_date"))
    order = F.struct(-F.unix_date("landing_date"), F.col("file_name"), F.col("line_no"))
    current = in_window.groupBy("day", "directory", "key").agg(
        F.min_by(F.struct(*SUPPLY_VALUES), order).alias("v"))
    return current.select("day", "directory", "key", "v.*")


def symbol_master(supplies: DataFrame, landing_days: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    """The merged symbol master after every load day in date order.

    ``supplies`` are accepted :func:`listing_supplies` records of both directories. Each day upserts the
    master with that day's active listings (other exchange wins a clash, then the smallest Nasdaq
    symbol); ``added`` is the first load instant supplying a symbol and ``updated`` the last. Because
    every upsert overwrites all columns, the master row is the winner of the symbol's latest day, so
    the daily union and the upserts are one ``min_by`` per symbol.
    """
    if up_to is not None:
        supplies = supplies.where(F.col("landing_date") <= date_literal(up_to))
        landing_days = landing_days.where(F.col("landing_date") <= date_literal(up_to))
    active = daily_active_supplies(supplies, landing_days).where(F.col("test_issue") == "N").withColumn(
        "nasdaq_symbol",
        F.when(F.col("source") == "nasdaq", F.col("symbol")).otherwise(F.col("nasdaq_symbol")))
    latest_winner = F.struct(
        -F.unix_date("day"),
        F.when(F.col("source") == "other", 0).otherwise(1),
        F.col("nasdaq_symbol").isNull(),
        F.col("nasdaq_symbol"),
    )
    cols = ["source", "nasdaq_symbol", "security_name", "market", "test_issue", "etf", "round_lot_size"]
    master = active.groupBy("symbol").agg(
        F.min_by(F.struct(*cols), latest_winner).alias("v"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return with_spellings(master.select("symbol", "v.*", "first_day", "last_day")).select(
        "symbol", "nasdaq_symbol", "security_name", "market", "test_issue", "etf", "round_lot_size",
        "symbol_primary", "symbol_alt",
        load_instant(F.col("first_day")).alias("added"),
        load_instant(F.col("last_day")).alias("updated"),
        "last_day",
    )

# Reference SQL (DuckDB) for the listing chain over the landed line table.
LISTING_RECORDS_SQL = r"""
WITH clean AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM listing_files
), pf AS (
  SELECT file_name, max(CASE WHEN line_no = 1 THEN text END) AS header_text,
         max(CASE WHEN line_no > 1 AND text <> '' THEN line_no END) AS last_line
  FROM clean GROUP BY file_name
)
SELECT c.file_name, c.line_no,
       split_part(string_split(c.file_name, '/')[-1], '_', 1) AS directory,
       TRY_CAST(string_split(c.file_name, '/')[-2] AS DATE) AS landing_date,
       string_split(c.text, '|') AS fields,
       string_split(pf.header_text, '|') AS header,
       CAST(len(string_split(pf.header_text, '|')) AS INTEGER) AS header_fields,
       len(string_split(c.text, '|')) = len(string_split(pf.header_text, '|')) AS arity_ok
FROM clean c JOIN pf USING (file_name)
WHERE c.line_no > 1 AND c.text <> '' AND c.line_no < pf.last_line
"""

LISTING_FILE_SCAN_SQL = f"""
SELECT file_name, line_no, directory, landing_date, fields, header_fields, arity_ok FROM ({LISTING_RECORDS_SQL}) r
"""

CONFORMED_SQL = f"""
SELECT *,
  CASE WHEN NOT arity_ok THEN 'arity'
       ELSE coalesce(
         list_filter(list_transform(range(1, len(header) + 1), lambda i:
           CASE WHEN length(fields[i]) > CASE
               WHEN header[i] IN ('Symbol', 'NASDAQ Symbol', 'MPID', 'Fund Symbol', 'ACT Symbol', 'CQS Symbol') THEN 14
               WHEN header[i] IN ('Security Name', 'Name', 'Location', 'Phone Number', 'Fund Name', 'Fund Family Name',
                                  'Pricing Agent') THEN 255
               WHEN header[i] = 'Type' THEN 2
               WHEN header[i] = 'Round Lot Size' THEN NULL
               ELSE 1 END
           THEN 'width:' || header[i] END), lambda x: x IS NOT NULL)[1],
         CASE WHEN list_position(header, 'Round Lot Size') > 0
                   AND fields[list_position(header, 'Round Lot Size')] <> ''
                   AND TRY_CAST(fields[list_position(header, 'Round Lot Size')] AS DOUBLE) IS NULL
              THEN 'type:Round Lot Size' END)
  END AS reason,
  CASE WHEN arity_ok THEN fields[list_position(header, CASE directory WHEN 'nasdaqlisted' THEN 'Symbol'
       WHEN 'otherlisted' THEN 'NASDAQ Symbol' WHEN 'mpidlist' THEN 'MPID' WHEN 'mfundslist' THEN 'Fund Symbol' END)]
  END AS key
FROM ({LISTING_RECORDS_SQL}) r
"""

CONFORM_SCHEMA_SQL = f"SELECT file_name, line_no, directory, key, reason FROM ({CONFORMED_SQL}) c"

KEPT_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY directory, landing_date, key ORDER BY file_name, line_no) AS occurrence
  FROM ({CONFORMED_SQL}) c WHERE reason IS NULL)
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT directory, landing_date, key, file_name, line_no, fields FROM ({KEPT_RECORDS_SQL}) k WHERE occurrence = 1
"""

DUPLICATE_REPORT_SQL = f"""
SELECT directory, landing_date, key, file_name, line_no, CAST(occurrence AS INTEGER) AS occurrence
FROM ({KEPT_RECORDS_SQL}) k WHERE occurrence > 1
"""

NASDAQ_SUPPLIES_SQL = f"""
SELECT key, landing_date,
       fields[list_position(header, 'Symbol')] AS symbol,
       fields[list_position(header, 'Security Name')] AS security_name,
       fields[list_position(header, 'Market Category')] AS market_category,
       fields[list_position(header, 'Test Issue')] AS test_issue,
       fields[list_position(header, 'Financial Status')] AS financial_status,
       TRY_CAST(fields[list_position(header, 'Round Lot Size')] AS DOUBLE) AS round_lot_size,
       fields[list_position(header, 'ETF')] AS etf,
       fields[list_position(header, 'NextShares')] AS next_shares
FROM ({KEPT_RECORDS_SQL}) k WHERE occurrence = 1 AND directory = 'nasdaqlisted'
"""

OTHER_SUPPLIES_SQL = f"""
SELECT key, landing_date,
       fields[list_position(header, 'CQS Symbol')] AS cqs_symbol,
       fields[list_position(header, 'NASDAQ Symbol')] AS nasdaq_symbol,
       fields[list_position(header, 'Security Name')] AS security_name,
       fields[list_position(header, 'Exchange')] AS exchange,
       fields[list_position(header, 'Test Issue')] AS test_issue,
       TRY_CAST(fields[list_position(header, 'Round Lot Size')] AS DOUBLE) AS round_lot_size,
       fields[list_position(header, 'ETF')] AS etf
FROM ({KEPT_RECORDS_SQL}) k WHERE occurrence = 1 AND directory = 'otherlisted'
"""

UPSERT_BY_KEY_SQL = f"""
SELECT symbol, security_name, market_category, test_issue, financial_status, round_lot_size, etf, next_shares,
       timezone('America/New_York', CAST(first_day AS TIMESTAMP) + INTERVAL 6 HOUR) AS added,
       timezone('America/New_York', CAST(last_day AS TIMESTAMP) + INTERVAL 6 HOUR) AS updated
FROM (
  SELECT *, min(landing_date) OVER (PARTITION BY key) AS first_day, max(landing_date) OVER (PARTITION BY key) AS last_day
  FROM ({NASDAQ_SUPPLIES_SQL}) s)
WHERE landing_date = last_day
"""

# Each landing day's Nasdaq and other-exchange supplies, stamped with that day's 06:00 New York load.
AUDIT_STAMP_SQL = f"""
WITH s AS (
  SELECT 'nasdaqlisted' AS directory, key, landing_date, 'nasdaq' AS source, symbol, NULL AS nasdaq_symbol, etf,
         round_lot_size, market_category AS market, test_issue, security_name
  FROM ({NASDAQ_SUPPLIES_SQL}) n
  UNION ALL
  SELECT 'otherlisted', key, landing_date, 'other', cqs_symbol, nasdaq_symbol, etf, round_lot_size, exchange,
         test_issue, security_name
  FROM ({OTHER_SUPPLIES_SQL}) o)
SELECT *, timezone('America/New_York', CAST(landing_date AS TIMESTAMP) + INTERVAL 6 HOUR) AS added,
       timezone('America/New_York', CAST(landing_date AS TIMESTAMP) + INTERVAL 6 HOUR) AS updated
FROM s
"""

# Per load day, the raw rows current and supplied within that day's window (Friday..Monday on a Monday).
_DAILY_ACTIVE_SQL = f"""
WITH days AS (SELECT DISTINCT landing_date AS day FROM ({LISTING_RECORDS_SQL}) r WHERE landing_date IS NOT NULL),
n AS (
  SELECT d.day, s.* FROM ({NASDAQ_SUPPLIES_SQL}) s JOIN days d
    ON s.landing_date <= d.day AND s.landing_date >= CASE WHEN isodow(d.day) = 1 THEN d.day - 3 ELSE d.day END
), o AS (
  SELECT d.day, s.* FROM ({OTHER_SUPPLIES_SQL}) s JOIN days d
    ON s.landing_date <= d.day AND s.landing_date >= CASE WHEN isodow(d.day) = 1 THEN d.day - 3 ELSE d.day END
), nc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, key ORDER BY landing_date DESC) AS rk FROM n) WHERE rk = 1
), oc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, key ORDER BY landing_date DESC) AS rk FROM o) WHERE rk = 1
)
SELECT day, 'other' AS source, cqs_symbol AS symbol, nasdaq_symbol, etf, round_lot_size, exchange AS market, test_issue,
       security_name
FROM oc WHERE test_issue = 'N'
UNION ALL
SELECT day, 'nasdaq', symbol, NULL, etf, round_lot_size, market_category, test_issue, security_name
FROM nc WHERE test_issue = 'N'
"""

SYMBOL_MASTER_SQL = f"""
WITH a AS (
  SELECT day, source, symbol, CASE WHEN source = 'nasdaq' THEN symbol ELSE nasdaq_symbol END AS nasdaq_symbol,
         etf, round_lot_size, market, test_issue, security_name
  FROM ({_DAILY_ACTIVE_SQL}) d),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, symbol ORDER BY CASE source WHEN 'other' THEN 0 ELSE 1 END,
                                 nasdaq_symbol ASC NULLS LAST) AS rk FROM a) WHERE rk = 1
), m AS (
  SELECT *, min(day) OVER (PARTITION BY symbol) AS first_day, max(day) OVER (PARTITION BY symbol) AS last_day FROM w
)
SELECT symbol, nasdaq_symbol, security_name, market, test_issue, etf, round_lot_size,
       CASE WHEN source = 'nasdaq' THEN symbol ELSE replace(symbol, '.', '/') END AS symbol_primary,
       CASE WHEN source = 'nasdaq' THEN symbol
            ELSE replace(replace(replace(symbol, '.WS', ' WAR'), '.U', ' U'), 'p', ' PR') END AS symbol_alt,
       timezone('America/New_York', CAST(first_day AS TIMESTAMP) + INTERVAL 6 HOUR) AS added,
       timezone('America/New_York', CAST(last_day AS TIMESTAMP) + INTERVAL 6 HOUR) AS updated
FROM m WHERE day = last_day
"""

# Active listings of the Monday 2024-01-22 load: rows last supplied since Friday 2024-01-19.
ACTIVE_LISTINGS_SQL = f"""
SELECT source, symbol, nasdaq_symbol, etf, round_lot_size, market, test_issue, security_name
FROM ({_DAILY_ACTIVE_SQL}) a WHERE day = DATE '2024-01-22'
"""

SYMBOL_CROSSWALK_SQL = f"""
SELECT DISTINCT source, symbol,
       CASE WHEN source = 'nasdaq' THEN symbol ELSE replace(symbol, '.', '/') END AS symbol_primary,
       CASE WHEN source = 'nasdaq' THEN symbol
            ELSE replace(replace(replace(symbol, '.WS', ' WAR'), '.U', ' U'), 'p', ' PR') END AS symbol_alt
FROM (
  SELECT 'nasdaq' AS source, fields[list_position(header, 'Symbol')] AS symbol
  FROM ({LISTING_RECORDS_SQL}) r WHERE directory = 'nasdaqlisted' AND arity_ok
  UNION ALL
  SELECT 'other', fields[list_position(header, 'CQS Symbol')]
  FROM ({LISTING_RECORDS_SQL}) r WHERE directory = 'otherlisted' AND arity_ok)
"""

LISTING_UNION_SQL = f"""
SELECT symbol, source, nasdaq_symbol, etf, round_lot_size, market, test_issue, security_name,
       CASE WHEN source = 'nasdaq' THEN symbol ELSE replace(symbol, '.', '/') END AS symbol_primary,
       CASE WHEN source = 'nasdaq' THEN symbol
            ELSE replace(replace(replace(symbol, '.WS', ' WAR'), '.U', ' U'), 'p', ' PR') END AS symbol_alt
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY CASE source WHEN 'other' THEN 0 ELSE 1 END,
                               nasdaq_symbol ASC NULLS LAST) AS rk
  FROM (SELECT source, symbol, CASE WHEN source = 'nasdaq' THEN symbol ELSE nasdaq_symbol END AS nasdaq_symbol,
               etf, round_lot_size, market, test_issue, security_name
        FROM ({ACTIVE_LISTINGS_SQL}) a))
WHERE rk = 1
"""
