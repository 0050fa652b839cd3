"""Membership lists, the symbol universe and the membership snapshot.

All per-symbol facts (universe row, list flags, first list holding an off-universe symbol, newest
sector row) come from **one** ``groupBy(symbol_primary)`` over a tagged union of the fresh master,
fresh list rows and fresh movers, so the whole snapshot costs a single shuffle on the symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import symbols as sym
from marketlake.functions.ordering import global_positions
from marketlake.functions.times import date_literal, freshness_start, ntz_literal, ntz_micros, wall_clock

# Membership lists in their fixed order; the flag column of each is its snake-case name.
LIST_ORDER = ["Dji", "Nasd100", "Optionable", "PennyOptions", "Russell", "Sp400", "Sp500", "WeeklyOptions",
              "Movers", "Sectors"]
FLAG_COLUMNS = ["dji", "nasd100", "optionable", "penny_options", "russell", "sp400", "sp500", "weekly_options",
                "movers", "sectors"]
MOVERS_LIST = "Movers"
SECTORS_LIST = "Sectors"
EQUITY = "EQUITY"
FUTURE = "FUTURE"


def list_rank(name: Column) -> Column:
    pos = F.array_position(F.array(*[F.lit(n) for n in LIST_ORDER]), name)
    return F.when(pos > 0, pos.cast("int"))


def asset_type(symbol: Column, default: str = EQUITY) -> Column:
    """A leading ``/`` marks a future whatever the source says."""
    return F.when(sym.is_future(symbol), F.lit(FUTURE)).otherwise(F.lit(default))


def asset_type_classify(master: DataFrame, lists: DataFrame, movers: DataFrame, default: str = EQUITY) -> DataFrame:
    """Every row read for the membership snapshot, tagged ``source``, ``symbol`` and ``asset_type``.

    The universe rows are tagged ``Universe``, list rows with their list name and stored movers with
    ``Movers``; every source carries ``default`` unless the symbol starts with ``/`` (a future).
    """
    rows = (
        master.select(F.lit("Universe").alias("source"), "symbol")
        .unionByName(lists.select(F.col("list_name").alias("source"), "symbol"))
        .unionByName(movers.select(F.lit(MOVERS_LIST).alias("source"), "symbol"))
    )
    return rows.withColumn("asset_type", asset_type(F.col("symbol"), default))


def freshness_filter(scan_lists: DataFrame, as_of: dt.datetime) -> DataFrame:
    """List rows updated since the start of today (Monday: since Friday), New York wall clock."""
    return scan_lists.where(F.col("updated") >= ntz_literal(freshness_start(as_of)))


def fresh_master(master: DataFrame, as_of: dt.datetime) -> DataFrame:
    return master.where(wall_clock(F.col("updated")) >= ntz_literal(freshness_start(as_of)))


def fresh_movers(movers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored movers added since the start of yesterday (Monday: since Thursday)."""
    return movers.where(wall_clock(F.col("date_added")) >= ntz_literal(freshness_start(as_of, back_days=1)))


def list_candidates(scan_lists: DataFrame, movers: DataFrame) -> DataFrame:
    """Equity list rows ``list_name, rank, symbol, description, updated, sector, industry, sub_industry``."""
    lists = scan_lists.select("list_name", "symbol", "description", "updated", "sector", "industry", "sub_industry")
    mov = movers.select(
        F.lit(MOVERS_LIST).alias("list_name"), "symbol", "description",
        F.lit(None).cast("timestamp_ntz").alias("updated"),
        *[F.lit(None).cast("string").alias(c) for c in ("sector", "industry", "sub_industry")],
    )
    rows = lists.unionByName(mov).withColumn("rank", list_rank(F.col("list_name")))
    return rows.where(F.col("symbol").isNotNull() & (asset_type(F.col("symbol")) == EQUITY) & F.col("rank").isNotNull())


def _sector_order() -> Column:
    # Newest row first; ties go to the smallest sector, then industry, then sub-industry (nulls last).
    return F.struct(
        (-ntz_micros(F.col("updated"))),
        F.col("sector").isNull(), F.col("sector"),
        F.col("industry").isNull(), F.col("industry"),
        F.col("sub_industry").isNull(), F.col("sub_industry"),
    )


def membership_wide(master: DataFrame, candidates: DataFrame) -> DataFrame:
    """Everything the snapshot needs per ``symbol_primary``, in one aggregation.

    ``master`` is the fresh symbol master and ``candidates`` the fresh equity list rows.
    """
    m = master.select(
        F.lit("master").alias("kind"), "symbol_primary",
        F.struct("symbol", "symbol_alt", "security_name").alias("m"),
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("list_name"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("timestamp_ntz").alias("updated"),
        *[F.lit(None).cast("string").alias(c) for c in ("sector", "industry", "sub_industry")],
    )
    c = candidates.select(
        F.lit("list").alias("kind"), F.col("symbol").alias("symbol_primary"),
        F.lit(None).cast("struct<symbol:string,symbol_alt:string,security_name:string>").alias("m"),
        "rank", "list_name", "description", "updated", "sector", "industry", "sub_industry",
    )
    rows = m.unionByName(c)
    is_list = F.col("kind") == "list"
    is_sector = is_list & (F.col("list_name") == SECTORS_LIST)
    aggs = [
        F.min("m").alias("master_row"),
        F.min(F.when(is_list, F.struct("rank", F.col("description").isNull().alias("no_desc"),
                                        "description"))).alias("first_list"),
        F.min_by(F.struct("sector", "industry", "sub_industry"), F.when(is_sector, _sector_order())).alias("sector_row"),
    ]
    aggs += [F.max(F.when(is_list & (F.col("list_name") == name), 1).otherwise(0)).alias(flag)
             for name, flag in zip(LIST_ORDER, FLAG_COLUMNS)]
    return rows.groupBy("symbol_primary").agg(*aggs)


def off_universe_symbols(wide: DataFrame) -> DataFrame:
    """List symbols missing from the fresh master: ``symbol_primary, first_list, description``."""
    names = F.array(*[F.lit(n) for n in LIST_ORDER])
    return wide.where(F.col("master_row").isNull() & F.col("first_list").isNotNull()).select(
        "symbol_primary",
        F.get(names, F.col("first_list.rank") - 1).alias("first_list"),
        F.col("first_list.description").alias("description"),
    )


def extend_universe(wide: DataFrame) -> DataFrame:
    """Fresh master rows plus off-universe list symbols, with derived spellings; all ``EQUITY``."""
    in_master = F.col("master_row").isNotNull()
    sp = F.col("symbol_primary")
    return wide.where(in_master | F.col("first_list").isNotNull()).select(
        "symbol_primary",
        F.when(in_master, F.col("master_row.symbol")).otherwise(sym.primary_to_listing(sp)).alias("symbol"),
        F.when(in_master, F.col("master_row.symbol_alt")).otherwise(sym.primary_to_alternate(sp)).alias("symbol_alt"),
        F.when(in_master, F.col("master_row.security_name")).otherwise(F.col("first_list.description"))
        .alias("security_name"),
        F.lit(EQUITY).alias("asset_type"),
        "sector_row", *FLAG_COLUMNS,
    )


def membership_flags(wide: DataFrame) -> DataFrame:
    return extend_universe(wide).select("symbol_primary", *FLAG_COLUMNS)


def membership_table(wide: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The membership snapshot: universe, ten flags, newest sector row and ``added`` = today."""
    return extend_universe(wide).select(
        "symbol_primary", "symbol", "symbol_alt", "asset_type", "security_name",
        F.col("sector_row.sector").alias("sector"),
        F.col("sector_row.industry").alias("industry"),
        F.col("sector_row.sub_industry").alias("sub_industry"),
        *FLAG_COLUMNS,
        date_literal(as_of.date()).alias("added"),
    )


def membership_counts(master: DataFrame, candidates: DataFrame, exclude_universe: bool = True) -> DataFrame:
    """Occurrences per symbol over fresh lists (repeats counted) and in the fresh master."""
    rows = master.where(~sym.is_future(F.col("symbol_primary"))).select(
        "symbol_primary", F.lit(0).alias("is_list")).unionByName(
        candidates.select(F.col("symbol").alias("symbol_primary"), F.lit(1).alias("is_list")))
    counts = rows.groupBy("symbol_primary").agg(
        F.sum("is_list").cast("bigint").alias("list_occurrences"),
        F.sum(1 - F.col("is_list")).cast("bigint").alias("universe_count"),
    )
    universe_part = (F.when(F.col("universe_count") == 1, F.lit(0)).otherwise(F.col("universe_count"))
                     if exclude_universe else F.col("universe_count"))
    return counts.withColumn("total", (F.col("list_occurrences") + universe_part).cast("bigint"))


def sector_enrich(scan_lists: DataFrame) -> DataFrame:
    """Newest sector-list row per symbol: ``symbol, sector, industry, sub_industry``."""
    rows = scan_lists.where(F.col("list_name") == SECTORS_LIST)
    best = rows.groupBy("symbol").agg(
        F.min_by(F.struct("sector", "industry", "sub_industry"), _sector_order()).alias("s"))
    return best.select("symbol", "s.*")


def symbol_reverse_crosswalk(scan_lists: DataFrame) -> DataFrame:
    """Listing and alternate spellings of each distinct primary spelling found in the lists."""
    sp = F.col("symbol_primary")
    return scan_lists.select(F.col("symbol").alias("symbol_primary")).distinct().select(
        "symbol_primary", sym.primary_to_listing(sp).alias("symbol"), sym.primary_to_alternate(sp).alias("symbol_alt"))


def score(df: DataFrame) -> Column:
    total = F.lit(0)
    for flag in FLAG_COLUMNS:
        total = total + F.col(flag)
    return total.cast("int")


def membership_score(table: DataFrame) -> DataFrame:
    """Three lookup rows per symbol (listing, primary, alternate spelling) with the score ``freq``."""
    return table.select(
        "symbol_primary", score(table).alias("freq"),
        F.inline(F.array(
            F.struct(F.lit("listing").alias("spelling"), F.col("symbol").alias("lookup_symbol")),
            F.struct(F.lit("primary").alias("spelling"), F.col("symbol_primary").alias("lookup_symbol")),
            F.struct(F.lit("alternate").alias("spelling"), F.col("symbol_alt").alias("lookup_symbol")),
        )),
    ).select("spelling", "lookup_symbol", "symbol_primary", "freq")


def scored_universe(table: DataFrame) -> DataFrame:
    """Every snapshot symbol with its score ``freq``, in no order: for jobs that need no position."""
    return table.withColumn("freq", score(table))


def _ranked(table: DataFrame) -> DataFrame:
    return global_positions(scored_universe(table), [F.col("freq").desc(), F.col("symbol_primary").asc()])


def ranked_universe(table: DataFrame) -> DataFrame:
    """Every snapshot symbol by score descending, then symbol; rows scoring 0 stay."""
    return _ranked(table)


def optionable_universe(table: DataFrame) -> DataFrame:
    """Optionable symbols by score descending, then symbol: the default work list."""
    return _ranked(table.where(F.col("optionable") == 1))


def tracked_universe(table: DataFrame) -> DataFrame:
    """Symbols with a positive score and at least one membership other than the sector list."""
    others = F.greatest(*[F.col(f) for f in FLAG_COLUMNS if f != "sectors"])
    return _ranked(table.where((score(table) > 0) & (others == 1)))


# Reference SQL (DuckDB) over the landed tables.
SECTOR_ENRICH_SQL = """
SELECT symbol, sector, industry, sub_industry FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated DESC, sector ASC NULLS LAST,
                               industry ASC NULLS LAST, sub_industry ASC NULLS LAST) AS rn
  FROM scan_lists WHERE list_name = 'Sectors')
WHERE rn = 1
"""

SYMBOL_REVERSE_CROSSWALK_SQL = """
SELECT DISTINCT symbol AS symbol_primary,
       replace(symbol, '/', '.') AS symbol,
       replace(replace(replace(symbol, '/WS', ' WAR'), '/U', ' U'), 'p', ' PR') AS symbol_alt
FROM scan_lists
"""

# Membership snapshot as of Monday 2024-01-22 12:00 lists fresh since Friday 2024-01-19 00:00.
FRESHNESS_FILTER_SQL = """
SELECT list_name, symbol, description, updated, sector, industry, sub_industry
FROM scan_lists
WHERE updated >= TIMESTAMP '2024-01-19 00:00:00'
"""
