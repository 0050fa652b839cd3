"""Membership history: which lists each symbol was in, entered and left, from dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.membership import FLAG_COLUMNS


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each date's latest publication, one row per symbol, with the numbered date and the date after it.

    The table of dates has one row per published day, about 250 a year, so it is numbered in one window and
    broadcast.
    """
    order = Window.orderBy("snapshot_date")
    dates = snapshots.groupBy("snapshot_date").agg(F.max("published_at").alias("published_at")).select(
        "snapshot_date", "published_at", F.row_number().over(order).alias("day"),
        F.lead("snapshot_date").over(order).alias("next_date"))
    return snapshots.join(F.broadcast(dates), ["snapshot_date", "published_at"]).dropDuplicates(
        ["snapshot_date", "symbol_primary"])


def membership_history(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and symbol with its ``lists`` and those ``entered`` and ``exited`` since the last one.

    A symbol that is missing from the next snapshot gets one row there, out of the universe and of all lists.
    A symbol has at most one row a day, so its window stays small whatever the number of symbols.
    """
    names = F.array_compact(F.array(*[F.when(F.col(flag) == 1, flag) for flag in FLAG_COLUMNS]))
    rows = valid_snapshots(snapshots).select("snapshot_date", "symbol_primary", "day", "next_date", names.alias("lists"))
    own = Window.partitionBy("symbol_primary").orderBy("day")
    none = F.array().cast("array<string>")
    before = F.when(F.lag("day").over(own) == F.col("day") - 1, F.lag("lists").over(own)).otherwise(none)
    stays = F.coalesce(F.lead("day").over(own) == F.col("day") + 1, F.lit(False))
    rows = rows.withColumns({"before": before, "leaves": ~stays & F.col("next_date").isNotNull()})

    def entry(date, inside, lists, entered, exited):
        return F.struct(date.alias("snapshot_date"), F.lit(inside).alias("in_universe"), lists.alias("lists"),
                        entered.alias("entered"), exited.alias("exited"))

    lists = F.col("lists")
    here = entry(F.col("snapshot_date"), True, lists, F.array_except(lists, "before"), F.array_except("before", lists))
    gone = entry(F.col("next_date"), False, none, none, lists)
    return rows.select("symbol_primary", F.inline(F.when(F.col("leaves"), F.array(here, gone)).otherwise(F.array(here)))
                       ).select("snapshot_date", "symbol_primary", "in_universe", F.size("lists").alias("freq"),
                                "lists", "entered", "exited")


# Reference SQL (DuckDB) over the published snapshots.
_LISTS = "list_filter([" + ", ".join(f"CASE WHEN {f} = 1 THEN '{f}' END" for f in FLAG_COLUMNS) + "], lambda x: x IS NOT NULL)"
MEMBERSHIP_HISTORY_SQL = f"""
WITH d AS (SELECT snapshot_date, max(published_at) AS published_at FROM membership_snapshots GROUP BY ALL),
n AS (SELECT *, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous FROM d),
s AS (SELECT DISTINCT snapshot_date, symbol_primary, {_LISTS} AS lists
      FROM membership_snapshots JOIN d USING (snapshot_date, published_at)),
k AS (SELECT snapshot_date, symbol_primary FROM s
      UNION SELECT n.snapshot_date, s.symbol_primary FROM n JOIN s ON s.snapshot_date = n.previous),
j AS (SELECT k.snapshot_date, k.symbol_primary, now.lists IS NOT NULL AS in_universe,
             coalesce(now.lists, []) AS lists, coalesce(was.lists, []) AS was
      FROM k JOIN n USING (snapshot_date)
      LEFT JOIN s now ON now.snapshot_date = k.snapshot_date AND now.symbol_primary = k.symbol_primary
      LEFT JOIN s was ON was.snapshot_date = n.previous AND was.symbol_primary = k.symbol_primary)
SELECT snapshot_date, symbol_primary, in_universe, CAST(len(lists) AS INTEGER) AS freq, lists,
       list_filter(lists, lambda x: NOT list_contains(was, x)) AS entered,
       list_filter(was, lambda x: NOT list_contains(lists, x)) AS exited
FROM j
"""
