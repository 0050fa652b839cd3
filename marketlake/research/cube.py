"""Traded volume by market, membership list and month, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.listings import SYMBOL_MASTER_SQL
from marketlake.operators.membership import FLAG_COLUMNS
from marketlake.plans.membership import MEMBERSHIP_TABLE_SQL

_KEYS = ["market", "list_name", "month"]


def activity_cube(daily_bars: DataFrame, master: DataFrame, membership: DataFrame) -> DataFrame:
    """Bars, distinct symbols and volume of all eight groupings of market, list and month.

    A totalled column is null and its ``all_`` column true, so a missing market or list is told apart from a total. Bars
    become one row per symbol and month before anything else. Lists are totalled over these rows, so a bar counts once
    there, and kept apart over one row for each list of the symbol.
    """
    monthly = daily_bars.groupBy("symbol", F.to_date(F.trunc("bar_date", "month")).alias("month")).agg(
        F.count(F.lit(1)).alias("bars"), F.sum("volume").alias("volume"))
    markets = master.where("symbol_primary IS NOT NULL").groupBy(F.col("symbol_primary").alias("of")).agg(
        F.min_by(F.struct("market"), "symbol").alias("m"))
    lists = F.array_compact(F.array(*[F.when(F.col(flag) == 1, flag) for flag in FLAG_COLUMNS]))
    rows = monthly.join(markets, F.col("symbol") == F.col("of"), "left").drop("of").join(
        membership.select(F.col("symbol_primary").alias("of"), lists.alias("lists")), F.col("symbol") == F.col("of"), "left")
    rows = rows.select("symbol", "month", "bars", "volume", F.col("m.market").alias("market"), "lists")

    def totals(grouped, all_lists):
        return grouped.agg(
            F.grouping("market").cast("boolean").alias("all_markets"), all_lists.alias("all_lists"),
            F.grouping("month").cast("boolean").alias("all_months"), F.sum("bars").alias("n_bars"),
            F.count_distinct("symbol").alias("symbols"), F.coalesce(F.sum("volume"), F.lit(0)).alias("total"))

    once = totals(rows.cube("market", "month"), F.lit(True)).withColumn("list_name", F.lit(None).cast("string"))
    apart = rows.withColumn("list_name", F.explode_outer("lists"))
    kept = [F.col(k) for k in _KEYS]
    market, name, month = kept
    apart = totals(apart.groupingSets([[market, name, month], [market, name], [name, month], [name]], *kept), F.lit(False))
    return once.unionByName(apart).select(
        *_KEYS, "all_markets", "all_lists", "all_months", F.col("n_bars").alias("bars"), "symbols", F.col("total").alias("volume"))


# Reference SQL (DuckDB) over the landed tables and the settled bars.
_LISTS = ", ".join(f"CASE WHEN {flag} = 1 THEN '{flag}' END" for flag in FLAG_COLUMNS)
ACTIVITY_CUBE_SQL = f"""
WITH k AS (SELECT symbol_primary, arg_min_null(market, symbol) AS market FROM ({SYMBOL_MASTER_SQL}) GROUP BY ALL),
t AS (SELECT symbol_primary, list_filter([{_LISTS}], lambda x: x IS NOT NULL) AS lists FROM ({MEMBERSHIP_TABLE_SQL})),
b AS (SELECT s.symbol, CAST(date_trunc('month', bar_date) AS DATE) AS month, volume, market,
             CASE WHEN len(lists) > 0 THEN lists ELSE [NULL] END AS lists
      FROM settled s LEFT JOIN k ON k.symbol_primary = s.symbol LEFT JOIN t ON t.symbol_primary = s.symbol
      WHERE frequency = 'daily'),
a AS (SELECT * EXCLUDE lists, unnest(lists) AS list_name FROM b),
g AS (SELECT market, NULL AS list_name, month, grouping(market) = 1 AS all_markets, true AS all_lists, grouping(month) = 1 AS all_months,
             count(*) AS bars, count(DISTINCT symbol) AS symbols, coalesce(sum(volume), 0) AS volume
      FROM b GROUP BY CUBE (market, month)
      UNION ALL
      SELECT market, list_name, month, grouping(market) = 1, false, grouping(month) = 1, count(*), count(DISTINCT symbol),
             coalesce(sum(volume), 0)
      FROM a GROUP BY GROUPING SETS ((market, list_name, month), (market, list_name), (list_name, month), (list_name)))
SELECT * REPLACE (CAST(volume AS BIGINT) AS volume) FROM g
"""
