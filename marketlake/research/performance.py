"""How membership lists performed, from daily bars and the members they had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.history import MEMBERSHIP_HISTORY_SQL

INDEX_LISTS = ["dji", "nasd100", "russell", "sp400", "sp500"]
TOP_MOVERS = 10


def daily_changes(daily_bars: DataFrame) -> DataFrame:
    """``symbol, bar_date, close, change``: each day's latest priced bar against the one before it, however old.

    A symbol has one bar a day here, some 250 a year, so its window stays small.
    """
    latest = daily_bars.where("close > 0").groupBy("symbol", "bar_date").agg(F.max_by("close", "datetime").alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("bar_date"))
    return latest.withColumn("change", F.col("close") / before - 1)


def snapshot_of_dates(dates: DataFrame, history: DataFrame) -> DataFrame:
    """``bar_date, snapshot_date``: the latest snapshot at or before each date.

    Both sides hold distinct calendar days, some 250 a year, so one window orders them all.
    """
    days = dates.select(F.col("bar_date").alias("day"), F.lit(None).cast("date").alias("snapshot_date")).distinct()
    snapshots = history.select("snapshot_date").distinct()
    both = days.unionByName(snapshots.select(F.col("snapshot_date").alias("day"), "snapshot_date"))
    so_far = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(F.col("day").alias("bar_date"), F.max("snapshot_date").over(so_far).alias("snapshot_date"),
                       F.col("snapshot_date").isNull().alias("_asked")).where("_asked").drop("_asked")


def list_performance(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Members, advancers, decliners, mean change and level of every list on each day that prices a member.

    ``changes`` comes from :func:`daily_changes`, ``history`` from the membership history. Members are counted for each
    snapshot and priced ones for each day, so no row is made for a member without a bar. ``level`` starts at 100.
    """
    dates = snapshot_of_dates(changes, history)
    sizes = history.select("snapshot_date", F.explode("lists").alias("list_name")).groupBy("snapshot_date", "list_name").agg(
        F.count(F.lit(1)).alias("members"))
    change = F.col("change")
    moves = member_changes(changes, history, dates).groupBy("bar_date", "snapshot_date", "list_name").agg(
        F.count(F.lit(1)).alias("priced"), F.count_if(change > 0).alias("advancers"),
        F.count_if(change < 0).alias("decliners"), F.avg(change).alias("mean_change"))
    # One row a day and list: short enough for one window each.
    so_far = Window.partitionBy("list_name").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.join(sizes, ["snapshot_date", "list_name"]).select(
        "bar_date", "list_name", "members", "priced", "advancers", "decliners", "mean_change",
        (F.product(1 + F.col("mean_change")).over(so_far) * 100).alias("level"))


def member_changes(changes: DataFrame, history: DataFrame, dates: DataFrame, lists: list[str] | None = None) -> DataFrame:
    """One row per day, list and member with a change; ``dates`` (a row a day) is broadcast."""
    held = F.col("lists") if lists is None else F.array_intersect("lists", F.array(*map(F.lit, lists)))
    members = history.select("snapshot_date", F.col("symbol_primary").alias("symbol"), held.alias("lists")).where(F.size("lists") > 0)
    dated = changes.where("change IS NOT NULL").join(F.broadcast(dates), "bar_date")
    return dated.join(members, ["snapshot_date", "symbol"]).withColumn("list_name", F.explode("lists")).drop("lists")


def top_movers(changes: DataFrame, history: DataFrame, lists: list[str] | None = None, n: int = TOP_MOVERS) -> DataFrame:
    """The ``n`` members of each list with the greatest moves of a day, ties by symbol.

    Each task keeps its own ``n`` a day and list before anything is shuffled.
    """
    moves = member_changes(changes, history, snapshot_of_dates(changes, history), lists or INDEX_LISTS)
    order = Window.partitionBy("bar_date", "list_name").orderBy(F.abs("change").desc(), "symbol")
    direction = F.when(F.col("change") > 0, "UP").when(F.col("change") < 0, "DOWN")
    return moves.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n).select(
        "bar_date", "list_name", "position", "symbol", "close", "change", direction.alias("direction"))


# Reference SQL (DuckDB) over the landed tables and the settled bars.
_MEMBER_CHANGES_SQL = f"""
d AS (SELECT symbol, bar_date, arg_max_null(close, datetime) AS close FROM settled
      WHERE frequency = 'daily' AND close > 0 GROUP BY ALL),
c AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS change FROM d),
h AS ({MEMBERSHIP_HISTORY_SQL}),
s AS (SELECT DISTINCT snapshot_date FROM h),
m AS (SELECT snapshot_date, symbol_primary AS symbol, unnest(lists) AS list_name FROM h),
j AS (SELECT c.*, m.list_name, m.snapshot_date FROM c ASOF JOIN s ON c.bar_date >= s.snapshot_date
      JOIN m ON m.snapshot_date = s.snapshot_date AND m.symbol = c.symbol WHERE change IS NOT NULL)"""

LIST_PERFORMANCE_SQL = f"""
WITH {_MEMBER_CHANGES_SQL},
n AS (SELECT snapshot_date, list_name, count(*) AS members FROM m GROUP BY ALL),
g AS (SELECT bar_date, list_name, snapshot_date, count(*) AS priced, count(*) FILTER (change > 0) AS advancers,
             count(*) FILTER (change < 0) AS decliners, avg(change) AS mean_change FROM j GROUP BY ALL)
SELECT bar_date, list_name, members, priced, advancers, decliners, mean_change,
       100 * product(1 + mean_change) OVER (PARTITION BY list_name ORDER BY bar_date) AS level
FROM g JOIN n USING (snapshot_date, list_name)
"""

TOP_MOVERS_SQL = f"""
WITH {_MEMBER_CHANGES_SQL}
SELECT bar_date, list_name,
       CAST(row_number() OVER (PARTITION BY bar_date, list_name ORDER BY abs(change) DESC, symbol) AS INTEGER) AS position,
       symbol, close, change, CASE sign(change) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' END AS direction
FROM j WHERE list_name IN ('dji', 'nasd100', 'russell', 'sp400', 'sp500')
QUALIFY position <= 10
"""
