"""What each landing day changed in the exchange listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.listings import listing_supplies, listing_union

COMPARED = ["security_name", "market", "etf", "round_lot_size", "nasdaq_symbol"]
EXCHANGE_DIRECTORIES = ["nasdaqlisted", "otherlisted"]


def listing_changes(kept: DataFrame, landing_days: DataFrame) -> DataFrame:
    """Symbols listed, returned, delisted or changed on each landing day, with the columns that differ.

    ``kept`` holds each day's first record of every key, ``landing_days`` the days (``landing_date``) on which exchange
    files landed. That table has one row a trading day: it is numbered in one window and broadcast. A symbol has at most
    one row a day, so its window stays small. Test issues count as absent; unchanged symbols give no row.
    """
    order = Window.orderBy("landing_date")
    days = landing_days.select("landing_date").distinct().select(
        "landing_date", F.row_number().over(order).alias("day"), F.lead("landing_date").over(order).alias("next_date"))
    listed = listing_union(listing_supplies(kept).where("test_issue = 'N'"), ("landing_date",))
    own = Window.partitionBy("symbol").orderBy("day")
    values = F.struct(*COMPARED)
    rows = listed.join(F.broadcast(days), "landing_date").select("symbol", "landing_date", "next_date", "day", values.alias("now"))
    rows = rows.withColumns({
        "was": F.lag("now").over(own), "last_day": F.lag("day").over(own),
        "leaves": F.col("next_date").isNotNull() & ~F.coalesce(F.lead("day").over(own) == F.col("day") + 1, F.lit(False))})
    none = F.array().cast("array<string>")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")), c) for c in COMPARED]))
    stayed = F.col("last_day") == F.col("day") - 1
    change = F.when(F.col("last_day").isNull(), "listed").when(~stayed, "returned").when(F.size(differing) > 0, "changed")
    here = F.struct("landing_date", change.alias("change"), F.when(stayed, differing).otherwise(none).alias("changed_columns"))
    gone = F.struct(F.col("next_date").alias("landing_date"), F.lit("delisted").alias("change"), none.alias("changed_columns"))
    return rows.select("symbol", F.inline(F.when(F.col("leaves"), F.array(here, gone)).otherwise(F.array(here)))).where(
        "change IS NOT NULL").select("landing_date", "symbol", "change", "changed_columns")
