"""Second bar feed load: valid rows become bars of the bar table, the rest go to a reject report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.bars import high_water_marks
from marketlake.operators.feed import feed_bars, new_feed_bars, row_arity_filter, typed_feed_rows
from marketlake.plans.loads import BAR_KEY
from marketlake.plans.sinks import append_bars, read_facts, write_table

FEED_BAR_COLUMNS = [*BAR_KEY, "open", "high", "low", "close", "volume", "row_id"]


def run_feed_load(feed_rows: DataFrame, stored: DataFrame, warehouse: str, load_id: str) -> DataFrame:
    """Append the feed's bars later than their mark under ``load_id``, write the reject report, return the bars.

    Marks come from the landed history and what other loads put into the bar table, so loading the same rows
    again, under the same or another ``load_id``, adds nothing.
    """
    spark = feed_rows.sparkSession
    checked = row_arity_filter(feed_rows)
    write_table(typed_feed_rows(checked).where(F.col("reason").isNotNull()).select(
        "row_id", F.col("frequency").alias("feed"), "received_at", "n_fields", "fields", "reason"),
        warehouse, "feed_rejects", load_id)
    table, kept = read_facts(spark, warehouse, "bars"), stored.select(*BAR_KEY)
    if table is not None:
        kept = kept.unionByName(table.where(F.col("load_id") != load_id).select(*BAR_KEY))
    bars = new_feed_bars(feed_bars(checked), high_water_marks(kept))
    stamped = bars.withColumns({"load_id": F.lit(load_id), "loaded_at": F.current_timestamp(),
                                "source_id": F.col("row_id")})
    append_bars(stamped, warehouse, spark.range(1).select(F.lit(load_id).alias("load_id")))
    return bars.select(*FEED_BAR_COLUMNS)
