"""Small daily summaries of minute bars that can be merged over any span of days.

Distinct symbols are kept as HyperLogLog sketches and prices and volumes as KLL quantile sketches. With the sizes set
here, a count of distinct symbols is off by 0.8 % (one standard deviation) and a quantile by about 0.3 percentage points
of rank, also after merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_BITS = 14
KLL_SIZE = 1000


def daily_sketches(minute_bars: DataFrame) -> DataFrame:
    """One row a day: bars, and sketches of its symbols, closes and volumes. Tasks sketch before they shuffle."""
    return minute_bars.groupBy("bar_date").agg(
        F.count(F.lit(1)).alias("bars"), F.hll_sketch_agg("symbol", HLL_BITS).alias("symbols"),
        F.kll_sketch_agg_double("close", KLL_SIZE).alias("closes"),
        F.kll_sketch_agg_bigint("volume", KLL_SIZE).alias("volumes"))


def summarised(sketches: DataFrame, span: str, start: Column) -> DataFrame:
    """Answers for each ``start`` of a ``span``, from daily sketches alone."""
    merged = sketches.groupBy(start.alias("start")).agg(
        F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"), F.sum("bars").alias("bars"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbols"),
        F.kll_merge_agg_double("closes").alias("closes"), F.kll_merge_agg_bigint("volumes").alias("volumes"))
    return merged.select(
        F.lit(span).alias("span"), "first_date", "last_date", "bars", "symbols",
        F.when(F.kll_sketch_get_n_double("closes") > 0, F.kll_sketch_get_quantile_double("closes", F.lit(0.5))).alias("close_median"),
        F.when(F.kll_sketch_get_n_bigint("volumes") > 0, F.kll_sketch_get_quantile_bigint("volumes", F.lit(0.95))).alias("volume_p95"))


def activity_summaries(sketches: DataFrame) -> DataFrame:
    """Answers for every day, every month and all days together."""
    day = F.col("bar_date")
    return summarised(sketches, "day", day).union(summarised(sketches, "month", F.trunc(day, "month"))).union(
        summarised(sketches, "all", F.lit(None).cast("date")))
