"""Price bars: high-water marks, incremental cuts and de-duplication.

Marks are a grouped ``max`` (partial aggregation, so a heavily traded symbol is combined map-side).
The mark table has one row per symbol and frequency; the cut is an equi-join on both, which adaptive
execution broadcasts when the mark table is small and splits when one symbol is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import NEW_YORK, epoch_ms_to_wall_clock

# Offset from a symbol's last stored bar to the start of its next request, in milliseconds.
NEXT_START_OFFSET_MS = {"minute": 12 * 3600 * 1000, "daily": 24 * 3600 * 1000, "weekly": 7 * 24 * 3600 * 1000}
#: Parts, by bar time, into which the bars of one symbol, frequency and run are spread, so that no task reads a busy symbol whole.
SPREAD = 64
BAR_COLUMNS = ["symbol", "frequency", "datetime", "open", "high", "low", "close", "volume"]


def high_water_marks(stored: DataFrame) -> DataFrame:
    """``symbol, frequency, mark_ms``: latest stored bar time per symbol and frequency."""
    return stored.groupBy("symbol", "frequency").agg(F.max("datetime").alias("mark_ms"))


def next_bar_start(stored: DataFrame) -> DataFrame:
    """``symbol, frequency, next_start_ms``: latest bar time plus the frequency's offset."""
    offset = F.lit(None).cast("bigint")
    for freq, ms in NEXT_START_OFFSET_MS.items():
        offset = F.when(F.col("frequency") == freq, F.lit(ms)).otherwise(offset)
    return high_water_marks(stored).select("symbol", "frequency", (F.col("mark_ms") + offset).alias("next_start_ms"))


def incremental_candles(candles: DataFrame, marks: DataFrame) -> DataFrame:
    """Candles strictly later than their symbol/frequency mark; all candles of an unmarked pair."""
    return candles.join(marks, ["symbol", "frequency"], "left").where(
        F.col("mark_ms").isNull() | (F.col("datetime") > F.col("mark_ms"))).drop("mark_ms")


def latest_per_bar(candles: DataFrame, extra: tuple[str, ...] = ("run_id", "response_id")) -> DataFrame:
    """One row per symbol, frequency and bar time: latest ``fetched_at``, then latest position."""
    values = [c for c in ("open", "high", "low", "close", "volume", *extra) if c in candles.columns]
    best = candles.groupBy("symbol", "frequency", "datetime").agg(
        F.max_by(F.struct(*values), F.struct("fetched_at", "position", "response_id")).alias("b"))
    return best.select("symbol", "frequency", "datetime", *[F.col(f"b.{c}").alias(c) for c in values])


def last_date_by_symbol(universe: DataFrame, stored: DataFrame, frequency: str = "daily") -> DataFrame:
    """``symbol_primary, last_date``: New York date of each symbol's latest stored bar, null without one."""
    latest = stored.where(F.col("frequency") == frequency).groupBy("symbol").agg(F.max("datetime").alias("ms"))
    dates = latest.select(F.col("symbol").alias("symbol_primary"),
                          F.to_date(epoch_ms_to_wall_clock(F.col("ms"), NEW_YORK)).alias("last_date"))
    return universe.select("symbol_primary").join(dates, "symbol_primary", "left")


def carried_mark_cut(candles: DataFrame, marks: DataFrame) -> DataFrame:
    """Process runs in order, carrying each pair's mark from run to run.

    ``candles`` carry ``run_id``, ``run_start`` (the run's earliest fetch), ``fetched_at`` and
    ``position``. Within a run one row per symbol, frequency and bar time survives (latest fetch,
    then greatest position); a row is kept when its pair has no mark or it is later than the mark,
    and the mark then rises to the greatest kept time.

    Kept times only ever raise a mark, so the mark a run sees equals the greater of the starting mark
    and the latest bar time of *any* earlier run. That turns the sequential rule into one
    per-(pair, run) aggregate plus a running maximum over the few runs of each pair.

    The mark of each pair and run is settled first. Candles meet it once, spread by bar time, and stay where they are
    for the choice of the latest row.
    """
    per_run = candles.groupBy("symbol", "frequency", "run_id", "run_start").agg(F.max("datetime").alias("_run_max"))
    order = Window.partitionBy("symbol", "frequency").orderBy("run_start", "run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = per_run.select("symbol", "frequency", "run_id", F.max("_run_max").over(order).alias("_prior_max"))
    cuts = seen.join(marks, ["symbol", "frequency"], "left").select(
        "symbol", "frequency", "run_id", F.greatest("mark_ms", "_prior_max").alias("_cut"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    keys = ["symbol", "frequency", "run_id", "_part"]
    part = F.when(F.col("datetime").isNull(), 0).otherwise(F.pmod(F.xxhash64("datetime"), F.lit(SPREAD))).cast("int")
    fresh = candles.withColumn("_part", part).join(cuts, keys).where("_cut IS NULL OR datetime > _cut")
    values = [c for c in ("open", "high", "low", "close", "volume", "response_id") if c in candles.columns]
    latest = fresh.groupBy(*keys, "datetime").agg(
        F.max_by(F.struct(*values), F.struct("fetched_at", "position", "response_id")).alias("b"))
    return latest.select("symbol", "frequency", "run_id", "datetime", *[F.col(f"b.{c}").alias(c) for c in values])


# Reference SQL (DuckDB) over the landed tables, used by the tests as an independent statement.
HIGH_WATER_MARKS_SQL = """
SELECT symbol, frequency, max(datetime) AS mark_ms
FROM stored_bars
GROUP BY symbol, frequency
"""

NEXT_BAR_START_SQL = """
SELECT symbol, frequency,
       max(datetime) + CASE frequency WHEN 'minute' THEN 43200000
                                      WHEN 'daily' THEN 86400000
                                      WHEN 'weekly' THEN 604800000 END AS next_start_ms
FROM stored_bars
GROUP BY symbol, frequency
"""
