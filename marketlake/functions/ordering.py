"""Global 1-based positions without a single-partition window.

Rows are range-partitioned on the sort key, numbered inside each range, and shifted by the row
count of all earlier ranges. The range-partitioned rows are checkpointed once, so the count branch and
the numbering branch read the same rows in the same ranges. Only the per-range counts (one row per
partition, a bound set by the partition count) go through an unpartitioned window and a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize


def global_positions(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (ties broken arbitrarily), of type ``kind``."""
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind))
        .drop("_range", "_offset", "_local")
    )


def group_positions(df: DataFrame, group: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based place of each row within its group, in ``order``.

    Built on :func:`global_positions` over (group, order) minus each group's first position, so a
    group holding a large share of the rows is still numbered by many tasks.
    """
    numbered = global_positions(df, [F.col(g).asc_nulls_first() for g in group] + order, "_global", "bigint")
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, [numbered[g].eqNullSafe(starts[g]) for g in group])
        .select(numbered["*"], "_start")
        .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("int"))
        .drop("_global", "_start")
    )
