"""Table sinks: idempotent fact appends, validated snapshot replacement, plain table writes.

Tables are Parquet folders. A fact write goes into a folder of its own (``attempt``) and counts once a
small list beside the table names it as the newest write of its runs, so a rerun replaces all of a run's
rows, also those that the new write no longer holds, and a write that failed half-way is never seen.
:func:`read_facts` reads a fact table. Snapshots are written as a new ``added=<date>`` partition after
validation; readers take the newest partition, so a failed validation never touches the table that readers
see. Derived tables are versioned the same way. No sink deletes a whole table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_wall_clock

# Fact tables a load may append to.
FACT_TABLES = ("bars", "quotes", "options", "fundamentals", "movers")
# The one column order of the bar table, whichever load fills it; ``source_id`` is the response or feed row.
BAR_FACT_COLUMNS = ["symbol", "frequency", "datetime", "open", "high", "low", "close", "volume", "source_id",
                    "load_id", "loaded_at"]
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class RefusedTarget(ValueError):
    """Raised when a write targets a table that is not on the fact allow-list."""


class DuplicateKeys(ValueError):
    """Raised when a snapshot's key is not unique; the previous snapshot stays current."""


def check_fact_target(table: str) -> None:
    if table not in FACT_TABLES:
        raise RefusedTarget(f"{table!r} is not a fact table; allowed: {', '.join(FACT_TABLES)}")


def table_location(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def read_written(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """A table as written, or None where nothing has been written to it yet."""
    try:
        return spark.read.parquet(table_location(warehouse, table))
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def append_facts(rows: DataFrame, warehouse: str, table: str, partition_by: tuple[str, ...] = (),
                 runs: DataFrame | None = None) -> None:
    """Append ``rows`` (carrying ``load_id``) to a fact table in place of all earlier rows of their runs.

    ``runs`` (``load_id``) names the runs that this write replaces, for loads whose run may end up without a
    row; by default those that have rows. An empty input changes nothing. Writing the same run twice equals
    writing it once. Rows of one partition are brought together first, and a large partition is split, so a
    write makes few files however its input was spread.
    """
    check_fact_target(table)
    spark, attempt = rows.sparkSession, f"w{uuid.uuid4().hex}"
    gathered = rows.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else rows
    location = table_location(warehouse, table)
    (gathered.withColumn("attempt", F.lit(attempt)).write.mode("append")
     .partitionBy("attempt", *partition_by).parquet(location))
    if runs is None:
        written = spark.read.schema(rows.withColumn("attempt", F.lit(attempt)).schema).parquet(location)
        runs = written.where(F.col("attempt") == attempt)
    (runs.select("load_id").distinct()
     .withColumns({"attempt": F.lit(attempt), "written_at": F.current_timestamp()})
     .coalesce(1).write.mode("append").parquet(table_location(warehouse, f"{table}_writes")))


def read_facts(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """Rows of each run's newest write to a fact table, or None before the first row."""
    rows, writes = read_written(spark, warehouse, table), read_written(spark, warehouse, f"{table}_writes")
    if rows is None or writes is None:
        return None
    newest = writes.groupBy("load_id").agg(F.max_by("attempt", "written_at").alias("attempt"))
    return rows.join(newest, ["load_id", "attempt"], "left_semi").drop("attempt")


def append_bars(bars: DataFrame, warehouse: str, runs: DataFrame) -> None:
    """Append bars of any load to the bar table, laid out by frequency and New York date."""
    dated = bars.select(*BAR_FACT_COLUMNS, F.to_date(epoch_ms_to_wall_clock(F.col("datetime"))).alias("bar_date"))
    append_facts(dated, warehouse, "bars", partition_by=("frequency", "bar_date"), runs=runs)


def appended_table(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The fact table after appending ``new_rows``: existing rows of other runs unchanged, repeats included.

    Rows already carrying one of the new ``load_id`` values are replaced; the new run ids are broadcast, being one for
    each scheduled run, a few a day.
    """
    runs = new_rows.select("load_id").distinct()
    kept = existing.join(F.broadcast(runs), "load_id", "left_anti").select(*existing.columns)
    return kept.unionByName(new_rows.select(*existing.columns))


def write_table(df: DataFrame, warehouse: str, table: str, version: str) -> None:
    """Write a derived table (calendar, run history, work list, quarantine) as version ``version``.

    Each version is its own partition, written with dynamic partition overwrite: re-running the same
    version replaces only it, and earlier versions stay readable.
    """
    (df.withColumn("version", F.lit(version))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(table_location(warehouse, table)))


def read_latest(spark: SparkSession, warehouse: str, table: str, like: DataFrame | None = None) -> DataFrame:
    """Rows of the newest version of a derived table, which may be empty if it has the columns of ``like``."""
    reader = spark.read if like is None else spark.read.schema(like.withColumn("version", F.lit("")).schema)
    df = reader.parquet(table_location(warehouse, table))
    newest = df.agg(F.max("version").alias("version"))
    return df.join(newest, "version", "left_semi").drop("version")


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row: how many key values occur more than once (a grouped count, combined map-side)."""
    return df.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("duplicates"))


def replace_snapshot(df: DataFrame, warehouse: str, table: str, key: str, added) -> None:
    """Validate that ``key`` is unique, then publish ``df`` as the snapshot stamped ``added``.

    Raises :class:`DuplicateKeys` before anything is written when validation fails.
    """
    dupes = duplicate_key_count(df, key).first()["duplicates"]
    if dupes:
        raise DuplicateKeys(f"{table}: {dupes} {key} values occur more than once")
    (df.withColumn("added", F.lit(added).cast("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("added").parquet(table_location(warehouse, table)))


def read_snapshot(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The current snapshot: rows of the newest ``added`` partition."""
    df = spark.read.parquet(table_location(warehouse, table))
    newest = df.agg(F.max("added").alias("added"))
    return df.join(newest, "added", "left_semi")


def write_by_run(df: DataFrame, warehouse: str, table: str) -> None:
    """Write audit rows (triage outcomes, run history) partitioned by ``run_id``; a re-run replaces its own.

    Rows of a run are brought together first, so that a run makes a file and not one for each task.
    """
    (df.hint("rebalance", F.col("run_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(table_location(warehouse, table)))
