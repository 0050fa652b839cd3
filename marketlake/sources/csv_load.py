"""All-or-nothing load of headerless comma-separated text into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless CSV typed by ``schema``; any malformed line fails the job (``FAILFAST``)."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )


def csv_bulk_load(spark: SparkSession, path: str, target_path: str, schema: StructType) -> DataFrame:
    """Append the CSV rows to the Parquet table at ``target_path``, all or nothing.

    The read runs inside the write job, so one bad line aborts the job before the output committer
    publishes any file: the target either gains every row or none.
    """
    rows = read_csv_strict(spark, path, schema)
    rows.write.mode("append").parquet(target_path)
    return spark.read.schema(schema).parquet(target_path)


def parse_csv_lines(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Type a column of headerless CSV lines by ``schema``; any malformed line fails the job (``FAILFAST``)."""
    from pyspark.sql import functions as F

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col(column), F.lit(ddl), {"mode": "FAILFAST"})
    return lines.select(parsed.alias("r")).select("r.*")
