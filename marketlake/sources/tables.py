"""Access to landed tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table with its columns in catalog (schema) order.

    When ``columns`` is given only those are read, still in catalog order whatever order the caller
    names them in, so downstream positional writers see one fixed layout. Only the chosen columns
    reach the Parquet scan.
    """
    df = read_table(spark, tables_dir, name)
    if columns is None:
        return df
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{name} has no column(s) {missing}")
    return df.select(*[c for c in df.columns if c in set(columns)])


# Reference SQL (DuckDB): the stored bars as they are, in catalog order.
TABLE_SCAN_SQL = "SELECT * FROM stored_bars"


class Tables:
    """Lazily opened landed tables of one folder (``tables.api_responses`` etc.)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
