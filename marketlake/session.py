"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor and the driver can reach for tables that a job keeps between its steps.

    It is the cluster's ``spark.checkpoint.dir``; where that is unset, the SQL warehouse folder, which
    always has a value and which a cluster points at shared storage.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get(WAREHOUSE_SETTING)).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder (never a machine-local temp folder)."""
    return f"{shared_folder(spark)}/marketlake/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where one result feeds two branches of a plan (so it is computed once) or where row
    placement must stay fixed between them.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/marketlake/checkpoints")
    return df.checkpoint(eager=True)
