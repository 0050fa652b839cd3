"""Results do not depend on the session time zone or on the number of shuffle partitions."""

import os

import pytest

from marketlake import jobs
from tests.conftest import data_root

CHECKED = ["membership_table", "session_cutoff", "weekly_cutoff", "prior_close_label", "holiday_gate",
           "earnings_due", "symbol_master", "last_date_by_symbol", "price_history_load"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", CHECKED)
def test_same_result_in_other_zone_and_partitioning(spark, name):
    tables_dir = os.path.join(data_root(), "sf0.01")
    base = _rows(getattr(jobs, name)(spark, tables_dir))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = getattr(jobs, name)(spark, tables_dir)
        # Instants are compared as epoch values so their rendering in the session zone does not matter.
        other = other.selectExpr(*[f"unix_micros({c}) AS {c}" if t == "timestamp" else c for c, t in other.dtypes])
        other_rows = other.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    df = getattr(jobs, name)(spark, tables_dir)
    base_epoch = _rows(df.selectExpr(*[f"unix_micros({c}) AS {c}" if t == "timestamp" else c for c, t in df.dtypes]))
    assert base_epoch == _rows_from(other_rows)
    assert len(base) == len(base_epoch)


def _rows_from(rows):
    return sorted((tuple(r) for r in rows), key=repr)
