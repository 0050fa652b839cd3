"""Jobs that keep a table: what they write is what they return."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import loads
from marketlake.plans.sinks import read_facts, read_latest
from tests.conftest import data_root
from tests.test_bar_table import RESPONSES, Table, _response


@pytest.fixture()
def folders(monkeypatch, scratch):
    """Job runs write to folders named after the table or job."""
    monkeypatch.setattr(jobs, "run_folder", lambda spark, job: f"{scratch}/{job}")
    return scratch


def _rows(df):
    return sorted(map(str, df.collect()))


def test_membership_jobs_replace_the_snapshot(spark, sf0001, folders):
    published = jobs.membership_table(spark, sf0001)
    plain = jobs.Landed(spark, sf0001).membership().table()
    assert _rows(published) == _rows(plain.select(*published.columns)) == _rows(jobs.replace_snapshot(spark, sf0001)) != []
    # 2024-01-15 was a market holiday: the folder keeps the earlier snapshot.
    assert jobs.membership_table(spark, sf0001, dt.datetime(2024, 1, 15, 12)).count() == 0
    assert os.listdir(f"{folders}/membership-table/membership").count("added=2024-01-22") == 1


def test_calendar_ranges_history_and_feed_are_written(spark, sf0001, folders):
    assert _rows(jobs.holiday_calendar(spark, sf0001)) == _rows(jobs.Landed(spark, sf0001).calendar) != []
    assert os.path.isdir(f"{folders}/holiday_calendar/holiday_calendar")
    ranges = jobs.backfill_ranges(spark, sf0001)
    assert _rows(ranges) == _rows(jobs.missing_ranges(spark, sf0001, jobs.PRICE_HISTORY_AS_OF)) != []
    history = jobs.run_summary(spark, sf0001)
    assert _rows(history.select("run_id")) == _rows(jobs.Landed(spark, sf0001).responses.select("run_id").distinct())
    checked = jobs.row_arity_filter(spark, sf0001)
    rejects = read_latest(spark, f"{folders}/feed-bars/warehouse", "feed_rejects")
    assert {r.row_id for r in checked.where("NOT kept").collect()} <= {r.row_id for r in rejects.select("row_id").collect()}
    assert read_facts(spark, f"{folders}/feed-bars/warehouse", "bars").count() > 0


def test_a_load_reads_each_body_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(body):
        read.add(1)
        return body

    table = Table(spark, scratch)
    rows = [_response(i, 10 + i % 2, f"S{i}", [8, 9]) for i in range(20)]
    responses = spark.createDataFrame(rows, RESPONSES).withColumn("body", F.udf(counted)("body"))
    responses = responses.repartition(2)  # keeps the count apart from the parsers, which may repeat an expression
    loads.run_price_history_load(responses, table.calendar, table.stored, table.ranges, scratch, "v")
    assert len(table.held()) == 40 and read.value == 20
