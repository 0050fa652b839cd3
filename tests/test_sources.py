"""Landed-source readers on small hand-made inputs with odd rows."""

import datetime as dt

from marketlake.sources.holiday_pages import holiday_calendar
from marketlake.sources.listing_files import listing_file_scan

# Pages are made up for the test: a decoy table, a repeated date, an early close, spaced status,
# entities and a page without the data table.
PAGE_2024 = """<html><body>
<table class="menu"><tr><td>January 2, 2024</td><td>x</td><td>Closed</td></tr></table>
<table class="dataTable" id="h"><thead><tr><th>Date</th><th>Holiday</th><th>Status</th></tr></thead>
<tbody>
<tr>
  <td>July 3, 2024</td><td>Eve</td><td>1:00 p.m.</td></tr>
<tr><td>July 4, 2024</td><td>Independence Day</td><td> Closed </td></tr>
<tr><td>July 4, 2024</td><td>Repeat</td><td>Open</td></tr>
<tr><td>December 25, 2024</td><td>Christmas&nbsp;Day</td><td>Closed</td></tr>
<tr><td>Smarch 1, 2024</td><td>Not a date</td><td>Closed</td></tr>
</tbody></table></body></html>"""
PAGE_EMPTY = "<html><body><p>The calendar for this year is not yet published.</p></body></html>"


def test_holiday_calendar(spark):
    pages = spark.createDataFrame([(1, "u1", PAGE_2024), (2, "u2", PAGE_EMPTY), (3, "u3", None)],
                                  "page_id long, url string, html string")
    got = sorted(r.closed_date for r in holiday_calendar(pages).collect())
    assert got == [dt.date(2024, 7, 4), dt.date(2024, 12, 25)]


def test_listing_scan_drops_header_trailer_and_blank_lines(spark):
    t = dt.datetime(2024, 1, 18, 11, tzinfo=dt.timezone.utc)
    name = "symdir/2024-01-18/nasdaqlisted_000.txt"
    lines = [
        (name, 1, "Symbol|Security Name|Market Category|Test Issue|Financial Status|Round Lot Size|ETF|NextShares\r"),
        (name, 2, "NA|Alpha Corp|Q|N|N|100|N|N\r"),
        (name, 3, "BETA||Q|N|N|100|N|N"),
        (name, 4, ""),
        (name, 5, "\r"),
        (name, 6, "GAMMA|Gamma|Q|N|N|100|N"),
        (name, 7, "DELTA|Looks like data|Q|N|N|100|N|N"),
    ]
    df = spark.createDataFrame([(*row, t) for row in lines], "file_name string, line_no int, line string, "
                                                              "landed_at timestamp")
    got = {r.line_no: r for r in listing_file_scan(df).collect()}
    assert sorted(got) == [2, 3, 6]
    assert got[2].fields[0] == "NA" and got[2].fields[-1] == "N"
    assert got[3].fields[1] == "" and got[3].arity_ok
    assert not got[6].arity_ok and got[6].header_fields == 8
    assert got[2].directory == "nasdaqlisted" and got[2].landing_date == dt.date(2024, 1, 18)


def test_csv_lines_round_trip_and_all_or_nothing(spark):
    import pytest
    from pyspark.sql import functions as F

    from marketlake.sources.csv_load import parse_csv_lines

    rows = spark.createDataFrame([("A", "daily", 1, 1.5, 10), ("B", "minute", 2, None, 20)],
                                 "symbol string, frequency string, datetime long, close double, volume long")
    lines = rows.select(F.to_csv(F.struct(*rows.columns)).alias("value"))
    back = parse_csv_lines(lines, rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    # A made-up malformed line: a price that is not a number.
    bad = lines.union(spark.createDataFrame([("C,daily,3,abc,5",)], "value string"))
    with pytest.raises(Exception):
        parse_csv_lines(bad, rows.schema).collect()
