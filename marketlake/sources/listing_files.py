"""Landed exchange directory files (pipe-delimited, header line, trailer line).

The landed table holds one row per text line: ``file_name, line_no, line, landed_at``.
A file name looks like ``<root>/<landing date>/<directory>_<nnn>.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header of each exchange directory, in the published column order.
DIRECTORY_COLUMNS = {
    "nasdaqlisted": ["Symbol", "Security Name", "Market Category", "Test Issue", "Financial Status",
                     "Round Lot Size", "ETF", "NextShares"],
    "otherlisted": ["ACT Symbol", "Security Name", "Exchange", "CQS Symbol", "ETF", "Round Lot Size",
                    "Test Issue", "NASDAQ Symbol"],
    "mpidlist": ["MPID", "MP Type", "Name", "Location", "Phone Number", "NASDAQ Member", "FINRA Member",
                 "NASDAQ BX Member *", "PSX Participant"],
    "mfundslist": ["Fund Symbol", "Fund Name", "Fund Family Name", "Type", "Category", "Pricing Agent"],
}
# Key column of each directory's raw dimension.
DIRECTORY_KEYS = {
    "nasdaqlisted": "Symbol",
    "otherlisted": "NASDAQ Symbol",
    "mpidlist": "MPID",
    "mfundslist": "Fund Symbol",
}


def _split_fields(line: F.Column) -> F.Column:
    # Literal '|' split that keeps trailing empty fields; no quoting rules.
    return F.split(line, r"\|", -1)


def landing_date(file_name: F.Column) -> F.Column:
    """The landing date: the folder that holds the file."""
    return F.try_to_date(F.split_part(file_name, F.lit("/"), F.lit(-2)))


def landing_days(lines: DataFrame) -> DataFrame:
    """Distinct landing dates of the landed files (reads only ``file_name``)."""
    return lines.select(landing_date(F.col("file_name")).alias("landing_date")).where(
        F.col("landing_date").isNotNull()).distinct()


def listing_file_scan(lines: DataFrame) -> DataFrame:
    """One record per data line of each landed file.

    A trailing carriage return is removed, line 1 is the header, blank data lines are skipped and the
    last remaining line of every file (the ``File Creation Time`` trailer) is dropped whatever it holds.
    Fields stay text: empty fields are ``''`` and ``NA`` stays ``NA``.

    Returns ``file_name, line_no, directory, landing_date, fields, header, header_fields, arity_ok``.
    Per-file facts (header, last data line) come from one grouped aggregate joined back on
    ``file_name``; that table has one row per file, so the join is broadcast at run time.
    """
    clean = lines.select(
        "file_name",
        "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("text"),
    )
    per_file = clean.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header_text"),
        F.max(F.when((F.col("line_no") > 1) & (F.col("text") != ""), F.col("line_no"))).alias("last_line"),
    )
    records = clean.where((F.col("line_no") > 1) & (F.col("text") != "")).join(per_file, "file_name")
    segment = F.substring_index("file_name", "/", -1)
    header = _split_fields(F.col("header_text"))
    fields = _split_fields(F.col("text"))
    return records.where(F.col("line_no") < F.col("last_line")).select(
        "file_name",
        "line_no",
        F.substring_index(segment, "_", 1).alias("directory"),
        landing_date(F.col("file_name")).alias("landing_date"),
        fields.alias("fields"),
        header.alias("header"),
        F.size(header).alias("header_fields"),
        (F.size(fields) == F.size(header)).alias("arity_ok"),
    )
