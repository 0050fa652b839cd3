"""Closed market dates from landed exchange holiday web pages.

Each page holds, per year, a ``<table class="dataTable">`` whose ``<tbody>`` rows are
``<td>Month D, YYYY</td><td>holiday</td><td>status</td>``. The markup need not be well-formed XML,
so the one table layout is read with regular expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DATA_TABLE = r"""(?is)<table[^>]*\bclass\s*=\s*["']?[^"'>]*\bdataTable\b[^>]*>(.*?)</table>"""
_TBODY = r"(?is)<tbody[^>]*>(.*?)</tbody>"
_ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
_CELL = r"(?is)<td[^>]*>(.*?)</td>"


def _cell_text(cell: F.Column) -> F.Column:
    text = F.regexp_replace(cell, r"(?s)<[^>]*>", "")
    text = F.regexp_replace(text, r"(?i)&nbsp;|&#160;", " ")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def holiday_rows(pages: DataFrame) -> DataFrame:
    """Every body row of every page's data table: ``page_id, row_pos, day, status``."""
    body = pages.select(
        "page_id",
        F.regexp_extract(F.regexp_extract("html", _DATA_TABLE, 1), _TBODY, 1).alias("tbody"),
    )
    rows = body.select("page_id", F.posexplode(F.regexp_extract_all("tbody", F.lit(_ROW), 1)).alias("row_pos", "tr"))
    cells = F.regexp_extract_all("tr", F.lit(_CELL), 1)
    return rows.select(
        "page_id",
        "row_pos",
        F.try_to_date(F.regexp_replace(_cell_text(F.get(cells, 0)), r"\s+", " "), "MMMM d, yyyy").alias("day"),
        _cell_text(F.get(cells, 2)).alias("status"),
    )


def holiday_calendar(pages: DataFrame) -> DataFrame:
    """One row per closed date: a date whose first row (page order, then row order) says ``Closed``."""
    first = (
        holiday_rows(pages)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.min_by("status", F.struct("page_id", "row_pos")).alias("status"))
    )
    return first.where(F.col("status") == "Closed").select(F.col("day").alias("closed_date"))


# Reference SQL (DuckDB): closed dates from the landed holiday pages.
HOLIDAY_CALENDAR_SQL = r"""
WITH t AS (
  SELECT page_id,
         regexp_extract(regexp_extract(html, '(?is)<table[^>]*\bclass\s*=\s*["'']?[^"''>]*\bdataTable\b[^>]*>(.*?)</table>', 1),
                        '(?is)<tbody[^>]*>(.*?)</tbody>', 1) AS tbody
  FROM holiday_pages
), r AS (
  SELECT page_id, x.tr, x.pos FROM t, unnest(regexp_extract_all(tbody, '(?is)<tr[^>]*>(.*?)</tr>', 1)) WITH ORDINALITY AS x(tr, pos)
), c AS (
  SELECT page_id, pos, regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1) AS cells FROM r
), v AS (
  SELECT page_id, pos,
         try_strptime(regexp_replace(trim(regexp_replace(regexp_replace(cells[1], '<[^>]*>', '', 'g'), '&nbsp;|&#160;', ' ', 'gi'), E' \t\n\r'), '\s+', ' ', 'g'), '%B %-d, %Y') AS day,
         trim(regexp_replace(regexp_replace(cells[3], '<[^>]*>', '', 'g'), '&nbsp;|&#160;', ' ', 'gi'), E' \t\n\r') AS status
  FROM c
)
SELECT CAST(day AS DATE) AS closed_date FROM (
  SELECT day, arg_min(status, (page_id, pos)) AS status FROM v WHERE day IS NOT NULL GROUP BY day)
WHERE status = 'Closed'
"""
