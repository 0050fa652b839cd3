"""How many symbols membership lists share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.history import MEMBERSHIP_HISTORY_SQL
from marketlake.operators.membership import FLAG_COLUMNS


def list_overlap(history: DataFrame) -> DataFrame:
    """Sizes and shared symbols of every two lists at each snapshot, also of lists that share nothing.

    A symbol's lists become the bits of one number. Symbols are counted by that number, of which there are at most
    1,024 a date, and each pair's figures are sums over these counts: members are never joined.
    """
    bits = F.lit(0)
    for i, name in enumerate(FLAG_COLUMNS):
        bits = bits + F.when(F.array_contains("lists", name), 1 << i).otherwise(0)
    counted = history.groupBy("snapshot_date", bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))

    pairs = [F.struct(F.lit(a).alias("list_a"), F.lit(b).alias("list_b"), F.lit(1 << i).alias("a"), F.lit(1 << j).alias("b"))
             for i, a in enumerate(FLAG_COLUMNS) for j, b in enumerate(FLAG_COLUMNS) if i < j]

    def having(*lists: str):
        inside = F.lit(True)
        for name in lists:
            inside = inside & (F.col("bits").bitwiseAND(F.col(name)) != 0)
        return F.sum(F.when(inside, F.col("n")).otherwise(0))

    return counted.select("*", F.inline(F.array(*pairs))).groupBy("snapshot_date", "list_a", "list_b").agg(
        having("a").alias("size_a"), having("b").alias("size_b"), having("a", "b").alias("shared"))


# Reference SQL (DuckDB) over the published snapshots.
_NAMES = ", ".join(f"'{name}'" for name in FLAG_COLUMNS)
LIST_OVERLAP_SQL = f"""
WITH h AS MATERIALIZED ({MEMBERSHIP_HISTORY_SQL}),
l AS (SELECT unnest([{_NAMES}]) AS name, unnest(range({len(FLAG_COLUMNS)})) AS place)
SELECT snapshot_date, a.name AS list_a, b.name AS list_b, count(*) FILTER (list_contains(lists, a.name)) AS size_a,
       count(*) FILTER (list_contains(lists, b.name)) AS size_b,
       count(*) FILTER (list_contains(lists, a.name) AND list_contains(lists, b.name)) AS shared
FROM h, l a, l b WHERE a.place < b.place GROUP BY ALL
"""
