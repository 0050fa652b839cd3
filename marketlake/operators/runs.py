"""Run history: one summary row per job run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.flatten import delivered_rows
from marketlake.operators.responses import ACCEPT, triaged


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per landed response (replays removed): triage outcome and the fact rows it yields."""
    t = triaged(responses)
    return t.select(
        "response_id", "run_id", "dataset", "symbol", "fetched_at", "outcome", "reason",
        delivered_rows(t).alias("rows"),
    ).dropDuplicates(["response_id"])


def run_summary(outcomes: DataFrame) -> DataFrame:
    """``run_id, process, started, ended, queued, inserted, last_symbol`` per run.

    ``queued`` counts distinct requested symbols (movers runs record 1); ``inserted`` counts accepted
    responses that yield at least one row; ``last_symbol`` is the latest fetched response's symbol.
    """
    agg = outcomes.groupBy("run_id").agg(
        F.min("fetched_at").alias("started"),
        F.max("fetched_at").alias("ended"),
        F.count_distinct("symbol").alias("_symbols"),
        F.bool_and(F.col("dataset") == "movers").alias("_movers"),
        F.count_if((F.col("outcome") == ACCEPT) & (F.col("rows") > 0)).alias("inserted"),
        F.max_by("symbol", F.struct("fetched_at", "response_id")).alias("last_symbol"),
    )
    return agg.select(
        "run_id",
        F.substring_index("run_id", "-", 1).alias("process"),
        "started", "ended",
        F.when(F.col("_movers"), F.lit(1)).otherwise(F.col("_symbols")).cast("bigint").alias("queued"),
        F.col("inserted").cast("bigint"),
        "last_symbol",
    )


# Reference SQL (DuckDB): run history, counting accepted responses that yield at least one fact row.
def _run_summary_sql() -> str:
    from marketlake.operators.flatten import DELIVERED_ROWS_SQL
    from marketlake.operators.responses import TRIAGED_RESPONSES_SQL

    delivered = DELIVERED_ROWS_SQL.replace("{triaged}", TRIAGED_RESPONSES_SQL)
    return f"""
SELECT run_id, split_part(run_id, '-', 1) AS process, min(fetched_at) AS started, max(fetched_at) AS ended,
       CAST(CASE WHEN bool_and(dataset = 'movers') THEN 1 ELSE count(DISTINCT symbol) END AS BIGINT) AS queued,
       CAST(count(*) FILTER (WHERE outcome = 'accept' AND n_rows > 0) AS BIGINT) AS inserted,
       arg_max(symbol, (fetched_at, response_id)) AS last_symbol
FROM ({delivered}) d
GROUP BY run_id
"""


RUN_SUMMARY_SQL = _run_summary_sql()
