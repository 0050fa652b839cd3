"""Request work lists: which symbol and dataset to fetch, and which bar range is missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import ny_instant
from marketlake.operators.earnings import earnings_priority, latest_earnings
from marketlake.operators.membership import ranked_universe, scored_universe
from marketlake.operators.sessions import session_cutoff

# Datasets a run can enable, as (requested dataset, bar frequency or None).
DATASET_REQUESTS = {
    "quote": ("quote", None),
    "options": ("options", None),
    "minute": ("bars", "minute"),
    "daily": ("bars", "daily"),
    "weekly": ("bars", "weekly"),
    "fundamentals": ("fundamentals", None),
}
# History requested for a symbol with no stored bars: (period, period type) per frequency.
DEFAULT_PERIODS = {"minute": (10, "day"), "daily": (6, "month"), "weekly": (20, "year")}


def option_eligibility(requests: DataFrame) -> DataFrame:
    """Keep option-chain requests only for optionable symbols, even in a full-market run."""
    return requests.where(F.col("optionable") == 1)


def refresh_worklist(symbols: DataFrame, datasets: list[str]) -> DataFrame:
    """One row per chosen symbol and enabled dataset: ``symbol_primary, dataset, frequency, priority``.

    ``symbols`` carries ``symbol_primary``, ``position`` (priority) and ``optionable``. Datasets are
    expanded with a literal array per row (no join), then option requests go through
    :func:`option_eligibility`.
    """
    reqs = F.array(*[
        F.struct(F.lit(DATASET_REQUESTS[d][0]).alias("dataset"),
                 F.lit(DATASET_REQUESTS[d][1]).cast("string").alias("frequency"))
        for d in datasets
    ])
    rows = symbols.select("symbol_primary", F.col("position").alias("priority"), "optionable", F.inline(reqs))
    options = option_eligibility(rows.where(F.col("dataset") == "options"))
    return rows.where(F.col("dataset") != "options").unionByName(options).select(
        "symbol_primary", "dataset", "frequency", "priority")


def backfill_ranges(symbols: DataFrame, marks: DataFrame, hours: DataFrame, as_of: dt.datetime,
                    frequencies: tuple[str, ...] = ("minute", "daily")) -> DataFrame:
    """Missing bar range per symbol and frequency, up to the last finished session before ``as_of``.

    ``start_ms`` is the stored mark; without one a default ``period``/``period_type`` is requested.
    """
    freq = F.explode(F.array(*[F.lit(f) for f in frequencies])).alias("frequency")
    rows = symbols.select("symbol_primary", freq)
    m = marks.select(F.col("symbol").alias("symbol_primary"), "frequency", F.col("mark_ms").alias("start_ms"))
    joined = rows.join(m, ["symbol_primary", "frequency"], "left").withColumn(
        "as_of", F.lit(ny_instant(as_of)).cast("timestamp"))
    period, ptype = F.lit(None).cast("int"), F.lit(None).cast("string")
    for f, (n, unit) in DEFAULT_PERIODS.items():
        period = F.when(F.col("frequency") == f, F.lit(n)).otherwise(period)
        ptype = F.when(F.col("frequency") == f, F.lit(unit)).otherwise(ptype)
    no_mark = F.col("start_ms").isNull()
    return session_cutoff(joined, hours, at="as_of").select(
        "symbol_primary", "frequency", "start_ms",
        F.when(no_mark, period).alias("period"),
        F.when(no_mark, ptype).alias("period_type"),
        F.col("cutoff_ms").alias("end_ms"),
    )


def full_market_requests(table: DataFrame, marks: DataFrame, events: DataFrame, hours: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every request of a full-market run over the membership ``table``, with bar ranges and priority.

    Quotes, options and bars go by score, fundamentals by earnings date, unscheduled ones last. Option chains are
    requested for optionable symbols only.
    """
    ranked = ranked_universe(table)
    requests = refresh_worklist(ranked, ["quote", "options", "minute", "daily"])
    ranges = backfill_ranges(table, marks, hours, as_of)
    bars = requests.where("dataset = 'bars'").join(ranges, ["symbol_primary", "frequency"])
    due = earnings_priority(latest_earnings(scored_universe(table), events)).select(
        "symbol_primary", F.lit("fundamentals").alias("dataset"), F.col("position").alias("priority"), "event_time")
    columns = ["symbol_primary", "dataset", "frequency", "priority", "start_ms", "period", "period_type", "end_ms", "event_time"]
    return bars.unionByName(requests.where("dataset != 'bars'"), True).unionByName(due, True).select(*columns)
