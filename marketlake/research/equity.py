"""One research row per symbol of the universe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import ntz_literal


def equity_snapshot(universe: DataFrame, quotes: DataFrame, fundamentals: DataFrame, daily_bars: DataFrame,
                    events: DataFrame, since: dt.datetime) -> DataFrame:
    """Latest quote, fundamentals and daily close, and next earnings from ``since`` on, of every universe symbol.

    Each fact is reduced to one row per symbol within the tasks before it is joined. Quotes and fundamentals carry
    upper-case symbols and match every symbol that equals theirs once upper-cased; bars and events match exactly. Nulls
    of a latest row stay null.
    """
    newest = F.struct("fetched_at", "response_id")
    latest_quotes = quotes.groupBy(F.col("symbol").alias("upper")).agg(
        F.max_by(F.struct("bid", "ask", "last", F.col("fetched_at").alias("quoted_at")), newest).alias("q"))
    latest_fundamentals = fundamentals.groupBy(F.col("symbol").alias("upper")).agg(
        F.max_by(F.struct("eps", "pe_ratio", "market_cap"), newest).alias("f"))
    closes = daily_bars.groupBy(F.col("symbol").alias("symbol_primary")).agg(
        F.max_by(F.struct("close", F.col("bar_date").alias("close_date")), "datetime").alias("b"))
    earnings = events.where((F.col("event") == "Earnings") & (F.col("time") >= ntz_literal(since))).groupBy(
        F.col("symbol").alias("symbol_primary")).agg(F.min("time").alias("next_earnings"))
    rows = universe.select("symbol_primary", "freq", "sector", F.upper("symbol_primary").alias("upper"))
    return (rows.join(latest_quotes, "upper", "left").join(latest_fundamentals, "upper", "left")
            .join(closes, "symbol_primary", "left").join(earnings, "symbol_primary", "left")
            .select("symbol_primary", "freq", "sector", "q.bid", "q.ask", "q.last", "q.quoted_at", "f.eps", "f.pe_ratio",
                    "f.market_cap", "b.close", "b.close_date", "next_earnings"))
