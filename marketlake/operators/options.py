"""Option chains summarised per underlying and expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import local_date
from marketlake.operators.flatten import OPTION_CHAIN_FLATTEN_SQL
from marketlake.sources.holiday_pages import HOLIDAY_CALENDAR_SQL

CHAIN = ["load_date", "underlying_symbol"]


def option_term_structure(options: DataFrame) -> DataFrame:
    """Call and put activity and at-the-money volatility per day, underlying and expiry.

    ``options`` holds flattened chain rows with ``fetched_at``. Of a day's chains of an underlying the latest
    counts. Rows are summed per response and strike first, so later steps see a few rows of each chain.
    """
    def side(column: str, name: str):
        return F.sum(F.when(F.col("side") == name, F.col(column)))

    dated = options.where(F.col("underlying_symbol").isNotNull()).withColumn("load_date", local_date(F.col("fetched_at")))
    strikes = dated.groupBy(*CHAIN, "fetched_at", "response_id", "expiration_date", "strike").agg(
        side("total_volume", "call").alias("call_volume"), side("total_volume", "put").alias("put_volume"),
        side("open_interest", "call").alias("call_open_interest"),
        side("open_interest", "put").alias("put_open_interest"),
        F.avg("volatility").alias("volatility"), F.max("underlying_price").alias("price"))
    distance = F.abs(F.col("strike") - F.col("price"))
    usable = F.col("volatility").isNotNull() & distance.isNotNull()
    sums = ["call_volume", "put_volume", "call_open_interest", "put_open_interest"]
    expiries = strikes.groupBy(*CHAIN, "fetched_at", "response_id", "expiration_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums],
        F.min(F.when(usable, F.struct(distance.alias("distance"), "strike", "volatility"))).alias("atm"))
    latest = expiries.groupBy(*CHAIN).agg(F.max(F.struct("fetched_at", "response_id")).alias("r")).select(
        *CHAIN, "r.response_id")
    return expiries.join(latest, [*CHAIN, "response_id"], "left_semi").select(
        *CHAIN, "expiration_date", *sums,
        F.try_divide(F.col("put_volume").cast("double"), F.col("call_volume").cast("double")).alias("put_call_ratio"),
        F.col("atm.strike").alias("atm_strike"), F.col("atm.volatility").alias("atm_volatility"))


# Reference SQL (DuckDB) over the landed responses.
OPTION_TERM_STRUCTURE_SQL = f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL}),
runs AS (SELECT run_id FROM api_responses GROUP BY run_id
         HAVING CAST(timezone('America/New_York', min(fetched_at)) AS DATE) NOT IN (SELECT closed_date FROM cal)),
f AS (SELECT DISTINCT response_id, fetched_at FROM api_responses WHERE run_id IN (SELECT run_id FROM runs)),
o AS (SELECT o.*, CAST(timezone('America/New_York', fetched_at) AS DATE) AS load_date, fetched_at
      FROM ({OPTION_CHAIN_FLATTEN_SQL}) o JOIN f USING (response_id) WHERE underlying_symbol IS NOT NULL),
l AS (SELECT load_date, underlying_symbol, arg_max(response_id, (fetched_at, response_id)) AS response_id
      FROM o GROUP BY ALL),
k AS (SELECT o.* FROM o JOIN l USING (load_date, underlying_symbol, response_id)),
s AS (SELECT load_date, underlying_symbol, expiration_date, strike, avg(volatility) AS volatility,
             abs(strike - max(underlying_price)) AS distance
      FROM k GROUP BY load_date, underlying_symbol, expiration_date, strike HAVING avg(volatility) IS NOT NULL AND max(underlying_price) IS NOT NULL),
a AS (SELECT DISTINCT ON (load_date, underlying_symbol, expiration_date) * FROM s
      ORDER BY load_date, underlying_symbol, expiration_date, distance, strike),
v AS (SELECT load_date, underlying_symbol, expiration_date,
             CAST(coalesce(sum(total_volume) FILTER (side = 'call'), 0) AS BIGINT) AS call_volume,
             CAST(coalesce(sum(total_volume) FILTER (side = 'put'), 0) AS BIGINT) AS put_volume,
             CAST(coalesce(sum(open_interest) FILTER (side = 'call'), 0) AS BIGINT) AS call_open_interest,
             CAST(coalesce(sum(open_interest) FILTER (side = 'put'), 0) AS BIGINT) AS put_open_interest
      FROM k GROUP BY ALL)
SELECT v.*, CASE WHEN call_volume <> 0 THEN put_volume / call_volume END AS put_call_ratio,
       a.strike AS atm_strike, a.volatility AS atm_volatility
FROM v LEFT JOIN a ON a.load_date = v.load_date AND a.underlying_symbol = v.underlying_symbol
  AND a.expiration_date IS NOT DISTINCT FROM v.expiration_date
"""
