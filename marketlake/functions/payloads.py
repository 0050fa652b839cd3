"""JSON payload schemas of landed broker responses and helpers to read them.

Numbers and nested values that a rule needs to tell *missing* from *null* are parsed as
``map<string,string>``; Spark keeps nested objects and arrays as their JSON text there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANDLES_SCHEMA = (
    "candles array<struct<open double, high double, low double, close double, volume bigint, datetime bigint>>"
)
# Enough of a bars body to count its candles without materialising their prices.
CANDLE_COUNT_SCHEMA = "candles array<struct<datetime bigint>>"
EMPTY_FLAG_SCHEMA = "empty boolean"
TEXT_MAP = "map<string,string>"
MOVERS_SCHEMA = (
    "array<struct<change double, description string, direction string, last double, symbol string, "
    "totalVolume bigint>>"
)
# Option chain: header fields as text plus both sides.
OPTION_FIELDS = {
    # output column: (JSON key, Spark type)
    "contract_symbol": ("symbol", "string"),
    "bid": ("bid", "double"),
    "ask": ("ask", "double"),
    "last": ("last", "double"),
    "volatility": ("volatility", "double"),
    "days_to_expiration": ("daysToExpiration", "int"),
    "delta": ("delta", "double"),
    "open_interest": ("openInterest", "bigint"),
    "total_volume": ("totalVolume", "bigint"),
    "in_the_money": ("inTheMoney", "boolean"),
    "interest_rate": ("interestRate", "double"),
    "underlying_price": ("underlyingPrice", "double"),
}
# Chain header fields repeated on every contract row, in record order: (merged field, JSON key). The
# underlying symbol and volatility copy the header's symbol and volatility.
OPTION_HEADER_FIELDS = [
    ("symbol", "symbol"), ("underlyingsymbol", "symbol"), ("status", "status"), ("strategy", "strategy"),
    ("interval", "interval"), ("isDelayed", "isDelayed"), ("isIndex", "isIndex"), ("interestRate", "interestRate"),
    ("underlyingPrice", "underlyingPrice"), ("volatility", "volatility"), ("underlyingVolatility", "volatility"),
    ("daysToExpiration", "daysToExpiration"), ("numberOfContracts", "numberOfContracts"),
]
# Each side: expiry -> strike -> contracts, kept as JSON text so only the first contract of a strike is parsed.
_SIDE = "map<string, map<string, array<string>>>"
OPTION_CHAIN_SCHEMA = (
    "struct<"
    + ", ".join(f"`{key}` string" for key in sorted({k for k, _ in OPTION_FIELDS.values()}))
    + f", callExpDateMap {_SIDE}, putExpDateMap {_SIDE}>"
)


def object_keys(body: Column) -> Column:
    """Top-level keys when the body is a JSON object, else null (also for truncated text)."""
    return F.json_object_keys(body)


def array_length(body: Column) -> Column:
    """Element count when the body is a JSON array, else null."""
    return F.json_array_length(body)


def typed(value: Column, spark_type: str) -> Column:
    """Cast JSON number text; integral types also accept ``7.0``-style text through a double."""
    if spark_type == "string":
        return value
    if spark_type in ("int", "bigint"):
        return F.coalesce(value.try_cast(spark_type), value.try_cast("double").try_cast(spark_type))
    return value.try_cast(spark_type)


def text_field(m: Column, key: str, spark_type: str = "string") -> Column:
    return typed(F.try_element_at(m, F.lit(key)), spark_type)


def symbol_object(body: Column, symbol: Column) -> Column:
    """The JSON text of the object stored under the upper-cased requested symbol."""
    return F.try_element_at(F.from_json(body, TEXT_MAP), F.upper(symbol))


# Option chain with the header fields of the merged contract record as text.
OPTION_MERGE_SCHEMA = (
    "struct<"
    + ", ".join(f"`{key}` string" for key in sorted({k for _, k in OPTION_HEADER_FIELDS}))
    + f", callExpDateMap {_SIDE}, putExpDateMap {_SIDE}>"
)
