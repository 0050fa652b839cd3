"""Flatten accepted broker responses into fact rows.

All unnesting is native (``from_json`` + ``posexplode``/``explode``), so it runs inside whole-stage
code generation and never leaves the JVM. Each flattener ends with a de-duplication on its natural
key, which removes exact replays of a response after the rows are already narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.payloads import (
    CANDLE_COUNT_SCHEMA, CANDLES_SCHEMA, EMPTY_FLAG_SCHEMA, MOVERS_SCHEMA, OPTION_CHAIN_SCHEMA, OPTION_FIELDS,
    OPTION_HEADER_FIELDS, OPTION_MERGE_SCHEMA, TEXT_MAP, object_keys, symbol_object, text_field, typed,
)
from marketlake.functions.text import null_sentinel, upper_direction

QUOTE_TEXT = ("description", "cusip", "exchange")
MOVER_TEXT = ("symbol", "description", "direction")


# What each kind of response carries, by the name of its column once parsed.
_PAYLOADS = {
    "candles": lambda: F.from_json("body", CANDLES_SCHEMA)["candles"],
    "quote": lambda: F.from_json(symbol_object(F.col("body"), F.col("symbol")), TEXT_MAP),
    "fundamental": lambda: F.from_json(
        F.get_json_object(symbol_object(F.col("body"), F.col("symbol")), "$.fundamental"), TEXT_MAP),
    "chain": lambda: F.from_json("body", OPTION_CHAIN_SCHEMA),
    "movers": lambda: F.from_json("body", MOVERS_SCHEMA),
}
PAYLOAD_OF = {"bars": "candles", "quote": "quote", "fundamentals": "fundamental", "options": "chain", "movers": "movers"}


def payload(responses: DataFrame, name: str) -> Column:
    """A response's payload: its own column where :func:`parse_payloads` made one, else parsed from the body."""
    return F.col(name) if name in responses.columns else _PAYLOADS[name]()


def parse_payloads(triaged: DataFrame, datasets: tuple[str, ...]) -> DataFrame:
    """Replace the body of triaged responses by typed payload columns, one for each of ``datasets``.

    Flatteners and row counts then read these columns, so a body is read once however many tables follow from it.
    Only accepted responses have a payload.
    """
    def parsed(dataset: str) -> Column:
        return F.when((F.col("dataset") == dataset) & (F.col("outcome") == "accept"), _PAYLOADS[PAYLOAD_OF[dataset]]())

    return triaged.withColumns({PAYLOAD_OF[d]: parsed(d) for d in datasets}).drop("body")


def usable_bars(responses: DataFrame) -> DataFrame:
    """Bars responses whose body is a JSON object with ``empty`` equal to false (status not checked)."""
    body = F.col("body")
    ok = object_keys(body).isNotNull() & (F.from_json(body, EMPTY_FLAG_SCHEMA)["empty"] == F.lit(False))
    return responses.where((F.col("dataset") == "bars") & F.coalesce(ok, F.lit(False)))


def candle_flatten(bars: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per candle: ``response_id, position, symbol, frequency, datetime, open..volume, fetched_at``.

    ``bars`` must already be restricted to usable bodies (see :func:`usable_bars`) or to accepted ones.
    Repeated candles inside a body stay repeated; replays of a response collapse when ``dedupe``.
    """
    exploded = bars.select(
        "response_id", "run_id", "symbol", "frequency", "fetched_at",
        F.posexplode(payload(bars, "candles")).alias("position", "c"),
    )
    rows = exploded.select(
        "response_id", "position", "symbol", "frequency",
        F.col("c.datetime").alias("datetime"),
        F.col("c.open").alias("open"), F.col("c.high").alias("high"),
        F.col("c.low").alias("low"), F.col("c.close").alias("close"),
        F.col("c.volume").alias("volume"),
        "fetched_at", "run_id",
    )
    return rows.dropDuplicates(["response_id", "position"]) if dedupe else rows


def quote_flatten(quotes: DataFrame) -> DataFrame:
    """One row per accepted quote response from the object under the upper-cased symbol.

    ``assetSubType`` and unnamed fields are dropped; sentinel text becomes null.
    """
    q = quotes.select(
        "response_id", "run_id", "fetched_at", F.upper("symbol").alias("symbol"),
        payload(quotes, "quote").alias("q"),
    ).where(F.col("q").isNotNull())
    m = F.col("q")
    return q.select(
        "run_id", "response_id", "symbol",
        *[null_sentinel(text_field(m, c)).alias(c) for c in QUOTE_TEXT],
        text_field(m, "bid", "double").alias("bid"),
        text_field(m, "ask", "double").alias("ask"),
        text_field(m, "last", "double").alias("last"),
        text_field(m, "totalVolume", "bigint").alias("total_volume"),
        text_field(m, "quoteTimeInLong", "bigint").alias("quote_time_ms"),
        "fetched_at",
    ).dropDuplicates(["response_id"])


FUNDAMENTAL_FIELDS = {
    "eps": ("eps", "double"),
    "pe_ratio": ("peRatio", "double"),
    "market_cap": ("marketCap", "double"),
    "dividend_yield": ("dividendYield", "double"),
    "high52": ("high52", "double"),
    "low52": ("low52", "double"),
    "shares_outstanding": ("sharesOutstanding", "bigint"),
}


def fundamentals_flatten(fundamentals: DataFrame) -> DataFrame:
    """One row per accepted fundamentals response from ``body[SYMBOL].fundamental``."""
    f = fundamentals.select(
        "response_id", "run_id", "fetched_at", F.upper("symbol").alias("symbol"),
        payload(fundamentals, "fundamental").alias("f"),
    ).where(F.col("f").isNotNull())
    return f.select(
        "run_id", "response_id", "symbol",
        *[text_field(F.col("f"), key, typ).alias(name) for name, (key, typ) in FUNDAMENTAL_FIELDS.items()],
        "fetched_at",
    ).dropDuplicates(["response_id"])


def _merged(contract: Column, header: Column, key: str, typ: str) -> Column:
    # A field present in the contract wins, even when null; otherwise the header's value.
    value = F.when(F.map_contains_key(contract, key), F.try_element_at(contract, F.lit(key))).otherwise(header[key])
    return typed(value, typ)


def first_contract(contracts: Column) -> Column:
    """The first contract of a strike as a field map; null when it is not a JSON object."""
    return F.from_json(F.get(contracts, 0), TEXT_MAP)


def _option_strikes(options: DataFrame, header: Column) -> DataFrame:
    """One row per side, expiry and strike of each chain: header ``h`` and the strike's ``contracts``."""
    chain = options.select("response_id", "run_id", "fetched_at", header.alias("h"))
    sides = chain.select(
        "response_id", "run_id", "fetched_at", "h",
        F.inline(F.array(
            F.struct(F.lit("call").alias("side"), F.col("h.callExpDateMap").alias("expiries")),
            F.struct(F.lit("put").alias("side"), F.col("h.putExpDateMap").alias("expiries")),
        )),
    )
    expiries = sides.select("response_id", "run_id", "fetched_at", "h", "side",
                            F.posexplode("expiries").alias("expiry_pos", "expiry", "strikes"))
    return expiries.select("response_id", "run_id", "fetched_at", "h", "side", "expiry", "expiry_pos",
                           F.posexplode("strikes").alias("strike_pos", "strike", "contracts"))


def option_chain_flatten(options: DataFrame) -> DataFrame:
    """One row per side, expiry and strike of each accepted chain, from the strike's first contract.

    Contract fields override header fields of the same name; the underlying symbol and volatility are
    always the header's. Empty sides and empty contract lists give no row; nested values become JSON text.
    A strike (or expiry date) repeated inside one object keeps its first occurrence in document order.
    """
    strikes = _option_strikes(options, payload(options, "chain"))
    first = strikes.where(F.size("contracts") > 0).withColumn("c", first_contract(F.col("contracts")))
    h, c = F.col("h"), F.col("c")
    rows = first.select(
        "run_id", "response_id",
        h["symbol"].alias("underlying_symbol"),
        "side",
        F.try_to_date(F.substring("expiry", 1, 10)).alias("expiration_date"),
        F.col("strike").try_cast("double").alias("strike"),
        *[_merged(c, h, key, typ).alias(name) for name, (key, typ) in OPTION_FIELDS.items()
          if name in ("contract_symbol", "bid", "ask", "last", "volatility")],
        typed(h["volatility"], "double").alias("underlying_volatility"),
        *[_merged(c, h, key, typ).alias(name) for name, (key, typ) in OPTION_FIELDS.items()
          if name not in ("contract_symbol", "bid", "ask", "last", "volatility")],
        F.try_element_at(c, F.lit("deliverables")).alias("deliverables"),
        "fetched_at",
        F.struct("expiry_pos", "strike_pos").alias("_order"),
    )
    key = ["response_id", "side", "expiration_date", "strike"]
    values = [col for col in rows.columns if col not in (*key, "_order")]
    best = rows.groupBy(*key).agg(F.min_by(F.struct(*values), "_order").alias("v"))
    return best.select(*[F.col(f"v.{col}") if col in values else F.col(col) for col in rows.columns
                         if col != "_order"])


# Fields set from the strike position rather than the header or the contract.
_STRIKE_FIELDS = ("expDate", "strikePrice", "type")


def option_field_merge(options: DataFrame) -> DataFrame:
    """The merged record of each strike's first contract, one row per field, with where it came from.

    The chain header is repeated on each contract, then the strike's expiry date (first 10 characters
    of the expiry key), strike and side; every contract field overrides a header or strike field of the
    same name, while ``underlyingsymbol`` and ``underlyingVolatility`` keep the header's values.
    Values are text; nested values are their JSON text. ``origin`` is ``header``, ``strike`` or
    ``contract``. Strikes are keyed as in :func:`option_chain_flatten` (first occurrence wins).
    """
    strikes = _option_strikes(options, F.from_json("body", OPTION_MERGE_SCHEMA))
    first = strikes.where(F.size("contracts") > 0).select(
        "response_id", "run_id", "side",
        F.try_to_date(F.substring("expiry", 1, 10)).alias("expiration_date"),
        F.col("strike").try_cast("double").alias("strike_value"),
        F.struct(
            F.struct(*[F.col("h")[k].alias(k) for k in sorted({k for _, k in OPTION_HEADER_FIELDS})]).alias("h"),
            F.substring("expiry", 1, 10).alias("exp_date"), F.col("strike").alias("strike_text"),
            F.coalesce(first_contract(F.col("contracts")), F.from_json(F.lit("{}"), TEXT_MAP)).alias("c"),
        ).alias("v"),
        F.struct("expiry_pos", "strike_pos").alias("_order"),
    )
    key = ["response_id", "side", "expiration_date", "strike_value"]
    best = first.groupBy(*key).agg(F.min_by("v", "_order").alias("v"), F.min_by("run_id", "_order").alias("run_id"))
    h, c = F.col("v.h"), F.col("v.c")
    base = F.create_map(
        *[x for name, src in OPTION_HEADER_FIELDS for x in (F.lit(name), h[src])],
        F.lit("expDate"), F.col("v.exp_date"), F.lit("strikePrice"), F.col("v.strike_text"),
        F.lit("type"), F.col("side"),
    )
    merged = F.map_concat(F.map_filter(base, lambda k, _: ~F.map_contains_key(c, k)), c)
    rows = best.select("response_id", "run_id", "side", "expiration_date", F.col("strike_value").alias("strike"),
                       c.alias("c"), F.explode(merged).alias("field", "value"))
    origin = (F.when(F.map_contains_key(F.col("c"), F.col("field")), F.lit("contract"))
              .when(F.col("field").isin(*_STRIKE_FIELDS), F.lit("strike"))
              .otherwise(F.lit("header")))
    return rows.select("response_id", "run_id", "side", "expiration_date", "strike", "field", "value",
                       origin.alias("origin"))


def movers_flatten(movers: DataFrame) -> DataFrame:
    """One row per mover of each accepted index response, tagged with the index; text as received."""
    m = movers.select(
        "response_id", "run_id", "fetched_at", F.col("symbol").alias("index_symbol"),
        F.posexplode(payload(movers, "movers")).alias("position", "m"),
    )
    return m.select(
        "run_id", "response_id", "position", "index_symbol",
        F.col("m.symbol").alias("symbol"),
        F.col("m.description").alias("description"),
        F.col("m.direction").alias("direction"),
        F.col("m.change").alias("change"),
        F.col("m.last").alias("last"),
        F.col("m.totalVolume").alias("total_volume"),
        "fetched_at",
    ).dropDuplicates(["response_id", "position"])


def null_sentinels(rows: DataFrame, columns=MOVER_TEXT) -> DataFrame:
    """Null the broker's missing-text sentinels in the named columns."""
    return rows.withColumns({c: null_sentinel(F.col(c)) for c in columns})


def text_normalize(rows: DataFrame, direction_columns=("direction",)) -> DataFrame:
    """Upper-case whole ``up``/``down`` values in the named columns only."""
    return rows.withColumns({c: upper_direction(F.col(c)) for c in direction_columns})


def delivered_rows(triaged: DataFrame) -> Column:
    """Number of fact rows an accepted response yields when flattened, computed without exploding."""
    def side_rows(side: Column) -> Column:
        # Distinct (expiry date, strike) pairs with a non-empty contract list, as the flattener keys them.
        pairs = F.flatten(F.transform(F.map_entries(side), lambda e: F.transform(
            F.filter(F.map_entries(e["value"]), lambda s: F.size(s["value"]) > 0),
            lambda s: F.struct(F.try_to_date(F.substring(e["key"], 1, 10)).alias("d"),
                               s["key"].try_cast("double").alias("k")))))
        return F.coalesce(F.size(F.array_distinct(pairs)), F.lit(0))

    def listed(values: Column) -> Column:
        return F.coalesce(F.size(values), F.lit(0))

    counts = {
        "bars": listed,
        "quote": lambda fields: fields.isNotNull().cast("int"),
        "fundamentals": lambda fields: fields.isNotNull().cast("int"),
        "options": lambda chain: side_rows(chain["callExpDateMap"]) + side_rows(chain["putExpDateMap"]),
        "movers": listed,
    }
    parsed, n = "body" not in triaged.columns, F.lit(0)
    for dataset, count in counts.items():
        if parsed and PAYLOAD_OF[dataset] not in triaged.columns:
            continue
        value = payload(triaged, PAYLOAD_OF[dataset])
        if dataset == "bars" and not parsed:
            value = F.from_json("body", CANDLE_COUNT_SCHEMA)["candles"]
        # Each parse is guarded by its dataset so subexpression elimination never parses a body twice over.
        n = F.when(F.col("dataset") == dataset, count(F.when(F.col("dataset") == dataset, value))).otherwise(n)
    return F.when(F.col("outcome") == "accept", n).otherwise(0).cast("bigint")


# Reference SQL (DuckDB) over the landed tables; replays of a response collapse by ``DISTINCT ON``.
CANDLE_FLATTEN_SQL = """
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM api_responses
  WHERE dataset = 'bars' AND coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
        THEN json_type(json_extract(body, '$.empty')) = 'BOOLEAN'
             AND json_extract_string(body, '$.empty') = 'false' END, false)
), c AS (
  SELECT r.response_id, r.symbol, r.frequency, r.fetched_at, i AS position,
         json_extract(r.body, '$.candles[' || i || ']') AS c
  FROM r, range(CAST(coalesce(json_array_length(json_extract(r.body, '$.candles')), 0) AS BIGINT)) t(i)
)
SELECT response_id, CAST(position AS INTEGER) AS position, symbol, frequency,
       TRY_CAST(json_extract_string(c, '$.datetime') AS BIGINT) AS datetime,
       TRY_CAST(json_extract_string(c, '$.open') AS DOUBLE) AS open,
       TRY_CAST(json_extract_string(c, '$.high') AS DOUBLE) AS high,
       TRY_CAST(json_extract_string(c, '$.low') AS DOUBLE) AS low,
       TRY_CAST(json_extract_string(c, '$.close') AS DOUBLE) AS close,
       TRY_CAST(json_extract_string(c, '$.volume') AS BIGINT) AS volume,
       fetched_at
FROM c
"""


def _accepted_sql(dataset: str) -> str:
    from marketlake.operators.responses import TRIAGED_RESPONSES_SQL

    return (f"SELECT DISTINCT ON (response_id) * FROM ({TRIAGED_RESPONSES_SQL}) t "
            f"WHERE dataset = '{dataset}' AND outcome = 'accept'")


MOVERS_FLATTEN_SQL = f"""
WITH r AS ({_accepted_sql('movers')}),
m AS (
  SELECT r.response_id, r.symbol AS index_symbol, r.fetched_at, i AS position,
         json_extract(r.body, '$[' || i || ']') AS m
  FROM r, range(CAST(json_array_length(r.body) AS BIGINT)) t(i)
)
SELECT response_id, CAST(position AS INTEGER) AS position, index_symbol,
       json_extract_string(m, '$.symbol') AS symbol,
       json_extract_string(m, '$.description') AS description,
       json_extract_string(m, '$.direction') AS direction,
       TRY_CAST(json_extract_string(m, '$.change') AS DOUBLE) AS change,
       TRY_CAST(json_extract_string(m, '$.last') AS DOUBLE) AS last,
       TRY_CAST(json_extract_string(m, '$.totalVolume') AS BIGINT) AS total_volume,
       fetched_at
FROM m
"""

NULL_SENTINELS_SQL = f"""
SELECT response_id, position,
       CASE WHEN symbol IN (' ', 'Null', 'NULL', '') THEN NULL ELSE symbol END AS symbol,
       CASE WHEN description IN (' ', 'Null', 'NULL', '') THEN NULL ELSE description END AS description,
       CASE WHEN direction IN (' ', 'Null', 'NULL', '') THEN NULL ELSE direction END AS direction
FROM ({MOVERS_FLATTEN_SQL}) f
"""

TEXT_NORMALIZE_SQL = f"""
SELECT response_id, position,
       CASE WHEN direction IN ('up', 'down') THEN upper(direction) ELSE direction END AS direction,
       description
FROM ({MOVERS_FLATTEN_SQL}) f
"""

QUOTE_FLATTEN_SQL = f"""
WITH r AS ({_accepted_sql('quote')}),
q AS (SELECT response_id, upper(symbol) AS symbol, fetched_at,
             json_extract(body, '$."' || upper(symbol) || '"') AS q FROM r)
SELECT response_id, symbol,
       CASE WHEN json_extract_string(q, '$.description') IN (' ', 'Null', 'NULL', '') THEN NULL
            ELSE json_extract_string(q, '$.description') END AS description,
       CASE WHEN json_extract_string(q, '$.cusip') IN (' ', 'Null', 'NULL', '') THEN NULL
            ELSE json_extract_string(q, '$.cusip') END AS cusip,
       CASE WHEN json_extract_string(q, '$.exchange') IN (' ', 'Null', 'NULL', '') THEN NULL
            ELSE json_extract_string(q, '$.exchange') END AS exchange,
       TRY_CAST(json_extract_string(q, '$.bid') AS DOUBLE) AS bid,
       TRY_CAST(json_extract_string(q, '$.ask') AS DOUBLE) AS ask,
       TRY_CAST(json_extract_string(q, '$.last') AS DOUBLE) AS last,
       TRY_CAST(json_extract_string(q, '$.totalVolume') AS BIGINT) AS total_volume,
       TRY_CAST(json_extract_string(q, '$.quoteTimeInLong') AS BIGINT) AS quote_time_ms,
       fetched_at
FROM q WHERE json_type(q) = 'OBJECT'
"""

FUNDAMENTALS_FLATTEN_SQL = f"""
WITH r AS ({_accepted_sql('fundamentals')}),
f AS (SELECT response_id, upper(symbol) AS symbol, fetched_at,
             json_extract(body, '$."' || upper(symbol) || '".fundamental') AS f FROM r)
SELECT response_id, symbol,
       TRY_CAST(json_extract_string(f, '$.eps') AS DOUBLE) AS eps,
       TRY_CAST(json_extract_string(f, '$.peRatio') AS DOUBLE) AS pe_ratio,
       TRY_CAST(json_extract_string(f, '$.marketCap') AS DOUBLE) AS market_cap,
       TRY_CAST(json_extract_string(f, '$.dividendYield') AS DOUBLE) AS dividend_yield,
       TRY_CAST(json_extract_string(f, '$.high52') AS DOUBLE) AS high52,
       TRY_CAST(json_extract_string(f, '$.low52') AS DOUBLE) AS low52,
       TRY_CAST(json_extract_string(f, '$.sharesOutstanding') AS BIGINT) AS shares_outstanding,
       fetched_at
FROM f WHERE json_type(f) = 'OBJECT'
"""


def _option_field(name: str, key: str, typ: str) -> str:
    value = (f"CASE WHEN json_exists(contract, '$.{key}') THEN json_extract_string(contract, '$.{key}') "
             f"ELSE json_extract_string(body, '$.{key}') END")
    if typ == "string":
        return f"{value} AS {name}"
    if typ in ("int", "bigint"):
        sql_type = "INTEGER" if typ == "int" else "BIGINT"
        return f"coalesce(TRY_CAST({value} AS {sql_type}), TRY_CAST(TRY_CAST({value} AS DOUBLE) AS {sql_type})) AS {name}"
    return f"TRY_CAST({value} AS {typ.upper()}) AS {name}"


_OPTION_CONTRACTS_CTES = f"""
WITH r AS ({_accepted_sql('options')}),
sides AS (
  SELECT r.response_id, r.run_id, r.body, s.side, json_extract(r.body, '$.' || s.map_key) AS m
  FROM r, (VALUES ('call', 'callExpDateMap'), ('put', 'putExpDateMap')) s(side, map_key)),
expiries AS (
  SELECT sides.response_id, sides.run_id, sides.body, sides.side, e.expiry, e.expiry_pos,
         json_extract(sides.m, '$."' || e.expiry || '"') AS sm
  FROM sides, unnest(json_keys(sides.m)) WITH ORDINALITY AS e(expiry, expiry_pos) WHERE json_type(sides.m) = 'OBJECT'),
strikes AS (
  SELECT x.response_id, x.run_id, x.body, x.side, x.expiry, x.expiry_pos, x.sm, k.strike, k.strike_pos
  FROM expiries x, unnest(json_keys(x.sm)) WITH ORDINALITY AS k(strike, strike_pos) WHERE json_type(x.sm) = 'OBJECT'),
keyed AS (
  SELECT *, json_extract(sm, '$."' || strike || '"') AS contracts, TRY_CAST(substr(expiry, 1, 10) AS DATE) AS exp_date,
         TRY_CAST(strike AS DOUBLE) AS strike_value
  FROM strikes),
contracts AS (
  SELECT * FROM (
    SELECT response_id, run_id, body, side, expiry, strike, json_extract(contracts, '$[0]') AS contract,
           row_number() OVER (PARTITION BY response_id, side, exp_date, strike_value
                              ORDER BY expiry_pos, strike_pos) AS occurrence
    FROM keyed
    WHERE json_type(contracts) = 'ARRAY' AND json_array_length(contracts) > 0)
  WHERE occurrence = 1)
"""

_OPTION_ROWS_SQL = _OPTION_CONTRACTS_CTES + f"""
SELECT response_id, run_id,
       json_extract_string(body, '$.symbol') AS underlying_symbol,
       side,
       TRY_CAST(substr(expiry, 1, 10) AS DATE) AS expiration_date,
       TRY_CAST(strike AS DOUBLE) AS strike,
       {_option_field('contract_symbol', 'symbol', 'string')},
       {_option_field('bid', 'bid', 'double')},
       {_option_field('ask', 'ask', 'double')},
       {_option_field('last', 'last', 'double')},
       {_option_field('volatility', 'volatility', 'double')},
       TRY_CAST(json_extract_string(body, '$.volatility') AS DOUBLE) AS underlying_volatility,
       {_option_field('days_to_expiration', 'daysToExpiration', 'int')},
       {_option_field('delta', 'delta', 'double')},
       {_option_field('open_interest', 'openInterest', 'bigint')},
       {_option_field('total_volume', 'totalVolume', 'bigint')},
       {_option_field('in_the_money', 'inTheMoney', 'boolean')},
       {_option_field('interest_rate', 'interestRate', 'double')},
       {_option_field('underlying_price', 'underlyingPrice', 'double')},
       CASE WHEN json_type(json_extract(contract, '$.deliverables')) IN ('NULL') THEN NULL
            ELSE CAST(json_extract(contract, '$.deliverables') AS VARCHAR) END AS deliverables
FROM contracts
"""

OPTION_CHAIN_FLATTEN_SQL = f"SELECT * EXCLUDE (run_id) FROM ({_OPTION_ROWS_SQL}) o"

_OPTION_HEADER_VALUES = ", ".join(f"('{name}', '{key}')" for name, key in OPTION_HEADER_FIELDS)

OPTION_FIELD_MERGE_SQL = _OPTION_CONTRACTS_CTES + f"""
, k AS (
  SELECT response_id, side, TRY_CAST(substr(expiry, 1, 10) AS DATE) AS expiration_date,
         TRY_CAST(strike AS DOUBLE) AS strike, body, substr(expiry, 1, 10) AS exp_date, strike AS strike_text,
         CASE WHEN json_type(contract) = 'OBJECT' THEN contract ELSE '{{}}'::JSON END AS contract
  FROM contracts),
base AS (
  SELECT k.*, h.field, json_extract_string(body, '$.' || h.src) AS value, 'header' AS origin
  FROM k, (VALUES {_OPTION_HEADER_VALUES}) h(field, src)
  UNION ALL
  SELECT k.*, s.field, CASE s.field WHEN 'expDate' THEN exp_date WHEN 'strikePrice' THEN strike_text ELSE side END,
         'strike'
  FROM k, (VALUES ('expDate'), ('strikePrice'), ('type')) s(field))
SELECT response_id, side, expiration_date, strike, field, value, origin
FROM base WHERE NOT list_contains(json_keys(contract), field)
UNION ALL
SELECT response_id, side, expiration_date, strike, c.field,
       json_extract_string(contract, '$."' || c.field || '"'), 'contract'
FROM k, unnest(json_keys(contract)) c(field)
"""

# Fact rows each accepted response yields, per dataset (used by the run history statement).
DELIVERED_ROWS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (response_id) * FROM ({{triaged}}) x),
opt AS (SELECT response_id, count(*) AS n FROM ({_OPTION_ROWS_SQL}) o GROUP BY response_id)
SELECT t.response_id, t.run_id, t.dataset, t.symbol, t.fetched_at, t.outcome,
  CASE WHEN t.outcome <> 'accept' THEN 0
       WHEN t.dataset = 'bars' THEN coalesce(json_array_length(json_extract(t.body, '$.candles')), 0)
       WHEN t.dataset = 'quote' THEN
         CASE WHEN json_type(json_extract(t.body, '$."' || upper(t.symbol) || '"')) = 'OBJECT' THEN 1 ELSE 0 END
       WHEN t.dataset = 'fundamentals' THEN
         CASE WHEN json_type(json_extract(t.body, '$."' || upper(t.symbol) || '".fundamental')) = 'OBJECT'
              THEN 1 ELSE 0 END
       WHEN t.dataset = 'options' THEN coalesce(opt.n, 0)
       WHEN t.dataset = 'movers' THEN coalesce(json_array_length(t.body), 0)
       ELSE 0 END AS n_rows
FROM t LEFT JOIN opt ON opt.response_id = t.response_id
"""
