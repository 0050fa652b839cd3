"""Landed broker responses: triage into accept / retry / drop, and retry work lists.

Triage is a per-row column expression (no shuffle). Exact replays of a response share one
``response_id`` and are identical, so de-duplication happens on narrow projected rows after the
expensive JSON work instead of shuffling raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.payloads import EMPTY_FLAG_SCHEMA, array_length, object_keys

ACCEPT, RETRY, DROP = "accept", "retry", "drop"
# Datasets whose body is an object keyed by the requested symbol.
SYMBOL_KEYED = ("quote", "fundamentals")
THROTTLE_TEXT = "restriction reached"


def _once(attempt: Column, reason: str) -> tuple[Column, Column]:
    return F.when(attempt == 1, F.lit(RETRY)).otherwise(F.lit(DROP)), F.lit(reason)


def triage_columns(df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``reason`` to each landed response; the first matching rule wins.

    1. no HTTP status -> drop ``transport``
    2. bars: body not a JSON object or ``empty`` not false -> drop ``bars_unusable``, else accept
    3. status not 200 -> drop ``http_status``
    4. body blank, unparsable, empty, or of the wrong top-level type -> retry once ``empty_or_unparsable``
    5. quote / fundamentals with an ``error`` field -> retry ``throttled`` on a rate limit, else drop ``error``
    6. options whose ``status`` is missing or ``FAILED`` -> retry once ``options_status``
    7. quote / fundamentals without the upper-cased symbol as a key -> drop ``missing_symbol``
    8. otherwise accept ``ok``
    """
    body, ds, attempt = F.col("body"), F.col("dataset"), F.col("attempt")
    # Each parse is guarded by the dataset it serves, so a body is only parsed by rules that apply to it.
    keys = F.when(ds != "movers", object_keys(body))
    is_object = keys.isNotNull()
    empty_false = F.when(ds == "bars", F.from_json(body, EMPTY_FLAG_SCHEMA)["empty"]) == F.lit(False)
    usable_top = F.when(ds == "movers", array_length(body) > 0).otherwise(is_object & (F.size(keys) > 0))
    error_text = F.when(ds.isin(*SYMBOL_KEYED), F.get_json_object(body, "$.error"))
    option_status = F.when(ds == "options", F.get_json_object(body, "$.status"))
    rules = [
        (F.col("http_status").isNull(), F.lit(DROP), F.lit("transport")),
        ((ds == "bars") & ~(is_object & F.coalesce(empty_false, F.lit(False))), F.lit(DROP), F.lit("bars_unusable")),
        (ds == "bars", F.lit(ACCEPT), F.lit("ok")),
        (F.col("http_status") != 200, F.lit(DROP), F.lit("http_status")),
        (~F.coalesce(usable_top, F.lit(False)), *_once(attempt, "empty_or_unparsable")),
        (ds.isin(*SYMBOL_KEYED) & F.array_contains(keys, "error"),
         F.when(F.coalesce(error_text.contains(THROTTLE_TEXT), F.lit(False)), F.lit(RETRY)).otherwise(F.lit(DROP)),
         F.when(F.coalesce(error_text.contains(THROTTLE_TEXT), F.lit(False)), F.lit("throttled")).otherwise(F.lit("error"))),
        ((ds == "options") & (option_status.isNull() | (option_status == "FAILED")), *_once(attempt, "options_status")),
        (ds.isin(*SYMBOL_KEYED) & ~F.array_contains(keys, F.upper(F.col("symbol"))), F.lit(DROP), F.lit("missing_symbol")),
    ]
    outcome, reason = F.lit(ACCEPT), F.lit("ok")
    for cond, out, why in reversed(rules):
        outcome = F.when(cond, out).otherwise(outcome)
        reason = F.when(cond, why).otherwise(reason)
    return df.withColumns({"outcome": outcome, "reason": reason})


def response_triage(responses: DataFrame) -> DataFrame:
    """One row per ``response_id`` with its outcome and reason."""
    return (
        triage_columns(responses)
        .select("response_id", "run_id", "dataset", "symbol", "attempt", "outcome", "reason")
        .dropDuplicates(["response_id"])
    )


def accepted(responses: DataFrame, dataset: str | tuple[str, ...]) -> DataFrame:
    """Responses of the given dataset(s) that triage accepts (replays not yet removed)."""
    datasets = (dataset,) if isinstance(dataset, str) else dataset
    return triaged(responses.where(F.col("dataset").isin(*datasets))).where(F.col("outcome") == ACCEPT)


def triaged(responses: DataFrame) -> DataFrame:
    """``responses`` with ``outcome`` and ``reason``, worked out here unless they are already there."""
    return responses if "outcome" in responses.columns else triage_columns(responses)


def retry_worklist(responses: DataFrame) -> DataFrame:
    """Requests to send again: groups whose latest attempt was triaged ``retry``.

    Groups are run, dataset, symbol and frequency (nulls equal); the latest attempt is the greatest
    attempt, then the latest ``fetched_at``, then the greatest ``response_id``.
    """
    t = triaged(responses).select(
        "run_id", "dataset", "symbol", "frequency", "attempt", "fetched_at", "response_id", "outcome", "reason")
    latest = t.groupBy("run_id", "dataset", "symbol", "frequency").agg(
        F.max_by(F.struct("attempt", "outcome", "reason"), F.struct("attempt", "fetched_at", "response_id")).alias("l"))
    return latest.where(F.col("l.outcome") == RETRY).select(
        "run_id", "dataset", "symbol", "frequency",
        (F.col("l.attempt") + 1).alias("next_attempt"),
        F.col("l.reason").alias("reason"),
    )


# Reference SQL (DuckDB): every landed response row with its triage outcome and reason.
TRIAGED_RESPONSES_SQL = """
SELECT r.*,
  CASE
    WHEN http_status IS NULL THEN 'drop'
    WHEN dataset = 'bars' AND NOT empty_false THEN 'drop'
    WHEN dataset = 'bars' THEN 'accept'
    WHEN http_status <> 200 THEN 'drop'
    WHEN NOT usable THEN CASE WHEN attempt = 1 THEN 'retry' ELSE 'drop' END
    WHEN dataset IN ('quote', 'fundamentals') AND list_contains(json_keys(body), 'error')
      THEN CASE WHEN coalesce(contains(json_extract_string(body, '$.error'), 'restriction reached'), false)
                THEN 'retry' ELSE 'drop' END
    WHEN dataset = 'options' AND coalesce(json_extract_string(body, '$.status'), 'FAILED') = 'FAILED'
      THEN CASE WHEN attempt = 1 THEN 'retry' ELSE 'drop' END
    WHEN dataset IN ('quote', 'fundamentals') AND NOT list_contains(json_keys(body), upper(symbol)) THEN 'drop'
    ELSE 'accept' END AS outcome,
  CASE
    WHEN http_status IS NULL THEN 'transport'
    WHEN dataset = 'bars' AND NOT empty_false THEN 'bars_unusable'
    WHEN dataset = 'bars' THEN 'ok'
    WHEN http_status <> 200 THEN 'http_status'
    WHEN NOT usable THEN 'empty_or_unparsable'
    WHEN dataset IN ('quote', 'fundamentals') AND list_contains(json_keys(body), 'error')
      THEN CASE WHEN coalesce(contains(json_extract_string(body, '$.error'), 'restriction reached'), false)
                THEN 'throttled' ELSE 'error' END
    WHEN dataset = 'options' AND coalesce(json_extract_string(body, '$.status'), 'FAILED') = 'FAILED'
      THEN 'options_status'
    WHEN dataset IN ('quote', 'fundamentals') AND NOT list_contains(json_keys(body), upper(symbol))
      THEN 'missing_symbol'
    ELSE 'ok' END AS reason
FROM (
  SELECT a.*,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj,
    coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  THEN json_type(json_extract(body, '$.empty')) = 'BOOLEAN'
                       AND json_extract_string(body, '$.empty') = 'false' END, false) AS empty_false,
    coalesce(CASE WHEN NOT coalesce(json_valid(body), false) THEN false
                  WHEN dataset = 'movers' THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0
                  ELSE json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END,
             false) AS usable
  FROM api_responses a
) r
"""

RESPONSE_TRIAGE_SQL = f"""
SELECT DISTINCT response_id, run_id, dataset, symbol, attempt, outcome, reason
FROM ({TRIAGED_RESPONSES_SQL}) t
"""

RETRY_WORKLIST_SQL = f"""
SELECT run_id, dataset, symbol, frequency, attempt + 1 AS next_attempt, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, dataset, symbol, frequency
                               ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
  FROM ({TRIAGED_RESPONSES_SQL}) t)
WHERE rn = 1 AND outcome = 'retry'
"""
