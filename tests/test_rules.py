"""Rules checked on small hand-made rows, including odd ones (nulls, repeats, malformed text)."""

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from marketlake.functions.ordering import global_positions, group_positions
from marketlake.operators import bars as B
from marketlake.operators import earnings as E
from marketlake.operators import flatten as FL
from marketlake.operators import listings as L
from marketlake.operators import membership as M
from marketlake.operators import responses as R
from marketlake.operators import sessions as S
from marketlake.sources.tables import table_scan

UTC = dt.timezone.utc


def _responses(spark, rows):
    schema = ("response_id bigint, run_id string, dataset string, symbol string, frequency string, attempt int, "
              "http_status int, fetched_at timestamp, body string")
    return spark.createDataFrame(rows, schema)


def test_listing_crosswalk(spark):
    rows = [Row(source="other", symbol=s) for s in ("QRS.B", "QRS.WS", "QRS.WS.A", "QRS.U", "QRSpA")]
    rows.append(Row(source="nasdaq", symbol="ABpC"))
    got = {r.symbol: (r.symbol_primary, r.symbol_alt) for r in L.with_spellings(spark.createDataFrame(rows)).collect()}
    assert got == {
        "QRS.B": ("QRS/B", "QRS.B"),
        "QRS.WS": ("QRS/WS", "QRS WAR"),
        "QRS.WS.A": ("QRS/WS/A", "QRS WAR.A"),
        "QRS.U": ("QRS/U", "QRS U"),
        "QRSpA": ("QRSpA", "QRS PRA"),
        "ABpC": ("ABpC", "ABpC"),
    }


def test_reverse_crosswalk_keeps_slash_in_alternate(spark):
    lists = spark.createDataFrame([Row(symbol="QRS/B"), Row(symbol="QRS/WS"), Row(symbol="QRS/B")])
    got = {r.symbol_primary: (r.symbol, r.symbol_alt) for r in M.symbol_reverse_crosswalk(lists).collect()}
    assert got == {"QRS/B": ("QRS.B", "QRS/B"), "QRS/WS": ("QRS.WS", "QRS WAR")}


def test_option_contract_overrides_header(spark):
    chain = {
        "symbol": "ABC", "status": "SUCCESS", "volatility": 29, "interestRate": 4.5, "underlyingPrice": 10.0,
        "underlying": {"symbol": "ABC"},
        "callExpDateMap": {"2024-02-16:28": {
            "10.0": [{"symbol": "ABC_C10", "volatility": 41, "bid": 1.0, "deliverables": [{"a": 1}]},
                     {"symbol": "ABC_C10_second", "volatility": 99}],
            "12.5": [{"symbol": "ABC_C12", "bid": 0.5}],
            "15.0": [],
        }},
        "putExpDateMap": {},
    }
    df = _responses(spark, [(1, "r", "options", "ABC", None, 1, 200, dt.datetime(2024, 1, 19, 22, tzinfo=UTC),
                             json.dumps(chain))])
    rows = {r.strike: r for r in FL.option_chain_flatten(df).collect()}
    assert set(rows) == {10.0, 12.5}
    assert rows[10.0].contract_symbol == "ABC_C10" and rows[10.0].volatility == 41.0
    assert rows[12.5].volatility == 29.0
    assert rows[10.0].underlying_volatility == 29.0 and rows[12.5].underlying_volatility == 29.0
    assert json.loads(rows[10.0].deliverables) == [{"a": 1}] and rows[12.5].deliverables is None
    assert rows[10.0].side == "call" and rows[10.0].expiration_date == dt.date(2024, 2, 16)
    assert rows[10.0].interest_rate == 4.5 and rows[10.0].underlying_symbol == "ABC"


def test_triage_retry_then_drop(spark):
    t = dt.datetime(2024, 1, 19, 22, tzinfo=UTC)
    df = _responses(spark, [
        (1, "r", "quote", "abc", None, 1, 200, t, "{}"),
        (2, "r", "quote", "abc", None, 2, 200, t, "{}"),
        (3, "r", "quote", "abc", None, 3, 200, t, '{"error":"daily restriction reached"}'),
        (4, "r", "quote", "abc", None, 1, 404, t, '{"ABC":{}}'),
        (5, "r", "quote", "abc", None, 1, 200, t, '{"ABC":{"bid":1}}'),
        (6, "r", "quote", "abc", None, 1, 200, t, '{"XYZ":{"bid":1}}'),
        (7, "r", "bars", "abc", "daily", 1, None, t, '{"candles":[],"empty":false}'),
        (8, "r", "bars", "abc", "daily", 1, 500, t, '{"candles":[],"empty":false}'),
        (9, "r", "bars", "abc", "daily", 1, 200, t, '{"candles":[]}'),
        (10, "r", "options", "abc", None, 1, 200, t, '{"status":"FAILED","x":1}'),
        (11, "r", "options", "abc", None, 2, 200, t, '{"symbol":"ABC"}'),
        (12, "r", "movers", "$DJI", None, 1, 200, t, "[]"),
        (13, "r", "fundamentals", "abc", None, 1, 200, t, '{"ABC":{"fundamental":'),
        (13, "r", "fundamentals", "abc", None, 1, 200, t, '{"ABC":{"fundamental":'),
    ])
    got = {r.response_id: (r.outcome, r.reason) for r in R.response_triage(df).collect()}
    assert got == {
        1: ("retry", "empty_or_unparsable"), 2: ("drop", "empty_or_unparsable"), 3: ("retry", "throttled"),
        4: ("drop", "http_status"), 5: ("accept", "ok"), 6: ("drop", "missing_symbol"),
        7: ("drop", "transport"), 8: ("accept", "ok"), 9: ("drop", "bars_unusable"),
        10: ("retry", "options_status"), 11: ("drop", "options_status"), 12: ("retry", "empty_or_unparsable"),
        13: ("retry", "empty_or_unparsable"),
    }


def test_session_cutoffs(spark):
    hours = spark.createDataFrame([("QUOTE", "07:00:00", "20:00:00")], "service_name string, start_time string, "
                                                                       "end_time string")
    ny = dt.timezone(dt.timedelta(hours=-5))
    edt = dt.timezone(dt.timedelta(hours=-4))
    reqs = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 19, 19, 59, 59, tzinfo=ny)),
        (2, dt.datetime(2024, 1, 19, 20, 0, 0, tzinfo=ny)),
        (3, dt.datetime(2024, 3, 10, 12, 0, 0, tzinfo=edt)),
        (4, dt.datetime(2024, 3, 10, 21, 0, 0, tzinfo=edt)),
    ], "response_id long, fetched_at timestamp")
    got = {r.response_id: r.cutoff_ms for r in S.session_cutoff(reqs, hours).collect()}
    assert got == {1: 1705626000000, 2: 1705712400000, 3: 1710032400000, 4: 1710115200000}


def test_weekly_cutoff_and_prior_label(spark):
    hours = spark.createDataFrame([("QUOTE", "07:00:00", "20:00:00")], "service_name string, start_time string, "
                                                                       "end_time string")
    est = dt.timezone(dt.timedelta(hours=-5))
    days = [dt.datetime(2024, 1, d, 12, tzinfo=est) for d in range(22, 29)]
    reqs = spark.createDataFrame(list(enumerate(days)), "response_id long, fetched_at timestamp")
    got = {r.response_id: r.cutoff_ms for r in S.weekly_cutoff(reqs, hours).collect()}
    close_15 = int(dt.datetime(2024, 1, 15, 20, tzinfo=est).timestamp() * 1000)
    close_26 = int(dt.datetime(2024, 1, 26, 20, tzinfo=est).timestamp() * 1000)
    assert got == {i: (close_26 if d.day == 26 else close_15) for i, d in enumerate(days)}
    labels = spark.createDataFrame([(1, dt.datetime(2024, 1, 22, 9, tzinfo=est)),
                                    (2, dt.datetime(2024, 1, 22, 17, tzinfo=est))],
                                   "response_id long, fetched_at timestamp")
    assert {r.label for r in S.prior_close_label(labels).collect()} == {"20240121 1600"}


def test_incremental_cut_at_mark(spark):
    candles = spark.createDataFrame([("A", "daily", t) for t in (1000, 2000, 3000)] + [("B", "daily", 1000)],
                                    "symbol string, frequency string, datetime long")
    marks = spark.createDataFrame([("A", "daily", 2000)], "symbol string, frequency string, mark_ms long")
    got = sorted((r.symbol, r.datetime) for r in B.incremental_candles(candles, marks).collect())
    assert got == [("A", 3000), ("B", 1000)]


def test_carried_marks_across_runs(spark):
    t0 = dt.datetime(2024, 1, 16, tzinfo=UTC)
    rows = []
    # run r1: bars 1, 2; run r2 (later): bars 2, 5 and a new symbol's bar 0; a repeated bar inside r2.
    for run, start, sym, times in (("r1", t0, "A", [1, 2]), ("r2", t0 + dt.timedelta(days=1), "A", [2, 5, 5]),
                                   ("r2", t0 + dt.timedelta(days=1), "N", [0])):
        for pos, t in enumerate(times):
            rows.append((run, start, start, pos, 10 + pos, sym, "minute", t, 1.0, 1.0, 1.0, float(pos), 1))
    schema = ("run_id string, run_start timestamp, fetched_at timestamp, position int, response_id long, "
              "symbol string, frequency string, datetime long, open double, high double, low double, close double, "
              "volume long")
    candles = spark.createDataFrame(rows, schema)
    marks = spark.createDataFrame([], "symbol string, frequency string, mark_ms long")
    got = sorted((r.symbol, r.datetime, r.run_id, r.close) for r in B.carried_mark_cut(candles, marks).collect())
    assert got == [("A", 1, "r1", 0.0), ("A", 2, "r1", 1.0), ("A", 5, "r2", 2.0), ("N", 0, "r2", 0.0)]


def test_bars_of_one_busy_symbol_are_cut_by_many_tasks(spark):
    start = dt.datetime(2024, 1, 16, tzinfo=UTC)
    candles = spark.range(2000).select(
        F.lit("r1").alias("run_id"), F.lit(start).alias("run_start"), F.lit(start).alias("fetched_at"), F.lit(0).alias("position"),
        F.col("id").alias("response_id"), F.lit("A").alias("symbol"), F.lit("minute").alias("frequency"),
        F.col("id").alias("datetime"), F.lit(1.0).alias("close"))
    marks = spark.createDataFrame([("A", "minute", 999)], "symbol string, frequency string, mark_ms long")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        tasks = B.carried_mark_cut(candles, marks).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == 1000
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 500


def test_latest_earnings_null_time_wins(spark):
    ranked = spark.createDataFrame([("A", "A", "A", 3), ("B", "B", "B", 1), ("C", "C", "C", 0)],
                                   "symbol_primary string, symbol string, symbol_alt string, freq int")
    events = spark.createDataFrame([("A", "Earnings", dt.datetime(2024, 1, 25)), ("A", "Earnings", None),
                                    ("B", "Earnings", dt.datetime(2024, 1, 25)), ("B", "Dividend", None),
                                    ("C", "earnings", dt.datetime(2024, 1, 25))],
                                   "symbol string, event string, time timestamp_ntz")
    got = {r.symbol_primary: r.event_time for r in E.latest_earnings(ranked, events).collect()}
    assert got == {"A": None, "B": dt.datetime(2024, 1, 25), "C": None}


def test_earnings_due_filter_after_join(spark):
    as_of = dt.datetime(2024, 1, 19, 22, 0)
    ranked = spark.createDataFrame([(s, s, s, 1) for s in ("NONE", "OLD", "TWO", "AHEAD3", "AHEAD4")],
                                   "symbol_primary string, symbol string, symbol_alt string, freq int")
    events = spark.createDataFrame([
        ("OLD", "Earnings", dt.datetime(2023, 11, 1)),
        ("TWO", "Earnings", dt.datetime(2024, 1, 10)), ("TWO", "Earnings", dt.datetime(2024, 1, 19, 8)),
        ("AHEAD3", "Earnings", dt.datetime(2024, 1, 22, 22, 0)),
        ("AHEAD4", "Earnings", dt.datetime(2024, 1, 22, 22, 1)),
    ], "symbol string, event string, time timestamp_ntz")
    last = spark.createDataFrame([(dt.datetime(2024, 1, 5),)], "last_load timestamp_ntz")
    got = sorted((r.symbol_primary, r.event_time) for r in E.earnings_due(ranked, events, last, as_of).collect())
    assert got == [("AHEAD3", dt.datetime(2024, 1, 22, 22, 0)), ("NONE", None),
                   ("TWO", dt.datetime(2024, 1, 10)), ("TWO", dt.datetime(2024, 1, 19, 8))]


def test_upsert_keeps_added_and_overwrites_nulls(spark):
    schema = "symbol string, security_name string, added timestamp, updated timestamp"
    old = dt.datetime(2024, 1, 18, 11, tzinfo=UTC)
    existing = spark.createDataFrame([("A", "Alpha", old, old), ("B", "Beta", old, old)], schema)
    incoming = spark.createDataFrame([("A", None), ("C", "Gamma")], "symbol string, security_name string")
    stamp = dt.datetime(2024, 1, 19, 11, tzinfo=UTC)
    out = {r.symbol: r for r in L.upsert_by_key(existing, incoming, "symbol", F.lit(stamp)).collect()}
    assert out["A"].security_name is None and out["A"].added == out["B"].added
    assert out["A"].updated != out["A"].added
    assert out["B"].security_name == "Beta" and out["B"].updated == out["B"].added
    assert out["C"].security_name == "Gamma" and out["C"].added == out["C"].updated


def test_positions_match_a_global_sort(spark):
    rows = [(f"S{i:03d}", i % 4) for i in range(200)] + [("S000", 0)]
    df = spark.createDataFrame(rows, "symbol_primary string, freq int").repartition(7)
    got = global_positions(df, [F.col("freq").desc(), F.col("symbol_primary").asc()]).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    assert [(r.symbol_primary, r.freq) for r in sorted(got, key=lambda r: r.position)] == ordered
    seq = group_positions(df, ["freq"], [F.col("symbol_primary").asc()]).collect()
    for freq in range(4):
        names = sorted(r.symbol_primary for r in seq if r.freq == freq)
        assert sorted(r.seq for r in seq if r.freq == freq) == list(range(1, len(names) + 1))


def test_conform_rules_first_failure(spark):
    header = ["Symbol", "Security Name", "Market Category", "Test Issue", "Financial Status", "Round Lot Size",
              "ETF", "NextShares"]
    recs = [
        (1, ["ABC", "Alpha", "Q", "N", "N", "100", "N", "N"]),
        (2, ["ABC", "Alpha", "Q"]),
        (3, ["ABCDEFGHIJKLMNO", "Alpha", "QQ", "N", "N", "x", "N", "N"]),
        (4, ["ABC", "A" * 256, "Q", "N", "N", "100", "N", "N"]),
        (5, ["NA", "", "", "", "", "", "", ""]),
        (6, ["ABC", "Alpha", "Q", "N", "N", "lots", "N", "N"]),
    ]
    df = spark.createDataFrame([("f", n, "nasdaqlisted", f, header, len(f) == len(header)) for n, f in recs],
                               "file_name string, line_no int, directory string, fields array<string>, "
                               "header array<string>, arity_ok boolean")
    got = {r.line_no: (r.key, r.reason) for r in L.conform_schema(df).collect()}
    assert got == {1: ("ABC", None), 2: (None, "arity"), 3: ("ABCDEFGHIJKLMNO", "width:Symbol"),
                   4: ("ABC", "width:Security Name"), 5: ("NA", None), 6: ("ABC", "type:Round Lot Size")}


def test_movers_text_cleaning(spark):
    t = dt.datetime(2024, 1, 19, 22, tzinfo=UTC)
    body = json.dumps([{"symbol": "A", "description": "Sundown Group", "direction": "up"},
                       {"symbol": " ", "description": "Null", "direction": "Up"},
                       {"symbol": "NULL", "description": "  ", "direction": "down"},
                       {"symbol": "", "description": "null", "direction": ""}])
    df = _responses(spark, [(1, "r", "movers", "$DJI", None, 1, 200, t, body)])
    rows = FL.text_normalize(FL.null_sentinels(FL.movers_flatten(df))).orderBy("position").collect()
    assert [(r.symbol, r.description, r.direction) for r in rows] == [
        ("A", "Sundown Group", "UP"), (None, None, "Up"), (None, "  ", "DOWN"), (None, "null", None)]


def test_option_field_merge_overrides_and_fallbacks(spark):
    # A made-up chain: the first contract overrides symbol and volatility and nests a list; the put side's
    # only contract is not an object; an empty contract list gives nothing; a repeated strike keeps the first.
    body = json.dumps({
        "symbol": "ABC", "status": "SUCCESS", "strategy": "SINGLE", "interval": 0.0, "isDelayed": True,
        "isIndex": False, "interestRate": 5.0, "underlyingPrice": 10.5, "volatility": 29.0,
        "daysToExpiration": 0.0, "numberOfContracts": 3,
        "callExpDateMap": {"2024-01-26:7": {
            "10.0": [{"symbol": "ABC_C10", "volatility": 31.5, "bid": None, "deliverables": [{"q": 1}]},
                     {"symbol": "ABC_C10_SECOND"}],
            "11.0": []}},
        "putExpDateMap": {"2024-01-26:7": {"10.0": ["not an object"]}},
    })
    t = dt.datetime(2024, 1, 19, 17, 35, tzinfo=UTC)
    df = _responses(spark, [(1, "r", "options", "ABC", None, 1, 200, t, body)])
    rows = FL.option_field_merge(df).collect()
    call = {r.field: (r.value, r.origin) for r in rows if r.side == "call"}
    put = {r.field: (r.value, r.origin) for r in rows if r.side == "put"}
    assert {r.strike for r in rows} == {10.0}
    assert call["symbol"] == ("ABC_C10", "contract")
    assert call["underlyingsymbol"] == ("ABC", "header")
    assert call["volatility"] == ("31.5", "contract")
    assert call["underlyingVolatility"] == ("29.0", "header")
    assert call["bid"] == (None, "contract")
    assert json.loads(call["deliverables"][0]) == [{"q": 1}]
    assert call["expDate"] == ("2024-01-26", "strike")
    assert call["strikePrice"] == ("10.0", "strike")
    assert call["type"] == ("call", "strike")
    assert call["status"] == ("SUCCESS", "header")
    assert len(call) == 13 + 3 + 2
    assert put["symbol"] == ("ABC", "header") and put["type"] == ("put", "strike") and len(put) == 16


def test_audit_stamp_keeps_supplied_added(spark):
    stamp = F.lit(dt.datetime(2024, 1, 22, 11, tzinfo=UTC))
    fresh = L.audit_stamp(spark.createDataFrame([Row(key="A"), Row(key="B")]), stamp).collect()
    assert {r.added for r in fresh} == {r.updated for r in fresh} == {dt.datetime(2024, 1, 22, 11)}
    old = dt.datetime(2023, 5, 1, 10)
    kept = L.audit_stamp(spark.createDataFrame([("A", old), ("B", None)], "key string, added timestamp"), stamp)
    got = {r.key: (r.added, r.updated) for r in kept.collect()}
    assert got == {"A": (old, dt.datetime(2024, 1, 22, 11)), "B": (dt.datetime(2024, 1, 22, 11),) * 2}


def test_asset_type_classify(spark):
    master = spark.createDataFrame([Row(symbol="ABC"), Row(symbol="/ESH24")])
    lists = spark.createDataFrame([("Dji", "ABC "), ("Sp500", "/NQH24"), ("Russell", None)],
                                  "list_name string, symbol string")
    movers = spark.createDataFrame([Row(symbol="XYZ")])
    got = sorted((r.source, r.symbol or "", r.asset_type)
                 for r in M.asset_type_classify(master, lists, movers).collect())
    assert got == [("Dji", "ABC ", "EQUITY"), ("Movers", "XYZ", "EQUITY"), ("Russell", "", "EQUITY"),
                   ("Sp500", "/NQH24", "FUTURE"), ("Universe", "/ESH24", "FUTURE"), ("Universe", "ABC", "EQUITY")]


def test_table_scan_keeps_catalog_order(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double").write.parquet(f"{path}/t.parquet")
    assert table_scan(spark, path, "t").columns == ["x", "y", "z"]
    assert table_scan(spark, path, "t", ["z", "x"]).columns == ["x", "z"]
