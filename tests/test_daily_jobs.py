"""Daily loads, request lists, listing changes and the research snapshot, on small rows made up for the tests."""

import datetime as dt

from marketlake import jobs
from marketlake.operators.listing_changes import listing_changes
from marketlake.plans.listings import ListingLoad
from marketlake.plans.loads import run_daily_fact_loads
from marketlake.plans.sinks import read_facts
from marketlake.research.coverage import bar_coverage, missing_session_ranges
from marketlake.research.equity import equity_snapshot
from tests.test_bar_table import RESPONSES, Table, _response

HEADER = "Symbol|Security Name|Market Category|Test Issue|Financial Status|Round Lot Size|ETF|NextShares"


def test_listing_changes_follow_each_symbol(spark):
    def listing(symbol, name="Name", lot="100", test="N"):
        return f"{symbol}|{name}|Q|{test}|N|{lot}|N|N"

    days = {18: [listing("A"), listing("B"), listing("C"), listing("T", test="Y")],
            19: [listing("A", lot="100.0"), listing("C", "New", "10")],
            22: [listing("A"), listing("B"), listing("A", "Later repeat"), listing("C", "New", "10")]}
    lines = [(f"symdir/2024-01-{day}/nasdaqlisted_001.txt", n + 1, line, dt.datetime(2024, 1, day))
             for day, rows in days.items() for n, line in enumerate([HEADER, *rows, "File Creation Time: 0118202421:31|||||||"])]
    load = ListingLoad.from_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string, landed_at timestamp"))
    found = {(r.landing_date.day, r.symbol): (r.change, r.changed_columns) for r in listing_changes(load.kept, load.landing_days).collect()}
    assert found == {(18, "A"): ("listed", []), (18, "B"): ("listed", []), (18, "C"): ("listed", []), (19, "B"): ("delisted", []),
                     (19, "C"): ("changed", ["security_name", "round_lot_size"]), (22, "B"): ("returned", [])}


def test_daily_loads_take_each_run_once(spark, scratch):
    table = Table(spark, scratch)
    first = [_response(1, 10, "AAA", [8, 9]), _response(2, 10, "BBB", [9])]
    second = [_response(3, 11, "AAA", [9, 10])]
    closed = [_response(4, 1, "AAA", [11])]

    def load(rows, version):
        run_daily_fact_loads(spark.createDataFrame(rows, RESPONSES), table.calendar, table.stored, scratch, version)
        return {(r.version, r.load_date.day): (r.runs, r.accepted, r.rows_before, r.rows_added, r.rows_after)
                for r in spark.read.parquet(f"{scratch}/load_history").collect()}

    assert load([*first, *closed], "a") == {("a", 10): (1, 2, 1, 2, 3)}
    want = {("a", 10): (1, 2, 1, 2, 3), ("b", 11): (1, 1, 3, 1, 4)}
    assert load([*first, *second], "b") == want
    assert load([*first, *second], "c") == want
    assert table.held() == [("AAA", 9, "pricehist-10"), ("AAA", 10, "pricehist-11"), ("BBB", 9, "pricehist-10")]
    assert read_facts(spark, scratch, "quotes") is None


def test_full_market_requests_cover_every_symbol(spark, sf0001):
    rows = jobs.full_market_requests(spark, sf0001).collect()
    ranked = {r.symbol_primary: r for r in jobs.Landed(spark, sf0001).ranked().collect()}
    requested = {}
    for r in rows:
        requested.setdefault(r.symbol_primary, []).append((r.dataset, r.frequency))
        assert r.dataset == "fundamentals" or r.priority == ranked[r.symbol_primary].position
        assert (r.end_ms is not None) == (r.dataset == "bars") == ((r.start_ms is None) != (r.period is None))
    every = {("quote", None), ("fundamentals", None), ("bars", "minute"), ("bars", "daily")}
    assert {s: set(d) for s, d in requested.items()} == {
        s: every | ({("options", None)} if r.optionable else set()) for s, r in ranked.items()}
    due = sorted((r for r in rows if r.dataset == "fundamentals"), key=lambda r: (
        r.event_time is None, r.event_time or dt.datetime.max, -ranked[r.symbol_primary].freq, r.symbol_primary))
    assert [r.priority for r in due] == list(range(1, len(ranked) + 1)) and len(rows) == sum(map(len, requested.values()))


def test_gaps_are_grouped_by_session(spark):
    held = [dt.date(2024, 1, d) for d in (10, 12, 18, 20)]
    bars = spark.createDataFrame([("A", "daily", d, 1 + (d.day == 12)) for d in held], "symbol string, frequency string, bar_date date, copies long")
    found = bar_coverage(bars, spark.createDataFrame([(dt.date(2024, 1, 15),)], "closed_date date"))
    row = found.first()
    assert (row.bars, row.repeated, row.sessions, [d.day for d in row.missing]) == (4, 1, 7, [11, 16, 17, 19])
    ranges = sorted((r.from_date.day, r.to_date.day) for r in missing_session_ranges(found).collect())
    assert ranges == [(11, 11), (16, 17), (19, 19)]


def test_snapshot_takes_whole_latest_rows(spark):
    at = dt.datetime(2024, 1, 22, 12)
    universe = spark.createDataFrame([("aB", 3, "Energy"), ("Z", 0, None)], "symbol_primary string, freq int, sector string")
    quotes = spark.createDataFrame([(1, "AB", 1.0, 2.0, 1.5, at), (2, "AB", None, 2.5, 1.7, at), (3, "AB", 9.0, 9.0, 9.0, at - dt.timedelta(1))],
                                   "response_id long, symbol string, bid double, ask double, last double, fetched_at timestamp")
    fundamentals = spark.createDataFrame([(1, "AB", 1.0, None, 3.0, at)], "response_id long, symbol string, eps double, pe_ratio double, market_cap double, fetched_at timestamp")
    bars = spark.createDataFrame([("aB", 1, dt.date(2024, 1, 2), 5.0), ("aB", 2, dt.date(2024, 1, 3), None), ("AB", 3, dt.date(2024, 1, 4), 7.0)],
                                 "symbol string, datetime long, bar_date date, close double")
    events = spark.createDataFrame([("aB", "Earnings", dt.datetime(2024, 1, 22)), ("aB", "Earnings", dt.datetime(2024, 2, 1)), ("aB", "earnings", dt.datetime(2024, 1, 30))],
                                   "symbol string, event string, time timestamp_ntz")
    rows = {r.symbol_primary: r for r in equity_snapshot(universe, quotes, fundamentals, bars, events, dt.datetime(2024, 1, 23)).collect()}
    found = rows["aB"]
    assert (found.bid, found["last"], found.eps, found.close, found.close_date, found.next_earnings) == (
        None, 1.7, 1.0, None, dt.date(2024, 1, 3), dt.datetime(2024, 2, 1))
    assert rows["Z"][1:] == (0, *[None] * 11)
