"""The bar table over several loads: each bar once, whichever runs and feeds delivered it."""

import datetime as dt
import json
from zoneinfo import ZoneInfo

from marketlake.plans.feed import run_feed_load
from marketlake.plans.loads import run_price_history_load, unloaded_responses
from marketlake.plans.sinks import read_facts

RESPONSES = ("response_id bigint, run_id string, dataset string, symbol string, frequency string, "
             "attempt int, http_status int, fetched_at timestamp, body string")
BARS = ("symbol string, frequency string, datetime bigint, open double, high double, low double, "
        "close double, volume bigint, load_id string, loaded_at timestamp")
NEW_YORK = ZoneInfo("America/New_York")


def _ms(day):
    return int(dt.datetime(2024, 1, day, tzinfo=NEW_YORK).timestamp() * 1000)


def _response(number, day, symbol, bar_days, close=1.0):
    """A made-up daily-bar response of the run of ``day``, with one bar for each of ``bar_days``."""
    candles = [{"open": 1.0, "high": 2.0, "low": 0.5, "close": close, "volume": 10, "datetime": _ms(d)}
               for d in bar_days]
    return (number, f"pricehist-{day}", "bars", symbol, "daily", 1, 200, dt.datetime(2024, 1, day, 1, tzinfo=NEW_YORK),
            json.dumps({"candles": candles, "symbol": symbol, "empty": False}))


class Table:
    def __init__(self, spark, warehouse):
        self.spark, self.warehouse = spark, warehouse
        self.calendar = spark.createDataFrame([(dt.date(2024, 1, 1),)], "closed_date date")
        self.stored = spark.createDataFrame(
            [("AAA", "daily", _ms(8), 1.0, 1.0, 1.0, 1.0, 1, "old", dt.datetime(2024, 1, 9))], BARS)
        self.ranges = spark.createDataFrame([], "symbol_primary string")

    def load(self, rows):
        responses = self.spark.createDataFrame(rows, RESPONSES)
        run_price_history_load(responses, self.calendar, self.stored, self.ranges, self.warehouse, "v")

    def held(self):
        rows = read_facts(self.spark, self.warehouse, "bars").collect()
        return sorted((r.symbol, (r.datetime - _ms(1)) // 86_400_000 + 1, r.load_id) for r in rows)


def test_later_run_adds_only_later_bars_and_reruns_change_nothing(spark, scratch):
    table = Table(spark, scratch)
    first = [_response(1, 10, "AAA", [8, 9]), _response(2, 10, "BBB", [8, 9])]
    second = [_response(3, 11, "AAA", [8, 9, 10])]
    table.load(first)
    table.load(second)
    want = [("AAA", 9, "pricehist-10"), ("AAA", 10, "pricehist-11"), ("BBB", 8, "pricehist-10"),
            ("BBB", 9, "pricehist-10")]
    assert table.held() == want
    table.load(second)
    table.load(first)
    assert table.held() == want
    # The older run again, without one of its symbols: those rows go, all others stay.
    table.load(first[:1])
    assert table.held() == want[:2]
    # The older run now also brings a bar that the later run holds: it stays where it is.
    table.load([_response(1, 10, "AAA", [9, 10])])
    assert table.held() == want[:2]


def test_feed_and_prices_share_the_table(spark, scratch):
    table = Table(spark, scratch)
    table.load([_response(1, 10, "BRK/B", [8, 9])])

    def row(number, symbol, day, close="2.5", arrived=9):
        fields = [symbol, f"2024-01-{day:02d}", "16:00:00", "1", "3", "NULL", close, "7"]
        return number, "daily", dt.datetime(2024, 1, arrived), fields

    # Made-up feed rows: an already loaded bar, a new one twice, and one with an invalid price.
    feed = spark.createDataFrame([row(1, "BRK.B", 9), row(2, "BRK.B", 10), row(3, "BRK.B", 10, "2.6"),
                                  row(4, "BRK.B", 11, "2,7")],
                                 "row_id bigint, feed string, received_at timestamp_ntz, fields array<string>")
    got = run_feed_load(feed, table.stored, scratch, "feed-a").collect()
    assert [(r.symbol, r.datetime, r.low, r.close, r.row_id) for r in got] == [("BRK/B", _ms(10), None, 2.6, 3)]
    want = [("BRK/B", 8, "pricehist-10"), ("BRK/B", 9, "pricehist-10"), ("BRK/B", 10, "feed-a")]
    assert table.held() == want
    run_feed_load(feed, table.stored, scratch, "feed-a")
    run_feed_load(feed, table.stored, scratch, "feed-b")
    assert table.held() == want
    assert [r.reason for r in spark.read.parquet(f"{scratch}/feed_rejects").where("version = 'feed-a'").collect()] == [
        "close"]


def test_only_new_runs_are_read_up_to_the_instant(spark, scratch):
    table = Table(spark, scratch)
    first, second, third = (_response(n, d, "AAA", [d - 1]) for n, d in ((1, 10), (2, 11), (3, 12)))
    landed = spark.createDataFrame([first, second, third], RESPONSES)

    def waiting(day):
        rows = unloaded_responses(landed, table.calendar, scratch, dt.datetime(2024, 1, day, 12))
        return sorted(r.response_id for r in rows.collect())

    assert waiting(10) == [1]
    table.load([first])
    assert waiting(10) == []
    assert waiting(11) == [2]
    table.load([second])
    assert waiting(12) == [3]
