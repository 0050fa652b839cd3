"""Research jobs: rules on small rows made up for the tests, and all rows against DuckDB statements."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from marketlake.jobs import Landed
from marketlake.operators.history import membership_history
from marketlake.plans import loads
from marketlake.research import (
    asof, coverage, cube, earnings_windows, indicators, overlap, performance, rollup, settled, sketches, volatility,
)
from marketlake.streaming import event_sessions as sessions
from tests.conftest import data_root
from tests.oracle import assert_same_rows

BARS = "symbol string, frequency string, datetime long, bar_date date, open double, high double, low double, close double, volume long"
DAY = 86_400_000
YEAR = 365 * DAY


def bar(symbol, at, close, volume=1, frequency="minute", high=None, low=None, open_=None, date=None):
    return symbol, frequency, at, date, close if open_ is None else open_, high, low, close, volume


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """The odd tables, their settled bars, and where these are written."""
    tables_dir = os.path.join(data_root(), "odd")
    landed = Landed(spark, tables_dir)
    stored = landed.tables.stored_bars
    folder = str(tmp_path_factory.mktemp("settled") / "bars")
    settled.settled_bars(stored, settled.landed_bars(landed.responses, stored, landed.calendar)).write.parquet(folder)
    return landed, spark.read.parquet(folder), {"settled": f"{folder}/*.parquet"}


def test_the_best_whole_row_settles_a_bar(spark):
    at = dt.datetime(2024, 1, 2)
    rows = [("A", "daily", 0, 1.0, 2.0, 0.5, 1.0, 5, "x", at), ("A", "daily", 0, 1.0, 9.0, 0.5, None, 5, "x", at),
            ("A", "daily", 0, 7.0, 7.0, 7.0, 7.0, 7, "x", at - dt.timedelta(1)), ("A", "daily", 0, 1.0, 2.0, 0.5, 1.0, None, "x", at),
            ("a", "daily", 0, None, None, None, None, None, "x", at)]
    stored = spark.createDataFrame(rows, "symbol string, frequency string, datetime long, open double, high double, low double, "
                                         "close double, volume long, load_id string, loaded_at timestamp")
    found = {r.symbol: r for r in settled.settled_bars(stored, stored.limit(0)).collect()}
    assert (found["A"].close, found["A"].volume, found["A"].high, found["A"].copies) == (1.0, 5, 2.0, 4)
    assert found["a"].close is None and found["a"].bar_date == dt.date(1969, 12, 31)


def test_asof_join_matches_a_plain_search(spark):
    rng = random.Random(3)
    right = {(k, t): i for i, (k, t) in enumerate((rng.choice("aaab"), rng.randrange(2000)) for _ in range(300))}
    left = [(i, rng.choice("aaabc"), rng.randrange(-50, 2500)) for i in range(400)] + [(400, None, 5), (401, "a", None)]
    joined = asof.asof_join(spark.createDataFrame(left, "id int, k string, t long"),
                            spark.createDataFrame([(k, t, v) for (k, t), v in right.items()], "k string, t long, v int"), "k", "t", ["v"], chunk=100)
    found = {r.id: r.latest and r.latest.v for r in joined.collect()}
    for i, key, at in left:
        before = [] if at is None else [t for k, t in right if k == key and t <= at]
        assert found[i] == (right[key, max(before)] if before else None)
    assert len(found) == len(left)


def test_a_bar_near_two_reports_is_listed_with_both(spark):
    day = dt.date(2024, 1, 10)
    events = spark.createDataFrame(
        [("A", "Earnings", dt.datetime(2024, 1, 10, 16)), ("A", "Earnings", dt.datetime(2024, 1, 14, 8)), ("A", "Earnings", None),
         ("A", "Earnings", dt.datetime(2024, 1, 10, 16)), ("A", "Dividend", dt.datetime(2024, 1, 10))], "symbol string, event string, time timestamp_ntz")
    bars = [bar("A", d * DAY, 10.0 + d, frequency="daily", date=day + dt.timedelta(d)) for d in (-8, -7, -1, 0, 7, 12)]
    rows = earnings_windows.earnings_bar_windows(events, spark.createDataFrame(bars, BARS)).collect()
    found = {(r.event_time.day, r.day_offset): (r.base_close, r.reaction) for r in rows}
    assert set(found) == {(10, -7), (10, -1), (10, 0), (10, 7), (14, -5), (14, -4), (14, 3)} and len(rows) == 7
    assert found[10, 7] == (9.0, 17 / 9 - 1) and found[14, 3] == (10.0, 0.7)


def test_clock_changes_repeat_an_hour_and_stretch_a_day(spark):
    hour = 3_600_000
    midnight = 1_730_606_400_000  # 2024-11-03 00:00 in New York, a day of 25 hours
    bars = [bar("A", midnight + h * hour, float(h), volume=None if h == 1 else h, high=float(h)) for h in (0, 1, 2, 24, 25)]
    rows = rollup.bar_rollup(spark.createDataFrame(bars, BARS)).collect()
    found = {(r.frequency, r.datetime): r for r in rows}
    first, second = found["daily", midnight], found["daily", midnight + 25 * hour]
    assert (first.open, first.close, first.high, first.low, first.volume, first.bars) == (0.0, 24.0, 24.0, None, 26, 4)
    assert second.bars == 1 and len([1 for f, _ in found if f == "hourly"]) == 5 and found["hourly", midnight + hour].volume is None


def test_indicators_of_a_long_series_match_plain_recursion(spark, monkeypatch):
    monkeypatch.setattr(indicators, "BLOCK_BARS", 700)
    rng = random.Random(1)
    at, series = 0, []
    for i in range(2500):
        at += rng.choice([60_000, 60_000, DAY // 2, 3 * DAY])
        price = 50 + rng.random()
        series.append((at, price, None if i % 9 == 0 else price + rng.random(), price - rng.random()))
    bars = spark.createDataFrame([bar("A", t, c, high=h, low=lo) for t, c, h, lo in series] + [bar("B", 5, 1.0), bar("B", 6, 0.0)], BARS)
    found = {(r.symbol, r.datetime): r for r in indicators.moving_indicators(bars).collect()}
    assert len(found) == 2501 and found["B", 5][3:] == (None, None, 1.0, None, None)
    ema = series[0][1]
    for i, (t, close, _, _) in enumerate(series):
        ema = close if i == 0 else ema + (close - ema) * 2 / 21
        row = found["A", t]
        assert math.isclose(row.ema_20, ema, rel_tol=1e-12)
        assert (row.change is None) == (i == 0) and (row.sma_20 is None) == (i < 19)
        if i % 50 == 0:
            year = [s for s in series[: i + 1] if s[0] >= t - YEAR]
            assert row.high_year == max((s[2] for s in year if s[2] is not None), default=None)
            assert row.low_year == min(s[3] for s in year)
            assert i < 19 or math.isclose(row.sma_20, sum(s[1] for s in series[i - 19 : i + 1]) / 20)


def test_merged_sketches_stay_within_their_error(spark):
    day = dt.date(2024, 1, 30)
    rows = spark.range(60_000).select(
        F.concat(F.lit("S"), F.col("id") % 5_000).alias("symbol"), F.date_add(F.lit(day), (F.col("id") % 4).cast("int")).alias("bar_date"),
        F.when(F.col("id") % 10 != 0, F.pmod(F.xxhash64("id"), F.lit(10_000)) / 7).alias("close"), F.pmod(F.xxhash64("id"), F.lit(9_973)).alias("volume"))
    answers = {(r.span, r.first_date): r for r in sketches.activity_summaries(sketches.daily_sketches(rows)).collect()}
    assert sorted(span for span, _ in answers) == ["all", "day", "day", "day", "day", "month", "month"]
    total = answers["all", day]
    assert total.bars == 60_000 and abs(total.symbols - 5_000) <= 250 and total.last_date == dt.date(2024, 2, 2)
    exact = rows.agg(F.avg((F.col("close") < total.close_median).cast("int")), F.avg((F.col("volume") < total.volume_p95).cast("int"))).first()
    assert abs(exact[0] - 0.5) < 0.02 and abs(exact[1] - 0.95) < 0.02
    empty = sketches.activity_summaries(sketches.daily_sketches(rows.limit(3).withColumns({"close": F.lit(None).cast("double"), "volume": F.lit(None).cast("long")})))
    assert {(r.close_median, r.volume_p95) for r in empty.collect()} == {(None, None)}


def test_volatility_gives_back_the_price(spark):
    def price(side, s, k, t, r, v):
        n = lambda x: 0.5 * math.erfc(-x / math.sqrt(2))
        a = (math.log(s / k) + (r + v * v / 2) * t) / (v * math.sqrt(t))
        b, d = a - v * math.sqrt(t), math.exp(-r * t)
        return s * n(a) - k * d * n(b) if side == "call" else k * d * n(-b) - s * n(-a)

    cases = [(side, s, k, days, rate, v) for side in ("call", "put") for s, k in ((100.0, 100.0), (100.0, 60.0), (20.0, 31.0))
             for days in (3, 400) for rate in (0.0, 5.0) for v in (0.08, 0.6, 3.0)]
    mids = [price(side, s, k, days / 365, rate / 100, v) for side, s, k, days, rate, v in cases]
    rows = [(i, c[0], m - 0.001, m + 0.001, *c[1:5]) for i, (c, m) in enumerate(zip(cases, mids))]
    rows += [(-1, "call", 1.0, None, 100.0, 100.0, 5, 0.0), (-2, "call", 1.0, 1.0, 100.0, 0.0, 5, 0.0), (-3, "put", 99.99995, 99.99995, 5.0, 100.0, 5, 0.0),
             (-4, "call", 1.0, 1.0, 100.0, 100.0, 0, 0.0), (-5, "call", 1.0, 1.0, 100.0, 100.0, 5, None)]
    options = spark.createDataFrame(rows, "id int, side string, bid double, ask double, underlying_price double, strike double, "
                                          "days_to_expiration int, interest_rate double")
    solved = 0
    for r in volatility.implied_volatility(options).collect():
        if r.id < 0:
            assert r.implied_volatility is None
            continue
        side, s, k, days, rate, v = cases[r.id]
        low = max(0.0, (s - k * math.exp(-rate / 100 * days / 365)) * (1 if side == "call" else -1))
        if mids[r.id] - low > 0.001:
            assert math.isclose(r.implied_volatility, 100 * v, rel_tol=1e-6)
            solved += 1
        elif mids[r.id] - low < 0.0001:
            assert r.implied_volatility is None
    assert solved > 40


def test_sessions_do_not_depend_on_arrival(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    hours = {1: [0, 6, 12.001, 30], 2: [1, 2, 20]}
    events = [(i, start + dt.timedelta(hours=h), user, None if h == 6 else 1.0) for i, (user, h) in enumerate((u, h) for u in hours for h in hours[u])]
    events += [events[0], (90, None, 1, 1.0), (91, start, None, 1.0)]
    # The event at 6 hours joins two sessions and lands last.
    order = [e for e in events if e[0] != 1] + [e for e in events if e[0] == 1]
    landing = f"{scratch}/events"
    for part in range(0, len(order), 3):
        spark.createDataFrame(order[part : part + 3], "event_id long, ts timestamp_ntz, user_id long, value double").coalesce(1).write.mode("append").parquet(landing)
        # A restart for each landed file, and one with nothing new.
        for _ in range(2):
            sessions.run_event_intake(spark, landing, f"{scratch}/w", f"{scratch}/c", max_files_per_trigger=1)
    found = sorted((r.user_id, r.session_start.hour, r.session_end.hour, r.events, r.value_sum) for r in sessions.streamed_sessions(spark, f"{scratch}/w").collect())
    assert found == [(1, 0, 6, 2, 1.0), (1, 6, 6, 1, 1.0), (1, 12, 12, 1, 1.0), (2, 1, 2, 2, 2.0), (2, 20, 20, 1, 1.0)]
    late = sessions.arrivals(spark, f"{scratch}/w").agg(F.sum("late")).first()[0]
    assert late >= 1 and sum(row[3] for row in found) == 7


def _changes(odd):
    return performance.daily_changes(odd[1].where("frequency = 'daily'"))


def _history(odd):
    return membership_history(odd[0].tables.membership_snapshots)


CASES = {
    "quotes beside bars": (lambda o: asof.quote_asof_bars(loads.quote_rows(o[0].responses, o[0].calendar), o[1].where("frequency = 'minute'")), asof.QUOTE_ASOF_BARS_SQL),
    "earnings windows": (lambda o: earnings_windows.earnings_bar_windows(o[0].tables.event_calendar, o[1].where("frequency = 'daily'")), earnings_windows.EARNINGS_BAR_WINDOWS_SQL),
    "rollup": (lambda o: rollup.bar_rollup(o[1].where("frequency = 'minute'")), rollup.BAR_ROLLUP_SQL),
    "indicators": (lambda o: indicators.moving_indicators(o[1]), indicators.MOVING_INDICATORS_SQL),
    "list performance": (lambda o: performance.list_performance(_changes(o), _history(o)), performance.LIST_PERFORMANCE_SQL),
    "top movers": (lambda o: performance.top_movers(_changes(o), _history(o)), performance.TOP_MOVERS_SQL),
    "list overlap": (lambda o: overlap.list_overlap(_history(o)), overlap.LIST_OVERLAP_SQL),
    "activity cube": (lambda o: cube.activity_cube(o[1].where("frequency = 'daily'"), o[0].listings().master(), o[0].membership().table()), cube.ACTIVITY_CUBE_SQL),
    "bar coverage": (lambda o: coverage.bar_coverage(o[1], o[0].calendar).drop("open_days"), coverage.BAR_COVERAGE_SQL),
    "settled bars": (lambda o: o[1], settled.SETTLED_BARS_SQL),
}


@pytest.mark.parametrize("case", CASES)
def test_research_matches_reference_sql(odd, case):
    job, sql = CASES[case]
    assert_same_rows(job(odd), os.path.join(data_root(), "odd"), sql, odd[2])


def test_bars_are_shuffled_once_for_their_yearly_range(spark):
    bars = spark.range(1000).selectExpr(
        "concat('A', id div 1000) AS symbol", "concat('minute', id div 1000) AS frequency", "id * 60000 AS datetime",
        "id + 1.5D AS high", "id + 0.5D AS low", "id + 1D AS close")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        ranged = indicators.trailing_range(bars)
        plan = ranged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # One shuffle of bars; those of the rows by day hold an aggregate.
    assert "Union" not in plan
    assert plan.count("Exchange hashpartitioning(symbol") == 4, plan
    assert ranged.where("place = 1000 AND high_year = 1000.5 AND low_year = 0.5").count() == 1
