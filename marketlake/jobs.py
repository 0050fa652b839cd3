"""Ready-to-run jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is collected. Jobs that keep a
table write it to a fresh folder under the shared one and return what they wrote.
``tables_dir`` holds one Parquet dataset per landed table (``listing_files``, ``scan_lists``,
``event_calendar``, ``api_responses``, ``stored_bars``, ``holiday_pages``, ``service_hours``,
``feed_rows``). Jobs that depend on the run instant take ``as_of`` (New York wall clock); the
defaults are the scheduled run instants of the landed sample window.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import bars as B
from marketlake.operators import earnings as E
from marketlake.operators import feed as FD
from marketlake.operators import flatten as FL
from marketlake.operators import history as H
from marketlake.operators import listing_changes as C
from marketlake.operators import listings as L
from marketlake.operators import membership as M
from marketlake.operators import options as O
from marketlake.operators import responses as R
from marketlake.operators import runs as RUNS
from marketlake.operators import sessions as S
from marketlake.operators import worklists as W
from marketlake.plans import loads
from marketlake.plans.end_of_day import run_end_of_day
from marketlake.plans.feed import run_feed_load
from marketlake.plans.listings import ListingLoad, run_symbol_master
from marketlake.plans.membership import SNAPSHOT_COLUMNS, MembershipInputs, run_membership
from marketlake.plans.sinks import (
    appended_table, check_fact_target, read_facts, read_latest, read_snapshot, table_location, write_by_run, write_table,
)
from marketlake.plans.sinks import replace_snapshot as publish_snapshot
from marketlake.session import materialize, run_folder
from marketlake.sources.holiday_pages import holiday_calendar as calendar_from_pages
from marketlake.sources.tables import Tables, table_path
from marketlake.sources.tables import table_scan as scan_stored
from marketlake.streaming import ingest

# Scheduled run instants (New York wall clock) of the sample window.
LISTINGS_AS_OF = dt.datetime(2024, 1, 22, 6, 0)        # Monday symbol-directory load
MEMBERSHIP_AS_OF = dt.datetime(2024, 1, 22, 12, 0)     # Monday membership refresh
FUNDAMENTALS_AS_OF = dt.datetime(2024, 1, 19, 22, 0)   # Friday fundamentals run
PRICE_HISTORY_AS_OF = dt.datetime(2024, 1, 23, 0, 50)  # Tuesday overnight bar run
# Datasets of the full-market end-of-day request list.
END_OF_DAY_DATASETS = ["quote", "options", "minute", "daily"]


class Landed:
    """Shared, lazily built frames over one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def responses(self) -> DataFrame:
        return self.tables.api_responses

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_from_pages(self.tables.holiday_pages)

    def listings(self, up_to: dt.date | None = None) -> ListingLoad:
        return ListingLoad.from_lines(self.tables.listing_files, up_to)

    @cached_property
    def movers(self) -> DataFrame:
        return loads.movers_rows(self.responses, self.calendar)

    def membership(self, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> MembershipInputs:
        master = self.listings(as_of.date()).master()
        return MembershipInputs(master, self.tables.scan_lists, self.movers, as_of)

    def ranked(self, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
        return M.ranked_universe(self.membership(as_of).table())

    def scored(self, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
        return M.scored_universe(self.membership(as_of).table())

    def optionable(self, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
        return M.optionable_universe(self.membership(as_of).table())

    def accepted(self, dataset: str) -> DataFrame:
        return R.accepted(self.responses, dataset)


def written(df: DataFrame, table: str) -> DataFrame:
    """``df`` as read back from a table written to a fresh warehouse in the shared folder."""
    warehouse = run_folder(df.sparkSession, table)
    write_table(df, warehouse, table, "all")
    return read_latest(df.sparkSession, warehouse, table, df)


UNIVERSE_COLUMNS = ["symbol_primary", "symbol", "symbol_alt", "freq", "position"]
CANDLE_COLUMNS = ["response_id", "position", "symbol", "frequency", "datetime", "open", "high", "low", "close",
                  "volume"]


# --- stored tables -------------------------------------------------------------------------------

def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bars as they are, columns in catalog order."""
    return scan_stored(spark, tables_dir, "stored_bars")


# --- listings -------------------------------------------------------------------------------------

def listing_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).listings().records.select(
        "file_name", "line_no", "directory", "landing_date", "fields", "header_fields", "arity_ok")


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing record with its reject reason; rejected ones go to the quarantine table."""
    conformed = materialize(Landed(spark, tables_dir).listings().conformed)
    write_table(L.rejected(conformed), run_folder(spark, "conform-schema"), "listing_quarantine", "all")
    return conformed.select("file_name", "line_no", "directory", "key", "reason")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).listings().kept.select(
        "directory", "landing_date", "key", "file_name", "line_no", "fields")


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).listings().duplicates().select(
        "directory", "landing_date", "key", "file_name", "line_no", "occurrence")


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw Nasdaq dimension after upserting every landing day in order."""
    dim = Landed(spark, tables_dir).listings().dimension("nasdaqlisted")
    return dim.select("symbol", "security_name", "market_category", "test_issue", "financial_status",
                      "round_lot_size", "etf", "next_shares", "added", "updated")


def audit_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing day's kept exchange-directory rows, stamped with that day's load instant."""
    supplies = L.listing_supplies(Landed(spark, tables_dir).listings().kept)
    return L.audit_stamp(supplies, L.load_instant(F.col("landing_date"))).select(
        "directory", "key", "landing_date", "source", "symbol", "nasdaq_symbol", "etf", "round_lot_size", "market",
        "test_issue", "security_name", "added", "updated")


def active_listings(spark: SparkSession, tables_dir: str, as_of: dt.datetime = LISTINGS_AS_OF) -> DataFrame:
    return Landed(spark, tables_dir).listings(as_of.date()).active(as_of)


def listing_union(spark: SparkSession, tables_dir: str, as_of: dt.datetime = LISTINGS_AS_OF) -> DataFrame:
    active = Landed(spark, tables_dir).listings(as_of.date()).active(as_of)
    return L.listing_union(active).select(
        "symbol", "source", "nasdaq_symbol", "etf", "round_lot_size", "market", "test_issue", "security_name",
        "symbol_primary", "symbol_alt")


def symbol_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.symbol_crosswalk(Landed(spark, tables_dir).listings().records)


def symbol_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landing days: quarantine, repeated keys, the four raw dimensions and the master, which is returned."""
    warehouse = run_folder(spark, "symbol-master")
    master = run_symbol_master(Tables(spark, tables_dir).listing_files, warehouse, "all")
    return read_latest(spark, warehouse, "symbol_master", master)


# --- membership -----------------------------------------------------------------------------------

def freshness_filter(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return M.freshness_filter(Tables(spark, tables_dir).scan_lists, as_of).select(
        "list_name", "symbol", "description", "updated", "sector", "industry", "sub_industry")


def symbol_reverse_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.symbol_reverse_crosswalk(Tables(spark, tables_dir).scan_lists)


def asset_type_classify(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    """The fresh universe, list and mover rows of the snapshot at ``as_of`` with their asset type."""
    inputs = Landed(spark, tables_dir).membership(as_of)
    return M.asset_type_classify(inputs.master, inputs.lists, inputs.movers)


def off_universe_symbols(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return M.off_universe_symbols(Landed(spark, tables_dir).membership(as_of).wide())


def extend_universe(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return M.extend_universe(Landed(spark, tables_dir).membership(as_of).wide()).select(
        "symbol_primary", "symbol", "symbol_alt", "security_name", "asset_type")


def membership_flags(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return M.membership_flags(Landed(spark, tables_dir).membership(as_of).wide())


def membership_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    inputs = Landed(spark, tables_dir).membership(as_of)
    return M.membership_counts(inputs.master, inputs.candidates)


def sector_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sector_enrich(Tables(spark, tables_dir).scan_lists)


def membership_table(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    """Replace the membership snapshot and return it; a closed market day publishes none."""
    landed, warehouse = Landed(spark, tables_dir), run_folder(spark, "membership-table")
    table = run_membership(landed.membership(as_of), landed.calendar, warehouse)
    if table is None:
        return landed.membership(as_of).table().limit(0)
    return read_snapshot(spark, warehouse, "membership").select(*SNAPSHOT_COLUMNS)


def replace_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    """The membership snapshot after it was validated and replaced as a whole, stamped with its day.

    A ``symbol_primary`` that isn't unique makes the job fail before anything is published.
    """
    warehouse = run_folder(spark, "replace-snapshot")
    table = materialize(Landed(spark, tables_dir).membership(as_of).table())
    publish_snapshot(table.drop("added"), warehouse, "membership", "symbol_primary", as_of.date())
    return read_snapshot(spark, warehouse, "membership").select(*SNAPSHOT_COLUMNS)


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists that each symbol was in, entered and left at each published snapshot."""
    return H.membership_history(Tables(spark, tables_dir).membership_snapshots)


def membership_score(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return M.membership_score(Landed(spark, tables_dir).membership(as_of).table())


def ranked_universe(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return Landed(spark, tables_dir).ranked(as_of).select(*UNIVERSE_COLUMNS)


def optionable_universe(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return Landed(spark, tables_dir).optionable(as_of).select(*UNIVERSE_COLUMNS)


def tracked_universe(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return M.tracked_universe(Landed(spark, tables_dir).membership(as_of).table()).select(*UNIVERSE_COLUMNS)


def option_eligibility(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    return W.option_eligibility(Landed(spark, tables_dir).scored(as_of)).select("symbol_primary", "freq")


def refresh_worklist(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF,
                     datasets: list[str] | None = None, full_market: bool = True) -> DataFrame:
    landed = Landed(spark, tables_dir)
    ranked = landed.ranked(as_of)
    symbols = ranked if full_market else ranked.join(
        landed.optionable(as_of).select("symbol_primary"), "symbol_primary", "left_semi")
    return W.refresh_worklist(symbols, datasets or END_OF_DAY_DATASETS)


# --- earnings -------------------------------------------------------------------------------------

def last_load_date(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FUNDAMENTALS_AS_OF) -> DataFrame:
    landed = Landed(spark, tables_dir)
    return E.last_load_date(loads.accepted_fundamentals(landed.responses, landed.calendar), as_of)


def earnings_due(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FUNDAMENTALS_AS_OF) -> DataFrame:
    landed = Landed(spark, tables_dir)
    last = E.last_load_date(loads.accepted_fundamentals(landed.responses, landed.calendar), as_of)
    return E.earnings_due(landed.scored(), landed.tables.event_calendar, last, as_of).select(
        "symbol_primary", "symbol", "symbol_alt", "freq", "event_time")


def earnings_priority(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FUNDAMENTALS_AS_OF) -> DataFrame:
    return E.earnings_priority(earnings_due(spark, tables_dir, as_of)).select(
        "symbol_primary", "freq", "event_time", "position")


def latest_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Landed(spark, tables_dir)
    return E.latest_earnings(landed.scored(), landed.tables.event_calendar)


def earnings_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.earnings_sequence(Tables(spark, tables_dir).event_calendar).select("symbol", "event_time", "seq")


# --- responses ------------------------------------------------------------------------------------

def response_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.response_triage(Tables(spark, tables_dir).api_responses)


def retry_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.retry_worklist(Tables(spark, tables_dir).api_responses)


def candle_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = FL.usable_bars(Tables(spark, tables_dir).api_responses)
    return FL.candle_flatten(bars).select(*CANDLE_COLUMNS, "fetched_at")


def quote_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.quote_flatten(Landed(spark, tables_dir).accepted("quote")).drop("run_id")


def fundamentals_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fundamentals_flatten(Landed(spark, tables_dir).accepted("fundamentals")).drop("run_id")


def option_chain_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.option_chain_flatten(Landed(spark, tables_dir).accepted("options")).drop("run_id", "fetched_at")


def option_field_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.option_field_merge(Landed(spark, tables_dir).accepted("options")).drop("run_id")


def option_term_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's option activity and at-the-money volatility per underlying and expiry."""
    landed = Landed(spark, tables_dir)
    return O.option_term_structure(loads.option_rows(landed.responses, landed.calendar))


def movers_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.movers_flatten(Landed(spark, tables_dir).accepted("movers")).drop("run_id")


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.null_sentinels(movers_flatten(spark, tables_dir)).select(
        "response_id", "position", "symbol", "description", "direction")


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.text_normalize(movers_flatten(spark, tables_dir)).select(
        "response_id", "position", "direction", "description")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row of run history for every landed run, and return them."""
    warehouse = run_folder(spark, "run-summary")
    history = RUNS.run_summary(RUNS.response_outcomes(Tables(spark, tables_dir).api_responses))
    write_by_run(history, warehouse, "run_history")
    return spark.read.schema(history.schema).parquet(table_location(warehouse, "run_history")).select(*history.columns)


# --- calendar and sessions ------------------------------------------------------------------------

def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of closed market dates, and return it."""
    return written(Landed(spark, tables_dir).calendar, "holiday_calendar")


def holiday_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Landed(spark, tables_dir)
    return S.holiday_gate(landed.tables.api_responses, landed.calendar)


def _bar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = Tables(spark, tables_dir).api_responses
    return responses.where(F.col("dataset") == "bars").select("response_id", "fetched_at").dropDuplicates(
        ["response_id"])


def session_hours_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bar_service_hours(_bar_requests(spark, tables_dir), Tables(spark, tables_dir).service_hours).select(
        "response_id", "service_name", "open_time", "close_time")


def session_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_cutoff(_bar_requests(spark, tables_dir), Tables(spark, tables_dir).service_hours).select(
        "response_id", "cutoff_ms")


def weekly_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.weekly_cutoff(_bar_requests(spark, tables_dir), Tables(spark, tables_dir).service_hours).select(
        "response_id", "cutoff_ms")


def prior_close_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = Tables(spark, tables_dir).api_responses.select("response_id", "fetched_at").dropDuplicates(
        ["response_id"])
    return S.prior_close_label(responses).select("response_id", "label")


# --- bars -----------------------------------------------------------------------------------------

def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.high_water_marks(Tables(spark, tables_dir).stored_bars)


def next_bar_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.next_bar_start(Tables(spark, tables_dir).stored_bars)


def incremental_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Landed(spark, tables_dir)
    candles = FL.candle_flatten(landed.accepted("bars"))
    return B.incremental_candles(candles, B.high_water_marks(landed.tables.stored_bars)).select(*CANDLE_COLUMNS)


def last_date_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Landed(spark, tables_dir)
    return B.last_date_by_symbol(landed.scored(), landed.tables.stored_bars)


def backfill_ranges(spark: SparkSession, tables_dir: str, as_of: dt.datetime = PRICE_HISTORY_AS_OF) -> DataFrame:
    """Write the missing bar ranges of optionable symbols for the fetcher, and return them."""
    return written(missing_ranges(spark, tables_dir, as_of), "backfill_ranges")


def missing_ranges(spark: SparkSession, tables_dir: str, as_of: dt.datetime = PRICE_HISTORY_AS_OF) -> DataFrame:
    """Missing bar ranges of optionable symbols up to the last session before ``as_of``."""
    landed = Landed(spark, tables_dir)
    marks = B.high_water_marks(landed.tables.stored_bars)
    return W.backfill_ranges(landed.scored().where("optionable = 1"), marks, landed.tables.service_hours, as_of)


def append_facts(spark: SparkSession, tables_dir: str, target: str = "bars") -> DataFrame:
    """The stored bar table after appending every run's accepted bars (replacing that run's own rows)."""
    check_fact_target(target)
    landed = Landed(spark, tables_dir)
    candles = FL.candle_flatten(landed.accepted("bars"))
    loaded = landed.responses.groupBy("run_id").agg(F.max("fetched_at").alias("loaded_at"))
    new_rows = candles.join(F.broadcast(loaded), "run_id").withColumn("load_id", F.col("run_id"))
    return appended_table(landed.tables.stored_bars, new_rows)


def row_arity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each second-feed row has its eight fields; such rows go to the bar table, others to the reject report."""
    feed_bar_load(spark, tables_dir)
    return FD.row_arity_filter(Tables(spark, tables_dir).feed_rows).select("row_id", "n_fields", "kept")


def feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars from second-feed rows that pass the eight-field check."""
    return FD.feed_bars(FD.row_arity_filter(Tables(spark, tables_dir).feed_rows))


def feed_bar_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the second feed into a fresh bar table; returns the bars appended."""
    t = Tables(spark, tables_dir)
    return run_feed_load(t.feed_rows, t.stored_bars, f"{run_folder(spark, 'feed-bars')}/warehouse", "feed")


# --- end-to-end loads -----------------------------------------------------------------------------

def _appended(rows: DataFrame, warehouse: str, table: str) -> DataFrame:
    """What a load wrote to a fresh fact table, in the columns of ``rows``."""
    facts = read_facts(rows.sparkSession, warehouse, table)
    return rows if facts is None else facts.select(*rows.columns)


def movers_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed movers run into a fresh warehouse, with outcomes and run history; returns the movers."""
    landed, warehouse = Landed(spark, tables_dir), run_folder(spark, "movers-load")
    return _appended(loads.run_movers_load(landed.responses, landed.calendar, warehouse), warehouse, "movers")


def quotes_options_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load quotes and option chains into a fresh warehouse, with the retry list; returns the quotes."""
    landed, warehouse = Landed(spark, tables_dir), run_folder(spark, "quotes-options-load")
    rows = loads.run_quotes_options_load(landed.responses, landed.calendar, warehouse, "all")
    return _appended(rows, warehouse, "quotes")


def fundamentals_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FUNDAMENTALS_AS_OF) -> DataFrame:
    """Load fundamentals into a fresh warehouse, with the earnings work list at ``as_of``; returns the rows."""
    landed, warehouse = Landed(spark, tables_dir), run_folder(spark, "fundamentals-load")
    rows = loads.run_fundamentals_load(landed.responses, landed.calendar, landed.scored(),
                                       landed.tables.event_calendar, warehouse, as_of)
    return _appended(rows, warehouse, "fundamentals")


def price_history_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime = PRICE_HISTORY_AS_OF) -> DataFrame:
    """Load bars later than the stored ones into a fresh bar table, with the missing ranges; returns the bars."""
    landed, warehouse = Landed(spark, tables_dir), run_folder(spark, "price-history-load")
    rows = loads.run_price_history_load(landed.responses, landed.calendar, landed.tables.stored_bars,
                                        missing_ranges(spark, tables_dir, as_of), warehouse, "all")
    bars = read_facts(spark, warehouse, "bars")
    return rows if bars is None else bars.withColumnsRenamed({"load_id": "run_id", "source_id": "response_id"}).select(
        *rows.columns)


def daily_fact_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed run into fresh fact tables; returns how much each day added to each table."""
    landed, warehouse = Landed(spark, tables_dir), run_folder(spark, "daily-fact-loads")
    return loads.run_daily_fact_loads(landed.responses, landed.calendar, landed.tables.stored_bars, warehouse, "all")


def full_market_requests(spark: SparkSession, tables_dir: str, as_of: dt.datetime = PRICE_HISTORY_AS_OF) -> DataFrame:
    """Write the complete request list of a full-market run, and return it."""
    landed = Landed(spark, tables_dir)
    table = materialize(landed.membership().table())
    return written(W.full_market_requests(table, B.high_water_marks(landed.tables.stored_bars), landed.tables.event_calendar,
                                          landed.tables.service_hours, as_of), "full_market_requests")


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log of what each landing day changed in the listings, and return it."""
    lines = Tables(spark, tables_dir).listing_files
    exchanges = lines.where(F.col("file_name").rlike("/(nasdaqlisted|otherlisted)_"))
    load = ListingLoad.from_lines(exchanges)
    return written(C.listing_changes(load.kept, load.landing_days), "listing_changes")


# --- streaming ------------------------------------------------------------------------------------

def _stream(spark: SparkSession, tables_dir: str) -> str:
    """Drain the landed responses through the streaming ingest into a fresh warehouse; returns its folder."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "stream-ingest")
    ingest.run_ingest(spark, table_path(tables_dir, "api_responses"), t.stored_bars,
                      calendar_from_pages(t.holiday_pages), f"{folder}/warehouse", f"{folder}/checkpoint")
    return f"{folder}/warehouse"


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed responses through the streaming ingest; one outcome row per response."""
    return ingest.ingest_outcomes(spark, _stream(spark, tables_dir))


def stream_incremental_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars the streaming ingest appends, with marks carried from run to run."""
    return ingest.streamed_bars(spark, _stream(spark, tables_dir))


def end_of_day_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    """Run the whole daily sequence into a fresh warehouse in the shared folder; returns the run history."""
    return run_end_of_day(spark, tables_dir, f"{run_folder(spark, 'end-of-day')}/warehouse", as_of)
