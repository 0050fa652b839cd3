"""Each job against an independent DuckDB statement of the same result, on two data folders."""

import os
from collections import Counter

import pytest

from marketlake import jobs
from marketlake.operators import (
    bars, earnings, feed, flatten, history, listings, membership, options, responses, runs, sessions,
)
from marketlake.plans import loads
from marketlake.plans import membership as membership_plan
from marketlake.sources import holiday_pages, tables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "high_water_marks": (jobs.high_water_marks, bars.HIGH_WATER_MARKS_SQL),
    "next_bar_start": (jobs.next_bar_start, bars.NEXT_BAR_START_SQL),
    "row_arity_filter": (jobs.row_arity_filter, feed.ROW_ARITY_FILTER_SQL),
    "prior_close_label": (jobs.prior_close_label, sessions.PRIOR_CLOSE_LABEL_SQL),
    "session_hours_lookup": (jobs.session_hours_lookup, sessions.SESSION_HOURS_LOOKUP_SQL),
    "session_cutoff": (jobs.session_cutoff, sessions.SESSION_CUTOFF_SQL),
    "weekly_cutoff": (jobs.weekly_cutoff, sessions.WEEKLY_CUTOFF_SQL),
    "sector_enrich": (jobs.sector_enrich, membership.SECTOR_ENRICH_SQL),
    "symbol_reverse_crosswalk": (jobs.symbol_reverse_crosswalk, membership.SYMBOL_REVERSE_CROSSWALK_SQL),
    "freshness_filter": (jobs.freshness_filter, membership.FRESHNESS_FILTER_SQL),
    "earnings_sequence": (jobs.earnings_sequence, earnings.EARNINGS_SEQUENCE_SQL),
    "response_triage": (jobs.response_triage, responses.RESPONSE_TRIAGE_SQL),
    "retry_worklist": (jobs.retry_worklist, responses.RETRY_WORKLIST_SQL),
    "candle_flatten": (jobs.candle_flatten, flatten.CANDLE_FLATTEN_SQL),
    "movers_flatten": (jobs.movers_flatten, flatten.MOVERS_FLATTEN_SQL),
    "null_sentinels": (jobs.null_sentinels, flatten.NULL_SENTINELS_SQL),
    "text_normalize": (jobs.text_normalize, flatten.TEXT_NORMALIZE_SQL),
    "quote_flatten": (jobs.quote_flatten, flatten.QUOTE_FLATTEN_SQL),
    "fundamentals_flatten": (jobs.fundamentals_flatten, flatten.FUNDAMENTALS_FLATTEN_SQL),
    "holiday_calendar": (jobs.holiday_calendar, holiday_pages.HOLIDAY_CALENDAR_SQL),
    "holiday_gate": (jobs.holiday_gate, sessions.HOLIDAY_GATE_SQL),
    "listing_file_scan": (jobs.listing_file_scan, listings.LISTING_FILE_SCAN_SQL),
    "conform_schema": (jobs.conform_schema, listings.CONFORM_SCHEMA_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, listings.DEDUP_KEEP_FIRST_SQL),
    "duplicate_report": (jobs.duplicate_report, listings.DUPLICATE_REPORT_SQL),
    "upsert_by_key": (jobs.upsert_by_key, listings.UPSERT_BY_KEY_SQL),
    "symbol_master": (jobs.symbol_master, listings.SYMBOL_MASTER_SQL),
    "active_listings": (jobs.active_listings, listings.ACTIVE_LISTINGS_SQL),
    "symbol_crosswalk": (jobs.symbol_crosswalk, listings.SYMBOL_CROSSWALK_SQL),
    "movers_load": (jobs.movers_load, loads.MOVERS_LOAD_SQL),
    "membership_table": (jobs.membership_table, membership_plan.MEMBERSHIP_TABLE_SQL),
    "membership_flags": (jobs.membership_flags, membership_plan.MEMBERSHIP_FLAGS_SQL),
    "extend_universe": (jobs.extend_universe, membership_plan.EXTEND_UNIVERSE_SQL),
    "off_universe_symbols": (jobs.off_universe_symbols, membership_plan.OFF_UNIVERSE_SYMBOLS_SQL),
    "membership_counts": (jobs.membership_counts, membership_plan.MEMBERSHIP_COUNTS_SQL),
    "membership_score": (jobs.membership_score, membership_plan.MEMBERSHIP_SCORE_SQL),
    "ranked_universe": (jobs.ranked_universe, membership_plan.RANKED_UNIVERSE_SQL),
    "optionable_universe": (jobs.optionable_universe, membership_plan.OPTIONABLE_UNIVERSE_SQL),
    "tracked_universe": (jobs.tracked_universe, membership_plan.TRACKED_UNIVERSE_SQL),
    "option_eligibility": (jobs.option_eligibility, membership_plan.OPTION_ELIGIBILITY_SQL),
    "refresh_worklist": (jobs.refresh_worklist, membership_plan.REFRESH_WORKLIST_SQL),
    "last_date_by_symbol": (jobs.last_date_by_symbol, membership_plan.LAST_DATE_BY_SYMBOL_SQL),
    "latest_earnings": (jobs.latest_earnings, membership_plan.LATEST_EARNINGS_SQL),
    "backfill_ranges": (jobs.backfill_ranges, membership_plan.BACKFILL_RANGES_SQL),
    "earnings_due": (jobs.earnings_due, membership_plan.EARNINGS_DUE_SQL),
    "earnings_priority": (jobs.earnings_priority, membership_plan.EARNINGS_PRIORITY_SQL),
    "last_load_date": (jobs.last_load_date, loads.LAST_LOAD_DATE_SQL),
    "quotes_options_load": (jobs.quotes_options_load, loads.QUOTES_OPTIONS_LOAD_SQL),
    "fundamentals_load": (jobs.fundamentals_load, loads.FUNDAMENTALS_LOAD_SQL),
    "price_history_load": (jobs.price_history_load, loads.PRICE_HISTORY_LOAD_SQL),
    "incremental_candles": (jobs.incremental_candles, loads.INCREMENTAL_CANDLES_SQL),
    "append_facts": (jobs.append_facts, loads.APPEND_FACTS_SQL),
    "listing_union": (jobs.listing_union, listings.LISTING_UNION_SQL),
    "replace_snapshot": (jobs.replace_snapshot, membership_plan.REPLACE_SNAPSHOT_SQL),
    "option_chain_flatten": (jobs.option_chain_flatten, flatten.OPTION_CHAIN_FLATTEN_SQL),
    "run_summary": (jobs.run_summary, runs.RUN_SUMMARY_SQL),
    "table_scan": (jobs.table_scan, tables.TABLE_SCAN_SQL),
    "audit_stamp": (jobs.audit_stamp, listings.AUDIT_STAMP_SQL),
    "asset_type_classify": (jobs.asset_type_classify, membership_plan.ASSET_TYPE_CLASSIFY_SQL),
    "feed_bars": (jobs.feed_bars, feed.FEED_BARS_SQL),
    "membership_history": (jobs.membership_history, history.MEMBERSHIP_HISTORY_SQL),
    "option_term_structure": (jobs.option_term_structure, options.OPTION_TERM_STRUCTURE_SQL),
    "feed_bar_load": (jobs.feed_bar_load, feed.FEED_BAR_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _merge_value(v):
    # Engines render JSON numbers differently (-7.0E-4 and -0.0007); compare numbers as numbers.
    if v is None:
        return None
    try:
        return round(float(v), 9)
    except ValueError:
        return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_option_field_merge_matches_reference_sql(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = Counter(r[:5] + (_merge_value(r[5]), r[6])
                  for r in jobs.option_field_merge(spark, tables_dir).collect())
    want = Counter(r[:5] + (_merge_value(r[5]), r[6])
                   for r in duckdb_rows(tables_dir, flatten.OPTION_FIELD_MERGE_SQL))
    assert got == want, (sum((want - got).values()), sum((got - want).values()), list(want - got)[:3],
                         list(got - want)[:3])
