"""Listing directory load: scan, type, quarantine, keep-first, raw dimensions and the symbol master."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import listings as L
from marketlake.plans.sinks import write_table
from marketlake.session import materialize
from marketlake.sources.listing_files import landing_days, listing_file_scan

RAW_DIMENSIONS = {
    "nasdaqlisted": "raw_nasdaq_listed",
    "otherlisted": "raw_other_listed",
    "mpidlist": "raw_market_participants",
    "mfundslist": "raw_mutual_funds",
}


@dataclass
class ListingLoad:
    """All intermediate frames of one listing load (lazily evaluated)."""

    records: DataFrame
    conformed: DataFrame
    kept: DataFrame
    landing_days: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame, up_to: dt.date | None = None) -> "ListingLoad":
        records = listing_file_scan(lines)
        if up_to is not None:
            records = records.where(F.col("landing_date") <= F.lit(up_to))
        conformed = L.conform_schema(records)
        kept = L.dedup_keep_first(L.accepted(conformed))
        days = landing_days(lines)
        if up_to is not None:
            days = days.where(F.col("landing_date") <= F.lit(up_to))
        return cls(records, conformed, kept, days)

    def supplies(self, directory: str) -> DataFrame:
        return L.typed_supplies(self.kept, directory)

    def dimension(self, directory: str) -> DataFrame:
        return L.replay_upserts(self.supplies(directory))

    def master(self) -> DataFrame:
        return L.symbol_master(L.listing_supplies(L.accepted(self.conformed)), self.landing_days)

    def active(self, as_of: dt.datetime) -> DataFrame:
        return L.active_listings(L.listing_supplies(self.kept), as_of)

    def duplicates(self) -> DataFrame:
        return L.duplicate_report(L.accepted(self.conformed))


MASTER_COLUMNS = ["symbol", "nasdaq_symbol", "security_name", "market", "test_issue", "etf", "round_lot_size",
                  "symbol_primary", "symbol_alt", "added", "updated"]


def run_symbol_master(lines: DataFrame, warehouse: str, version: str, up_to: dt.date | None = None) -> DataFrame:
    """Load the landed listing files into the warehouse and return the symbol master.

    Writes the quarantine of rejected records, the repeated-key report, the four raw dimensions
    and the merged master.
    """
    load = ListingLoad.from_lines(lines, up_to)
    # Seven tables follow from the typed records, which are therefore kept.
    conformed = materialize(load.conformed)
    load = replace(load, conformed=conformed, kept=materialize(L.dedup_keep_first(L.accepted(conformed))))
    write_table(L.rejected(load.conformed), warehouse, "listing_quarantine", version)
    write_table(load.duplicates(), warehouse, "listing_duplicates", version)
    for directory, table in RAW_DIMENSIONS.items():
        write_table(load.dimension(directory).drop("first_day", "last_day"), warehouse, table, version)
    master = load.master().select(*MASTER_COLUMNS)
    write_table(master, warehouse, "symbol_master", version)
    return master
