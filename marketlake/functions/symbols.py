"""Ticker spelling rules.

A security has three spellings: the *listing* spelling used by the exchange directories,
the *primary* broker spelling (share classes with ``/``) and an *alternate* spelling used by a
second broker (suffixes spelled out with a space). All replacements are literal and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing -> alternate spelling, applied in this order: warrants, units, preferred shares.
LISTING_TO_ALTERNATE = ((".WS", " WAR"), (".U", " U"), ("p", " PR"))
# Primary -> alternate spelling, applied in this order: warrants, units, preferred shares.
PRIMARY_TO_ALTERNATE = (("/WS", " WAR"), ("/U", " U"), ("p", " PR"))


def _replace_chain(col: Column, rules) -> Column:
    for old, new in rules:
        col = F.replace(col, F.lit(old), F.lit(new))
    return col


def listing_to_primary(symbol: Column) -> Column:
    return F.replace(symbol, F.lit("."), F.lit("/"))


def listing_to_alternate(symbol: Column) -> Column:
    return _replace_chain(symbol, LISTING_TO_ALTERNATE)


def primary_to_listing(symbol: Column) -> Column:
    return F.replace(symbol, F.lit("/"), F.lit("."))


def primary_to_alternate(symbol: Column) -> Column:
    return _replace_chain(symbol, PRIMARY_TO_ALTERNATE)


def is_future(symbol: Column) -> Column:
    """Futures are spelled with a leading ``/`` and never count as equity list members."""
    return symbol.startswith("/")
