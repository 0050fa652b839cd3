"""Text cleaning rules for broker payload fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings the broker uses for a missing text value.
NULL_SENTINELS = (" ", "Null", "NULL", "")
# Direction words the movers table stores upper-cased.
DIRECTION_WORDS = ("up", "down")


def null_sentinel(col: Column) -> Column:
    """Null when the value is exactly one of the sentinels; any other value is kept unchanged."""
    return F.when(~col.isin(*NULL_SENTINELS), col)


def upper_direction(col: Column) -> Column:
    """Upper-case whole values 'up' and 'down'; everything else unchanged."""
    return F.when(col.isin(*DIRECTION_WORDS), F.upper(col)).otherwise(col)


def double_apostrophes(col: Column) -> Column:
    """Opt-in rewrite of ``'`` to ``''`` for consumers that splice text into SQL literals."""
    return F.replace(col, F.lit("'"), F.lit("''"))
