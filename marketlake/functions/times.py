"""Time-zone-explicit conversions.

Every conversion names its zone, so results never depend on ``spark.sql.session.timeZone``.
Instants (``TIMESTAMP``) are turned into New York wall clock (``TIMESTAMP_NTZ``) through
epoch arithmetic on ``TIMESTAMP_NTZ`` values, which Spark evaluates without the session zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
# Fixed offset used by the weekly cutoff rule, which ignores daylight saving.
FIXED_EASTERN = "-05:00"

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive wall-clock datetime."""
    return F.expr(f"timestamp_ntz'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def date_literal(value: dt.date) -> Column:
    return F.expr(f"date'{value.isoformat()}'")


def utc_wall_clock(ts: Column) -> Column:
    """UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def wall_clock(ts: Column, zone: str = NEW_YORK) -> Column:
    """Wall clock of an instant in ``zone`` (an IANA name or a fixed offset), as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_date(ts: Column, zone: str = NEW_YORK) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def wall_clock_to_epoch_ms(ntz: Column, zone: str = NEW_YORK) -> Column:
    """Epoch milliseconds of a wall-clock time in ``zone``."""
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz))


def wall_clock_to_instant(ntz: Column, zone: str = NEW_YORK) -> Column:
    """``TIMESTAMP`` instant of a wall-clock time in ``zone``."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz))
    return F.timestamp_micros(micros)


def epoch_ms_to_wall_clock(ms: Column, zone: str = NEW_YORK) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_add("MILLISECOND", ms, epoch_ntz()))


def ntz_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP_NTZ`` (an order-preserving number)."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ntz)


def ny_instant(wall: dt.datetime) -> dt.datetime:
    """A timezone-aware datetime for a New York wall-clock time (Python side)."""
    return wall.replace(tzinfo=ZoneInfo(NEW_YORK))


def start_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def freshness_start(as_of: dt.datetime, back_days: int = 0) -> dt.datetime:
    """Start of the as_of day minus ``back_days``; on a Monday three more days back (to Friday)."""
    today = as_of.date()
    days = back_days + (3 if today.weekday() == 0 else 0)
    return start_of_day(today - dt.timedelta(days=days))


def window_start_date(day: Column) -> Column:
    """First landing day whose data still counts as current on ``day``: the day itself, or Friday on a Monday."""
    return F.when(F.dayofweek(day) == 2, F.date_sub(day, 3)).otherwise(day)
