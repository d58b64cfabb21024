"""Time parsing and time arithmetic on zone-less timestamps.

All arithmetic goes through ``timestampdiff``/``timestampadd`` on
``timestamp_ntz`` values, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACTION_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Largest epoch second that still is a valid timestamp (9999-12-31 23:59:59).
_MAX_EPOCH_SECONDS = 253402300799


def parse_action_time(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.f{1,6}]' with ' ' or 'T' as a zone-less time; NULL if invalid."""
    return F.when(c.rlike(_ACTION_TIME), c.try_cast("timestamp_ntz"))


def is_action_time_text(c: Column) -> Column:
    return F.coalesce(parse_action_time(c).isNotNull(), F.lit(False))


def from_epoch_seconds(seconds: Column) -> Column:
    """Zone-less UTC time of a whole number of epoch seconds."""
    inside = F.abs(seconds) <= F.lit(_MAX_EPOCH_SECONDS)
    return F.when(inside, F.timestamp_add("SECOND", seconds, _epoch()))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Zone-less time of a number of microseconds since 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def floor_div(x: Column, unit: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return F.floor(x / F.lit(unit)).cast("bigint")


def day_start(ts: Column) -> Column:
    """Start (00:00) of the day of a zone-less timestamp."""
    return F.to_date(ts).cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the week of a zone-less timestamp."""
    return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
