"""Time arithmetic on TIMESTAMP_NTZ columns, free of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import ColumnOrName, col


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col(ts))


def epoch_second(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01, the timestamp truncated to the second."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from start to end after truncating both to the second."""
    return epoch_second(end) - epoch_second(start)


def hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to the hour, kept as TIMESTAMP_NTZ."""
    micros = epoch_micros(ts)
    hour_micros = F.lit(3_600_000_000)
    floored = micros - F.pmod(micros, hour_micros)
    return F.timestamp_add("MICROSECOND", floored, _epoch()).cast("timestamp_ntz")


def week_start(day: ColumnOrName) -> Column:
    """Monday of the week holding ``day``."""
    d = col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
