"""Column expressions for UTC days, weeks and fixed-length periods, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def count_whole_periods(micros: Column, period_micros: int) -> Column:
    """Return the number of whole periods in ``micros``, using floor division by ``period_micros``."""
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        count_whole_periods(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def to_utc_week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return trunc(to_utc_date(timestamp), "week")
