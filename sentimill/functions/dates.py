"""UTC date and time bucketing, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def periods_since_epoch(epoch_micros: Column, period_micros: int) -> Column:
    """Return the number of periods since the epoch, rounded down; negative before the epoch."""
    period = lit(period_micros)
    return call_function("div", epoch_micros - pmod(epoch_micros, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = periods_since_epoch(unix_micros(timestamp), MICROS_PER_HOUR)
    return timestamp_micros(hours * MICROS_PER_HOUR)


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC at the start of ``day``."""
    return lit(datetime.combine(day, time(), UTC))
