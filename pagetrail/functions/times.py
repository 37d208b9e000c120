"""Duration and UTC truncation helpers that do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    epoch_days = _truncate_to_unit(timestamp, timedelta(days=1)) / micros(
        timedelta(days=1)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(_truncate_to_unit(timestamp, timedelta(hours=1)))


def _truncate_to_unit(timestamp: Column | str, unit: timedelta) -> Column:
    epoch_us = unix_micros(timestamp)
    return epoch_us - pmod(epoch_us, lit(micros(unit)))
