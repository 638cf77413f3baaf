"""Parsing and arithmetic for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def parse_quote_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:MM|-HH:MM]`` to UTC. Return null if the format or date is invalid."""
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(
        F.substring(text, -6, 1).isin("+", "-"), local_time - offset
    ).otherwise(local_time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(time: Column) -> Column:
    return (
        seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time) * 1_000_000
    ).cast("bigint")


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
