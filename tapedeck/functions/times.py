"""UTC calendar arithmetic and run durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    month,
    pmod,
    substring,
    timestamp_add,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

from tapedeck.functions.values import as_column

SECONDS_PER_DAY = 86_400


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("timestamp_ntz'1970-01-01'")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return to_utc_ntz(timestamp).cast("date")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of ``timestamp`` as ``yyyy-MM``."""
    return format_month(utc_date(timestamp))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    whole_seconds = substring(to_utc_ntz(timestamp).cast("string"), 1, 19)
    millis = lpad(pmod(unix_millis(timestamp), lit(1000)).cast("string"), 3, "0")
    return concat(whole_seconds, lit("."), millis)


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)


def month_number(date: Column | str) -> Column:
    """Return the number of calendar months since January of year 0, for computing month differences."""
    return (year(date) * 12 + month(date) - 1).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def run_duration(
    start: Column | str, end: Column | str, *, wrap: bool = False
) -> Column:
    """Format the elapsed time as ``HH:mm:ss``, or return null for an unfinished run.

    With ``wrap``, the duration is taken modulo 24 hours to match the audit history. Otherwise, hours are unbounded
    and negative durations have a minus sign.
    """
    signed_seconds = elapsed_seconds(start, end)
    if wrap:
        signed_seconds = pmod(signed_seconds, lit(SECONDS_PER_DAY))
    seconds = F.abs(signed_seconds)
    sign = when(signed_seconds < 0, "-").when(signed_seconds >= 0, "")
    formatted = format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return concat(sign, formatted)
