"""Strict parsers that convert payload strings to numbers, months and timestamps.

Spark's casts accept many values that are invalid in a feed (``1e5``, ``NaN``, a date without a time), so each parser
validates the format first. Text in any other format is classed as *unreadable* and parses to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, when

# Accepted formats. Years range from 1900 to 2999 and UTC offsets are limited to 18:00.
MAX_DIGITS = 18
DIGITS_PATTERN = rf"[0-9]{{1,{MAX_DIGITS}}}"
NUMBER_PATTERN = rf"\A *[+-]?{DIGITS_PATTERN}(?:\.{DIGITS_PATTERN})? *\z"
YEAR_PATTERN = r"(?:19|2[0-9])[0-9]{2}"
MONTH = rf"\A{YEAR_PATTERN}-(?:0?[1-9]|1[0-2])\z"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
UTC_OFFSET_PATTERN = r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
TIMESTAMP_PATTERN = (
    rf"\A{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}T{TIME_PATTERN}{UTC_OFFSET_PATTERN}\z"
)
TIMESTAMP_LENGTH = len("yyyy-MM-ddTHH:mm:ss+HH:mm")

AMOUNT_TYPE = "decimal(38,2)"


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given either a column or its name."""
    return col(column) if isinstance(column, str) else column


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern``, otherwise return null."""
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def read_amount(text: Column | str) -> Column:
    """Parse a number to two decimal places, rounding half away from zero."""
    return cast_if_matches(text, NUMBER_PATTERN, AMOUNT_TYPE)


def parse_double(text: Column | str) -> Column:
    """Parse a number as a double, without rounding."""
    return cast_if_matches(text, NUMBER_PATTERN, "double")


def strip_percent(text: Column | str) -> Column:
    """Remove all ``%`` signs from ``text``."""
    return replace(text, lit("%"))


def read_percent(text: Column | str) -> Column:
    """Parse a rate such as ``6.125%`` as an amount, without dividing by 100."""
    return read_amount(strip_percent(text))


def read_month(text: Column | str) -> Column:
    """Parse ``yyyy-MM`` or ``yyyy-M`` as the first day of that month."""
    return cast_if_matches(text, MONTH, "date")


def read_instant(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss+HH:mm`` timestamp, applying its UTC offset."""
    return cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp")
