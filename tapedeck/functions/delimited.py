"""Parse and format delimited lines.

A field is either unquoted, containing neither the separator nor ``"``, or enclosed in ``"`` with embedded quotes
escaped as ``""``. An empty unquoted field is null and an empty quoted field is an empty string. Backslashes are literal.

Spark's CSV reader silently repairs malformed quoting and expects the same column count in every file. Validation must
detect both problems, so lines are split with regular expressions instead. The quantifiers are possessive: matching is
linear in the length of the line and uses no stack.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    concat,
    element_at,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    rlike,
    split,
    startswith,
    substring,
    when,
)

from tapedeck.functions.values import as_column


def quote(value: Column | str) -> Column:
    """Quote ``value`` and escape embedded quotes, preserving nulls."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def unquote(field: Column | str) -> Column:
    """Unquote and unescape a field returned by :func:`split_fields`."""
    field, quote_char = as_column(field), lit('"')
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), quote_char)
    return coalesce(
        when(startswith(field, quote_char), unescaped), nullif(field, lit(""))
    )


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line into fields, preserving quotes. A line with malformed quoting is returned as a single field.

    Unquoting is left to the caller, who can do it after selecting or exploding fields to stay within Spark codegen.
    """
    line = as_column(line)
    sep_pattern = re.escape(separator)

    def field_pattern(excluded_chars: str = "") -> str:
        return rf'"(?:[^"{excluded_chars}]++|"")*+"|[^"{sep_pattern}]*+'

    def all_fields_match(field: str) -> Column:
        return rlike(line, lit(rf"\A(?:{field})(?:{sep_pattern}(?:{field}))*+\z"))

    # Fast path: few lines have a separator inside quotes, and a plain split is three times as fast for the rest.
    simple_fields = split(line, sep_pattern)
    regex_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_pattern()}){sep_pattern}"), 1
    )
    return (
        when(all_fields_match(field_pattern(sep_pattern)), simple_fields)
        .when(all_fields_match(field_pattern()), regex_fields)
        .otherwise(array(quote(line)))
    )


def split_fields_by(
    line: Column | str, separator: Column | str, candidates: Sequence[str]
) -> Column:
    """Apply :func:`split_fields` with a per-row ``separator`` drawn from ``candidates``.

    ``separator`` is ignored if there is only one candidate.
    """
    fields = split_fields(line, candidates[0])
    for candidate in candidates[1:]:
        fields = when(
            as_column(separator) == candidate, split_fields(line, candidate)
        ).otherwise(fields)
    return fields


def detect_separator(header: Column | str, candidates: Sequence[str]) -> Column:
    """Return the most frequent candidate separator in a header line, breaking ties by candidate order."""
    if len(candidates) == 1:
        return lit(candidates[0])
    stripped_lengths = array(
        *(length(replace(header, lit(candidate))) for candidate in candidates)
    )
    best_position = array_position(stripped_lengths, array_min(stripped_lengths))
    return element_at(lit(list(candidates)), best_position.cast("int"))
