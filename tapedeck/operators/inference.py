"""Describe every staged file separately: its columns, their types and its malformed records.

All files are described by the same few stages, however many there are. Lines are reduced where they are read; only
per-file summaries are shuffled.

A *profile* is one row per file that has a header, with ``separator``, ``record_count``, ``malformed_count``,
``first_malformed_line`` and ``columns``: an array of ``order_id``, ``column_name``, ``data_type`` and ``value_count``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    rlike,
    size,
    when,
)

from tapedeck.functions.delimited import split_fields_by, unquote
from tapedeck.functions.values import TIMESTAMP_LENGTH, NUMBER_PATTERN, read_instant
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.records import PATH, filter_non_empty_lines, parse_headers
from tapedeck.storage.scratch import store

COLUMNS_TYPE = "array<struct<order_id: bigint, column_name: string, data_type: string, value_count: bigint>>"

# A value's shape is one of these, or for a number 100 times its digits before the point plus its digits after it.
_TEXT, _INSTANT = 0, 1

_DATA_TYPE = f"""
    CASE WHEN min(shape) >= 100
         THEN format_string('NUMBER(%d, %d)', max(shape DIV 100) + max(shape % 100), max(shape % 100))
         WHEN bool_and(shape = {_INSTANT}) THEN 'TIMESTAMP_NTZ'
         ELSE 'TEXT' END
"""


def file_profiles(lines: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Profiles whose types are inferred from all non-null fields of the well-formed records.

    A column is ``NUMBER(p, s)`` if all are numbers, ``TIMESTAMP_NTZ`` if all are instants, and otherwise ``TEXT``.
    """
    headers, split = _split_lines(lines, separators)
    cells = split.selectExpr(
        "*", "size(fields) AS width", "posexplode_outer(fields) AS (order_id, field)"
    )
    shapes = (
        cells.withColumn("value", unquote("field"))
        .groupBy(PATH, "width", "order_id", _encode_value_type("value").alias("shape"))
        .agg(expr("count(*) AS cells"), expr("min(line_number) AS first_line"))
    )
    # The header was counted like any other line, so that lines never had to be joined to it. Take it out again.
    counted = (
        shapes.repartition(PATH)
        .join(headers, PATH)
        .filter("order_id < size(names)")
        .selectExpr(
            PATH,
            "separator",
            "CAST(order_id AS bigint) AS order_id",
            "names[order_id] AS column_name",
            "first_line",
            "width <> size(names) AS malformed",
            "cells - IF(first_line = header_line, 1, 0) AS records",
            "IF(records > 0 AND NOT malformed, shape, NULL) AS shape",
        )
    )
    columns = counted.groupBy(PATH, "separator", "order_id", "column_name").agg(
        expr(f"{_DATA_TYPE} AS data_type"),
        expr("sum(IF(shape IS NULL, 0, records)) AS value_count"),
        *_record_totals(),
    )
    # Every record has a first field, so the first column's totals are the file's.
    return columns.groupBy(PATH, "separator").agg(
        expr(
            "sort_array(collect_list(struct(order_id, column_name, data_type, value_count))) AS columns"
        ),
        expr("max(record_count) AS record_count"),
        expr("max(malformed_count) AS malformed_count"),
        expr("min(first_malformed_line) AS first_malformed_line"),
    )


def file_layouts(lines: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Cheaper profiles for when types do not matter: ``data_type`` and ``value_count`` are null."""
    headers, split = _split_lines(lines, separators)
    widths = split.groupBy(PATH, size("fields").alias("width")).agg(
        expr("count(*) AS lines"), expr("min(line_number) AS first_line")
    )
    counted = (
        widths.repartition(PATH)
        .join(headers, PATH)
        .selectExpr(
            PATH,
            "separator",
            f"CAST(transform(names, (name, i) -> struct(i, name, NULL, NULL)) AS {COLUMNS_TYPE}) AS columns",
            "first_line",
            "width <> size(names) AS malformed",
            "lines - IF(first_line = header_line, 1, 0) AS records",
        )
    )
    return counted.groupBy(PATH, "separator", "columns").agg(*_record_totals())


def with_profiles(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each file's profile and column ``names``. A file without a header has no columns and no records."""
    return (
        files.join(profiles, PATH, "left")
        .fillna(0, ["record_count", "malformed_count"])
        .withColumn("columns", expr("coalesce(columns, array())"))
        .selectExpr("*", "columns.column_name AS names")
    )


def infer_file_schemas(lines: DataFrame, separator: str) -> DataFrame:
    """One row per file and header field, with its position, name, inferred type and number of values."""
    return file_profiles(lines, [separator]).select(PATH, inline("columns"))


def _split_lines(
    lines: DataFrame, separators: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The files' headers, and their non-empty lines with ``fields``."""
    headers = parse_headers(lines, separators)
    lines = filter_non_empty_lines(lines)
    if len(separators) > 1:
        stored = store(headers)
        headers = stored.rows
        chosen = headers.select(PATH, "separator")
        lines = lookup_join(
            lines, chosen, PATH, size_bound=stored.byte_count, spread_by="line_number"
        )
    return headers, lines.withColumn(
        "fields", split_fields_by("line_text", "separator", separators)
    )


def _encode_value_type(name: str) -> Column:
    before = length(regexp_extract(name, "[0-9]+", 0))
    after = length(regexp_extract(name, r"\.([0-9]+)", 1))
    # The first character and the length rule out most values before a regular expression has to.
    is_number = expr(f"ascii({name}) <= ascii('9')") & rlike(name, lit(NUMBER_PATTERN))
    is_instant = expr(f"octet_length({name}) = {TIMESTAMP_LENGTH}") & isnotnull(
        read_instant(name)
    )
    return (
        when(is_number, before * 100 + after)
        .when(is_instant, _INSTANT)
        .when(isnotnull(name), _TEXT)
    )


def _record_totals() -> list[Column]:
    return [
        expr("sum(records) AS record_count"),
        expr("sum(IF(malformed, records, 0)) AS malformed_count"),
        expr("min(IF(malformed, first_line, NULL)) AS first_malformed_line"),
    ]
