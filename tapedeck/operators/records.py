"""Parse the lines of staged files into headers and numbered records.

Lines have the columns ``relative_path``, ``line_number`` and ``line_text``. A file's first non-empty line is its
header; the remaining non-empty lines are its records, numbered from 1. Lines read sequentially, such as those from a
landing folder, already include this ``file_row_number``, which saves two passes over the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    transform,
    zeroifnull,
)

from tapedeck.functions.delimited import (
    detect_separator,
    split_fields,
    split_fields_by,
    unquote,
)
from tapedeck.operators.joins import broadcast_limit, lookup_join
from tapedeck.storage.scratch import store

PATH = "relative_path"
ROW_NUMBER = "file_row_number"

# Maximum number of lines from one file that are sorted in a single window partition.
BLOCK_LINES = 32_768


def filter_non_empty_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines."""
    return lines.filter("line_text <> ''")


def parse_headers_with_counts(lines: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Return ``header_line``, ``separator``, column ``names`` and ``record_count`` for each file with a header."""
    raw_headers = (
        filter_non_empty_lines(lines)
        .groupBy(PATH)
        .agg(
            F.expr("min(line_number) AS header_line"),
            F.expr("min_by(line_text, line_number) AS header"),
            F.expr("count(*) - 1 AS record_count"),
        )
    )
    return _split_headers(raw_headers, separators)


def parse_headers(lines: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Parse headers like :func:`parse_headers_with_counts`, but omit ``record_count``.

    If the lines already have row numbers, this uses a filter instead of an aggregation.
    """
    if ROW_NUMBER not in lines.columns:
        return parse_headers_with_counts(lines, separators).drop("record_count")
    raw_headers = filter_non_empty_lines(lines).filter(f"{ROW_NUMBER} = 0")
    return _split_headers(
        raw_headers.selectExpr(
            PATH, "line_number AS header_line", "line_text AS header"
        ),
        separators,
    )


def _split_headers(raw_headers: DataFrame, separators: Sequence[str]) -> DataFrame:
    names = transform(
        split_fields_by("header", "separator", separators),
        lambda f: coalesce(unquote(f), lit("")),
    )
    headers = raw_headers.withColumn(
        "separator", detect_separator("header", separators)
    )
    return headers.withColumn("names", names).drop("header")


def add_group_row_numbers(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    order_column: str,
    output_column: str,
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by the unique integer column ``order_column``.

    Rows are inner-joined to ``groups`` on ``keys`` and gain its other columns. A row's number is its rank within a
    block of adjacent positions plus the row count of the preceding blocks, so a large group is spread over many tasks.
    In a block without gaps the rank is computed by subtraction, which avoids a sort; if the block metadata can be
    broadcast, those rows are not shuffled either.
    """
    block_keys = [*keys, "_block"]
    with_block_ids = df.selectExpr("*", f"{order_column} DIV {BLOCK_LINES} AS _block")
    block_stats = with_block_ids.groupBy(*block_keys).agg(
        F.expr("count(*) AS _size"),
        F.expr(f"min({order_column}) AS _first"),
        F.expr(f"max({order_column}) - min({order_column}) >= count(*) AS _has_gaps"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_stats.withColumn(
        "_offset", zeroifnull(F.sum("_size").over(preceding_window))
    )
    blocks = store(offsets.join(groups, list(keys)), with_gaps=count_if("_has_gaps"))

    join_hint = (
        "broadcast"
        if blocks.byte_count <= broadcast_limit(df.sparkSession)
        else "shuffle_hash"
    )
    # Spark infers this filter only for blocks without gaps. Adding it explicitly lets both branches share one shuffle.
    joined_df = with_block_ids.filter(isnotnull(order_column)).join(
        blocks.rows.hint(join_hint), block_keys
    )
    numbered_df = joined_df.filter("NOT _has_gaps").selectExpr(
        "*", f"_offset + {order_column} - _first AS {output_column}"
    )
    if blocks.metrics["with_gaps"]:
        row_number = (
            col("_offset")
            + F.row_number().over(Window.partitionBy(*block_keys).orderBy(order_column))
            - 1
        )
        numbered_df = numbered_df.union(
            joined_df.filter("_has_gaps").withColumn(output_column, row_number)
        )
    return numbered_df.drop("_block", "_size", "_first", "_has_gaps", "_offset")


def add_file_row_numbers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-empty lines of ``files`` with their ``file_row_number``, which is 0 for the header."""
    if ROW_NUMBER in lines.columns:
        return lookup_join(
            filter_non_empty_lines(lines), files, PATH, spread_by="line_number"
        )
    return add_group_row_numbers(
        filter_non_empty_lines(lines), files, [PATH], "line_number", ROW_NUMBER
    )


def parse_records(
    lines: DataFrame, files: DataFrame, separators: Sequence[str]
) -> DataFrame:
    """Return the numbered records of ``files``, split into ``fields`` with quotes preserved.

    ``files`` provides each header's ``names`` and ``separator``. A record is ``malformed`` if its field count differs
    from the header's.
    """
    return (
        add_file_row_numbers(lines, files)
        .filter("file_row_number > 0")
        .withColumn(
            "fields",
            _prevent_inlining(split_fields_by("line_text", "separator", separators)),
        )
        .withColumn("malformed", F.expr("size(fields) <> size(names)"))
    )


def parse_valid_records(
    lines: DataFrame, headers: DataFrame, separator: str
) -> DataFrame:
    """Return the well-formed records of the files in ``headers``, with ``fields`` and the columns of ``headers``.

    Records are not numbered, which avoids shuffling the lines as long as the headers can be broadcast.
    """
    return (
        lookup_join(
            filter_non_empty_lines(lines), headers, PATH, spread_by="line_number"
        )
        .filter("line_number > header_line")
        .withColumn("fields", _prevent_inlining(split_fields("line_text", separator)))
        .filter("size(fields) = size(names)")
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that Spark cannot inline it into every filter that references it."""
    return explode(array(expr))
