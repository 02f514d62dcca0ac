"""Compute the inserts and updates for a merge, and cast source columns to the target schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tapedeck.functions.values import (
    TIMESTAMP_PATTERN,
    MONTH,
    NUMBER_PATTERN,
    cast_if_matches,
)
from tapedeck.operators.ranking import by_text, build_ranking_struct
from tapedeck.spec import RECORD_KEY, FeedSpec
from tapedeck.storage.scratch import store

# The pattern a string must match to be cast to each type. Digit counts are limited to prevent overflow.
TYPE_PATTERNS = {
    "int": r"\A[0-9]{1,9}\z",
    "bigint": r"\A[0-9]{1,18}\z",
    "decimal": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": rf"{MONTH}|\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z",
    "timestamp": TIMESTAMP_PATTERN,
}


class ConversionError(ValueError):
    """Raised when values in ``column`` cannot be cast to the target type."""

    def __init__(self, column: str, data_type: str, rows: int, example: str) -> None:
        super().__init__(
            f"Column {column} cannot be converted to {data_type} in {rows} rows, for example {example!r}"
        )
        self.column = column
        self.rows = rows


def convert(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column to ``target_type``, returning null for values that cannot be converted."""
    pattern = TYPE_PATTERNS.get(target_type.partition("(")[0])
    if source_type == "string" and pattern:
        return cast_if_matches(column, pattern, target_type)
    return col(column).try_cast(target_type)


def conversion_checks(
    rows: DataFrame, target_types: Mapping[str, str]
) -> dict[str, Column]:
    """Build a check expression for each column whose type differs from the target's.

    Each expression returns the value as a string if the cast fails, and null otherwise.
    """
    return {
        name: when(
            isnull(convert(name, source_type, target_types[name])),
            col(name).cast("string"),
        )
        for name, source_type in rows.dtypes
        if target_types.get(name, source_type) != source_type
    }


def validate_conversions(rows: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Check that every value can be cast to its target type, and return ``rows`` unchanged.

    ``target_types`` uses the same type strings as ``DataFrame.dtypes``.

    Raises:
        ConversionError: For the first column containing a value that cannot be converted.
    """
    checks = conversion_checks(rows, target_types)
    if not checks:
        return rows
    counts = {
        f"{name}_rows": count(invalid_value) for name, invalid_value in checks.items()
    }
    examples = {
        f"{name}_example": F.min(invalid_value)
        for name, invalid_value in checks.items()
    }
    materialized = store(rows, **counts, **examples)
    for name in checks:
        if invalid_count := materialized.metrics[f"{name}_rows"]:
            raise ConversionError(
                name,
                target_types[name],
                invalid_count,
                materialized.metrics[f"{name}_example"],
            )
    return materialized.rows


def conform_to_target(rows: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Check ``rows`` with :func:`validate_conversions`, then cast them to the target's column types."""
    cast_columns = {
        name: convert(name, source_type, target_types[name])
        for name, source_type in rows.dtypes
        if target_types.get(name, source_type) != source_type
    }
    return validate_conversions(rows, target_types).withColumns(cast_columns)


def find_new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source rows whose record key is not in the target.

    The join key is unique on both sides, so the join cannot skew.
    """
    return source.join(target.select(RECORD_KEY), RECORD_KEY, "left_anti").select(
        *source.columns
    )


def upsert_changes(source: DataFrame, target: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the source rows to upsert into the target, with their ``merge_action``.

    A row is ``INSERTED`` if its key is new and ``UPDATED`` if it ranks strictly above the target row. Both inputs must
    have one row per key. Only the target's key and ranking columns are read.
    """
    rank = build_ranking_struct(by_text(spec))
    joined_df = source.join(
        target.select(spec.key, rank.alias("_stored")), spec.key, "left"
    )
    changes_df = joined_df.filter(isnull("_stored") | (rank > col("_stored")))
    return changes_df.selectExpr(
        *source.columns, "IF(_stored IS NULL, 'INSERTED', 'UPDATED') AS merge_action"
    )
