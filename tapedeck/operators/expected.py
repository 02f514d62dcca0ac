"""The schema contract: the columns that a feed's files must have, and their mapping to stored columns."""

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    size,
    struct,
    when,
)

from tapedeck.policy import PROVENANCE_COLUMNS
from tapedeck.spec import FeedSpec

EXPECTED_COLUMNS_SCHEMA = "order_id bigint, column_name string, data_type string"

# Column lists are collected to the driver and embedded in query plans, so their size is capped.
MAX_COLUMNS = 10_000


class ExpectedColumn(NamedTuple):
    order_id: int
    column_name: str
    data_type: str


@dataclass(frozen=True)
class Contract:
    """The expected columns in file order: the feed's payload first, then any added through schema evolution."""

    spec: FeedSpec
    columns: tuple[ExpectedColumn, ...]

    @classmethod
    def read(cls, expected_columns: DataFrame, spec: FeedSpec) -> "Contract":
        columns = tuple(
            ExpectedColumn(*row)
            for row in _fetch_columns(ordered_contract(expected_columns))
        )
        if len(columns) < len(spec.payload):
            raise ValueError(
                f"Feed {spec.name} needs {len(spec.payload)} expected columns, but has {len(columns)}"
            )
        return cls(spec, columns)

    @property
    def names(self) -> list[str]:
        """The column names as they appear in file headers."""
        return [column.column_name for column in self.columns]

    @property
    def stored_names(self) -> list[str]:
        """The column names as stored in bronze."""
        return [
            *self.spec.payload,
            *map(self._storable, self.names[len(self.spec.payload) :]),
        ]

    def as_array(self) -> Column:
        """Return the columns as a constant array, so files can be validated without a join."""
        columns_json = json.dumps([column._asdict() for column in self.columns])
        return from_json(lit(columns_json), f"array<struct<{EXPECTED_COLUMNS_SCHEMA}>>")

    def names_array(self) -> Column:
        return self.as_array()["column_name"]

    def extended(self, new_columns: Sequence[ExpectedColumn]) -> "Contract":
        return Contract(self.spec, (*self.columns, *new_columns))

    def required(self) -> "Contract":
        """Return a contract with only the payload columns, which every file must have."""
        return Contract(self.spec, self.columns[: len(self.spec.payload)])

    def _storable(self, name: str) -> str:
        """Sanitize a header name for use as a column name.

        Unlike Spark column names, headers are case-sensitive free text, so a hash suffix prevents collisions.
        """
        if re.fullmatch("[a-z][a-z0-9_]*", name) and name not in (
            *self.spec.columns,
            *PROVENANCE_COLUMNS,
        ):
            return name
        sanitized = re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")
        return f"x_{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"


def ordered_contract(expected_columns: DataFrame) -> DataFrame:
    """Return the expected columns in file order."""
    return expected_columns.select(*ExpectedColumn._fields).orderBy("order_id")


def added_columns(profiles: DataFrame, contract: Contract) -> list[ExpectedColumn]:
    """Return the profiled columns that are not in the contract, sorted by name and numbered after its last column.

    A column keeps its inferred type if all files with values for it agree, and falls back to ``TEXT`` otherwise.
    """
    new_columns = profiles.select(inline("columns")).filter(
        ~col("column_name").isin(contract.names)
    )
    inferred = new_columns.selectExpr(
        "column_name", "IF(value_count > 0, data_type, NULL) AS seen"
    )
    resolved = inferred.groupBy("column_name").agg(
        expr("IF(min(seen) = max(seen), min(seen), 'TEXT')")
    )
    next_id = contract.columns[-1].order_id + 1
    return [
        ExpectedColumn(i, *row)
        for i, row in enumerate(
            _fetch_columns(resolved.orderBy("column_name")), next_id
        )
    ]


def reject_files_over_column_limit(results: DataFrame, contract: Contract) -> DataFrame:
    """Mark files as rejected if their new columns would widen the feed beyond ``MAX_COLUMNS``.

    Files with fewer columns take priority, so one sender's oversized header cannot block other senders' columns.
    """
    capacity = MAX_COLUMNS - len(contract.columns)
    new_names = array_except("columns.column_name", contract.names_array())
    priority = struct(size("columns").alias("width"), "file_name")
    candidates = results.filter("file_status = 'LOADED'").select(
        explode(new_names).alias("name"), priority.alias("claim")
    )
    ranked = (
        candidates.groupBy("name")
        .agg(F.min("claim").alias("claim"))
        .orderBy("claim")
        .take(capacity + 1)
    )
    if len(ranked) <= capacity:
        return results
    cutoff = struct(
        *(lit(value).alias(name) for name, value in ranked[-1].claim.asDict().items())
    )
    is_rejected = (
        expr("file_status = 'LOADED'") & (size(new_names) > 0) & (priority >= cutoff)
    )
    reason = f"Its columns would widen the feed beyond {MAX_COLUMNS}"
    updates = {
        "file_status": "SCHEMA_REJECTED",
        "rows_parsed": 0,
        "rows_loaded": 0,
        "first_error": reason,
    }
    return results.withColumns(
        {
            name: when(is_rejected, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _fetch_columns(columns: DataFrame) -> list[Row]:
    rows = columns.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"A feed cannot have more than {MAX_COLUMNS} columns")
    return rows
