"""The feed specification, which holds all feed-specific configuration for operators and jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tapedeck.functions.rules import Rule

LINEAGE_TYPES = {
    "loaded_at": "timestamp",
    "file_name": "string",
    "file_month": "string",
    "file_unique_key": "string",
    "file_row_number": "bigint",
    "file_record_unique_key": "string",
}
LOAD_KEY = "file_unique_key"
RECORD_KEY = "file_record_unique_key"


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for a recurring feed of delimited files.

    Attributes:
        name: The feed name, used in run reports and for its clean view.
        file_stem: The file name prefix. Monthly files are named ``<file_stem>yyyyMM<file_suffix>``.
        payload: Column names for the source fields, in file order. All are stored as strings.
        key: The payload column used as the business key. The clean view has one row per key.
        updated_at: The payload column with the source timestamp, used to pick the latest record per key.
        rules: Data quality rules that every record must satisfy.
        tidy: Cleaning expressions that replace payload columns in the clean view.
        sort_by: Payload columns to sort the clean view by, ahead of the key.
        separator: The field delimiter.
        spread_factor: The minimum row count for a load, as a multiple of the standard deviation of all loads' counts.
        min_rows: A fixed minimum row count that overrides ``spread_factor``.
    """

    name: str
    file_stem: str
    payload: tuple[str, ...]
    key: str
    updated_at: str
    rules: tuple[Rule, ...] = ()
    tidy: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    file_suffix: str = ".csv.gz"
    separator: str = "|"
    spread_factor: float = 2.5
    min_rows: int | None = None

    def __post_init__(self) -> None:
        unknown_columns = {self.key, self.updated_at, *self.tidy, *self.sort_by} - set(
            self.payload
        )
        if unknown_columns:
            raise ValueError(
                f"Not payload columns of feed {self.name}: {sorted(unknown_columns)}"
            )
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(
                f"Payload columns of feed {self.name} must differ from each other and from lineage"
            )
        if not all(
            name.isascii() and name.isidentifier()
            for name in (self.name, *self.payload)
        ):
            raise ValueError(
                f"Feed {self.name} and its columns must be named with letters, digits and underscores"
            )
        if len(self.separator) != 1 or self.separator == '"':
            raise ValueError(
                f"The separator must be one character other than a quote, not {self.separator!r}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of the bronze, silver and gold tables: lineage columns, then payload columns."""
        return (*LINEAGE_TYPES, *self.payload)

    @property
    def schema(self) -> str:
        """The DDL schema string for :attr:`columns`."""
        return ", ".join(
            f"{name} {LINEAGE_TYPES.get(name, 'string')}" for name in self.columns
        )
