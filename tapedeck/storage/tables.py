"""Versioned Parquet tables with atomic commits.

Plain Parquet folders cannot be overwritten while they are being read, and a failed append can leave partial output
behind. Each write therefore goes to its own folder, called a *part*, and is committed by publishing a small numbered
JSON manifest that lists the table's parts. Data files and manifests are never deleted.
"""

import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit
from pyspark.sql.types import StructType

from tapedeck.session import create_small_df
from tapedeck.storage.files import Location
from tapedeck.storage.scratch import MaterializedData, write_with_metrics

CommitMetadata = Mapping[str, Any]
Transform = Callable[[DataFrame], DataFrame]

# SQL for a row's Parquet file path. Files inside the table use relative paths so that the table can be moved.
_RELATIVE_FILE_PATH_SQL = "substring_index(_metadata.file_path, '/', -2)"
_FILE_PATH_SQL = f"IF(startswith({_RELATIVE_FILE_PATH_SQL}, 'part-'), {_RELATIVE_FILE_PATH_SQL}, _metadata.file_path)"
_DELETED_COLUMN = "_deleted"

# Temp views to refresh on commit, per session: view name -> (table path, transform).
_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Transform]]] = (
    WeakKeyDictionary()
)
_refresh_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """This run conflicts with a concurrent run and would have duplicated or overwritten its changes."""


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table at one version.

    Attributes:
        notes: Commit metadata, which lets a writer record its progress atomically with its data.
        retired: Files within the parts that have been rewritten and are excluded from reads.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    parts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)


class Table:
    """A versioned table at ``path``. Its schema starts as the DDL ``schema`` and evolves as writes add columns."""

    MAX_PARTS = 64

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys: list[str] = []
        self._declared = schema
        self._newest_seen = 0

    def version(self, number: int | None = None) -> TableVersion:
        """Return the snapshot for version ``number``, or the latest by default. Version 0 is the empty table."""
        if number is None:
            number = self._newest_number()
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(Location(self.spark, self._version_path(number)).read_text())
        )

    def note(self, key: str) -> Any:
        """Return the latest commit metadata value for ``key``, or None if it is unset."""
        return self.version().notes.get(key)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the given version. Later commits do not affect the result."""
        snapshot = self.version(version)
        return self._scan(snapshot, snapshot.parts)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        return self._scan(self.version(), parts)

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's file path in ``_file``. Filtering on that column prunes the other files."""
        snapshot = self.version()
        return self._scan(snapshot, snapshot.parts).withColumn(
            "_file", expr(_FILE_PATH_SQL if snapshot.parts else "''")
        )

    def register_view(self, name: str, transform: Transform = lambda df: df) -> None:
        """Register a temp view of the table with ``transform`` applied. Every commit by this session refreshes it."""
        with _refresh_lock:
            _views.setdefault(self.spark, {})[name] = self.path, transform
        self._refresh_views()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.read_parts([])

    def added_since(self, version: int) -> DataFrame:
        """Read the parts committed after ``version``."""
        snapshot = self.version()
        previous_parts = set(self.version(version).parts)
        return self._scan(
            snapshot, [part for part in snapshot.parts if part not in previous_parts]
        )

    def write(self, rows: DataFrame, **metrics: Column) -> MaterializedData:
        """Write a part without committing it."""
        return write_with_metrics(
            rows, f"{self.path}/part-{uuid.uuid4().hex}", **metrics
        )

    def publish(
        self,
        add_parts: Sequence[str] = (),
        drop_parts: Sequence[str] = (),
        columns: StructType | None = None,
        notes: CommitMetadata | None = None,
        based_on: int | None = None,
        retire_files: Sequence[str] = (),
    ) -> None:
        """Atomically add and drop parts, retire files, merge ``columns`` into the schema and update commit metadata.

        Raises:
            ConcurrentModificationError: If ``based_on``, the version the change was computed from, is no longer the
                latest. Without ``based_on``, the commit is retried on top of any concurrent commits.
        """
        while True:
            snapshot = self.version()
            if based_on not in (None, snapshot.number):
                raise ConcurrentModificationError(
                    f"Another run changed {self.path} after version {based_on}"
                )
            schema = self._schema(snapshot)
            merged_schema = StructType(
                [
                    *schema,
                    *(col for col in columns or () if col.name not in schema.names),
                ]
            )
            retained_parts = [part for part in snapshot.parts if part not in drop_parts]
            manifest = TableVersion(
                number=snapshot.number + 1,
                schema=merged_schema.jsonValue(),
                parts=retained_parts + [self.part_name(path) for path in add_parts],
                notes={**snapshot.notes, **(notes or {})},
                keys=self.keys,
                retired=[*snapshot.retired, *retire_files] if retained_parts else [],
            )
            if Location(self.spark, self._version_path(manifest.number)).claim(
                json.dumps(asdict(manifest)).encode()
            ):
                break
        self._refresh_views()

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        based_on: int | None = None,
        **metrics: Column,
    ) -> MaterializedData:
        """Append rows. New columns are added to the schema and are null in existing rows."""
        part = self.write(rows, **metrics)
        self.publish(
            get_non_empty_paths(part),
            columns=rows.schema,
            notes=notes,
            based_on=based_on,
        )
        return part

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None, **metrics: Column
    ) -> MaterializedData:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        snapshot = self.version()
        part = self.write(rows, **metrics)
        self.publish(
            get_non_empty_paths(part),
            snapshot.parts,
            rows.schema,
            notes,
            based_on=snapshot.number,
        )
        return part

    def adopt(self, parquet_path: str) -> None:
        """Add existing Parquet data to the table by reference. The data is never copied or modified."""
        self.publish([Location(self.spark, parquet_path).qualified()])

    def compact(self) -> None:
        """Rewrite the table as a single part with evenly sized files."""
        self.replace(self.read().hint("rebalance"))

    def fold(self) -> None:
        """Compact the smaller half of the parts if there are more than ``MAX_PARTS``. Skip the commit on a conflict."""
        snapshot = self.version()
        if len(snapshot.parts) > self.MAX_PARTS:
            parts, df = self._foldable(snapshot)
            with suppress(ConcurrentModificationError):
                self.publish(
                    get_non_empty_paths(self.write(df.hint("rebalance"))),
                    parts,
                    based_on=snapshot.number,
                )

    def part_name(self, path: str) -> str:
        """Return a part's manifest entry. Paths inside the table are made relative so that the table can be moved."""
        return path.removeprefix(f"{self.path}/")

    def _part_path(self, part: str) -> str:
        return part if "/" in part else f"{self.path}/{part}"

    def _part_bytes(self, part: str) -> int:
        return Location(self.spark, self._part_path(part)).size()

    def _foldable(self, snapshot: TableVersion) -> tuple[list[str], DataFrame]:
        """Return the parts to compact and the rows that replace them."""
        smallest_parts = sorted(snapshot.parts, key=self._part_bytes)[
            : len(snapshot.parts) // 2 + 1
        ]
        return smallest_parts, self._scan(snapshot, smallest_parts)

    def _newest_number(self) -> int:
        """Find the latest version by probing from the last one seen. Numbers have no gaps, so no listing is needed."""
        number, step = self._newest_seen, 1
        while step:
            if Location(self.spark, self._version_path(number + step)).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        self._newest_seen = number
        return number

    def _refresh_views(self) -> None:
        with _refresh_lock:
            for name, (path, transform) in _views.get(self.spark, {}).items():
                if path == self.path:
                    transform(self.read()).createOrReplaceTempView(name)

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _schema(self, snapshot: TableVersion) -> StructType:
        if snapshot.schema is not None:
            return StructType.fromJson(snapshot.schema)
        return StructType.fromDDL(self._declared) if self._declared else StructType()

    def _scan(self, snapshot: TableVersion, parts: Sequence[str]) -> DataFrame:
        schema = self._schema(snapshot)
        if not schema.names:
            raise FileNotFoundError(
                f"Nothing has been written to the table at {self.path}"
            )
        if not parts:
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*map(self._part_path, parts))
        return (
            df.filter(~expr(_FILE_PATH_SQL).isin(snapshot.retired))
            if snapshot.retired
            else df
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows as a delta part, and later parts override earlier ones on read, so a small
    batch does not rewrite a large table. Every ``MAX_PARTS`` upserts, the deltas are compacted into one part. They are
    merged into the base part only once they reach a quarter of its size.
    """

    MAX_PARTS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, version: int | None = None) -> DataFrame:
        snapshot = self.version(version)
        df = self._scan(snapshot, snapshot.parts[:1])
        if len(snapshot.parts) > 1:
            changed_keys = self._scan(snapshot, snapshot.parts[1:]).select(self.keys)
            join_condition = [
                df[key].eqNullSafe(changed_keys[key]) for key in self.keys
            ]
            df = df.join(changed_keys, join_condition, "left_anti").unionByName(
                self._latest_changes(snapshot)
            )
        return (
            df.filter(isnull(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
            if _DELETED_COLUMN in df.columns
            else df
        )

    def upsert(
        self,
        rows: DataFrame,
        based_on: int | None = None,
        deleted: DataFrame | None = None,
        notes: CommitMetadata | None = None,
        **metrics: Column,
    ) -> MaterializedData:
        """Insert or replace ``rows``, and delete the keys in ``deleted``. Keys must be unique across both inputs."""
        if deleted is not None:
            rows = rows.unionByName(
                deleted.select(*self.keys, lit(True).alias(_DELETED_COLUMN)),
                allowMissingColumns=True,
            )
        part = self.append(rows, notes, based_on, **metrics)
        self.fold()
        return part

    def _foldable(self, snapshot: TableVersion) -> tuple[list[str], DataFrame]:
        base_part, *delta_parts = snapshot.parts
        if 4 * sum(map(self._part_bytes, delta_parts)) < self._part_bytes(base_part):
            return delta_parts, self._latest_changes(snapshot)
        return snapshot.parts, self.read(snapshot.number)

    def _latest_changes(self, snapshot: TableVersion) -> DataFrame:
        deltas = [self._scan(snapshot, [part]) for part in snapshot.parts[1:]]
        if len(deltas) == 1:
            return deltas[0]
        sequenced = (
            df.selectExpr(*self.keys, "struct(*) AS _row", f"{seq} AS _age")
            for seq, df in enumerate(deltas)
        )
        latest = (
            reduce(DataFrame.union, sequenced)
            .groupBy(self.keys)
            .agg(expr("max_by(_row, _age) AS _row"))
        )
        return latest.select("_row.*")


def get_non_empty_paths(*parts: MaterializedData) -> list[str]:
    """Return the paths of the parts that contain rows. Empty parts do not need to be committed."""
    return [part.path for part in parts if part.row_count]


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table, as a :class:`KeyedTable` if it was written with keys."""
    table = Table(spark, path)
    keys = table.version().keys
    return KeyedTable(spark, path, keys) if keys else table
