"""Crash-safe commit protocol for exactly-once loads into bronze.

A load first writes all of its output as unpublished parts. Publishing the bronze part is the commit point, and records
the other tables' parts (its *companions*) in the version metadata. After a crash, the next run publishes any pending
companions, so rows always end up with ledger entries and are never loaded twice. Concurrency control is optimistic:
when two runs overlap, the later one detects that the bronze version has changed, publishes nothing, and retries.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tapedeck.operators import loading
from tapedeck.operators.audit import build_file_events
from tapedeck.operators.discovery import (
    mark_loaded_before,
    new_files,
    get_successful_attempts,
)
from tapedeck.operators.expected import (
    EXPECTED_COLUMNS_SCHEMA,
    Contract,
    ExpectedColumn,
    added_columns,
    reject_files_over_column_limit,
)
from tapedeck.operators.gate import validate_schemas
from tapedeck.operators.inference import file_layouts, file_profiles, with_profiles
from tapedeck.policy import Gate, LoadPolicy, Memory, OnError
from tapedeck.session import run_concurrently, create_small_df
from tapedeck.sources.stage import Reading, Stage
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import MaterializedData, store
from tapedeck.storage.tables import ConcurrentModificationError, get_non_empty_paths

_LOAD_METADATA_KEY = "load"
_LOAD_NUMBER_METADATA_KEY = "load_number"

# Maximum number of load attempts before giving up on commit conflicts with concurrent runs.
_MAX_ATTEMPTS = 5

# Callback that takes the new files and their read result, and returns the files to process.
Triage = Callable[[DataFrame, Reading], DataFrame]


@dataclass(frozen=True)
class PreparedLoad:
    """A load that has been written but not yet published.

    Attributes:
        based_on: The bronze version the load was prepared against.
        results: The part written to ``file_results``.
        rows: The part written to bronze.
        companions: The parts written to the other tables, keyed by table name.
        added_columns: The columns that schema evolution adds to bronze and the contract.
    """

    based_on: int
    results: MaterializedData
    rows: MaterializedData
    companions: Mapping[str, str]
    added_columns: Sequence[ExpectedColumn] = ()


def load_files(
    stage: Stage,
    warehouse: Warehouse,
    policy: LoadPolicy,
    files: DataFrame,
    loaded_at: datetime | None,
    file_filter: Triage | None = None,
) -> PreparedLoad | None:
    """Run :func:`prepare_load` and :func:`publish_load`, retrying both on a concurrent modification."""

    def attempt_load() -> PreparedLoad | None:
        if load := prepare_load(
            stage, warehouse, policy, files, loaded_at, file_filter
        ):
            publish_load(warehouse, load)
        return load

    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentModificationError):
            return attempt_load()
    return attempt_load()


def prepare_load(
    stage: Stage,
    warehouse: Warehouse,
    policy: LoadPolicy,
    files: DataFrame,
    loaded_at: datetime | None,
    file_filter: Triage | None = None,
) -> PreparedLoad | None:
    """Validate the new files in ``files`` and write an unpublished load. Return None if there are no new files.

    ``files`` is a file listing with a ``run_id`` column.

    Raises:
        UnreadableFile: If a new file cannot be read and there is no ``file_filter`` to exclude it.
    """
    spark = warehouse.spark
    spec = warehouse.spec
    base_version = finalize_last_load(warehouse)
    candidates = discover_new_files(files, warehouse, policy).withColumn(
        "loaded_at", lit(loaded_at or datetime.now(UTC))
    )
    pending, contract = run_concurrently(
        spark, partial(store, candidates), warehouse.contract
    )
    if not pending.row_count:
        return None

    scan = stage.read(pending)
    separators = policy.separators or [spec.separator]
    readable, lines = (
        (file_filter(pending.rows, scan), scan.lines)
        if file_filter
        else (pending.rows, scan.whole())
    )
    validation_results = validate_files(readable, lines, contract, policy)
    if policy.gate is Gate.EVOLVING:
        validation_results = reject_files_over_column_limit(
            store(validation_results).rows, contract
        )
    results = warehouse.file_results.write(validation_results, due=F.sum("rows_loaded"))
    accepted_files = results.rows.filter("file_status = 'LOADED'")
    new_cols = (
        added_columns(accepted_files, contract) if policy.gate is Gate.EVOLVING else []
    )
    skip_malformed = policy.on_error is OnError.SKIP_RECORD

    def write_bronze() -> MaterializedData:
        records = loading.loaded_records(lines, accepted_files, spec, separators)
        valid_records = records.filter("NOT malformed") if skip_malformed else records
        return warehouse.bronze.write(
            loading.build_bronze_rows(
                valid_records, contract.extended(new_cols), policy
            )
        )

    def write_companions() -> dict[str, str]:
        extra_dfs = (
            {
                "expected_columns": create_small_df(
                    spark, new_cols, EXPECTED_COLUMNS_SCHEMA
                )
            }
            if new_cols
            else {}
        )
        if skip_malformed:
            records = loading.loaded_records(
                lines, accepted_files.filter("errors_seen > 0"), spec, separators
            )
            extra_dfs["rejected_lines"] = loading.rejected_lines(records)
        return write_companion_tables(warehouse, results, **extra_dfs)

    bronze_part, companions = run_concurrently(spark, write_bronze, write_companions)
    if bronze_part.row_count != results.metrics["due"]:
        raise RuntimeError(
            f"Wrote {bronze_part.row_count} rows for files that hold {results.metrics['due']} records"
        )
    return PreparedLoad(base_version, results, bronze_part, companions, new_cols)


def validate_files(
    files: DataFrame, lines: DataFrame, contract: Contract, policy: LoadPolicy
) -> DataFrame:
    """Return validation results for ``files``, which must have ``run_id``, ``loaded_at`` and ``loaded_before``."""
    profile_files = file_layouts if policy.gate is Gate.SAME_HEADER else file_profiles
    profiles = with_profiles(
        files, profile_files(lines, policy.separators or [contract.spec.separator])
    )
    return loading.build_load_results(
        validate_schemas(profiles, contract, policy.gate), policy.on_error
    )


def write_companion_tables(
    warehouse: Warehouse, results: MaterializedData, **extra_dfs: DataFrame
) -> dict[str, str]:
    """Write the ledger rows and audit events for a ``file_results`` part, along with any ``extra_dfs``.

    Returns the names of all non-empty parts, including ``results``, keyed by table name.
    """
    table_dfs = {
        "ledger": loading.build_ledger_rows(results.rows, warehouse.ledger.read()),
        "audit_events": build_file_events(results.rows, lit(datetime.now(UTC))),
        **extra_dfs,
    }
    writes = (
        partial(getattr(warehouse, name).write, df) for name, df in table_dfs.items()
    )
    parts = {
        **dict(zip(table_dfs, run_concurrently(warehouse.spark, *writes), strict=True)),
        "file_results": results,
    }
    return {
        name: getattr(warehouse, name).part_name(part.path)
        for name, part in parts.items()
        if part.row_count
    }


def publish_load(
    warehouse: Warehouse,
    load: PreparedLoad,
    add: Sequence[str] = (),
    remove: Sequence[str] = (),
) -> None:
    """Commit a load to bronze and its companion tables."""
    publish_bronze_rows(warehouse, load, add, remove)
    finalize_last_load(warehouse)


def publish_bronze_rows(
    warehouse: Warehouse,
    load: PreparedLoad,
    add: Sequence[str] = (),
    remove: Sequence[str] = (),
) -> None:
    """Atomically commit a load to bronze, also adding the parts in ``add`` and removing the files in ``remove``."""
    parts = [*add, *get_non_empty_paths(load.rows)]
    metadata = {
        _LOAD_METADATA_KEY: load.companions,
        _LOAD_NUMBER_METADATA_KEY: load.based_on + 1,
    }
    warehouse.bronze.publish(
        parts, (), load.rows.rows.schema, metadata, load.based_on, remove
    )


def finalize_last_load(warehouse: Warehouse) -> int:
    """Publish any pending companion parts of the latest bronze load, and return the bronze version number.

    Safe to call concurrently: each table records its latest load number, so only one run can publish a given part.
    """
    bronze_version = warehouse.bronze.version()
    load_number = bronze_version.notes.get(_LOAD_NUMBER_METADATA_KEY, 0)
    for table_name, part in bronze_version.notes.get(_LOAD_METADATA_KEY, {}).items():
        table = getattr(warehouse, table_name)
        while (table_version := table.version()).notes.get(
            _LOAD_NUMBER_METADATA_KEY, 0
        ) < load_number:
            with suppress(ConcurrentModificationError):
                table.publish(
                    [part],
                    notes={_LOAD_NUMBER_METADATA_KEY: load_number},
                    based_on=table_version.number,
                )
    return bronze_version.number


def discover_new_files(
    files: DataFrame, warehouse: Warehouse, policy: LoadPolicy
) -> DataFrame:
    """Return the files not recorded in any ``policy.remember`` source, with ``run_id`` and ``loaded_before``."""
    ledger = warehouse.ledger.read()
    history_readers = {
        Memory.GOLD: warehouse.gold.read,
        Memory.BRONZE: warehouse.bronze.read,
        Memory.LEDGER: lambda: get_successful_attempts(ledger),
        Memory.RESULTS: lambda: warehouse.file_results.read().filter(
            "blocking_file IS NULL"
        ),
    }
    pending = new_files(
        files, *(history_readers[source]() for source in policy.remember)
    )
    return (
        pending.withColumn("loaded_before", lit(False))
        if policy.force
        else mark_loaded_before(pending, ledger)
    )
