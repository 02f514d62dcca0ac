"""Merge the clean view into gold. Each merge commits atomically, so a failure leaves gold unchanged."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tapedeck.operators.audit import ROWS_INSERTED, ROWS_UPDATED
from tapedeck.operators.merging import (
    ConversionError,
    conform_to_target,
    find_new_rows,
    upsert_changes,
    validate_conversions,
)
from tapedeck.operators.ranking import by_text, latest_per_key
from tapedeck.operators.silver import clean_view
from tapedeck.plans.runs import Outcome, Run, RunResult, audited_run
from tapedeck.session import cap_size_conf
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.tables import KeyedTable

_MERGED_VERSION_METADATA_KEY = "merged_bronze_version"

# Each task sorts its whole input partition to deduplicate by key, and rows are ten times larger in memory than on disk.
_SCAN_PARTITION_BYTES = 32 * 1024**2


def merge_into_gold(
    warehouse: Warehouse,
    declared_types: Mapping[str, str] | None = None,
    *,
    strict: bool = False,
) -> RunResult:
    """Insert clean view rows that are missing from gold, as one audited run. Earlier versions of a key are retained.

    Every column must be convertible to its type in gold and, if listed, to its type in ``declared_types``, which
    supports consumers that need a stricter type than the stored one. A ``strict`` merge also fails if any amount in
    bronze is non-numeric.
    """
    return audited_run(
        warehouse, "a merge", lambda run: run_merge_step(run, declared_types, strict)
    )


def run_merge_step(
    run: Run, declared_types: Mapping[str, str] | None = None, strict: bool = False
) -> None:
    """Merge into gold as part of ``run``, log the step and populate the run result."""
    with _limit_scan_partition_size(run.warehouse):
        _insert_missing_rows(run, declared_types, strict)


def _limit_scan_partition_size(warehouse: Warehouse) -> AbstractContextManager[None]:
    """Cap the scan partition size so that tasks can sort without spilling."""
    return cap_size_conf(
        warehouse.spark, "spark.sql.files.maxPartitionBytes", _SCAN_PARTITION_BYTES
    )


def _insert_missing_rows(
    run: Run, declared_types: Mapping[str, str] | None, strict: bool
) -> None:
    warehouse, result = run.warehouse, run.result
    bronze_version = warehouse.bronze.version().number
    gold_version = warehouse.gold.version().number
    gold = warehouse.gold.read(gold_version)
    try:
        new_rows = find_new_rows(
            clean_view(
                warehouse.bronze.read(bronze_version), warehouse.spec, strict=strict
            ),
            gold,
        )
        conformed = conform_to_target(
            validate_conversions(new_rows, declared_types or {}), dict(gold.dtypes)
        )
    except ConversionError as error:
        result.outcome = Outcome.MERGE_FAILURE
        result.failed_column, result.unconvertible_rows = error.column, error.rows
        run.log("MERGE", str(error), "EXCEPTION")
        return
    inserted = warehouse.gold.append(
        conformed, {_MERGED_VERSION_METADATA_KEY: bronze_version}, based_on=gold_version
    ).row_count
    result.gold_rows_inserted = inserted
    run.log(
        "MERGE",
        f"Rows inserted into gold: {inserted}",
        counts={ROWS_INSERTED: inserted},
    )


def is_gold_stale(warehouse: Warehouse) -> bool:
    """Return whether bronze has changed since the last successful merge."""
    return (
        warehouse.gold.note(_MERGED_VERSION_METADATA_KEY) or 0
    ) != warehouse.bronze.version().number


def get_or_create_current_gold(warehouse: Warehouse) -> KeyedTable:
    """Return the table with one current row per key, initializing it on first use with gold's top-ranked row per key.

    ``merge_action`` records each row's origin: ``KEPT`` from initialization, ``INSERTED`` or ``UPDATED``.
    """
    spec = warehouse.spec
    table = warehouse.keyed_table("gold_current", [spec.key])
    if not table.version().number:
        latest_rows = latest_per_key(warehouse.gold.read(), [spec.key], by_text(spec))
        table.replace(latest_rows.withColumn("merge_action", lit("KEPT")))
    return table


def upsert_into_gold(warehouse: Warehouse) -> RunResult:
    """Upsert the clean view into ``gold_current``, as one audited run. No rows are deleted."""

    def run_steps(run: Run) -> None:
        with _limit_scan_partition_size(warehouse):
            source = clean_view(warehouse.bronze.read(), warehouse.spec)
            inserted, updated = upsert_rows(warehouse, source)
        run.result.gold_rows_inserted, run.result.gold_rows_updated = inserted, updated
        counts = {ROWS_INSERTED: inserted, ROWS_UPDATED: updated}
        run.log(
            "MERGE",
            f"Current rows inserted: {inserted}; updated: {updated}",
            counts=counts,
        )

    return audited_run(warehouse, "an upsert", run_steps)


def upsert_rows(warehouse: Warehouse, source: DataFrame) -> tuple[int, int]:
    """Upsert one row per key into ``gold_current``, and return the inserted and updated row counts."""
    target = get_or_create_current_gold(warehouse)
    version = target.version().number
    changes = upsert_changes(source, target.read(version), warehouse.spec)
    write_result = target.upsert(
        changes, based_on=version, updated=expr("count_if(merge_action = 'UPDATED')")
    )
    return (
        write_result.row_count - write_result.metrics["updated"],
        write_result.metrics["updated"],
    )
