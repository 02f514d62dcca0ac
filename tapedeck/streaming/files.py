"""Streaming jobs that process files as they arrive.

Spark's file source skips empty files and certain file names, and tracks every path it has seen in a single process.
Instead, each trigger lists the folder in Spark tasks and checks the listing against a table to identify new files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapedeck.operators.discovery import new_files
from tapedeck.operators.gate import header_alerts
from tapedeck.operators.records import PATH
from tapedeck.plans.ingest import ingest
from tapedeck.plans.loads import discover_new_files
from tapedeck.policy import LoadPolicy, Memory
from tapedeck.sources.landing import LandingFolder
from tapedeck.sources.stage import Stage
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import store
from tapedeck.storage.tables import Table
from tapedeck.streaming.batches import (
    append_once,
    foreach_batch,
    foreach_trigger,
    start,
)

# A replayed batch finds its files in the results table. Files already in the ledger are recorded as skipped.
ON_ARRIVAL_POLICY = LoadPolicy(remember=(Memory.RESULTS,))

ALERTS_SCHEMA = """
    relative_path string, column_name string, alert string, file_position bigint, expected_position bigint,
    arrived_at timestamp
"""


def ingest_on_arrival(
    landing: LandingFolder,
    warehouse: Warehouse,
    policy: LoadPolicy = ON_ARRIVAL_POLICY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each batch of arriving files as an audited run.

    Rejected or malformed files are recorded without stopping the stream. An unexpected error stops it so that the
    batch is retried; a corrupt file can be replaced or removed before the retry.
    """

    def ingest_new_files(_: int) -> None:
        effective_policy = replace(
            policy, remember=tuple({*policy.remember, Memory.RESULTS})
        )
        pending_files = store(
            discover_new_files(landing.listing(), warehouse, effective_policy).drop(
                "loaded_before"
            )
        )
        if pending_files.row_count:
            ingest(
                landing, warehouse, effective_policy, files=pending_files.rows
            ).raise_for_error()
            for table in (
                warehouse.bronze,
                warehouse.ledger,
                warehouse.file_results,
                warehouse.audit_events,
            ):
                table.fold()

    return start(
        foreach_trigger(warehouse.spark, ingest_new_files),
        warehouse,
        "ingest_on_arrival",
        trigger_interval,
    )


def get_schema_alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("schema_alerts", ALERTS_SCHEMA)


def alert_on_schema_drift(
    listing_df: DataFrame,
    stage: Stage,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to :func:`get_schema_alerts_table` when a file in the stream has added, missing or reordered columns."""
    query_name = "alert_on_schema_drift"
    contract = warehouse.contract().required()

    def check_headers(batch_df: DataFrame, batch_id: int) -> None:
        files = store(batch_df)
        alerts_df = header_alerts(
            files.rows, stage.read(files, headers_only=True).lines, contract
        )
        append_once(get_schema_alerts_table(warehouse), alerts_df, query_name, batch_id)

    return start(
        foreach_batch(listing_df, check_headers),
        warehouse,
        query_name,
        trigger_interval,
    )


def watch_headers(
    landing: LandingFolder, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Like :func:`alert_on_schema_drift`, but for a landing folder. Opens each file once and reads only its header."""
    contract = warehouse.contract().required()
    alerts_table = get_schema_alerts_table(warehouse)
    checked_table = warehouse.table("checked_headers", "file_name string")

    def check_headers(_: int) -> None:
        files = store(new_files(landing.listing(), checked_table.read()))
        if files.row_count:
            alerts_df = header_alerts(
                files.rows, landing.read(files, headers_only=True).lines, contract
            )
            # A stop between the two appends causes the files to be reprocessed; the anti join avoids duplicate alerts.
            alerts_table.append(
                alerts_df.join(
                    alerts_table.read().select(PATH).distinct(), PATH, "left_anti"
                )
            )
            checked_table.append(files.rows.selectExpr(f"{PATH} AS file_name"))
            alerts_table.fold()
            checked_table.fold()

    return start(
        foreach_trigger(warehouse.spark, check_headers),
        warehouse,
        "watch_headers",
        trigger_interval,
    )
