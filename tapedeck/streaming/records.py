"""Streaming jobs that validate, deduplicate and upsert bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapedeck.functions.lineage import content_digest
from tapedeck.operators.quality import explain_invalid_records, get_valid_records
from tapedeck.operators.silver import clean_view_by_row
from tapedeck.plans.merge import get_or_create_current_gold, upsert_rows
from tapedeck.plans.upkeep import failover_table
from tapedeck.session import run_concurrently
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.tables import Table
from tapedeck.streaming.batches import (
    append_once,
    foreach_batch,
    is_batch_committed,
    start,
    start_with_large_state,
)


def get_accepted_table(warehouse: Warehouse) -> Table:
    return warehouse.table("accepted", warehouse.spec.schema)


def split_by_quality(
    bronze_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Route valid rows to :func:`get_accepted_table` and the rest, with their failed rules, to the failover table."""
    query_name = "split_by_quality"
    spec = warehouse.spec

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: append_once(
                get_accepted_table(warehouse),
                get_valid_records(batch_df, spec),
                query_name,
                batch_id,
            ),
            lambda: append_once(
                failover_table(warehouse),
                explain_invalid_records(batch_df, spec),
                query_name,
                batch_id,
            ),
        )

    return start(
        foreach_batch(bronze_df, route_batch), warehouse, query_name, trigger_interval
    )


def get_distinct_records_table(warehouse: Warehouse) -> Table:
    return warehouse.table("distinct_records", warehouse.spec.schema)


def drop_repeated_records(
    bronze_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the first row per payload to :func:`get_distinct_records_table`. State holds one digest per payload."""
    query_name = "drop_repeated_records"
    table = get_distinct_records_table(warehouse)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, query_name, batch_id):
            # The rows are already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, {query_name: batch_id})

    deduplicated_df = bronze_df.withColumn(
        "_digest", content_digest(warehouse.spec.payload)
    ).dropDuplicates(["_digest"])
    return start_with_large_state(
        foreach_batch(deduplicated_df.drop("_digest"), append_batch),
        warehouse,
        query_name,
        trigger_interval,
    )


def upsert_on_arrival(
    bronze_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert valid rows into the current gold table.

    Only a strictly higher-ranked version replaces a stored row, so stale rows and replayed batches have no effect.
    """
    get_or_create_current_gold(warehouse)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_rows(warehouse, clean_view_by_row(batch_df, warehouse.spec))

    return start(
        foreach_batch(bronze_df, upsert_batch),
        warehouse,
        "upsert_on_arrival",
        trigger_interval,
    )
