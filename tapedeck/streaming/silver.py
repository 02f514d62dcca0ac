"""Incrementally maintain the silver table, a materialized clean view of a stream of bronze rows.

The view is not monotonic: a late invalid row or a threshold change can reject a trusted load, and an undersized load
can be readmitted. Each batch therefore updates the running counts per load and ranks its rows against the current
silver rows. History is read only when a load's trust status changes, and then only rows from readmitted loads or for
keys whose silver row was retracted are reconsidered. Only upserts and deletes are written.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from tapedeck.operators.joins import broadcast_limit, lookup_join, text_equals_by_hash
from tapedeck.operators.merging import upsert_changes
from tapedeck.operators.quality import (
    judge_sizes,
    load_counts,
    filter_to_loads,
    get_trusted_rows,
)
from tapedeck.operators.silver import select_latest_versions
from tapedeck.session import run_concurrently
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import LOAD_KEY, RECORD_KEY, FeedSpec
from tapedeck.storage.scratch import MaterializedData, store
from tapedeck.storage.tables import KeyedTable
from tapedeck.streaming.batches import (
    append_once,
    foreach_batch,
    is_batch_committed,
    start,
)

_STREAM_NAME = "keep_silver_current"
_LOAD_QUALITY_SCHEMA = f"{LOAD_KEY} string, record_count bigint, bad_rows bigint, was_trusted boolean, trusted boolean"
_READMITTED_CONDITION = "trusted AND NOT was_trusted"


def get_silver_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("silver", [warehouse.spec.key], warehouse.spec.schema)


def maintain_silver_table(
    bronze_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update :func:`get_silver_table` on each batch to match the clean view of all rows received so far."""
    return start(
        foreach_batch(bronze_df, partial(refresh_silver, warehouse)),
        warehouse,
        _STREAM_NAME,
        trigger_interval,
    )


def refresh_silver(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch. Silver commits last and records the load quality version it used, so replays start from it."""
    spec = warehouse.spec
    silver_table = get_silver_table(warehouse)
    if is_batch_committed(silver_table, _STREAM_NAME, batch_id):
        return
    history_table = warehouse.table("silver_received", spec.schema)
    quality_table = warehouse.table("silver_verdicts", _LOAD_QUALITY_SCHEMA)
    history_df = history_table.read()
    previous_quality_df = quality_table.read(silver_table.note("verdicts_version") or 0)
    _, loads = run_concurrently(
        warehouse.spark,
        partial(append_once, history_table, batch, _STREAM_NAME, batch_id),
        partial(
            judge_sizes, _update_load_counts(previous_quality_df, batch, spec), spec
        ),
    )
    quality_df = loads.rows.selectExpr(
        "*", "NOT small AND bad_rows = 0 AS trusted"
    ).drop("threshold", "small")
    write_result = quality_table.replace(
        quality_df,
        changed=expr("count_if(trusted <> was_trusted)"),
        readmitted_bytes=_sum_key_bytes(_READMITTED_CONDITION),
        rejected_bytes=_sum_key_bytes("NOT trusted"),
    )
    # The lookups below broadcast only the rejected keys. Passing their size avoids materializing them to measure it.
    loads = replace(loads, size_bound=write_result.metrics["rejected_bytes"])

    current_df = silver_table.read()
    candidates_df = batch.select(*spec.columns)
    retracted_keys = None
    if write_result.metrics["changed"]:
        retracted_keys = store(
            filter_to_loads(current_df, loads.rejected(), loads.size_bound).select(
                spec.key
            )
        )
        readmitted_df = quality_df.filter(_READMITTED_CONDITION)
        readmitted_bytes = write_result.metrics["readmitted_bytes"]
        candidates_df = candidates_df.union(
            _get_historical_candidates(
                history_df, retracted_keys, readmitted_df, readmitted_bytes, spec
            )
        )
        current_df = get_trusted_rows(current_df, spec, loads)
    latest_df = select_latest_versions(
        get_trusted_rows(candidates_df, spec, loads), spec
    )
    upserts_df = upsert_changes(latest_df, current_df, spec).drop("merge_action")
    deletes_df = None
    if retracted_keys and retracted_keys.row_count:
        upserts_df = store(upserts_df).rows
        deletes_df = retracted_keys.rows.join(upserts_df, spec.key, "left_anti")
    silver_table.upsert(
        upserts_df,
        deleted=deletes_df,
        notes={
            _STREAM_NAME: batch_id,
            "verdicts_version": quality_table.version().number,
        },
    )


def _update_load_counts(
    quality_df: DataFrame, batch: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Add the batch to each load's counts. ``was_trusted`` holds the previous trust status, or null for a new load."""
    return (
        quality_df.unionByName(load_counts(batch, spec), allowMissingColumns=True)
        .groupBy(LOAD_KEY)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("bad_rows").alias("bad_rows"),
            F.max("trusted").alias("was_trusted"),
        )
    )


def _sum_key_bytes(condition: str) -> Column:
    """Sum the in-memory key sizes of the loads matching ``condition``: 16 bytes of overhead plus the key's bytes."""
    return expr(
        f"coalesce(sum(IF({condition}, 16 + coalesce(octet_length({LOAD_KEY}), 0), 0)), 0)"
    )


def _get_historical_candidates(
    history_df: DataFrame,
    retracted_keys: MaterializedData,
    readmitted_df: DataFrame,
    readmitted_bytes: int,
    spec: FeedSpec,
) -> DataFrame:
    """Return historical rows that belong to readmitted loads or to keys whose silver row was retracted.

    Scans ``history_df`` only once, unless either lookup is too large to broadcast.
    """
    df = history_df.select(*spec.columns)
    key = spec.key
    if max(readmitted_bytes, retracted_keys.byte_count) > broadcast_limit(
        df.sparkSession
    ):
        return filter_to_loads(df, readmitted_df, readmitted_bytes).union(
            lookup_join(
                df,
                retracted_keys.rows,
                key,
                "left_semi",
                size_bound=retracted_keys.byte_count,
                spread_by=RECORD_KEY,
            )
        )
    return (
        df.join(
            broadcast(readmitted_df.selectExpr(f"{LOAD_KEY} AS _load")),
            text_equals_by_hash(LOAD_KEY, "_load"),
            "left",
        )
        .join(
            broadcast(retracted_keys.rows.toDF("_orphan")),
            text_equals_by_hash(key, "_orphan"),
            "left",
        )
        .filter("_load IS NOT NULL OR _orphan IS NOT NULL")
        .select(*spec.columns)
    )
