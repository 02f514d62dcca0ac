"""Streaming aggregations over ledger rows and audit events.

Running totals live in Spark's state store. Each batch upserts the totals that changed, so replays are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapedeck.functions.times import utc_date
from tapedeck.operators.audit import IS_FAILURE
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.tables import KeyedTable
from tapedeck.streaming.batches import (
    foreach_batch,
    start_with_large_state,
    start_with_small_state,
)

STALLED_AFTER_SECONDS = 3600

_VOLUME_SCHEMA = """
    load_day date, load_status string, attempts bigint, rows_parsed bigint, rows_loaded bigint, errors_seen bigint,
    last_attempt_at timestamp
"""
_STATUS_SCHEMA = """
    run_id string, event_count bigint, started_at timestamp, last_event_at timestamp, last_step string, run_state string
"""


def get_daily_volume_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "daily_volume", ["load_day", "load_status"], _VOLUME_SCHEMA
    )


def track_daily_volume(
    attempts_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep :func:`get_daily_volume_table` up to date. Late ledger rows count toward the UTC day of their attempt."""
    totals_df = attempts_df.groupBy(
        utc_date("attempted_at").alias("load_day"), "load_status"
    ).agg(
        count("*").alias("attempts"),
        *(
            F.sum(name).alias(name)
            for name in ("rows_parsed", "rows_loaded", "errors_seen")
        ),
        F.max("attempted_at").alias("last_attempt_at"),
    )
    return start_with_small_state(
        _create_upsert_writer(totals_df, get_daily_volume_table(warehouse)),
        warehouse,
        "track_daily_volume",
        trigger_interval,
    )


def track_runs(
    events_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one status row per run from deduplicated events. Read the result with :func:`read_run_status`."""
    deduplicated_df = events_df.drop("message", "result_json").dropDuplicates(
        ["event_id"]
    )
    status_df = deduplicated_df.groupBy("run_id").agg(
        expr("count(*) AS event_count"),
        expr("min(event_time) AS started_at"),
        expr("max(event_time) AS last_event_at"),
        expr("max_by(step_name, struct(seq, event_id)) AS last_step"),
        expr(f"""CASE WHEN bool_or({IS_FAILURE}) THEN 'FAILED'
                        WHEN bool_or(step_name = 'END') THEN 'FINISHED'
                        ELSE 'RUNNING' END AS run_state"""),
    )
    return start_with_large_state(
        _create_upsert_writer(status_df, _get_run_status_table(warehouse)),
        warehouse,
        "track_runs",
        trigger_interval,
    )


def read_run_status(warehouse: Warehouse) -> DataFrame:
    """Return each run as ``FAILED``, ``FINISHED``, ``RUNNING`` or ``STALLED`` (idle while other runs kept logging).

    ``STALLED`` is computed at read time because a stalled run emits no events that would update its row.
    """
    status_df = _get_run_status_table(warehouse).read()
    latest_event_micros = status_df.selectExpr(
        "max(unix_micros(last_event_at))"
    ).scalar()
    is_idle = (
        latest_event_micros - unix_micros("last_event_at")
        > STALLED_AFTER_SECONDS * 1_000_000
    )
    is_stalled = is_idle & (col("run_state") == "RUNNING")
    return status_df.withColumn(
        "run_state", when(is_stalled, "STALLED").otherwise(col("run_state"))
    )


def _get_run_status_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("run_status", ["run_id"], _STATUS_SCHEMA)


def _create_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    return foreach_batch(
        aggregated_df, lambda batch_df, _: table.upsert(batch_df)
    ).outputMode("update")
