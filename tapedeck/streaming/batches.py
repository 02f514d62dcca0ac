"""Helpers for starting streaming queries and making micro-batch writes idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapedeck.session import is_local, get_shuffle_partitions, using_setting
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import scratch_scope
from tapedeck.storage.tables import Table

_SMALL_STATE_PARTITIONS = 4
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its ID, then frees the batch's scratch space."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def foreach_trigger(
    spark: SparkSession, handler: Callable[[int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with the batch ID on every trigger, for jobs that poll for new input."""
    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return foreach_batch(triggers, lambda _, batch_id: handler(batch_id))


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint."""
    writer = writer.option("checkpointLocation", warehouse.checkpoint(name))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def start_with_small_state(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """:func:`start` a query with bounded state, using few partitions since each commits files in every micro-batch."""
    num_partitions = min(
        get_shuffle_partitions(warehouse.spark), _SMALL_STATE_PARTITIONS
    )
    with using_setting(warehouse.spark, "spark.sql.shuffle.partitions", num_partitions):
        return start(writer, warehouse, name, interval)


def start_with_large_state(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """:func:`start` a query with unbounded state, using the on-disk RocksDB state store with changelog checkpointing.

    The first run fixes the number of state partitions: the session's shuffle partition count, capped at one per core in
    local mode.
    """
    spark = warehouse.spark
    num_partitions = get_shuffle_partitions(warehouse.spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    with (
        using_setting(spark, "spark.sql.shuffle.partitions", num_partitions),
        using_setting(
            spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        using_setting(
            spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return start(writer, warehouse, name, interval)


def is_batch_committed(table: Table, stream: str, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, as when Spark replays it after a restart."""
    last_batch_id = table.note(stream)
    return last_batch_id is not None and last_batch_id >= batch_id


def append_once(table: Table, rows: DataFrame, stream: str, batch_id: int) -> None:
    """Append a micro-batch idempotently: commit its ID with its rows, and skip it if it is already committed."""
    if not is_batch_committed(table, stream, batch_id):
        table.append(rows, {stream: batch_id})
        table.fold()
