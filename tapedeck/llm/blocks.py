"""Materialize a corpus as compressed blocks for multi-pass operators.

Block numbers are stable even if an executor is lost, so corpus-wide results can be routed to a block in a later pass
by position alone. Blocks store complete rows, so ids, duplicate rows and extra columns need no special handling.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegralType, StructType

from tapedeck.llm.arrays import counts_to_offsets, raw_bytes
from tapedeck.llm.execution import materialize
from tapedeck.llm.parcels import (
    MESSAGE_SCHEMA,
    Parcels,
    pack_payloads,
    build_message_table,
    unpack_payloads,
)
from tapedeck.session import get_shuffle_partitions, get_size_conf
from tapedeck.shipping import ship_library
from tapedeck.storage.scratch import MaterializedData

# Default block size. A task needs memory of about 30 times the block size or the longest text, whichever is larger.
BLOCK_BYTES = 6 << 20

# Spark config key that overrides the default block size for every operator in a job, e.g. ``300m``.
BLOCK_BYTES_SETTING = "spark.tapedeck.llm.blockBytes"

# Pairs of (shard ids, records), with one id per record. If the ids are None, the records are a block's replies to itself.
ShardMessages = Iterable[tuple[np.ndarray | None, np.ndarray]]


class Block:
    """A block of rows deserialized within a task.

    Attributes:
        rows: The columns ``id`` and ``text``, followed by the other input columns.
        ids, has_id: The row ids and their non-null mask.
        data, offsets: The concatenated text bytes and the start offset of each text.
        shards: The number of shards that the corpus's hashes are partitioned into.
    """

    def __init__(self, number: int, payload: pa.Buffer, shards: int) -> None:
        self.number = number
        self.shards = shards
        self.rows = pa.ipc.open_stream(
            payload, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        self.ids = self.rows["id"].fill_null(0).to_numpy()
        self.has_id = self.rows["id"].is_valid().to_numpy(zero_copy_only=False)
        self.data, self.offsets = raw_bytes(self.rows["text"])


@dataclass(frozen=True)
class Blocks:
    """All blocks of a corpus. ``names`` maps the columns of ``schema`` to the input column names, in input order."""

    stored: MaterializedData
    schema: StructType
    names: dict[str, str]
    shards: int

    @classmethod
    def write(
        cls, docs: DataFrame, id_col: str, text_col: str, block_bytes: int | None
    ) -> "Blocks":
        """Write ``docs`` as blocks in a single pass without a shuffle, with one shard per ``block_bytes`` of text."""
        block_bytes = _resolve_block_size(docs.sparkSession, block_bytes)
        if not isinstance(docs.schema[id_col].dataType, IntegralType):
            raise TypeError(f"The column {id_col} must hold integers")
        names = {
            "text" if name == text_col else f"c{index}": name
            for index, name in enumerate(docs.columns)
        }
        rows = docs.toDF(*names).select(
            col(f"c{docs.columns.index(id_col)}").cast("long").alias("id"),
            col("text").cast(
                "binary" if docs.schema[text_col].dataType == BinaryType() else "string"
            ),
            *(name for name in names if name != "text"),
        )
        ship_library(docs.sparkSession)
        packed_df = rows.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes),
            "text_bytes long, payload binary",
        )
        indexed_df = packed_df.withColumns(
            {
                "task": spark_partition_id(),
                "turn": monotonically_increasing_id() % 2**33,
            }
        )
        stored = materialize(
            indexed_df,
            row_group_bytes=1 << 20,
            text_bytes=F.sum("text_bytes"),
            last_task=F.max("task"),
        )
        return cls(
            stored,
            rows.schema.toNullable(),
            names,
            (stored.metrics["text_bytes"] or 0) // block_bytes + 1,
        )

    def send(
        self,
        func: Callable[..., ShardMessages],
        dtype: np.dtype,
        replies: Parcels | None = None,
    ) -> Parcels:
        """Send records from each block to the shards. ``func`` takes a block, and its ``replies`` if given."""

        def emit_messages(
            block: Block, *block_replies: np.ndarray
        ) -> Iterator[pa.Table]:
            for shard_ids, records in func(block, *block_replies):
                target_shards = (
                    np.full(len(records), block.number % block.shards)
                    if shard_ids is None
                    else shard_ids
                )
                distinct_shards, compressed, payloads = pack_payloads(
                    target_shards, records
                )
                yield build_message_table(
                    block.number,
                    distinct_shards,
                    shard_ids is None,
                    compressed,
                    payloads,
                )

        return Parcels(
            self.visit(emit_messages, StructType.fromDDL(MESSAGE_SCHEMA), replies),
            dtype,
            self.shards,
        )

    def visit(
        self,
        func: Callable[..., Iterable[pa.Table]],
        schema: StructType,
        replies: Parcels | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, along with the block's ``replies`` if given, and return the output rows."""
        num_shards = self.shards
        arrow_schema = to_arrow_schema(schema)
        dtype = replies.dtype if replies else None
        blocks_df, num_partitions = self._numbered()

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, payload in zip(
                    batch["block"], batch["payload"], strict=True
                ):
                    for table in func(
                        Block(number.as_py(), payload.as_buffer(), num_shards)
                    ):
                        yield from table.cast(arrow_schema).to_batches()

        def map_block_with_replies(
            block_table: pa.Table, reply_table: pa.Table
        ) -> pa.Table:
            block = Block(
                block_table["block"][0].as_py(),
                block_table["payload"][0].as_buffer(),
                num_shards,
            )
            tables = [
                table.cast(arrow_schema)
                for table in func(block, unpack_payloads(reply_table, dtype)[1])
            ]
            return pa.concat_tables(tables or [arrow_schema.empty_table()])

        if replies is None:
            return blocks_df.mapInArrow(map_blocks, schema)
        grouped_blocks, grouped_replies = (
            df.repartitionById(num_partitions, "block").groupBy("block")
            for df in (blocks_df, replies.rows)
        )
        return grouped_blocks.cogroup(grouped_replies).applyInArrow(
            map_block_with_replies, schema
        )

    def rewrite(
        self,
        func: Callable[[Block, np.ndarray], Sequence[pa.Array]],
        new_columns_ddl: str,
        replies: Parcels,
    ) -> DataFrame:
        """Return the input rows with rewritten text and the columns defined by ``new_columns_ddl``.

        ``func`` takes a block and its replies, and returns the texts followed by the new columns. New columns replace
        existing columns of the same name.
        """
        new_fields = StructType.fromDDL(new_columns_ddl)
        schema = StructType([*self.schema.fields[2:], self.schema["text"], *new_fields])

        def rewrite_block(block: Block, block_replies: np.ndarray) -> list[pa.Table]:
            return [
                pa.table(
                    [*block.rows.columns[2:], *func(block, block_replies)], schema.names
                )
            ]

        retained_cols = [
            col(internal_name).alias(name)
            for internal_name, name in self.names.items()
            if name.lower() not in new_fields.names
        ]
        return self.visit(rewrite_block, schema, replies).select(
            *retained_cols, *new_fields.names
        )

    def _numbered(self) -> tuple[DataFrame, int]:
        """Return a DataFrame of ``block`` and ``payload``, and the partition count to use for modulo partitioning.

        Blocks are few and large, so hash partitioning would cause skew, doubling the load on some tasks. This numbering
        assigns the blocks written by one task to consecutive partitions.
        """
        spark = self.stored.rows.sparkSession
        num_partitions = max(
            min(self.stored.row_count, get_shuffle_partitions(spark)), 1
        )
        stride = (
            (self.stored.metrics["last_task"] or 0) // num_partitions + 1
        ) * num_partitions + 1
        blocks_df = spark.read.schema(self.stored.rows.schema).parquet(self.stored.path)
        return (
            blocks_df.selectExpr(f"int(task + turn * {stride}) AS block", "payload"),
            num_partitions,
        )


def _resolve_block_size(spark: SparkSession, size: int | None) -> int:
    """Return the validated block size, falling back to the session config and then the default if ``size`` is None."""
    if size is None:
        size = (
            get_size_conf(spark, BLOCK_BYTES_SETTING)
            if spark.conf.get(BLOCK_BYTES_SETTING, None)
            else BLOCK_BYTES
        )
    if not 1 <= size <= 1 << 30:
        raise ValueError(
            "A block must hold between one byte and one gibibyte, since positions in it have 32 bits"
        )
    return size


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for _, slices in groupby(_split_batches(batches, block_bytes), itemgetter(0)):
        rows = pa.concat_batches([batch_slice for _, batch_slice in slices])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        text_bytes = pc.sum(pc.binary_length(rows["text"]), min_count=0).as_py()
        yield pa.record_batch(
            {"text_bytes": [text_bytes], "payload": [sink.getvalue().to_pybytes()]}
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at block boundaries, yielding (block index, batch slice) pairs."""
    bytes_read = 0
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = bytes_read + counts_to_offsets(
            lengths + (batch.nbytes - lengths.sum()) // len(batch)
        )
        bytes_read = offsets[-1]
        block_ranges = np.unique(
            offsets[:-1] // block_bytes, return_index=True, return_counts=True
        )
        for block_index, start, count in zip(*block_ranges, strict=True):
            yield block_index, batch.slice(start, count)
