"""Shuffle large numbers of small records by batching them into a few Spark rows.

Deduplication compares one or two hashes per word of a corpus. As individual Spark rows, these would be several times the
size of the text. A *message* is a single row holding all records that one block of documents sends to one shard of the
hash space, or the shard's responses to that block. Spark shuffles and groups the messages; tasks work on NumPy records.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tapedeck.llm.arrays import (
    binary_array,
    raw_bytes,
    make_records,
    run_starts,
    scale_hashes,
)
from tapedeck.llm.execution import materialize
from tapedeck.session import get_shuffle_partitions

# ``answered`` marks a response, which is routed back to its source block.
MESSAGE_SCHEMA = (
    "block int, shard int, answered boolean, compressed boolean, payload binary"
)

# Occurrence count of a key from :func:`shard_keys`.
KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])

# Smaller payloads do not justify a compression call each, so they rely on Spark's shuffle compression.
_MIN_COMPRESS_BYTES = 1024

ShardReducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Parcels:
    """A DataFrame of ``MESSAGE_SCHEMA`` rows whose payloads hold records of type ``dtype``."""

    rows: DataFrame
    dtype: np.dtype
    shards: int

    def answer(self, reducer: ShardReducer, dtype: np.dtype) -> "Parcels":
        """Group request records by shard, reduce them, and address responses of type ``dtype`` to the source blocks.

        ``reducer`` takes a shard's records and returns the indices of the records it responds to, and the responses.
        """
        request_dtype = self.dtype

        def reduce_shard(messages: pa.Table) -> pa.Table:
            source_blocks, requests = unpack_payloads(
                messages.filter(pc.invert(messages["answered"])), request_dtype
            )
            request_indices, responses = reducer(requests)
            block_ids, compressed, payloads = pack_payloads(
                source_blocks[request_indices], responses
            )
            response_table = build_message_table(
                block_ids, messages["shard"][0].as_py(), True, compressed, payloads
            )
            return pa.concat_tables(
                [
                    response_table,
                    messages.filter(messages["answered"]).select(
                        response_table.column_names
                    ),
                ]
            )

        partitioned = self.rows.repartitionById(
            min(self.shards, get_shuffle_partitions(self.rows.sparkSession)), "shard"
        )
        return Parcels(
            partitioned.groupBy("shard").applyInArrow(reduce_shard, MESSAGE_SCHEMA),
            dtype,
            self.shards,
        )

    def stored(self) -> "Parcels":
        """Return a copy with the messages materialized to shared scratch storage."""
        return replace(self, rows=materialize(self.rows).rows)


def shard_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Convert 64-bit hashes to keys with the shard id in the high 32 bits and a 32-bit fingerprint in the low bits."""
    keys = scale_hashes(hashes, n_shards)
    keys <<= 32
    keys |= hashes.astype(np.uint32)
    return keys


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate key counts so a block sends each key only once. Return shard ids and ``KEY_COUNT_DTYPE`` records."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return distinct_keys >> 32, make_records(KEY_COUNT_DTYPE, distinct_keys, counts)


def sum_counts_by_key(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Sum each ``counts`` array by key within one shard. Totals are aligned with ``keys`` and saturate at 2**32 - 1."""
    # Packing each key with its index and sorting in place is several times faster than argsort.
    packed_keys = keys << 32
    packed_keys |= np.arange(len(keys), dtype=np.uint32)
    packed_keys.sort()
    group_ids = np.empty(len(keys), np.int64)
    group_ids[packed_keys.astype(np.uint32)] = np.cumsum(run_starts(packed_keys >> 32))
    return [
        np.bincount(group_ids, values).clip(max=2**32 - 1).astype(np.uint32)[group_ids]
        for values in counts
    ]


def build_message_table(
    block: np.ndarray | int,
    shard: np.ndarray | int,
    answered: bool,
    compressed: bool,
    payloads: pa.Array,
) -> pa.Table:
    """Build a ``MESSAGE_SCHEMA`` table with one row per payload."""
    n_rows = len(payloads)
    return pa.table(
        {
            "block": np.full(n_rows, block, np.int32),
            "shard": np.full(n_rows, shard, np.int32),
            "answered": np.full(n_rows, answered),
            "compressed": np.full(n_rows, compressed),
            "payload": payloads,
        }
    )


def pack_payloads(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, bool, pa.Array]:
    """Serialize records by destination. Return the distinct destinations, a compression flag and the payloads."""
    if np.any(destinations[1:] < destinations[:-1]):
        order = np.argsort(destinations, kind="stable")
        destinations, records = destinations[order], records.take(order)
    offsets = np.append(np.flatnonzero(run_starts(destinations)), len(destinations))
    if records.nbytes < _MIN_COMPRESS_BYTES * len(offsets):
        return (
            destinations[offsets[:-1]],
            False,
            binary_array(records.view(np.uint8), offsets * records.itemsize),
        )
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress(records[start:stop], compressor) for start, stop in pairwise(offsets)
    ]
    return destinations[offsets[:-1]], True, pa.array(payloads, pa.binary())


def unpack_payloads(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize message payloads. Return the block id of each record, and the records."""
    uncompressed = messages.filter(pc.invert(messages["compressed"]))
    compressed = messages.filter(messages["compressed"])
    data, offsets = raw_bytes(uncompressed["payload"].combine_chunks())
    decompressor = zstandard.ZstdDecompressor()
    chunks = [
        _decompress(payload.as_buffer(), dtype, decompressor)
        for payload in compressed["payload"]
    ]
    payload_sizes = np.append(
        np.diff(offsets), np.array([len(chunk) for chunk in chunks], np.int64)
    )
    block_ids = np.append(
        uncompressed["block"].to_numpy(), compressed["block"].to_numpy()
    )
    return np.repeat(block_ids, payload_sizes // dtype.itemsize), np.concatenate(
        [data, *chunks]
    ).view(dtype)


def _compress(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress records field by field. Numeric fields are byte-shuffled so that their unused bytes compress away."""
    byte_matrix = records.view(np.uint8).reshape(len(records), -1)
    stream = compressor.compressobj(records.nbytes)
    chunks = []
    for field_dtype, offset in records.dtype.fields.values():
        field_bytes = byte_matrix[:, offset : offset + field_dtype.itemsize]
        chunks.append(
            stream.compress(
                np.ascontiguousarray(
                    field_bytes if field_dtype.kind == "V" else field_bytes.T
                ).ravel()
            )
        )
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _decompress(
    payload: pa.Buffer, dtype: np.dtype, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    data = np.frombuffer(decompressor.decompress(payload), np.uint8)
    n_records = len(data) // dtype.itemsize
    byte_matrix = np.empty((n_records, dtype.itemsize), np.uint8)
    for field_dtype, offset in dtype.fields.values():
        end = offset + field_dtype.itemsize
        field_bytes = data[n_records * offset : n_records * end]
        byte_matrix[:, offset:end] = (
            field_bytes.reshape(n_records, -1)
            if field_dtype.kind == "V"
            else field_bytes.reshape(-1, n_records).T
        )
    return byte_matrix.ravel()
