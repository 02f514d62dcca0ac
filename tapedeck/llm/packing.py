"""Build unpadded, single-document training sequences using dataset decomposition (Pouransari et al., 2024).

Each document is split by the binary decomposition of its length, so 4,101 tokens become pieces of 4,096, 4 and 1. Each
piece is a separate sequence, and pieces of equal length form a *bucket* from which a trainer draws fixed-length batches.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, lit, make_valid_utf8, when

from tapedeck.llm.arrays import (
    binary_array,
    counts_to_offsets,
    counts_to_segment_ids,
    slices_by_size,
)
from tapedeck.llm.execution import column
from tapedeck.llm.ranks import rank_in_groups
from tapedeck.llm.tokenizing import load_tokenizer
from tapedeck.shipping import ship_library

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_BATCH_BYTES = 4 << 20


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    max_length: int = 4096,
    word_by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append the EOS token ``end_id``, and split into pieces of descending power-of-two lengths.

    Every token belongs to exactly one piece, regardless of text length. A null or empty text yields only the EOS token.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored. Empty
    input produces empty output.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It does not need to exist on the executors.
        max_length: Maximum piece length, a power of two. Longer documents start with one or more pieces of this length.
        word_by_word: Encode each distinct word once, which is several times faster. This is only correct for tokenizers
            that split on whitespace and discard it.

    Returns:
        One row per piece with ``doc_id``, ``start`` (the token offset within the document), ``length``, ``doc_tokens``,
        ``token_ids`` (little-endian unsigned 32-bit integers) and their checksum ``ids_crc32``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        encode = tokenizer.by_word if word_by_word else tokenizer.by_text
        for batch in batches:
            for row_slice in slices_by_size(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _BATCH_BYTES
            ):
                token_ids, token_counts = encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, np.cumsum(token_counts), end_id)
                yield _pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    token_counts.astype(np.int64) + 1,
                    max_length,
                )
        # Release Arrow memory: the worker is reused for other tasks, and its tokenizer already has a large footprint.
        pa.default_memory_pool().release_unused()

    ship_library(docs.sparkSession)
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        make_valid_utf8(column(text_col)).alias("text"),
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Assign bucket slots and sequence ids to the output of :func:`split_into_pieces`. ``token_ids`` is optional.

    ``bucket_slot`` is the 0-based position among pieces of the same length, in a shuffled order that depends only on the
    pieces, so consecutive slots form a batch. ``sequence_id`` is the 0-based position across all buckets, longest pieces
    first. ``offset``, the start of a piece within its sequence, is always 0.
    """
    ranked, bucket_sizes = rank_in_groups(
        pieces, "length", ["doc_id", "start", "ids_crc32"], "bucket_slot"
    )
    preceding_sizes = (
        when(col("length") < length, size).otherwise(0)
        for length, size in sorted(bucket_sizes.items())
    )
    return ranked.withColumns(
        {
            "sequence_id": sum(preceding_sizes, col("bucket_slot")),
            "offset": lit(0).cast("long"),
        }
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // bucket_lengths
    piece_counts[:, 1:] &= 1
    doc_indices = counts_to_segment_ids(piece_counts.sum(axis=1))
    lengths = np.repeat(
        np.tile(bucket_lengths, len(token_counts)), piece_counts.ravel()
    )
    offsets = counts_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - counts_to_offsets(token_counts)[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "token_ids": binary_array(
                token_ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
            ),
        }
    )
