"""Write text files with caller-specified names, which Spark's built-in writers do not support.

Lines are packed into blocks and compressed in parallel. Each file is then written by concatenating its blocks, which
also works for gzip because concatenated members form a valid archive.
"""

import codecs
import gzip
import zlib
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tapedeck.operators.records import PATH
from tapedeck.session import cap_size_conf
from tapedeck.shipping import ship_library
from tapedeck.sources.folders import Folder

# Enough lines to compress well while keeping each block small.
LINES_PER_BLOCK = 8192
GZIP_LEVEL = 4

# A Python worker holds several copies of a batch, and Spark's default batch would contain thousands of blocks.
_BATCH_BYTES = 1024**2

# A batch holds at least one row, so a block of long lines is split across rows to stay within the batch limit.
_PIECE_BYTES = _BATCH_BYTES // 2


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so Python workers get a few blocks at a time, even in large partitions."""
    return cap_size_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )


def pack_blocks(
    lines: DataFrame, keys: Sequence[str], order_by: Sequence[str], compress: Column
) -> DataFrame:
    """Group by ``keys`` and concatenate ``line_text`` into a binary ``content`` column. Each group must be small.

    A group's bytes are split into rows of bounded size, numbered by ``piece``. Only the last piece is guaranteed to end
    on a line boundary. Evaluate the result under :func:`limit_arrow_batch_size`, as :func:`write_files` does.
    """

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = zip(
                batch["content"].to_pylist(), batch["compress"].to_pylist(), strict=True
            )
            encoded = [
                gzip.compress(data, GZIP_LEVEL, mtime=0) if use_gzip else data
                for data, use_gzip in blocks
            ]
            yield batch.set_column(
                0, "content", pa.array(encoded, batch["content"].type)
            )

    # Readers treat CRLF as a line ending, so double a trailing carriage return to preserve it.
    escaped_line = expr(
        r"""CASE WHEN contains(line_text, '\n') THEN raise_error('A line holds a line feed')
                 WHEN endswith(line_text, '\r') THEN concat(line_text, '\r') ELSE line_text END AS line_text"""
    )
    sorted_lines = sort_array(collect_list(struct(*order_by, escaped_line)))[
        "line_text"
    ]
    content = concat(array_join(sorted_lines, "\n"), lit("\n")).cast("binary")
    split_sql = f"transform(sequence(1, length(whole), {_PIECE_BYTES}), start -> substring(whole, start, {_PIECE_BYTES}))"
    blocks = lines.groupBy(*keys).agg(content.alias("whole"))
    pieces = blocks.select(*keys, posexplode(expr(split_sql)).alias("piece", "content"))
    uncompressed = pieces.select("content", compress.alias("compress"), *keys, "piece")
    return uncompressed.mapInArrow(compress_blocks, uncompressed.schema).drop(
        "compress"
    )


def write_files(blocks: DataFrame, root: str) -> None:
    """Write one file per ``relative_path`` under the fully qualified folder ``root``.

    Each file's ``content`` is ordered by ``block`` and ``piece``. Files appear atomically and existing files are
    skipped, so task retries are safe. A null block represents an empty file.
    """
    ship_library(blocks.sparkSession)
    ordered = (
        blocks.repartition(PATH)
        .sortWithinPartitions(PATH, "block", "piece")
        .select(PATH, "content")
    )
    with limit_arrow_batch_size(blocks.sparkSession):
        ordered.mapInArrow(partial(_write_partition, root), "unused int").write.format(
            "noop"
        ).mode("append").save()


def _write_partition(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for path, blocks in groupby(rows, itemgetter(0)):
        if not folder.has(path):
            contents = (content for _, content in blocks)
            folder.write(
                path,
                chain(
                    [_escape_leading_bom(next(contents), path.endswith(".gz"))],
                    contents,
                ),
            )
    yield from ()


def _escape_leading_bom(block: bytes | None, compressed: bool) -> bytes:
    """Return a file's first block with any leading byte order mark (BOM) doubled, since readers strip one."""
    encode = partial(gzip.compress, mtime=0) if compressed else bytes
    if block is None:
        return encode(b"")
    head = (
        zlib.decompressobj(wbits=31).decompress(block, len(codecs.BOM_UTF8))
        if compressed
        else block
    )
    return (
        encode(codecs.BOM_UTF8) + block if head.startswith(codecs.BOM_UTF8) else block
    )
