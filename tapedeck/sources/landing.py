"""A landing folder of plain or gzip text files. Listing and reading are distributed, so both scale past one machine."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tapedeck.operators.joins import lookup_join
from tapedeck.operators.records import PATH
from tapedeck.session import get_size_conf
from tapedeck.shipping import ship_library
from tapedeck.sources.folders import (
    DRAFT_SUFFIX,
    FILE_READ_ERRORS,
    WITHDRAWN_SUFFIX,
    Folder,
)
from tapedeck.sources.stage import Reading
from tapedeck.storage.files import Location
from tapedeck.storage.scratch import MaterializedData, store

_ENTRIES_SCHEMA = (
    f"{PATH} string, is_file boolean, size_bytes bigint, modified_micros bigint"
)
_READ_SCHEMA = f"{PATH} string, start bigint, line_number bigint, file_row_number bigint, line binary, error string"

_CHUNK_BYTES = 4 * 1024**2
_HEADER_CHUNK_BYTES = 1024

# Every row repeats its file path, so converting a whole chunk of short lines at once would multiply its size.
_LINES_PER_SLICE = 8192

# Until it is concatenated into a batch, even a single-row slice, such as an error row, takes several kilobytes.
_SLICES_PER_BATCH = 256

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 256 * 1024


class LandingFolder:
    """The files under ``root``, regardless of name or size.

    Args:
        in_progress: A regular expression matching the paths of incomplete uploads, such as ``\\.part$``. Only matching
            uploads are excluded from the listing.
    """

    def __init__(
        self, spark: SparkSession, root: str, in_progress: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified().rstrip("/")
        self._in_progress = re.compile(in_progress) if in_progress else None
        ship_library(spark)

    def listing(self) -> DataFrame:
        """List each file's path, size and modification time without opening it. Every action lists the files again."""
        entries = self.spark.range(1, numPartitions=1).selectExpr(
            f"'' AS {PATH}", "false AS is_file"
        )
        # Repartition the top two folder levels so that a single large directory tree is listed in parallel.
        for depth in range(3):
            partitioned = (
                entries.repartition(self.spark.sparkContext.defaultParallelism, PATH)
                if depth
                else entries
            )
            expand_folders = partial(
                _expand_folders, self.root, self._in_progress, depth == 2
            )
            entries = partitioned.mapInArrow(expand_folders, _ENTRIES_SCHEMA)
        return entries.selectExpr(
            PATH, "size_bytes", "timestamp_micros(modified_micros) AS last_modified"
        )

    def read(self, files: MaterializedData, headers_only: bool = False) -> Reading:
        """Read only the given files, once, and materialize their lines with a ``file_row_number`` column.

        Materializing ensures that validation and loading see the same bytes, and lets many tasks parse a large gzip
        file that only one task can decompress. Large uncompressed files are read in splits.
        """
        splits, has_split_files = self._splits(files.rows, whole=headers_only)
        scan = splits.mapInArrow(
            partial(_read_splits, self.root, headers_only), _READ_SCHEMA
        )
        materialized = store(
            scan, {"parquet.block.size": _CHUNK_BYTES}, errors=F.count("error")
        )
        lines = materialized.rows.filter("line IS NOT NULL")
        if has_split_files:
            lines = _renumber_lines_across_splits(lines)
        unreadable = (
            materialized.rows.filter("error IS NOT NULL")
            .groupBy(PATH)
            .agg(F.min("error").alias("error"))
        )
        lines = lines.selectExpr(
            PATH, "line_number", "string(line) AS line_text", "file_row_number"
        )
        return Reading(lines, unreadable if materialized.metrics["errors"] else None)

    def lines(self) -> DataFrame:
        """Return the numbered lines of all files."""
        return self.read(store(self.listing())).whole()

    def withdraw(self, relative_path: str) -> None:
        """Exclude a file, such as a corrupt one, from the listing by renaming it in place with a marker suffix."""
        Folder(self.root).withdraw(relative_path)

    def move(self, files: DataFrame, target: "LandingFolder") -> None:
        """Move files to the same relative paths in ``target``. Missing files are skipped, so task retries are safe."""
        paths = files.select(PATH).repartition(
            self.spark.sparkContext.defaultParallelism, PATH
        )
        moved = paths.mapInArrow(
            partial(_move_files, self.root, target.root), f"{PATH} string"
        )
        moved.write.format("noop").mode("append").save()

    def _splits(self, files: DataFrame, whole: bool) -> tuple[DataFrame, bool]:
        """Return the byte ranges to read, partitioned across tasks, and whether any file has multiple splits."""
        limit = get_size_conf(self.spark, "spark.sql.files.maxPartitionBytes")
        last_start = f"IF({whole} OR endswith({PATH}, '.gz'), 0, greatest(size_bytes - 1, 0) DIV {limit} * {limit})"
        file_sizes = files.selectExpr(PATH, "size_bytes", f"{last_start} AS last_start")
        cost_sql = f"sum(IF({whole}, 0, size_bytes) + {_OPEN_COST_BYTES})"
        total_cost, is_split = file_sizes.selectExpr(
            f"coalesce({cost_sql}, 0)", "count_if(last_start > 0) > 0"
        ).first()
        splits = file_sizes.selectExpr(
            "*", f"explode(sequence(0L, last_start, {limit}L)) AS start"
        ).selectExpr(
            PATH, "start", f"IF(start < last_start, start + {limit}, NULL) AS end"
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_cost // limit
        )
        return splits.repartition(num_partitions, PATH, "start"), is_split


def _renumber_lines_across_splits(lines: DataFrame) -> DataFrame:
    """Convert per-split line and row numbers to per-file numbers by adding the counts of the preceding splits."""
    preceding_splits = (
        Window.partitionBy(PATH)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = {
        "line_number": F.max("line_number"),
        "file_row_number": F.max("file_row_number") + 1,
    }
    offsets = lines.groupBy(PATH, "start").agg(
        *(
            zeroifnull(F.sum(count).over(preceding_splits)).alias(f"{name}_shift")
            for name, count in counts.items()
        )
    )
    with_offsets = lookup_join(lines, offsets, [PATH, "start"], spread_by="line_number")
    return with_offsets.withColumns(
        {name: col(name) + col(f"{name}_shift") for name in counts}
    )


def _expand_folders(
    root: str,
    in_progress: re.Pattern | None,
    to_the_bottom: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each folder with its contents, recursively if ``to_the_bottom`` is set."""

    def is_data_file(path: str) -> bool:
        return not path.endswith((DRAFT_SUFFIX, WITHDRAWN_SUFFIX)) and not (
            in_progress and in_progress.search(path)
        )

    folder = Folder(root)
    for batch in batches:
        if len(files := batch.filter(batch["is_file"])):
            yield files
        entries = (
            (path, info.is_file, info.size or 0, (info.mtime_ns or 0) // 1000)
            for parent in batch[PATH].filter(pc.invert(batch["is_file"])).to_pylist()
            for path, info in folder.entries(parent, to_the_bottom)
            if (is_data_file(path) if info.is_file else not to_the_bottom)
        )
        for entry_batch in batched(entries, 10_000):
            columns = [pa.array(values) for values in zip(*entry_batch, strict=True)]
            yield pa.record_batch(
                columns, [PATH, "is_file", "size_bytes", "modified_micros"]
            )


def _read_splits(
    root: str, headers_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read all splits, buffering the rows of small files into larger batches."""
    folder = Folder(root)
    pending = []
    pending_bytes = 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for rows in _read_split(folder, *split.values(), headers_only):
            pending.append(rows)
            pending_bytes += rows.nbytes
            if pending_bytes >= _CHUNK_BYTES or len(pending) >= _SLICES_PER_BATCH:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _read_split(
    folder: Folder, path: str, start: int, end: int | None, headers_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a split's numbered lines as ``_READ_SCHEMA`` batches, then one error row if the file is unreadable."""

    def to_batch(
        line_numbers: np.ndarray,
        row_numbers: np.ndarray,
        lines: pa.Array,
        error: str | None,
    ) -> pa.RecordBatch:
        paths, starts, errors = (
            pa.repeat(value, len(lines))
            for value in (path, start, pa.scalar(error, pa.string()))
        )
        columns = [paths, starts, line_numbers, row_numbers, lines, errors]
        return pa.record_batch(
            columns, [PATH, "start", "line_number", "file_row_number", "line", "error"]
        )

    last_line, last_row = 0, -1
    try:
        chunks = folder.read_lines(
            path, start, end, _HEADER_CHUNK_BYTES if headers_only else _CHUNK_BYTES
        )
        for lines in _slice_chunks(chunks):
            line_numbers = last_line + 1 + np.arange(len(lines))
            row_numbers = last_row + np.cumsum(pc.binary_length(lines).to_numpy() > 0)
            last_line, last_row = line_numbers[-1], row_numbers[-1]
            if not headers_only:
                yield to_batch(line_numbers, row_numbers, lines, None)
            elif last_row >= 0:
                yield to_batch(line_numbers, row_numbers, lines, None).slice(
                    np.searchsorted(row_numbers, 0), 1
                )
                return
    except FILE_READ_ERRORS as error:
        open_failed = isinstance(error, FileNotFoundError | PermissionError)
        reason = (
            "cannot be opened"
            if open_failed
            else "is not a gzip file, or not a whole one"
        )
        yield to_batch(
            np.zeros(1, np.int64),
            np.zeros(1, np.int64),
            pa.nulls(1, pa.binary()),
            f"{path} {reason}: {error}",
        )


def _slice_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lines in chunks:
        for offset in range(0, len(lines), _LINES_PER_SLICE):
            yield lines.slice(offset, _LINES_PER_SLICE)


def _move_files(
    root: str, target_root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source, target = Folder(root), Folder(target_root)
    for batch in batches:
        for path in filter(source.has, batch[PATH].to_pylist()):
            source.move(path, target)
        yield batch
