"""Compact many small staged files into a few gzip files sized for efficient loading."""

import gzip

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    count,
    expr,
    format_string,
    lit,
)

from tapedeck.functions.lineage import file_month
from tapedeck.operators.expected import Contract
from tapedeck.operators.gate import has_expected_header
from tapedeck.operators.loading import project_by_contract
from tapedeck.operators.records import PATH, parse_headers, parse_valid_records
from tapedeck.sources.landing import LandingFolder
from tapedeck.sources.stage import Stage
from tapedeck.sources.text_files import (
    LINES_PER_BLOCK,
    pack_blocks,
    limit_arrow_batch_size,
    write_files,
)
from tapedeck.storage.files import Location
from tapedeck.storage.scratch import store

# Gzip is not splittable, so one task reads each file. 100 to 500 MB amortizes task overhead without causing stragglers.
# When a month is split, each of its files is between 50% and 100% of this size.
MAX_FILE_BYTES = 400 * 1024**2

# Number of consecutive lines kept together, because lines from the same sender compress best when adjacent.
_BLOCKS_PER_GROUP = 128


def compact_files(
    stage: Stage, contract: Contract, root: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Write the well-formed records of all files with the expected header to the empty directory ``root``.

    Lines are copied verbatim. Each output file holds one file month and is named for it, so ``root`` can be ingested
    like any landing folder. Returns the records read back from the output, with ``output_file`` and ``file_month``.

    Raises:
        FileExistsError: If ``root`` is not empty.
        RuntimeError: If a month's output record count differs from its staged record count.
    """
    files = store(stage.listing())
    spark = files.rows.sparkSession
    output = LandingFolder(spark, root)
    if not Location(spark, root).is_vacant():
        raise FileExistsError(f"{root} is not empty")
    Location(spark, root).make_folder()
    staged = store(
        _parse_records_with_month(stage.read(files).whole(), contract, files.rows).drop(
            "fields"
        )
    ).rows

    # There are at most 13,201 file months, so per-month aggregates are safe to broadcast.
    staged_counts = staged.groupBy("month").agg(count("*").alias("records"))
    block_id = f"pmod(xxhash64({PATH}, line_number DIV {_BLOCKS_PER_GROUP}), records DIV {LINES_PER_BLOCK} + 1) AS block"
    with_block_ids = staged.join(broadcast(staged_counts), "month").selectExpr(
        "*", block_id
    )
    with limit_arrow_batch_size(spark):
        blocks = store(
            pack_blocks(
                with_block_ids, ["month", "block"], [PATH, "line_number"], lit(True)
            )
        ).rows
    write_files(_assign_output_files(blocks, contract, max_file_bytes), output.root)

    compacted = _parse_records_with_month(output.lines(), contract)
    signed_counts = compacted.selectExpr("month", "-1L AS records").union(staged_counts)
    count_diffs = signed_counts.groupBy("month").agg(F.sum("records").alias("n"))
    if mismatch := count_diffs.filter("n <> 0").first():
        raise RuntimeError(
            f"Month {mismatch.month!r} in {root} does not hold the staged number of records"
        )
    output_file = concat(lit(f"{output.root}/"), PATH).alias("output_file")
    return compacted.select(
        output_file,
        expr("nullif(month, '') AS file_month"),
        *project_by_contract(contract),
    )


def _parse_records_with_month(
    lines: DataFrame, contract: Contract, files: DataFrame | None = None
) -> DataFrame:
    """Parse valid records from files with the expected header, adding ``fields`` and ``month`` (empty if unknown)."""
    spec = contract.spec
    headers = parse_headers(lines, [spec.separator]).filter(
        has_expected_header(contract)
    )
    if files is not None:
        headers = headers.join(files, PATH, "left_semi")
    with_month = headers.withColumn("month", coalesce(file_month(PATH, spec), lit("")))
    return parse_valid_records(lines, with_month, spec.separator).select(
        PATH, "line_number", "line_text", "fields", "month"
    )


def _assign_output_files(
    blocks: DataFrame, contract: Contract, max_file_bytes: int
) -> DataFrame:
    """Distribute each month's compressed blocks over as few files as their size allows, prepending a header to each."""
    spec = contract.spec
    file_counts = blocks.groupBy("month").agg(
        expr(f"ceil(sum(length(content)) / {max_file_bytes}) AS files")
    )
    with_file_counts = blocks.join(broadcast(file_counts), "month")
    data_blocks = with_file_counts.selectExpr(
        "month", "block % files AS file", "block", "piece", "content"
    )
    header_line = spec.separator.join(
        '"' + name.replace('"', '""') + '"' for name in contract.names
    )
    headers = file_counts.selectExpr(
        "month",
        "explode(sequence(0L, files - 1)) AS file",
        "-1L AS block",
        "0 AS piece",
    )
    all_blocks = data_blocks.union(
        headers.withColumn("content", lit(gzip.compress(f"{header_line}\n".encode())))
    )
    period = expr("IF(month = '', 'undated', replace(month, '-'))")
    suffix = spec.file_suffix.removesuffix(".gz") + ".gz"
    return all_blocks.withColumn(
        PATH,
        format_string("%05d_%s%s%s", "file", lit(spec.file_stem), period, lit(suffix)),
    )
