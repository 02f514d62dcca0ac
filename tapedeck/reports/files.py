"""Reports on the landing folder and the ledger: file schemas, duplicate files, missing months and load attempts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tapedeck.functions.delimited import quote
from tapedeck.functions.lineage import file_month, extract_pool
from tapedeck.operators.expected import Contract
from tapedeck.operators.gate import (
    same_scale,
    validate_schemas,
    widened_schema_status,
    with_mismatches,
)
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.records import (
    PATH,
    parse_headers_with_counts,
    add_file_row_numbers,
)
from tapedeck.spec import FeedSpec
from tapedeck.storage.scratch import store

# Number of independent 64-bit hashes in a file's content digest.
_HASHES_PER_DIGEST = 3


def compare_schema_checks(profiles: DataFrame, contract: Contract) -> DataFrame:
    """Return each file's ``verdict`` from the widened schema check, and whether it passes the standard check."""
    standard_results = validate_schemas(profiles, contract).withColumnRenamed(
        "passes", "passes_standard"
    )
    widened_results = with_mismatches(standard_results, contract, same_scale)
    return widened_results.select(
        PATH, widened_schema_status(contract).alias("verdict"), "passes_standard"
    )


def summarize_header_layouts(
    files: DataFrame, lines: DataFrame, contract: Contract
) -> DataFrame:
    """Return one row per distinct header, with usage counts and any missing or extra column names."""
    headers = files.join(
        parse_headers_with_counts(lines, [contract.spec.separator]), PATH
    )
    layouts = headers.groupBy("names").agg(
        count("*").alias("file_count"),
        count_distinct(extract_pool(PATH)).alias("pool_count"),
        F.sum("record_count").alias("record_count"),
        F.min("last_modified").alias("first_seen"),
        F.max("last_modified").alias("last_seen"),
    )
    expected_names = contract.names_array()
    return layouts.select(
        array_join(transform("names", quote), contract.spec.separator).alias("layout"),
        *layouts.columns[1:],
        array_join(sort_array(array_except(expected_names, "names")), ",").alias(
            "missing_names"
        ),
        array_join(sort_array(array_except("names", expected_names)), ",").alias(
            "extra_names"
        ),
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files whose non-empty lines match those of an earlier file in order, ignoring files with no records.

    Each line is hashed with its position and the hashes are XORed in any order, so files are never reassembled.
    """
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, file_row_number, line_text))"
        for seed in range(_HASHES_PER_DIGEST)
    )
    numbered_lines = add_file_row_numbers(lines, files.select(PATH, "last_modified"))
    digests = store(
        numbered_lines.groupBy(PATH, "last_modified")
        .agg(
            expr(f"array({hash_exprs}) AS digest"), expr("count(*) - 1 AS record_count")
        )
        .filter("record_count > 0")
    )
    originals = digests.rows.groupBy("digest").agg(
        expr(f"min(struct(last_modified, {PATH})).{PATH} AS original_path"),
        expr("count(*) AS group_size"),
    )
    duplicates = lookup_join(
        digests.rows,
        originals.filter("group_size > 1"),
        "digest",
        size_bound=digests.byte_count,
    )
    return duplicates.filter(f"{PATH} <> original_path").select(
        PATH, "original_path", "group_size", "record_count"
    )


def find_missing_months(
    bronze: DataFrame,
    files: DataFrame,
    ledger: DataFrame,
    spec: FeedSpec,
    due_months: Sequence[str],
) -> DataFrame:
    """For every known pool, return the ``due_months`` (``yyyy-MM``) that have no file in bronze.

    ``finding`` indicates whether the file is ``WAITING`` in the stage, was ``ATTEMPTED``, or was ``NOT_RECEIVED``.
    """
    paths = (
        files.selectExpr(f"{PATH} AS file_name", "'stage' AS place", "last_modified")
        .union(ledger.selectExpr("file_name", "'ledger'", "NULL"))
        .union(
            bronze.select("file_name")
            .distinct()
            .selectExpr("file_name", "'bronze'", "NULL")
        )
    )
    monthly_stats = paths.groupBy(
        extract_pool("file_name").alias("pool"),
        file_month("file_name", spec).alias("due_month"),
    ).agg(
        expr("bool_or(place = 'bronze') AS loaded"),
        expr("count_if(place = 'stage') AS staged_files"),
        expr("count_if(place = 'ledger') AS attempts"),
        expr("min(last_modified) AS waiting_since"),
    )
    # The collected list is bounded: each pool has at most one entry per due month.
    due_month_stats = when(
        col("due_month").isin(list(due_months)), struct(*monthly_stats.columns[1:])
    )
    pools = monthly_stats.groupBy("pool").agg(
        collect_list(due_month_stats).alias("sightings")
    )
    expected_pool_months = pools.withColumn(
        "due_month", explode(lit(list(due_months)))
    ).selectExpr(
        "pool",
        "due_month",
        "get(filter(sightings, s -> s.due_month = due_month), 0) AS seen",
    )
    return expected_pool_months.filter("seen.loaded IS NOT TRUE").selectExpr(
        "pool",
        "due_month",
        """CASE WHEN seen.staged_files > 0 THEN 'WAITING'
                WHEN seen.attempts > 0 THEN 'ATTEMPTED'
                ELSE 'NOT_RECEIVED' END AS finding""",
        "coalesce(seen.staged_files, 0) AS staged_files",
        "coalesce(seen.attempts, 0) AS attempts",
        "seen.waiting_since",
    )


def summarize_load_attempts(ledger: DataFrame) -> DataFrame:
    """Return each file's attempt counts by status, attempts before its first successful load, and latest status."""
    attempts = ledger.selectExpr("*", "struct(attempted_at, attempt_id) AS turn")
    file_stats = store(
        attempts.groupBy("file_name").agg(
            expr("count(*) AS attempts"),
            expr("count_if(load_status = 'LOADED') AS times_loaded"),
            expr("count_if(load_status = 'LOAD_SKIPPED') AS times_skipped"),
            expr("count_if(load_status = 'LOAD_FAILED') AS times_failed"),
            expr("min(attempted_at) AS first_attempt_at"),
            expr("min(IF(load_status = 'LOADED', turn, NULL)) AS first_load"),
            expr("max_by(load_status, turn) AS last_status"),
            expr(
                "max_by(first_error, IF(first_error IS NULL, NULL, turn)) AS last_error"
            ),
        )
    )
    retried = file_stats.rows.filter("times_loaded BETWEEN 1 AND attempts - 1").select(
        "file_name", "first_load"
    )
    unsuccessful = attempts.filter("load_status <> 'LOADED'").select(
        "file_name", "turn"
    )
    prior_attempts = lookup_join(
        unsuccessful, retried, "file_name", size_bound=file_stats.byte_count
    ).filter("turn < first_load")
    return file_stats.rows.join(
        prior_attempts.groupBy("file_name").count(), "file_name", "left"
    ).selectExpr(
        "file_name",
        "attempts",
        "times_loaded",
        "times_skipped",
        "times_failed",
        "first_attempt_at",
        "first_load.attempted_at AS first_loaded_at",
        "IF(times_loaded > 0, coalesce(count, 0), NULL) AS attempts_before_load",
        "last_status",
        "last_error",
    )
