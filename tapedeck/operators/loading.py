"""Determine the load status of each schema-checked file and convert accepted records to bronze rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, get, lit

from tapedeck.functions.delimited import unquote
from tapedeck.functions.lineage import (
    file_key,
    file_month,
    load_label,
    extract_pool,
    record_key,
)
from tapedeck.operators.expected import Contract
from tapedeck.operators.gate import mismatch_report
from tapedeck.operators.inference import COLUMNS_TYPE
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.records import PATH, parse_records
from tapedeck.policy import STANDARD, Gate, LoadPolicy, OnError
from tapedeck.spec import FeedSpec
from tapedeck.storage.scratch import store

FILE_RESULTS_SCHEMA = f"""
    run_id string, loaded_at timestamp, file_name string, file_status string, rows_parsed bigint, rows_loaded bigint,
    errors_seen bigint, first_error_line bigint, first_error string, record_count bigint, separator string,
    columns {COLUMNS_TYPE}, mismatch_report string, blocking_file string, blocking_line bigint
"""
LEDGER_SCHEMA = """
    attempt_id bigint, run_id string, file_name string, attempted_at timestamp, load_status string,
    rows_parsed bigint, rows_loaded bigint, errors_seen bigint, error_limit bigint, first_error string
"""
REJECTED_LINES_SCHEMA = """
    file_name string, loaded_at timestamp, file_row_number bigint, line_number bigint, raw_line string
"""


def build_load_results(
    checked_files: DataFrame, on_error: OnError = OnError.SKIP_FILE
) -> DataFrame:
    """Return one ``FILE_RESULTS_SCHEMA`` row per schema-checked file.

    ``checked_files`` must include ``run_id``, ``loaded_at`` and ``loaded_before``.

    ``file_status`` is the first match among ``SCHEMA_REJECTED``, ``LOAD_SKIPPED`` (already loaded), ``LOAD_FAILED``
    (has a malformed record), ``HELD_BACK`` (another file in its pool failed) and ``LOADED``.
    """
    failure_condition = (
        "false" if on_error is OnError.SKIP_RECORD else "malformed_count > 0"
    )
    status_df = checked_files.withColumn(
        "mismatch_report", mismatch_report()
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT passes THEN 'SCHEMA_REJECTED'
                 WHEN loaded_before THEN 'LOAD_SKIPPED'
                 WHEN {failure_condition} THEN 'LOAD_FAILED'
                 ELSE 'LOADED' END AS file_status""",
        "passes AND NOT loaded_before AS parsed",
    )
    results = status_df.selectExpr(
        "run_id",
        "loaded_at",
        f"{PATH} AS file_name",
        "file_status",
        "IF(parsed, record_count, 0) AS rows_parsed",
        "IF(file_status = 'LOADED', record_count - malformed_count, 0) AS rows_loaded",
        "CASE WHEN parsed THEN malformed_count WHEN passes THEN 1 ELSE 0 END AS errors_seen",
        "IF(parsed, first_malformed_line, NULL) AS first_error_line",
        """CASE WHEN parsed THEN concat('Line ', first_malformed_line, ' does not split into ', size(names), ' fields')
                WHEN passes THEN 'The ledger already shows this path as loaded' END AS first_error""",
        "record_count",
        "separator",
        "columns",
        "mismatch_report",
    )
    if on_error is OnError.STOP_POOL:
        return _reject_failed_pools(results)
    return results.selectExpr(
        "*",
        "CAST(NULL AS string) AS blocking_file",
        "CAST(NULL AS bigint) AS blocking_line",
    )


def _reject_failed_pools(results: DataFrame) -> DataFrame:
    """Mark valid files as ``HELD_BACK`` if their pool has a failed file, and record the pool's first error."""
    materialized = store(results.withColumn("pool", extract_pool("file_name")))
    failed_files = materialized.rows.filter("file_status = 'LOAD_FAILED'")
    first_errors = failed_files.groupBy("pool").agg(
        expr("min(struct(file_name, first_error_line)) AS fault")
    )
    is_blocked = "fault IS NOT NULL AND file_status IN ('LOADED', 'LOAD_FAILED')"
    updated_columns = {
        "file_status": expr(
            f"IF({is_blocked} AND file_status = 'LOADED', 'HELD_BACK', file_status)"
        ),
        "rows_loaded": expr(f"IF({is_blocked}, 0, rows_loaded)"),
        "blocking_file": expr(f"IF({is_blocked}, fault.file_name, NULL)"),
        "blocking_line": expr(f"IF({is_blocked}, fault.first_error_line, NULL)"),
    }
    joined_df = lookup_join(
        materialized.rows,
        first_errors,
        "pool",
        "left",
        size_bound=materialized.byte_count,
        spread_by="file_name",
    )
    return joined_df.withColumns(updated_columns).drop("pool", "fault")


def loaded_records(
    lines: DataFrame, results: DataFrame, spec: FeedSpec, separators: Sequence[str]
) -> DataFrame:
    """Parse the records of the files in ``results`` and attach file-level lineage columns."""
    files = results.selectExpr(
        f"file_name AS {PATH}", "loaded_at", "separator", "columns.column_name AS names"
    )
    return parse_records(lines, attach_file_metadata(files, spec), separators)


def attach_file_metadata(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``file_month``, ``load_label`` and ``file_unique_key`` to rows that have a path and ``loaded_at``."""
    labelled_df = files.withColumns(
        {
            "file_month": file_month(PATH, spec),
            "load_label": load_label("loaded_at", PATH),
        }
    )
    return labelled_df.withColumn("file_unique_key", file_key("load_label"))


def project_by_contract(contract: Contract, *, by_name: bool = False) -> list[Column]:
    """Map a record's ``fields`` to bronze string columns, by position or by the header's ``names``."""

    def get_field_index(position: int, name: str) -> Column:
        return (
            array_position("names", name).cast("int") - 1 if by_name else lit(position)
        )

    contract = contract if by_name else contract.required()
    name_pairs = enumerate(zip(contract.names, contract.stored_names, strict=True))
    return [
        unquote(get("fields", get_field_index(i, name))).alias(alias)
        for i, (name, alias) in name_pairs
    ]


def build_bronze_rows(
    records: DataFrame, contract: Contract, policy: LoadPolicy = STANDARD
) -> DataFrame:
    """Convert well-formed records from :func:`loaded_records` to bronze rows: lineage columns, then raw strings."""
    return records.select(
        "loaded_at",
        expr(f"{PATH} AS file_name"),
        "file_month",
        "file_unique_key",
        "file_row_number",
        record_key("load_label", "file_row_number").alias("file_record_unique_key"),
        *project_by_contract(contract, by_name=policy.gate is Gate.EVOLVING),
        *policy.provenance,
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the raw lines of the malformed records from :func:`loaded_records`."""
    return records.filter("malformed").selectExpr(
        f"{PATH} AS file_name",
        "loaded_at",
        "file_row_number",
        "line_number",
        "line_text AS raw_line",
    )


def build_ledger_rows(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build ledger rows for the attempted files in ``results``, with IDs greater than any in ``ledger``."""
    max_id = ledger.selectExpr("coalesce(max(attempt_id), 0)").scalar()
    attempts = results.filter(
        "file_status IN ('LOADED', 'LOAD_SKIPPED', 'LOAD_FAILED')"
    )
    return attempts.withColumn(
        "attempt_id", max_id + expr("monotonically_increasing_id() + 1")
    ).selectExpr(
        "attempt_id",
        "run_id",
        "file_name",
        "loaded_at AS attempted_at",
        "file_status AS load_status",
        "rows_parsed",
        "rows_loaded",
        "errors_seen",
        """CASE WHEN file_status = 'LOADED' AND errors_seen > 0 THEN rows_parsed
                WHEN file_status <> 'LOAD_SKIPPED' THEN 1 END AS error_limit""",
        "first_error",
    )
