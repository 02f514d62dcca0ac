"""DuckDB SQL equivalents of the queries in ``steps``."""

from tapedeck.queries.audit_sql import COPY_RESULT_CHECK
from tapedeck.queries.files_sql import DISCOVER_NEW_FILES, SCHEMA_MISMATCH_REPORT
from tapedeck.queries.quality_sql import ROW_COUNT_VERDICTS
from tapedeck.queries.shared_sql import (
    BALANCE,
    LATEST_FIRST_ORDER,
    COLUMNS,
    SCHEMA_CHECK_CTES,
    IS_INVALID,
    LOAD_COUNTS,
    LOADS_CTE,
    LOGGED_RUNS_CTES,
    PARSED_CTES,
    PAYLOAD_BY_POSITION,
    RATE,
    SAME_SCALE,
    SILVER_CTES,
    THRESHOLD,
    NORMALIZED_STATE,
    IS_UNMERGED,
    select_schema_mismatches,
    month_from_path,
    seconds_between,
    widen_type,
)

_LOAD_TIME = "strftime(timezone('UTC', loaded_at), '%Y-%m-%d %H:%M:%S.%g')"
_STAGED_RECORDS = "records JOIN stage_files USING (relative_path)"

LIST_STAGE_FILES = "SELECT relative_path FROM stage_files"

SELECT_PERIOD_FILES = "FROM stage_files WHERE string_split(relative_path, '/')[-1] = 'LOAN_MONTHLY_202403.csv.gz'"

FILE_MANIFEST = f"""
SELECT (manifest_position - 1) // 1000 + 1 AS page, string_agg(relative_path, ', ' ORDER BY relative_path) AS files,
       count(*) AS file_count
FROM ({DISCOVER_NEW_FILES}) GROUP BY page
"""

SKIP_LOADED_FILES = (
    f"WITH {PARSED_CTES} SELECT relative_path, loaded_before FROM layouts"
)

FILE_MONTH = f"""
SELECT relative_path, split_part(relative_path, '/', 1) AS pool, {month_from_path("relative_path")} AS file_month
FROM stage_files
"""

SCAN_DELIMITED = f"""
WITH {PARSED_CTES}
SELECT relative_path, file_row_number, generate_subscripts(fields, 1) - 1 AS order_id, unnest(fields) AS value
FROM {_STAGED_RECORDS}
"""

FILE_ROW_NUMBER = f"WITH {PARSED_CTES} SELECT relative_path, line_number, file_row_number FROM {_STAGED_RECORDS}"

ATTACH_FILE_METADATA = f"""
WITH {PARSED_CTES}
SELECT TIMESTAMPTZ '2024-04-10 00:00:00+00' AS loaded_at, relative_path AS file_name,
       {month_from_path("relative_path")} AS file_month, md5({_LOAD_TIME} || relative_path) AS file_unique_key,
       file_row_number
FROM {_STAGED_RECORDS}
"""

PROJECT_BY_CONTRACT = f"""
WITH {PARSED_CTES} SELECT relative_path, line_number, {PAYLOAD_BY_POSITION} FROM {_STAGED_RECORDS} WHERE NOT malformed
"""

NORMALIZE_TYPE = f"""
WITH {SCHEMA_CHECK_CTES} SELECT relative_path, order_id, data_type, {widen_type("data_type")} AS widened_type FROM file_columns
"""

SCHEMA_DIFF = f"WITH {SCHEMA_CHECK_CTES} {select_schema_mismatches(SAME_SCALE)}"

SCHEMA_GATE = f"WITH {SCHEMA_CHECK_CTES} SELECT relative_path, size_bytes, last_modified FROM gated WHERE fits"

MISMATCH_REPORT = f"""
SELECT inbound_file_name AS relative_path,
       string_agg(mismatch_json, ', ' ORDER BY inbound_file_order_id NULLS LAST, admin_file_schema_order_id) AS report
FROM ({SCHEMA_MISMATCH_REPORT}) GROUP BY inbound_file_name
"""

LOAD_RESULTS = f"""
WITH {SCHEMA_CHECK_CTES} SELECT relative_path AS file_name, file_status, {LOAD_COUNTS}
FROM (SELECT *, status AS file_status FROM gated)
"""

COPY_INTO_BRONZE = f"""
SELECT file_name, TIMESTAMPTZ '2024-04-10 00:00:00+00' AS attempted_at, file_status AS load_status, rows_parsed,
       rows_loaded, errors_seen, CAST(IF(file_status = 'LOAD_SKIPPED', NULL, 1) AS BIGINT) AS error_limit
FROM ({LOAD_RESULTS}) WHERE file_status <> 'SCHEMA_REJECTED'
"""

LOAD_FAILED = f"SELECT run_id, bool_or(failed) AS failed FROM ({COPY_RESULT_CHECK}) WHERE readable GROUP BY run_id"

RUN_OUTCOME = """
SELECT run_id, count(*) AS new_files, count(*) FILTER (load_status = 'LOAD_SKIPPED') AS skipped_files,
       count(*) FILTER (load_status = 'LOAD_FAILED') AS failed_files,
       count(*) FILTER (load_status = 'LOADED') AS loaded_files,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded,
       IF(skipped_files + failed_files > 0, 'LOAD_FAILURE', 'SUCCESS') AS outcome
FROM load_ledger WHERE run_id IS NOT NULL GROUP BY run_id
"""

SCAN_BRONZE = f"SELECT {COLUMNS} FROM bronze_loans"

FILE_KEY = f"WITH {LOADS_CTE} SELECT file_unique_key, md5({_LOAD_TIME} || file_name) AS computed_key FROM loads"

RECORD_KEY = f"""
SELECT file_record_unique_key, md5({_LOAD_TIME} || file_name || file_row_number) AS computed_key FROM bronze_loans
"""

CHECK_REQUIRED = """
SELECT file_record_unique_key, list_count([reporting_month, loan_id, business_key]) < 3 AS broken FROM bronze_loans
"""

CHECK_AMOUNT = f"""
SELECT file_record_unique_key, balance, balance IS NOT NULL AND coalesce({BALANCE} < 0, true) AS broken
FROM bronze_loans
"""

CHECK_PERCENT = f"""
SELECT file_record_unique_key, interest_rate,
       interest_rate IS NOT NULL AND coalesce({RATE} NOT BETWEEN 0 AND 25, true) AS broken
FROM bronze_loans
"""

BAD_RECORDS = f"SELECT {COLUMNS} FROM bronze_loans WHERE {IS_INVALID}"

FILE_ROW_COUNTS = f"WITH {LOADS_CTE} FROM loads"

ROW_COUNT_THRESHOLD = f"""
WITH {LOADS_CTE} SELECT count(*) AS loads, CAST(sum(record_count) AS BIGINT) AS total, {THRESHOLD} AS threshold FROM loads
"""

ROW_COUNT_VERDICT = (
    f"FROM ({ROW_COUNT_VERDICTS}) WHERE threshold IS NULL OR record_count < threshold"
)

_BRONZE_WITH_LOAD_CHECKS = f"WITH {SILVER_CTES} SELECT {COLUMNS} FROM bronze_loans JOIN silver_loads USING (file_unique_key)"
EXCLUDE_SMALL_FILES = f"{_BRONZE_WITH_LOAD_CHECKS} WHERE NOT small"
EXCLUDE_BAD_FILES = f"{_BRONZE_WITH_LOAD_CHECKS} WHERE NOT spoiled"

LATEST_PER_KEY = f"SELECT DISTINCT ON (loan_id) {COLUMNS} FROM bronze_loans ORDER BY loan_id, {LATEST_FIRST_ORDER}"

NORMALIZE_STATE = f"SELECT file_record_unique_key, state, {NORMALIZED_STATE} AS tidied FROM bronze_loans"

SORT_CLEAN = f"SELECT {COLUMNS} FROM gold_loans ORDER BY servicer_name NULLS LAST, loan_id, updated_at DESC NULLS FIRST"

CONFORM_TO_TARGET = (
    f"WITH {SILVER_CTES} SELECT * REPLACE ({BALANCE} AS balance) FROM silver"
)

MERGE_METRICS = f"WITH {SILVER_CTES} SELECT 'SUCCESS' AS outcome, count(*) AS rows_inserted FROM silver WHERE {IS_UNMERGED}"

AUDIT_OPEN = f"""
WITH {LOGGED_RUNS_CTES} SELECT run_id, started AS start_time FROM logged_runs
WHERE run_id NOT IN (SELECT run_id FROM audit_runs)
"""

RUN_REPORT = f"WITH {LOGGED_RUNS_CTES} SELECT run_id, report AS procedure_run_report FROM logged_runs"

EXCEPTION_MESSAGES = f"WITH {LOGGED_RUNS_CTES} SELECT run_id, exceptions AS exception_messages FROM logged_runs"

RUN_DURATION = f"""
SELECT run_id, processing_time_hhmmss,
       IF(s < 0, '-', '') || printf('%02d:%02d:%02d', abs(s) // 3600, abs(s) // 60 % 60, abs(s) % 60) AS duration
FROM (SELECT *, {seconds_between("start_time", "end_time")} AS s FROM audit_runs)
"""

ORDERED_CONTRACT = "SELECT order_id, data_type, column_name, order_id + 1 AS field_number FROM expected_columns"
