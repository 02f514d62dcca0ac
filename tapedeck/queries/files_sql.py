"""DuckDB SQL equivalents of the queries in ``files``."""

from tapedeck.queries.shared_sql import (
    SCHEMA_CHECK_CTES,
    MISMATCH_JSON,
    PARSED_CTES,
    SAME_SCALE,
    select_schema_mismatches,
    month_from_path,
)

DISCOVER_NEW_FILES = f"""
SELECT relative_path, row_number() OVER (ORDER BY relative_path) AS manifest_position, size_bytes,
       {month_from_path("relative_path")} AS file_month,
       relative_path IN (SELECT file_name FROM load_ledger WHERE load_status = 'LOADED') AS loaded_before
FROM stage_files WHERE relative_path NOT IN (SELECT file_name FROM gold_loans)
"""

INFER_FILE_SCHEMAS = f"WITH {SCHEMA_CHECK_CTES} FROM file_columns"

SCHEMA_MISMATCH_REPORT = f"WITH {SCHEMA_CHECK_CTES} SELECT *, {MISMATCH_JSON} AS mismatch_json FROM ({select_schema_mismatches()})"

SCHEMA_GATE_WIDENED = f"""
WITH {SCHEMA_CHECK_CTES}
SELECT relative_path,
       CASE WHEN record_count = 0 THEN 'EMPTY'
            WHEN list_sort(names) <> (SELECT list_sort(list(column_name)) FROM expected_columns) THEN 'COLUMNS_DIFFER'
            WHEN relative_path IN (SELECT inbound_file_name FROM ({select_schema_mismatches(SAME_SCALE)})) THEN 'TYPES_DIFFER'
            WHEN NOT expected_header THEN 'ORDER_DIFFERS' ELSE 'ACCEPTED' END AS verdict,
       fits AS passes_standard
FROM gated
"""

SCHEMA_DRIFT_LAYOUTS = f"""
WITH {PARSED_CTES},
counted AS (
    SELECT names, count(*) AS file_count, count(DISTINCT split_part(relative_path, '/', 1)) AS pool_count,
           CAST(sum(record_count) AS BIGINT) AS record_count, min(last_modified) AS first_seen,
           max(last_modified) AS last_seen,
           (SELECT list(column_name) FROM expected_columns) AS wanted
    FROM layouts WHERE len(names) > 0 GROUP BY names)
SELECT array_to_string(list_transform(names, lambda n: '"' || replace(n, '"', '""') || '"'), '|') AS layout,
       * EXCLUDE (names, wanted),
       coalesce(array_to_string(list_sort(list_filter(wanted, lambda n: NOT list_contains(names, n))), ','), '')
           AS missing_names,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(wanted, n)))),
           ','), '')
           AS extra_names
FROM counted
"""

DUPLICATE_FILES_BY_CONTENT = """
WITH contents AS (
    SELECT relative_path, last_modified, list(line_text ORDER BY line_number) AS content
    FROM stage_files JOIN stage_lines USING (relative_path) WHERE line_text <> '' GROUP BY ALL)
SELECT relative_path, first_value(relative_path) OVER (PARTITION BY content ORDER BY last_modified, relative_path)
           AS original_path,
       count(*) OVER (PARTITION BY content) AS group_size, len(content) - 1 AS record_count
FROM contents WHERE len(content) > 1 QUALIFY original_path <> relative_path
"""

MISSING_MONTHLY_FILES = f"""
WITH paths AS (
    SELECT split_part(path, '/', 1) AS pool, {month_from_path("path")} AS due_month, place, arrived
    FROM (SELECT relative_path AS path, 'stage' AS place, last_modified AS arrived FROM stage_files
          UNION ALL SELECT file_name, 'ledger', NULL FROM load_ledger
          UNION ALL SELECT DISTINCT file_name, 'bronze', NULL FROM bronze_loans)),
owed AS (
    SELECT pool, strftime(unnest(generate_series(DATE '2023-01-01', DATE '2024-03-01', INTERVAL 1 MONTH)), '%Y-%m')
               AS due_month
    FROM (SELECT DISTINCT pool FROM paths)),
counted AS (
    SELECT pool, due_month, count(*) FILTER (place = 'stage') AS staged_files,
           count(*) FILTER (place = 'ledger') AS attempts,
           min(arrived) AS waiting_since
    FROM owed LEFT JOIN paths USING (pool, due_month) GROUP BY ALL HAVING count(*) FILTER (place = 'bronze') = 0)
SELECT pool, due_month, IF(staged_files > 0, 'WAITING', IF(attempts > 0, 'ATTEMPTED', 'NOT_RECEIVED')) AS finding,
       staged_files, attempts, waiting_since
FROM counted
"""

FILE_ATTEMPT_HISTORY = """
SELECT file_name, count(*) AS attempts, count(*) FILTER (load_status = 'LOADED') AS times_loaded,
       count(*) FILTER (load_status = 'LOAD_SKIPPED') AS times_skipped,
       count(*) FILTER (load_status = 'LOAD_FAILED') AS times_failed, min(attempted_at) AS first_attempt_at,
       min(attempted_at) FILTER (load_status = 'LOADED') AS first_loaded_at,
       min(turn) FILTER (load_status = 'LOADED') - 1 AS attempts_before_load, arg_max(load_status, turn) AS last_status,
       arg_max(first_error, turn) FILTER (first_error IS NOT NULL) AS last_error
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY attempted_at, attempt_id) AS turn FROM load_ledger)
GROUP BY file_name
"""
