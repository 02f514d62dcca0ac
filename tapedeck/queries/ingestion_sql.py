"""DuckDB SQL equivalents of the ``ingestion`` queries. Non-deterministic columns are omitted."""

from tapedeck.queries.shared_sql import (
    COLUMNS,
    SCHEMA_CHECK_CTES,
    LOAD_COUNTS,
    LOADS_CTE,
    PARSED_CTES,
    PAYLOAD,
    PAYLOAD_BY_POSITION,
    PAYLOAD_COLUMNS,
    IS_UNMERGED,
    select_loaded_rows,
    select_schema_mismatches,
    month_from_path,
    build_parsed_ctes,
    build_silver_ctes,
    utc_month,
)

_FILE_COUNTS = """
    count(*) FILTER (is_new) AS new_files,
    count(*) FILTER (is_new AND status = 'SCHEMA_REJECTED') AS rejected_files,
    count(*) FILTER (is_new AND status = 'LOAD_SKIPPED') AS skipped_files,
    count(*) FILTER (is_new AND status = 'LOAD_FAILED') AS failed_files,
    count(*) FILTER (is_new AND status = 'LOADED') AS loaded_files,
    CAST(coalesce(sum(record_count) FILTER (is_new AND status = 'LOADED'), 0) AS BIGINT) AS rows_loaded"""
_OUTCOME = """CASE WHEN new_files = 0 THEN 'NO_NEW_FILES' WHEN rejected_files = new_files THEN 'ALL_REJECTED'
    WHEN skipped_files + failed_files > 0 THEN 'LOAD_FAILURE' WHEN rejected_files > 0 THEN 'SUCCESS_WITH_SKIPS'
    ELSE 'SUCCESS' END"""
_POST_INGEST_SILVER_CTES = f"""{SCHEMA_CHECK_CTES},
added AS ({select_loaded_rows("is_new")}),
grown AS (SELECT {COLUMNS} FROM bronze_loans UNION ALL FROM added),
{build_silver_ctes("grown")}"""

INGEST_TO_BRONZE = f"WITH {SCHEMA_CHECK_CTES} {select_loaded_rows('is_new')}"

INGEST_LOAD_RESULTS = f"""
WITH {SCHEMA_CHECK_CTES}
SELECT relative_path AS file_name, file_status, {LOAD_COUNTS},
       CASE file_status WHEN 'LOAD_SKIPPED' THEN 'The ledger already shows this path as loaded'
            WHEN 'LOAD_FAILED' THEN printf('Line %d does not split into %d fields', malformed_line, len(names))
       END AS first_error
FROM (SELECT *, IF(is_new, status, 'NOT_NEW') AS file_status FROM gated)
"""

MONTHLY_RUN_TO_GOLD = f"WITH {_POST_INGEST_SILVER_CTES} FROM silver WHERE {IS_UNMERGED} AND EXISTS (FROM added)"

MONTHLY_RUN_OUTCOME = f"""
WITH {_POST_INGEST_SILVER_CTES}
SELECT {_OUTCOME} AS outcome, new_files, rejected_files, skipped_files, failed_files, loaded_files,
       rows_loaded AS bronze_rows_added,
       IF(outcome LIKE 'SUCCESS%', (SELECT count(*) FROM silver WHERE {IS_UNMERGED}), 0) AS gold_rows_inserted
FROM (SELECT {_FILE_COUNTS} FROM gated)
"""

_IS_EARLY_FILE = "last_modified < TIMESTAMPTZ '2024-03-01 00:00:00+00'"
MONTHLY_RUNS_INCREMENTAL = f"""
WITH {SCHEMA_CHECK_CTES},
added1 AS ({select_loaded_rows(_IS_EARLY_FILE, "2024-03-01")}),
added2 AS ({select_loaded_rows(f"NOT {_IS_EARLY_FILE}")}),
bronze1 AS (SELECT {COLUMNS} FROM bronze_loans UNION ALL FROM added1),
bronze2 AS (FROM bronze1 UNION ALL FROM added2),
{build_silver_ctes("bronze1", "silver1")},
{build_silver_ctes("bronze2", "silver2")},
merged1 AS (SELECT file_record_unique_key FROM silver1 WHERE {IS_UNMERGED}),
merged2 AS (SELECT file_record_unique_key FROM silver2 WHERE {IS_UNMERGED} EXCEPT FROM merged1),
runs AS (
    SELECT CAST(1 AS BIGINT) AS run_number, count(*) AS new_files, count(*) FILTER (status = 'LOADED') AS loaded_files,
           (SELECT count(*) FROM added1) AS bronze_rows_added, (SELECT count(*) FROM merged1) AS gold_rows_inserted
    FROM gated WHERE {_IS_EARLY_FILE} AND NOT loaded_before
    UNION ALL
    SELECT 2, count(*), count(*) FILTER (status = 'LOADED'), (SELECT count(*) FROM added2),
           (SELECT count(*) FROM merged2)
    FROM gated WHERE NOT {_IS_EARLY_FILE} AND NOT loaded_before
    UNION ALL
    SELECT 3, 0, 0, 0, 0)
SELECT *, CAST((SELECT count(*) FROM bronze_loans) + sum(bronze_rows_added) OVER so_far AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM gold_loans) + sum(gold_rows_inserted) OVER so_far AS BIGINT) AS gold_rows
FROM runs WINDOW so_far AS (ORDER BY run_number)
"""

INGEST_RESTART_AFTER_STOP = f"""
WITH {SCHEMA_CHECK_CTES}
SELECT file_name, file_row_number, loaded_at, file_unique_key, {PAYLOAD}
FROM ({select_loaded_rows(f"is_new AND {_IS_EARLY_FILE}", "2024-03-01")} UNION ALL {select_loaded_rows(f"is_new AND NOT {_IS_EARLY_FILE}")})
"""

INGEST_PREVIOUS_MONTH = f"""
WITH {SCHEMA_CHECK_CTES}
SELECT file_name, file_row_number, file_month, {PAYLOAD}
FROM ({select_loaded_rows("string_split(relative_path, '/')[-1] = 'LOAN_MONTHLY_202403.csv.gz'")})
"""

_PAYLOAD_BY_NAME = ", ".join(
    f"fields[list_position(names, (SELECT column_name FROM expected_columns WHERE order_id = {i}))] AS {name}"
    for i, name in enumerate(PAYLOAD_COLUMNS)
)
_EVOLVED_ROWS = f"""
WITH {PARSED_CTES}
SELECT relative_path AS file_name, TIMESTAMPTZ '2024-04-10 00:00:00+00' AS loaded_at, file_row_number,
       {_PAYLOAD_BY_NAME},
       fields[list_position(names, 'days_past_due')] AS days_past_due,
       fields[list_position(names, 'escrow_balance')] AS escrow_balance,
       fields[list_position(names, 'investor_code')] AS investor_code
FROM records WHERE relative_path IN (
    SELECT relative_path FROM layouts
    WHERE NOT loaded_before AND malformed_count = 0 AND list_unique(names) = len(names)
      AND list_has_all(names, (SELECT list(column_name) FROM expected_columns)))"""
INGEST_EVOLVING_SCHEMA = f"""
{_EVOLVED_ROWS}
UNION ALL
SELECT file_name, loaded_at, file_row_number, {PAYLOAD}, NULL, NULL, NULL FROM bronze_loans
"""

LOAD_SKIP_MALFORMED = f"""
WITH {PARSED_CTES}
SELECT relative_path AS file_name, file_row_number, line_number, IF(malformed, 'REJECTED', 'LOADED') AS outcome,
       {PAYLOAD_BY_POSITION}, IF(malformed, line_text, NULL) AS raw_line
FROM (SELECT * REPLACE (IF(malformed, NULL, fields) AS fields) FROM records)
WHERE relative_path IN (SELECT relative_path FROM layouts WHERE expected_header)
"""

LOAD_ALL_OR_NOTHING = f"""
WITH {PARSED_CTES},
candidates AS (SELECT *, split_part(relative_path, '/', 1) AS pool FROM layouts
      WHERE expected_header AND NOT loaded_before),
faults AS (
    SELECT pool, min(relative_path) AS blocking_file, arg_min(malformed_line, relative_path) AS blocking_line
    FROM candidates WHERE malformed_count > 0 GROUP BY pool)
SELECT relative_path AS file_name, pool,
       CASE WHEN malformed_count > 0 THEN 'LOAD_FAILED' WHEN blocking_file IS NULL THEN 'LOADED' ELSE 'HELD_BACK' END
           AS load_status,
       record_count AS rows_parsed, IF(blocking_file IS NULL, record_count, 0) AS rows_loaded, blocking_file,
       blocking_line
FROM candidates LEFT JOIN faults USING (pool)
"""

_DETECTED_SEPARATOR = """
    CASE greatest(len(string_split(header, '|')), len(string_split(header, ',')), len(string_split(header, ';')))
         WHEN len(string_split(header, '|')) THEN '|' WHEN len(string_split(header, ',')) THEN ',' ELSE ';' END"""
LOAD_MIXED_DELIMITERS = f"""
WITH {build_parsed_ctes(_DETECTED_SEPARATOR)}
SELECT relative_path AS file_name, file_row_number, separator, {PAYLOAD_BY_POSITION}
FROM records WHERE NOT malformed AND relative_path IN (SELECT relative_path FROM layouts WHERE expected_header)
"""

INGEST_RUNS_BY_DELIVERY = f"""
WITH {SCHEMA_CHECK_CTES}
SELECT pool, arrival_month, {_OUTCOME} AS outcome, new_files, rejected_files,
       skipped_files + failed_files AS unloaded_files, loaded_files, rows_loaded
FROM (SELECT split_part(relative_path, '/', 1) AS pool, {utc_month("last_modified")} AS arrival_month, {_FILE_COUNTS}
      FROM gated GROUP BY pool, arrival_month)
"""

RELOAD_CORRECTED_FILES = f"""
WITH {PARSED_CTES},
staged AS (
    SELECT relative_path AS file_name, list(fields ORDER BY file_row_number) AS content FROM records
    WHERE relative_path IN (SELECT relative_path FROM layouts WHERE expected_header AND malformed_count = 0)
    GROUP BY ALL),
newest AS (
    SELECT file_name, list([{PAYLOAD}] ORDER BY file_row_number) AS content FROM bronze_loans b
    WHERE loaded_at = (SELECT max(loaded_at) FROM bronze_loans WHERE file_name = b.file_name) GROUP BY ALL),
corrected AS (SELECT file_name FROM staged s JOIN newest n USING (file_name) WHERE s.content IS DISTINCT FROM n.content)
SELECT file_name, loaded_at, file_row_number, {PAYLOAD}, false AS reloaded
FROM bronze_loans WHERE file_name NOT IN (FROM corrected)
UNION ALL
SELECT relative_path, TIMESTAMPTZ '2024-04-10 00:00:00+00', file_row_number, {PAYLOAD_BY_POSITION}, true
FROM records WHERE relative_path IN (FROM corrected)
"""

PURGE_PARTIAL_LOADS = f"""
WITH {LOADS_CTE},
checked AS (
    SELECT l.*, max(r.rows_loaded) AS rows_expected,
           coalesce(bool_or(r.rows_loaded = l.record_count), false) AS complete
    FROM loads l LEFT JOIN load_ledger r
      ON r.file_name = l.file_name AND r.attempted_at = l.loaded_at AND r.load_status = 'LOADED'
    GROUP BY ALL)
SELECT file_unique_key, file_name, loaded_at, IF(rows_expected IS NULL, 'NO_RECEIPT', 'COUNT_DIFFERS') AS reason,
       record_count AS rows_removed, rows_expected,
       file_name NOT IN (SELECT file_name FROM checked WHERE complete) AS needs_reload
FROM checked WHERE NOT complete
"""

COMPACT_STAGED_FILES = f"""
WITH {PARSED_CTES}
SELECT {month_from_path("relative_path")} AS file_month, {PAYLOAD_BY_POSITION}
FROM records WHERE NOT malformed AND relative_path IN (SELECT relative_path FROM layouts WHERE expected_header)
"""

RELOAD_AFTER_PURGE = f"""
WITH stage_files AS (FROM recovery_files), stage_lines AS (FROM recovery_lines), {SCHEMA_CHECK_CTES},
purged AS ({PURGE_PARTIAL_LOADS})
SELECT {COLUMNS}, false AS reloaded FROM bronze_loans ANTI JOIN purged USING (file_unique_key)
UNION ALL
SELECT *, true FROM ({select_loaded_rows("relative_path IN (SELECT file_name FROM purged WHERE needs_reload)", again=True)})
"""

OVERLAPPING_INGESTIONS = f"""
SELECT file_name, file_row_number, file_month, {PAYLOAD}, CAST(1 AS BIGINT) AS receipts,
       count(*) OVER (PARTITION BY file_name) AS receipt_rows
FROM ({INGEST_TO_BRONZE})
"""

_ADDED_COLUMNS = "days_past_due, escrow_balance, investor_code"
EVOLVE_SCHEMA_TO_GOLD = f"""
WITH evolved AS (
    SELECT *, IF({_IS_EARLY_FILE}, '2024-03-01', '2024-04-10') || ' 00:00:00.000' AS label, {_IS_EARLY_FILE} AS early
    FROM ({_EVOLVED_ROWS}) JOIN stage_files ON file_name = relative_path),
added AS (
    SELECT CAST(label || '+00' AS TIMESTAMPTZ) AS loaded_at, file_name, {month_from_path("file_name")} AS file_month,
           md5(label || file_name) AS file_unique_key, file_row_number,
           md5(label || file_name || file_row_number) AS file_record_unique_key, {PAYLOAD}, {_ADDED_COLUMNS}, early
    FROM evolved),
bronze1 AS (SELECT {COLUMNS} FROM bronze_loans UNION ALL SELECT {COLUMNS} FROM added WHERE early),
bronze2 AS (SELECT {COLUMNS} FROM bronze_loans UNION ALL SELECT {COLUMNS} FROM added),
{build_silver_ctes("bronze1", "silver1")},
{build_silver_ctes("bronze2", "silver2")},
merged AS (
    SELECT DISTINCT ON (file_record_unique_key) *
    FROM (SELECT *, CAST(1 AS BIGINT) AS run_number FROM silver1 UNION ALL SELECT *, 2 FROM silver2)
    WHERE {IS_UNMERGED} ORDER BY file_record_unique_key, run_number)
SELECT {COLUMNS}, {_ADDED_COLUMNS}, run_number
FROM merged LEFT JOIN (SELECT file_record_unique_key, {_ADDED_COLUMNS} FROM added) USING (file_record_unique_key)
UNION ALL
SELECT {COLUMNS}, NULL, NULL, NULL, NULL FROM gold_loans
"""

# The first run ingests every loadable file, so in the second run any file that passes the schema check
# is skipped or fails, and the merge never runs.
RUN_FULL_REPORT = f"""
WITH {_POST_INGEST_SILVER_CTES},
merged AS (FROM silver WHERE {IS_UNMERGED} AND EXISTS (FROM added)),
judged AS (
    SELECT CAST(1 AS BIGINT) AS run_number, * FROM gated WHERE is_new AND NOT loaded_before AND malformed_count = 0
    UNION ALL
    SELECT 2, * REPLACE (IF(status = 'LOADED', 'LOAD_SKIPPED', status) AS status) FROM gated
    WHERE is_new AND relative_path NOT IN (SELECT file_name FROM merged))
SELECT * EXCLUDE (first_error_line) FROM (
    SELECT run_number, 'DISCOVER' AS step_name, relative_path AS file_name, 'NEW' AS status FROM judged
    UNION ALL BY NAME
    SELECT run_number, 'SCHEMA_CHECK' AS step_name, relative_path AS file_name,
           IF(inbound_file_order_id IS NULL, 'MISSING', 'UNEXPECTED') AS status,
           coalesce(inbound_file_column_name, admin_file_schema_column_name) AS column_name,
           coalesce(inbound_file_order_id, admin_file_schema_order_id) AS order_id,
           coalesce(inbound_file_datatype, admin_file_schema_datatype) AS data_type
    FROM judged JOIN ({select_schema_mismatches()}) ON relative_path = inbound_file_name
    UNION ALL BY NAME
    SELECT run_number, 'COPY' AS step_name, relative_path AS file_name, status, {LOAD_COUNTS}
    FROM (SELECT *, status AS file_status FROM judged WHERE fits)
    UNION ALL BY NAME
    SELECT 1 AS run_number, 'MERGE' AS step_name, 'SUCCESS' AS status, (SELECT count(*) FROM merged) AS rows_loaded
    WHERE EXISTS (FROM added)
    UNION ALL BY NAME
    SELECT run_number, 'END' AS step_name, {_OUTCOME} AS status
    FROM (SELECT run_number, {_FILE_COUNTS} FROM range(1, 3) runs(run_number) LEFT JOIN judged USING (run_number)
          GROUP BY run_number))
"""

ARCHIVE_LOADED_FILES = f"""
WITH {SCHEMA_CHECK_CTES},
grown AS (SELECT {COLUMNS} FROM bronze_loans UNION ALL {select_loaded_rows("is_new")}),
staged AS (
    SELECT relative_path, list([{PAYLOAD}] ORDER BY file_row_number) AS staged_content
    FROM (SELECT relative_path, file_row_number, {PAYLOAD_BY_POSITION} FROM records) GROUP BY ALL),
newest AS (
    SELECT file_name AS relative_path, list([{PAYLOAD}] ORDER BY file_row_number) AS loaded_content
    FROM (FROM grown QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_name)) GROUP BY ALL),
findings AS (
    SELECT relative_path, record_count,
           CASE WHEN NOT (loaded_before OR (is_new AND status = 'LOADED')) THEN 'NOT_LOADED'
                WHEN malformed_count = 0 AND staged_content IS NOT DISTINCT FROM loaded_content THEN 'VERIFIED'
                ELSE 'CONTENT_DIFFERS' END AS finding
    FROM gated LEFT JOIN staged USING (relative_path) LEFT JOIN newest USING (relative_path))
SELECT relative_path, IF(finding = 'VERIFIED', 'ARCHIVE', 'LANDING') AS location, finding, record_count FROM findings
"""
