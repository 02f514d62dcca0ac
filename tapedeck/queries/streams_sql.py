"""DuckDB SQL equivalents of the final ``streams`` results, omitting columns that depend on arrival time or order."""

from tapedeck.queries.shared_sql import (
    LATEST_FIRST_ORDER,
    COLUMNS,
    SCHEMA_CHECK_CTES,
    IS_INVALID,
    PARSED_CTES,
    PAYLOAD,
    SILVER_CTES,
    NORMALIZED_STATE,
    select_loaded_rows,
)

STREAM_INGEST_ON_ARRIVAL = f"""
WITH {SCHEMA_CHECK_CTES} SELECT file_name, file_row_number, file_month, {PAYLOAD} FROM ({select_loaded_rows("true")})
"""

STREAM_SCHEMA_ALERTS = f"""
WITH {PARSED_CTES},
placed AS (
    SELECT relative_path, column_name, CAST(list_position(names, column_name) - 1 AS BIGINT) AS file_position,
           order_id AS expected_position, last_modified AS arrived_at,
           bool_and(file_position IS NOT NULL AND order_id IS NOT NULL) OVER (PARTITION BY relative_path) AS same_names
    FROM (SELECT *, unnest(list_distinct(names || (SELECT list(column_name) FROM expected_columns))) AS column_name
          FROM layouts)
    LEFT JOIN expected_columns USING (column_name))
SELECT relative_path, column_name,
       CASE WHEN expected_position IS NULL THEN 'ADDED' WHEN file_position IS NULL THEN 'MISSING'
            WHEN same_names AND file_position <> expected_position THEN 'MOVED' END AS alert,
       file_position, expected_position, arrived_at
FROM placed WHERE alert IS NOT NULL
"""

STREAM_QUARANTINE_SPLIT = f"SELECT {COLUMNS}, IF({IS_INVALID}, 'FAILOVER', 'ACCEPTED') AS destination FROM bronze_loans"

STREAM_DROP_REPEATED_RECORDS = f"SELECT DISTINCT {PAYLOAD} FROM bronze_loans"

STREAM_SILVER_REFRESH = f"WITH {SILVER_CTES} FROM silver"

STREAM_GOLD_UPSERT = f"""
SELECT DISTINCT ON (loan_id) {COLUMNS}, from_stream
FROM (SELECT *, false AS from_stream FROM gold_loans
      UNION ALL BY NAME SELECT * REPLACE ({NORMALIZED_STATE} AS state), true AS from_stream FROM bronze_loans
      WHERE NOT {IS_INVALID})
ORDER BY loan_id, {LATEST_FIRST_ORDER}, from_stream
"""

STREAM_RUN_STATUS = """
SELECT run_id, count(DISTINCT event_id) AS event_count, min(event_time) AS started_at, max(event_time) AS last_event_at,
       last(step_name ORDER BY seq, event_id) AS last_step,
       CASE WHEN bool_or(severity = 'EXCEPTION' AND step_name <> 'DISCOVER') THEN 'FAILED'
            WHEN bool_or(step_name = 'END') THEN 'FINISHED'
            WHEN max(event_time) + INTERVAL 1 HOUR < (SELECT max(event_time) FROM audit_events) THEN 'STALLED'
            ELSE 'RUNNING' END AS run_state
FROM audit_events GROUP BY run_id
"""

STREAM_DAILY_LOAD_VOLUME = """
SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS load_day, load_status, count(*) AS attempts,
       CAST(sum(rows_parsed) AS BIGINT) AS rows_parsed, CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded,
       CAST(sum(errors_seen) AS BIGINT) AS errors_seen, max(attempted_at) AS last_attempt_at
FROM load_ledger GROUP BY load_day, load_status
"""
