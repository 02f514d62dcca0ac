"""DuckDB reference SQL for the ``audit`` queries. Columns whose exact text is unspecified are omitted."""

from tapedeck.queries.shared_sql import LOGGED_RUNS_CTES, seconds_between, utc_month

# ``results``: deduplicated events with their parsed JSON ``elements``, which is null unless the JSON is a valid array.
_RESULTS_CTES = f"""{LOGGED_RUNS_CTES},
results AS (
    SELECT *, IF(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS elements
    FROM (SELECT *, TRY_CAST(result_json AS JSON) AS document FROM distinct_events))"""


def _integer_sum_sql(key: str) -> str:
    value_sql = f"""json_extract(e, '$."{key}"')"""
    integer_sql = (
        f"IF(json_type({value_sql}) LIKE '%BIGINT', TRY_CAST({value_sql} AS BIGINT), 0)"
    )
    integer_list_sql = f"list_transform(elements, lambda e: {integer_sql})"
    return f"CAST(coalesce(list_sum({integer_list_sql}), 0) AS BIGINT)"


AUDIT_HISTORY_UPDATE = f"""
WITH {LOGGED_RUNS_CTES}
SELECT run_id, start_time, end_time, processing_time_hhmmss, procedure_run_report, exception_messages
FROM audit_runs WHERE run_id NOT IN (SELECT run_id FROM logged_runs)
UNION ALL
SELECT run_id, coalesce(start_time, started), ended,
       strftime(TIMESTAMP '2000-01-01' + to_seconds({seconds_between("coalesce(start_time, started)", "ended")}),
           '%H:%M:%S'),
       report, exceptions
FROM logged_runs LEFT JOIN audit_runs USING (run_id)
"""

AUDIT_RUN_OUTCOMES = f"""
WITH {_RESULTS_CTES},
rejections AS (
    SELECT run_id, json_extract_string(unnest(elements), '$.INBOUND_FILE_NAME') AS file FROM results
    WHERE step_name = 'SCHEMA_CHECK'),
courses AS (
    SELECT run_id, first(step_name ORDER BY seq, event_id) FILTER (severity = 'EXCEPTION') AS failed_step,
           bool_or(severity = 'WARNING') AS warned,
           CAST(sum(IF(step_name = 'MERGE', {_integer_sum_sql("number of rows inserted")}, 0)) AS BIGINT)
               AS rows_inserted
    FROM results GROUP BY run_id)
SELECT run_id,
       CASE WHEN failed_step IS NOT NULL
            THEN coalesce(MAP {{'DISCOVER': 'NO_NEW_FILES', 'SCHEMA_CHECK': 'ALL_REJECTED', 'COPY': 'LOAD_FAILURE',
                               'MERGE': 'MERGE_FAILURE'}}[failed_step], 'OTHER_ERROR')
            WHEN ended IS NULL THEN 'UNFINISHED' WHEN warned THEN 'SUCCESS_WITH_SKIPS' ELSE 'SUCCESS' END AS outcome,
       {seconds_between("started", "ended")} AS elapsed_seconds,
       (SELECT count(DISTINCT file) FROM rejections WHERE run_id = r.run_id) AS rejected_files, rows_inserted
FROM logged_runs r JOIN courses USING (run_id)
"""

COPY_RESULT_CHECK = f"""
WITH {_RESULTS_CTES},
copies AS (
    SELECT *, coalesce(len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0, false)
               AS readable
    FROM results WHERE step_name = 'COPY')
SELECT event_id, run_id, readable, len(elements) AS file_count,
       len(list_filter(elements, lambda e: json_extract_string(e, '$.status') <> 'LOADED')) AS not_loaded,
       not_loaded > 0 AS failed, {_integer_sum_sql("rows_loaded")} AS rows_loaded,
       list_any_value(list_transform(elements, lambda e: json_extract_string(e, '$.first_error'))) AS first_error
FROM copies WHERE readable
UNION ALL BY NAME SELECT event_id, run_id, readable FROM copies WHERE NOT readable
"""

LATEST_RUN = "FROM audit_runs ORDER BY start_time DESC, run_id DESC LIMIT 1"

EXCEPTION_MESSAGE_COUNTS = f"""
WITH pieces AS (
    SELECT *, list_filter(string_split(exception_messages, chr(10) || '--'), lambda m: m <> '') AS messages
    FROM audit_runs)
SELECT {utc_month("start_time")} AS run_month, message, count(*) AS occurrences, count(DISTINCT run_id) AS run_count,
       count(DISTINCT run_id) FILTER (message = messages[-1]) AS times_last, min(start_time) AS first_seen,
       max(start_time) AS last_seen
FROM (SELECT *, unnest(messages) AS message FROM pieces) GROUP BY run_month, message
"""

RUN_HEALTH_BY_MONTH = f"""
WITH {LOGGED_RUNS_CTES},
runs AS (
    SELECT *, {seconds_between("started", "ended")} AS seconds,
           (SELECT sum(rows_loaded) FROM load_ledger WHERE load_status = 'LOADED' AND run_id = r.run_id) AS loaded
    FROM logged_runs r),
months AS (
    SELECT {utc_month("started")} AS run_month, count(*) AS run_count, count(*) FILTER (failed) AS failed_runs,
           count(*) - count(ended) AS unfinished_runs,
           list(seconds ORDER BY seconds) FILTER (ended IS NOT NULL) AS durations,
           CAST(coalesce(sum(loaded), 0) AS BIGINT) AS rows_loaded
    FROM runs GROUP BY run_month)
SELECT run_month, run_count, failed_runs, unfinished_runs, durations[(len(durations) + 1) // 2] AS median_seconds,
       durations[(95 * len(durations) + 99) // 100] AS p95_seconds, durations[-1] AS max_seconds, rows_loaded
FROM months
"""

CONCURRENT_RUNS = """
WITH closed AS (FROM audit_runs WHERE end_time >= start_time)
SELECT a.run_id, a.start_time, a.end_time, count(*) AS overlapping_runs,
       count(*) FILTER (b.start_time <= a.start_time) AS active_at_start
FROM closed a JOIN closed b ON a.start_time <= b.end_time AND b.start_time <= a.end_time AND a.run_id <> b.run_id
GROUP BY ALL
"""
