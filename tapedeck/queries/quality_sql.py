"""DuckDB SQL equivalents of the ``quality`` queries."""

from tapedeck.queries.shared_sql import (
    BALANCE,
    COLUMNS,
    IS_INVALID,
    LOADS_CTE,
    PAYLOAD,
    RATE,
    SILVER_CTES,
    THRESHOLD,
    NORMALIZED_STATE,
    IS_UNMERGED,
    parse_timestamp,
    is_number,
    month,
)

QUARANTINE_BAD_RECORDS = f"""
SELECT {COLUMNS}, concat_ws(',',
    IF(reporting_month IS NULL, 'month_missing', NULL), IF(loan_id IS NULL, 'loan_missing', NULL),
    IF(business_key IS NULL, 'key_missing', NULL),
    IF(balance IS NOT NULL AND amount IS NULL, 'balance_unreadable', NULL), IF(amount < 0, 'balance_negative', NULL),
    IF(interest_rate IS NOT NULL AND rate IS NULL, 'rate_unreadable', NULL), IF(rate < 0, 'rate_negative', NULL),
    IF(rate > 25, 'rate_too_high', NULL)) AS broken_rules
FROM (SELECT *, {BALANCE} AS amount, {RATE} AS rate FROM bronze_loans) WHERE broken_rules <> ''
"""

ROW_COUNT_VERDICTS = f"""
WITH {LOADS_CTE}
SELECT *, CASE WHEN threshold <= record_count THEN 'Pass' ELSE 'Fail' END AS file_record_count_evaluation
FROM (SELECT * EXCLUDE (loaded_at), (SELECT {THRESHOLD} FROM loads) AS threshold FROM loads)
"""

ROW_COUNT_THRESHOLD_HISTORY = f"""
WITH {LOADS_CTE}
SELECT *, CASE WHEN record_count >= threshold_then AND record_count >= threshold_now THEN 'STILL_PASSES'
               WHEN record_count >= threshold_then THEN 'EVICTED'
               WHEN record_count >= threshold_now THEN 'READMITTED' ELSE 'STILL_FAILS' END AS movement
FROM (SELECT file_unique_key, loaded_at, record_count,
             (SELECT count(*) FROM loads WHERE loaded_at <= l.loaded_at) AS loads_then,
             (SELECT {THRESHOLD} FROM loads WHERE loaded_at <= l.loaded_at) AS threshold_then,
             (SELECT {THRESHOLD} FROM loads) AS threshold_now
      FROM loads l)
"""

ROW_COUNT_BAND_CLIPPED = f"""
WITH RECURSIVE {LOADS_CTE},
passes AS (
    SELECT CAST(1 AS BIGINT) AS pass, list(record_count) AS kept, avg(record_count) AS mean,
           stddev_samp(record_count) AS deviation
    FROM loads
    UNION ALL
    SELECT pass + 1, inside, list_avg(inside), list_stddev_samp(inside)
    FROM (SELECT *, list_filter(kept, lambda n: abs(n - mean) <= 2.5 * deviation + 1e-9) AS inside FROM passes)
    WHERE len(kept) >= 2 AND len(inside) < len(kept)),
drops AS (
    SELECT record_count, max(pass) AS dropped_in_round, arg_max(mean, pass) AS mean
    FROM (SELECT pass, mean, unnest(kept) AS record_count FROM passes)
    GROUP BY record_count HAVING max(pass) < (SELECT max(pass) FROM passes))
SELECT file_unique_key, record_count, dropped_in_round,
       CASE WHEN record_count < mean THEN 'TOO_SMALL'
           WHEN record_count > mean THEN 'TOO_LARGE' ELSE 'NORMAL' END AS verdict,
       (SELECT mean FROM passes ORDER BY pass DESC LIMIT 1) AS final_mean,
       (SELECT deviation FROM passes ORDER BY pass DESC LIMIT 1) AS final_deviation
FROM loads LEFT JOIN drops USING (record_count)
"""

RECORD_DISPOSITIONS = f"""
WITH {SILVER_CTES}
SELECT file_record_unique_key, file_unique_key, loan_id,
       CASE WHEN {IS_INVALID} THEN 'BAD_ROW' WHEN spoiled THEN 'LOAD_HAS_BAD_ROW' WHEN small THEN 'SMALL_LOAD'
            WHEN selected_key = file_record_unique_key THEN 'SELECTED' ELSE 'SUPERSEDED' END AS disposition,
       selected_key
FROM bronze_loans JOIN silver_loads USING (file_unique_key)
LEFT JOIN (SELECT loan_id, file_record_unique_key AS selected_key FROM silver) USING (loan_id)
"""

DUPLICATE_BUSINESS_KEYS = f"""
SELECT business_key, count(*) AS row_count, count(DISTINCT file_unique_key) AS load_count,
       count(DISTINCT [{PAYLOAD}]) AS payload_count, count(DISTINCT [{PAYLOAD}]) FILTER (age = 1) AS latest_payloads,
       IF(payload_count = 1, 'REPEATED', IF(latest_payloads > 1, 'CONFLICT', 'REVISED')) AS kind
FROM (SELECT *, rank() OVER (PARTITION BY business_key ORDER BY updated_at DESC NULLS FIRST) AS age FROM bronze_loans)
WHERE business_key IS NOT NULL GROUP BY business_key HAVING count(*) > 1
"""

BUSINESS_KEY_MISMATCHES = f"""
SELECT file_record_unique_key, file_name, loan_id, reporting_month, business_key,
       loan_id || reporting_month AS expected_key,
       CASE WHEN NOT starts_with(business_key, loan_id) OR {month("rest")} IS NULL THEN 'GARBLED'
            WHEN {month("rest")} = {month("reporting_month")} THEN 'PADDING' ELSE 'OTHER_MONTH' END AS kind
FROM (SELECT *, substr(business_key, length(loan_id) + 1) AS rest FROM bronze_loans) WHERE business_key <> expected_key
"""

PAYLOAD_COLUMN_PROFILE = f"""
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell)) AS max_length,
       count(cell) FILTER (CASE column_name WHEN 'reporting_month' THEN {month("cell")} IS NULL
                                            WHEN 'balance' THEN NOT {is_number("cell")}
                                            WHEN 'interest_rate' THEN NOT {is_number("replace(cell, '%', '')")}
                                            WHEN 'updated_at' THEN {parse_timestamp("cell")} IS NULL END) AS unreadable_count
FROM bronze_loans UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({PAYLOAD})) GROUP BY file_month, column_name
"""

LAYER_RECONCILIATION = f"""
WITH {SILVER_CTES},
receipts AS (FROM load_ledger WHERE load_status = 'LOADED'),
counted AS (
    SELECT file_name,
           (SELECT CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) FROM receipts WHERE file_name = f.file_name)
               AS ledger_rows,
           (SELECT count(*) FROM bronze_loans WHERE file_name = f.file_name) AS bronze_rows,
           (SELECT count(*) FROM silver WHERE file_name = f.file_name) AS silver_rows,
           (SELECT count(*) FROM gold_loans WHERE file_name = f.file_name) AS gold_rows,
           (SELECT count(*) FROM (FROM silver WHERE {IS_UNMERGED}) WHERE file_name = f.file_name) AS unmerged_rows
    FROM (SELECT file_name FROM receipts UNION SELECT file_name FROM bronze_loans UNION SELECT file_name
          FROM gold_loans) f)
SELECT *, CASE WHEN bronze_rows = 0 THEN 'NOT_IN_BRONZE' WHEN ledger_rows <> bronze_rows THEN 'COUNT_DIFFERS'
               WHEN unmerged_rows > 0 THEN 'MERGE_PENDING' ELSE 'RECONCILED' END AS finding
FROM counted
"""

SERVICER_QUALITY_SCORECARD = f"""
SELECT servicer_name, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count, count(*) FILTER (bad) AS bad_rows,
       count(DISTINCT file_unique_key) FILTER (bad) AS loads_spoiled,
       count(*) FILTER (spoiled AND NOT bad) AS good_rows_lost,
       count(*) - count(DISTINCT [{PAYLOAD}]) AS repeated_rows
FROM (SELECT *, {IS_INVALID} AS bad, bool_or(bad) OVER (PARTITION BY file_unique_key) AS spoiled FROM bronze_loans)
GROUP BY servicer_name
"""

LATE_RECORD_PROFILE = f"""
WITH dated AS (
    SELECT *, {parse_timestamp("updated_at")} AS updated,
           date_diff('month', {month("reporting_month")}, {month("file_month")}) AS months_late
    FROM bronze_loans),
compared AS (
    SELECT *, max(updated) OVER (PARTITION BY loan_id ORDER BY epoch_us(loaded_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM dated)
SELECT servicer_name, months_late, count(*) AS row_count,
       count(*) FILTER (loan_id IS NOT NULL AND newest > updated) AS out_of_order_rows
FROM compared GROUP BY ALL
"""

STATE_CLEANUP_AUDIT = f"""
WITH spelt AS (
    SELECT state, count(*) AS row_count, {NORMALIZED_STATE} AS tidied,
           translate(regexp_replace(trim(state, ' '), ' +', ' ', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM bronze_loans WHERE state IS NOT NULL GROUP BY state)
SELECT *, CASE WHEN looked_up IS NULL THEN 'UNKNOWN' WHEN looked_up = tidied THEN 'AGREES'
               WHEN tidied = state THEN 'MISSED' ELSE 'WRONG' END AS finding
FROM (SELECT state, row_count, tidied,
             coalesce((SELECT state_code FROM state_names WHERE state_name = plain),
                      (SELECT min(state_code) FROM state_names WHERE state_code = plain)) AS looked_up
      FROM spelt)
"""
