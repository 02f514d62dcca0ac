"""DuckDB SQL equivalents of the queries in ``gold``."""

from tapedeck.queries.shared_sql import (
    BALANCE,
    LATEST_FIRST_ORDER,
    COLUMNS,
    IS_INVALID,
    PAYLOAD,
    RATE,
    SILVER_CTES,
    NORMALIZED_STATE,
    TIE_BREAK_ORDER,
    IS_UNMERGED,
    select_latest_per_key,
    parse_timestamp,
    is_number,
    month,
    build_silver_ctes,
    utc_month,
)

MERGE_INTO_GOLD = f"""
WITH {SILVER_CTES} SELECT {COLUMNS}, false AS inserted FROM gold_loans UNION ALL SELECT *, true FROM silver WHERE {IS_UNMERGED}
"""

MERGE_RETRY_AFTER_FAILURE = f"""
WITH {SILVER_CTES},
attempts AS (
    SELECT unnest(range(1, 4)) AS attempt, *, IF(unfit > 0, 2, 1) AS first_success
    FROM (SELECT count(*) AS pending, count(*) FILTER (NOT regexp_full_match(file_month, '[0-9]{{1,9}}')) AS unfit
          FROM silver WHERE {IS_UNMERGED}))
SELECT attempt, IF(attempt < first_success, 'MERGE_FAILURE', 'SUCCESS') AS outcome,
       IF(attempt < first_success, 'file_month', NULL) AS failed_column,
       IF(attempt = 1, unfit, 0) AS unconvertible_rows,
       IF(attempt = first_success, pending, 0) AS rows_inserted,
       (SELECT count(*) FROM gold_loans) + IF(attempt < first_success, 0, pending) AS gold_rows
FROM attempts
"""

GOLD_UPSERT_BY_LOAN = f"""
WITH {SILVER_CTES}
SELECT DISTINCT ON (loan_id) *
FROM (SELECT {COLUMNS}, 'KEPT' AS merge_action FROM gold_loans
      UNION ALL SELECT *, IF(loan_id IN (SELECT loan_id FROM gold_loans), 'UPDATED', 'INSERTED') FROM silver)
ORDER BY loan_id, {LATEST_FIRST_ORDER}, merge_action <> 'KEPT'
"""

GOLD_BACKFILL_REPLAY = f"""
WITH dated AS (SELECT {COLUMNS}, {IS_INVALID} AS bad, {utc_month("loaded_at")} AS load_month FROM bronze_loans),
visible AS (FROM dated JOIN (SELECT DISTINCT load_month AS merged_month FROM dated) ON load_month <= merged_month),
trusted_loads AS (
    SELECT merged_month, file_unique_key
    FROM (SELECT merged_month, file_unique_key, count(*) AS n, bool_or(bad) AS spoiled FROM visible GROUP BY ALL)
    QUALIFY n >= round(2.5 * stddev_samp(n) OVER (PARTITION BY merged_month), 9) AND NOT spoiled),
trusted AS (SELECT {COLUMNS}, merged_month FROM visible JOIN trusted_loads USING (merged_month, file_unique_key))
SELECT DISTINCT ON (file_record_unique_key) * FROM ({select_latest_per_key("trusted", "merged_month, loan_id")})
ORDER BY file_record_unique_key, merged_month
"""

_CAST_EXPRESSIONS = {
    "file_month": month("file_month"),
    "reporting_month": month("reporting_month"),
    "balance": BALANCE,
    "interest_rate": RATE,
    "updated_at": parse_timestamp("updated_at"),
}
_TYPED_COLUMNS = ", ".join(
    f"{sql} AS {name}" for name, sql in _CAST_EXPRESSIONS.items()
)
_CAST_FAILURE_CHECKS = ", ".join(
    f"IF({name} IS NOT NULL AND {sql} IS NULL, '{name}', NULL)"
    for name, sql in _CAST_EXPRESSIONS.items()
)
GOLD_TYPED_TABLE = f"""
SELECT file_record_unique_key, loan_id, servicer_name, state, {_TYPED_COLUMNS},
       nullif(concat_ws(',', {_CAST_FAILURE_CHECKS}), '') AS failed_columns
FROM gold_loans
"""

LOAN_VERSION_HISTORY = f"""
WITH {SILVER_CTES},
updates AS (
    SELECT DISTINCT ON (loan_id, valid_from) *, {parse_timestamp("updated_at")} AS valid_from,
           [servicer_name, balance, interest_rate, state] AS terms
    FROM silver_trusted WHERE valid_from IS NOT NULL ORDER BY loan_id, valid_from, {TIE_BREAK_ORDER}),
starts AS (FROM updates QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY loan_id ORDER BY valid_from))
SELECT loan_id, row_number() OVER by_loan AS version_number, valid_from, lead(valid_from) OVER by_loan AS valid_to,
       servicer_name, balance, interest_rate, state, file_record_unique_key
FROM starts WINDOW by_loan AS (PARTITION BY loan_id ORDER BY valid_from)
"""

GOLD_LINEAGE_CHECK = f"""
WITH {SILVER_CTES},
sources AS (
    SELECT file_record_unique_key, [{PAYLOAD}] AS source_payload, small OR spoiled AS rejected
    FROM (SELECT * REPLACE ({NORMALIZED_STATE} AS state) FROM bronze_loans) JOIN silver_loads USING (file_unique_key))
SELECT file_record_unique_key, loan_id,
       CASE WHEN source_payload IS NULL THEN 'SOURCE_MISSING'
           WHEN source_payload IS DISTINCT FROM [{PAYLOAD}] THEN 'ALTERED'
            WHEN rejected THEN 'LOAD_REJECTED'
            WHEN file_record_unique_key IN (SELECT file_record_unique_key FROM silver) THEN 'CURRENT'
            ELSE 'SUPERSEDED' END AS finding,
       (SELECT file_record_unique_key FROM silver WHERE loan_id = g.loan_id) AS current_key
FROM gold_loans g LEFT JOIN sources USING (file_record_unique_key)
"""

MERGE_STRICT_AMOUNTS = f"""
WITH offending AS (
    SELECT file_unique_key, file_record_unique_key, NOT {is_number("balance")} AS in_balance,
           NOT {is_number("replace(interest_rate, '%', '')")} AS in_rate
    FROM bronze_loans WHERE in_balance OR in_rate),
remaining AS (FROM bronze_loans ANTI JOIN offending USING (file_unique_key)),
{build_silver_ctes("remaining")},
attempts AS (
    SELECT unnest(range(1, 3)) AS attempt, *, IF(first_key IS NULL, 1, 2) AS first_success,
           (SELECT count(*) FROM silver WHERE {IS_UNMERGED}) AS pending
    FROM (SELECT count(*) FILTER (in_balance) AS balances, count(*) FILTER (in_rate) AS rates,
                 min(file_record_unique_key) AS first_key FROM offending))
SELECT attempt, IF(attempt < first_success, 'MERGE_FAILURE', 'SUCCESS') AS outcome,
       IF(attempt = 1, balances, 0) AS unreadable_balances, IF(attempt = 1, rates, 0) AS unreadable_rates,
       IF(attempt = 1, first_key, NULL) AS first_record_key, IF(attempt = first_success, pending, 0) AS rows_inserted,
       (SELECT count(*) FROM gold_loans) + IF(attempt < first_success, 0, pending) AS gold_rows
FROM attempts
"""
