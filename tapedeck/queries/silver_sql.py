"""DuckDB SQL equivalents of the ``silver`` queries."""

from tapedeck.queries.shared_sql import (
    BALANCE,
    COLUMNS,
    SCHEMA_CHECK_CTES,
    IS_INVALID,
    RATE,
    SILVER_CTES,
    TIE_BREAK_ORDER,
    select_latest_per_key,
    parse_timestamp,
    select_loaded_rows,
    month,
    build_silver_ctes,
)

_LOAN_MONTHS_CTES = f"""{SILVER_CTES},
dated AS (
    SELECT *, {month("reporting_month")} AS month_start,
           count(*) OVER (PARTITION BY loan_id, month_start) AS version_count
    FROM silver_trusted WHERE month_start IS NOT NULL),
loan_months AS ({select_latest_per_key("dated", "loan_id, month_start")})"""

SILVER_CLEAN_VIEW = (
    f"WITH {SILVER_CTES} FROM silver ORDER BY servicer_name NULLS LAST, loan_id"
)

SILVER_DROP_BAD_ROWS_ONLY = f"""
WITH good AS (SELECT {COLUMNS} FROM bronze_loans WHERE NOT {IS_INVALID}) {select_latest_per_key("good", "loan_id")}
"""

SILVER_BY_INSTANT = f"""
WITH {SILVER_CTES},
dated AS (SELECT *, {parse_timestamp("updated_at")} AS updated_instant FROM silver_trusted)
SELECT *, file_record_unique_key NOT IN (SELECT file_record_unique_key FROM silver) AS text_order_differs
FROM ({select_latest_per_key("dated", "loan_id", f"updated_instant DESC NULLS LAST, {TIE_BREAK_ORDER}")})
"""

SILVER_BY_LOAN_MONTH = f"WITH {_LOAN_MONTHS_CTES} FROM loan_months"

SILVER_CHANGES_SINCE = f"""
WITH earlier AS (FROM bronze_loans WHERE loaded_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'),
{build_silver_ctes("earlier", "old_silver")},
{SILVER_CTES}
SELECT loan_id, CASE WHEN o.loan_id IS NULL THEN 'ADDED' WHEN n.loan_id IS NULL THEN 'REMOVED' ELSE 'REPLACED' END
           AS change_kind,
       o.file_record_unique_key AS old_key, n.file_record_unique_key AS new_key, o.balance AS old_balance,
       n.balance AS new_balance, o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM old_silver o FULL JOIN silver n USING (loan_id) WHERE old_key IS DISTINCT FROM new_key
"""

_PORTFOLIO_AGGREGATES = """count(*) AS loan_count, coalesce(sum(amount), 0) AS total_balance,
    CAST(sum(amount * rate) AS DOUBLE) / nullif(sum(amount) FILTER (rate IS NOT NULL), 0) AS weighted_rate"""
PORTFOLIO_SUMMARY = f"""
WITH {SILVER_CTES},
priced AS (SELECT servicer_name, state, {BALANCE} AS amount, {RATE} AS rate FROM silver)
SELECT 'DETAIL' AS grain, servicer_name, state, {_PORTFOLIO_AGGREGATES} FROM priced GROUP BY servicer_name, state
UNION ALL SELECT 'SERVICER', servicer_name, NULL, {_PORTFOLIO_AGGREGATES} FROM priced GROUP BY servicer_name
UNION ALL SELECT 'TOTAL', NULL, NULL, {_PORTFOLIO_AGGREGATES} FROM priced HAVING count(*) > 0
"""

LOAN_MONTHLY_CHANGES = f"""
WITH {_LOAN_MONTHS_CTES},
priced AS (SELECT *, {BALANCE} AS amount, {RATE} AS rate FROM loan_months),
compared AS (
    SELECT n.loan_id, n.month_start,
           IF(o.loan_id IS NULL, NULL, concat_ws(',',
               IF(n.servicer_name IS DISTINCT FROM o.servicer_name, 'servicer_name', NULL),
               IF(n.amount IS DISTINCT FROM o.amount, 'balance', NULL),
               IF(n.rate IS DISTINCT FROM o.rate, 'interest_rate', NULL),
               IF(n.state IS DISTINCT FROM o.state, 'state', NULL))) AS changed_columns,
           date_diff('month', o.month_start, n.month_start) - 1 AS months_skipped, n.amount - o.amount AS balance_change
    FROM priced n ASOF LEFT JOIN priced o ON n.loan_id = o.loan_id AND n.month_start > o.month_start)
SELECT loan_id, month_start, IF(changed_columns IS NULL, 'NEW', IF(changed_columns = '', 'NO_CHANGE', 'CHANGED'))
           AS change_kind,
       changed_columns, months_skipped, balance_change
FROM compared
"""

BALANCE_ROLL_FORWARD = f"""
WITH {_LOAN_MONTHS_CTES},
held AS (SELECT loan_id, servicer_name, month_start, coalesce({BALANCE}, 0) AS amount FROM loan_months),
carried AS (SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM held)
SELECT coalesce(n.servicer_name, o.servicer_name) AS servicer_name,
       coalesce(n.month_start, o.month_start) AS month_start,
       coalesce(sum(o.amount), 0) AS opening_balance,
       coalesce(sum(n.amount) FILTER (o.loan_id IS NULL), 0) AS gained_balance,
       coalesce(sum(o.amount) FILTER (n.loan_id IS NULL), 0) AS lost_balance,
       coalesce(sum(n.amount - o.amount), 0) AS kept_change, coalesce(sum(n.amount), 0) AS closing_balance,
       count(*) FILTER (o.loan_id IS NULL) AS loans_gained, count(*) FILTER (n.loan_id IS NULL) AS loans_lost
FROM held n FULL JOIN carried o
  ON n.loan_id = o.loan_id AND n.month_start = o.month_start AND n.servicer_name IS NOT DISTINCT FROM o.servicer_name
WHERE coalesce(n.month_start, o.month_start) <= (SELECT max(month_start) FROM held) GROUP BY 1, 2
"""

CLEAN_VIEW_FOLLOWS_BRONZE = f"""
WITH {SCHEMA_CHECK_CTES},
early AS (FROM bronze_loans WHERE loaded_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'),
grown AS (SELECT {COLUMNS} FROM bronze_loans UNION ALL {select_loaded_rows("is_new")}),
{build_silver_ctes("early", "silver1")},
{build_silver_ctes("bronze_loans", "silver2")},
{build_silver_ctes("grown", "silver3")}
SELECT CAST(1 AS BIGINT) AS reading, * FROM silver1
UNION ALL SELECT 2, * FROM silver2
UNION ALL SELECT 3, * FROM silver3
"""
