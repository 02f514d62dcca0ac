"""Shared DuckDB SQL fragments for parsing values, parsing staged files and building the clean view.

The SQL favours clarity over performance so that it serves as an independent check on the Spark jobs.
"""

PAYLOAD_COLUMNS = (
    "reporting_month",
    "loan_id",
    "servicer_name",
    "balance",
    "interest_rate",
    "state",
    "updated_at",
    "business_key",
    "testing_note",
)
PAYLOAD = ", ".join(PAYLOAD_COLUMNS)
COLUMNS = f"loaded_at, file_name, file_month, file_unique_key, file_row_number, file_record_unique_key, {PAYLOAD}"
PAYLOAD_BY_POSITION = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(PAYLOAD_COLUMNS, 1)
)

TIE_BREAK_ORDER = "file_name DESC, file_row_number DESC, loaded_at DESC"
LATEST_FIRST_ORDER = f"updated_at DESC NULLS FIRST, {TIE_BREAK_ORDER}"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?[0-9]{{1,18}}(\.[0-9]{{1,18}})? *')"


def parse_amount(expr: str) -> str:
    rounded = f"round(TRY_CAST(trim({expr}) AS DECIMAL(38, 18)), 2)"
    return f"CASE WHEN {is_number(expr)} THEN CAST({rounded} AS DECIMAL(38, 2)) END"


def month(expr: str) -> str:
    pattern = "(19|2[0-9])[0-9]{2}-[0-9]{1,2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} || '-01' AS DATE) END"


def parse_timestamp(expr: str) -> str:
    pattern = "(19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-5][0-9]:[0-5][0-9][+-][0-9]{2}:[0-5][0-9]"
    offset = f"IF({expr}[20] = '-', -1, 1) * (60 * TRY_CAST({expr}[21:22] AS INT) + TRY_CAST({expr}[24:25] AS INT))"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr}[12:13] < '24' AND {expr}[21:25] <= '18:00'
               THEN timezone('UTC', TRY_CAST({expr}[1:19] AS TIMESTAMP) - to_minutes({offset})) END"""


def utc_month(timestamp: str) -> str:
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m')"


def seconds_between(start: str, end: str) -> str:
    start, end = (
        f"date_trunc('second', timezone('UTC', {timestamp}))"
        for timestamp in (start, end)
    )
    return f"date_diff('second', {start}, {end})"


def month_from_path(path: str) -> str:
    digits = rf"regexp_extract({path}, 'LOAN_MONTHLY_([0-9]{{6}})\.csv\.gz$', 1)"
    year_month = f"(left({digits}, 4) || '-' || right({digits}, 2))"
    return f"strftime({month(year_month)}, '%Y-%m')"


BALANCE = parse_amount("balance")
RATE = parse_amount("replace(interest_rate, '%', '')")
IS_INVALID = f"""(reporting_month IS NULL OR loan_id IS NULL OR business_key IS NULL
    OR (balance IS NOT NULL AND coalesce({BALANCE} < 0, true))
    OR (interest_rate IS NOT NULL AND coalesce({RATE} NOT BETWEEN 0 AND 25, true)))"""
NORMALIZED_STATE = r"""coalesce(MAP {'GUAM': 'GU', 'OHIO': 'OH', 'D.C.': 'DC'}[state],
    regexp_replace(state, '^NEW (.?).*', 'N\1', 's'))"""


def build_silver_ctes(source: str = "bronze_loans", name: str = "silver") -> str:
    """Build the ``<name>_loads`` and ``<name>_trusted`` CTEs, and ``<name>``, the clean view of ``source``."""
    return f"""
{name}_sizes AS (SELECT file_unique_key, count(*) AS n, bool_or({IS_INVALID}) AS spoiled FROM {source} GROUP BY ALL),
{name}_loads AS (
    SELECT *, coalesce(n < (SELECT round(2.5 * stddev_samp(n), 9) FROM {name}_sizes), true) AS small FROM {name}_sizes),
{name}_trusted AS (
    SELECT {COLUMNS} FROM {source} JOIN {name}_loads USING (file_unique_key) WHERE NOT small AND NOT spoiled),
{name} AS ({select_latest_per_key(f"{name}_trusted", "loan_id")})"""


def select_latest_per_key(
    source: str, keys: str, order: str = LATEST_FIRST_ORDER
) -> str:
    """Build a query that deduplicates on ``keys``, keeping the first row by ``order``, and normalizes ``state``."""
    return f"SELECT DISTINCT ON ({keys}) * REPLACE ({NORMALIZED_STATE} AS state) FROM {source} ORDER BY {keys}, {order}"


def build_parsed_ctes(separator: str = "'|'") -> str:
    """Build the ``headers``, ``records`` and ``layouts`` CTEs. ``separator`` may reference the ``header`` column."""
    field_regex = """'("(?:[^"]|"")*"|[^"' || separator || ']*)[' || separator || ']'"""
    return f"""
filled_lines AS (
    SELECT *, row_number() OVER by_file - 1 AS file_row_number, first_value(line_text) OVER by_file AS header
    FROM stage_lines WHERE line_text <> '' WINDOW by_file AS (PARTITION BY relative_path ORDER BY line_number)),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || separator, '(?:' || {field_regex} || ')+')
                   THEN list_transform(regexp_extract_all(line_text || separator, {field_regex}, 1),
                        lambda f: IF(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, '')))
                   ELSE [line_text] END AS fields
    FROM (SELECT *, {separator} AS separator FROM filled_lines)),
headers AS (
    SELECT relative_path, list_transform(fields, lambda f: coalesce(f, '')) AS names
    FROM split_lines WHERE file_row_number = 0),
records AS (
    SELECT *, len(fields) <> len(names) AS malformed
    FROM split_lines JOIN headers USING (relative_path) WHERE file_row_number > 0),
layouts AS (
    SELECT f.*, coalesce(h.names, []) AS names,
           coalesce(h.names = (SELECT list(column_name ORDER BY order_id) FROM expected_columns), false)
               AS expected_header,
           (SELECT count(*) FROM records r WHERE r.relative_path = f.relative_path) AS record_count,
           (SELECT count(*) FROM records r WHERE r.relative_path = f.relative_path AND malformed) AS malformed_count,
           (SELECT min(line_number) FROM records r WHERE r.relative_path = f.relative_path AND malformed)
               AS malformed_line,
           f.relative_path IN (SELECT file_name FROM load_ledger WHERE load_status = 'LOADED') AS loaded_before
    FROM stage_files f LEFT JOIN headers h USING (relative_path))"""


SILVER_CTES = build_silver_ctes()
PARSED_CTES = build_parsed_ctes()

# Adds ``file_columns`` (inferred types) and ``gated`` (``layouts`` with the default schema check result and status).
SCHEMA_CHECK_CTES = f"""{PARSED_CTES},
file_values AS (
    SELECT * FROM (SELECT relative_path, generate_subscripts(fields, 1) - 1 AS order_id, unnest(fields) AS cell
                   FROM records WHERE NOT malformed) WHERE cell IS NOT NULL),
value_kinds AS (
    SELECT relative_path, order_id, count(*) AS value_count, bool_and({is_number("cell")}) AS numbers,
           bool_and({parse_timestamp("cell")} IS NOT NULL) AS instants,
           max(length(split_part(trim(cell, ' +-'), '.', 1))) AS whole,
           max(length(split_part(trim(cell, ' '), '.', 2))) AS decimals
    FROM file_values GROUP BY ALL),
file_columns AS (
    SELECT relative_path, order_id, column_name,
           CASE WHEN numbers THEN printf('NUMBER(%d, %d)', whole + decimals, decimals)
                WHEN instants THEN 'TIMESTAMP_NTZ' ELSE 'TEXT' END AS data_type,
           coalesce(value_count, 0) AS value_count
    FROM (SELECT relative_path, generate_subscripts(names, 1) - 1 AS order_id, unnest(names) AS column_name
          FROM headers)
    LEFT JOIN value_kinds USING (relative_path, order_id)),
fitting AS (
    SELECT relative_path FROM file_columns GROUP BY ALL
    HAVING list_sort(list(DISTINCT [column_name, data_type]))
           = (SELECT list_sort(list([column_name, data_type])) FROM expected_columns)),
gated AS (
    SELECT *, relative_path IN (FROM fitting) AS fits,
           relative_path NOT IN (SELECT file_name FROM gold_loans) AS is_new,
           CASE WHEN relative_path NOT IN (FROM fitting) THEN 'SCHEMA_REJECTED' WHEN loaded_before THEN 'LOAD_SKIPPED'
                WHEN malformed_count > 0 THEN 'LOAD_FAILED' ELSE 'LOADED' END AS status
    FROM layouts)"""

# Per-file load metrics derived from ``file_status``, for use in a SELECT over ``gated``.
LOAD_COUNTS = """
    IF(file_status IN ('LOADED', 'LOAD_FAILED'), record_count, 0) AS rows_parsed,
    IF(file_status = 'LOADED', record_count, 0) AS rows_loaded,
    CASE file_status WHEN 'LOAD_FAILED' THEN malformed_count WHEN 'LOAD_SKIPPED' THEN 1 ELSE 0 END AS errors_seen,
    IF(file_status = 'LOAD_FAILED', malformed_line, NULL) AS first_error_line"""


def select_loaded_rows(
    condition: str, load_date: str = "2024-04-10", again: bool = False
) -> str:
    """Build a query for the bronze rows of loadable ``gated`` files that match ``condition``.

    Rows are timestamped at midnight UTC on ``load_date``. Set ``again`` to include previously loaded files.
    """
    is_loadable = "fits AND malformed_count = 0" if again else "status = 'LOADED'"
    return f"""
    SELECT TIMESTAMPTZ '{load_date} 00:00:00+00' AS loaded_at, relative_path AS file_name,
           {month_from_path("relative_path")} AS file_month,
           md5('{load_date} 00:00:00.000' || relative_path) AS file_unique_key,
           file_row_number, md5('{load_date} 00:00:00.000' || relative_path || file_row_number) AS file_record_unique_key,
           {PAYLOAD_BY_POSITION}
    FROM records WHERE relative_path IN (SELECT relative_path FROM gated WHERE {is_loadable} AND {condition})"""


def widen_type(data_type: str) -> str:
    return f"IF({data_type} LIKE 'NUMBER(%', 'NUMBER(38,' || split_part({data_type}, ',', 2), {data_type})"


def select_schema_mismatches(types_match: str = "c.data_type = e.data_type") -> str:
    """Build a query with one row per unmatched file column ``c`` or expected column ``e``.

    Requires ``SCHEMA_CHECK_CTES``.
    """
    return f"""
    SELECT relative_path AS inbound_file_name, column_name AS inbound_file_column_name,
           order_id AS inbound_file_order_id,
           {widen_type("data_type")} AS inbound_file_datatype, 'expected_columns' AS admin_file_name,
           NULL AS admin_file_schema_column_name, NULL AS admin_file_schema_order_id, NULL AS admin_file_schema_datatype
    FROM file_columns c JOIN stage_files USING (relative_path)
    WHERE NOT EXISTS (FROM expected_columns e WHERE e.column_name = c.column_name AND ({types_match}))
    UNION ALL
    SELECT relative_path, NULL, NULL, NULL, 'expected_columns', column_name, order_id, {widen_type("data_type")}
    FROM (SELECT relative_path, unnest((SELECT list(x) FROM expected_columns x), recursive := true) FROM stage_files) e
    WHERE NOT EXISTS (FROM file_columns c
                      WHERE c.relative_path = e.relative_path AND e.column_name = c.column_name AND ({types_match}))"""


SAME_SCALE = (
    f"c.value_count = 0 OR {widen_type('c.data_type')} = {widen_type('e.data_type')}"
)
MISMATCH_JSON = """'{' || concat_ws(',',
    '"ADMIN_FILE_NAME":' || to_json(admin_file_name),
    '"ADMIN_FILE_SCHEMA_COLUMN_NAME":' || to_json(admin_file_schema_column_name),
    '"ADMIN_FILE_SCHEMA_DATATYPE":' || to_json(admin_file_schema_datatype),
    '"ADMIN_FILE_SCHEMA_ORDER_ID":' || admin_file_schema_order_id,
    '"INBOUND_FILE_COLUMN_NAME":' || to_json(inbound_file_column_name),
    '"INBOUND_FILE_DATATYPE":' || to_json(inbound_file_datatype),
    '"INBOUND_FILE_NAME":' || to_json(inbound_file_name),
    '"INBOUND_FILE_ORDER_ID":' || inbound_file_order_id) || '}'"""

LOADS_CTE = """loads AS (
    SELECT file_unique_key, min(file_name) AS file_name, min(loaded_at) AS loaded_at, count(*) AS record_count
    FROM bronze_loans GROUP BY file_unique_key)"""
THRESHOLD = "CAST(ceil(round(2.5 * stddev_samp(record_count), 9)) AS BIGINT)"
IS_UNMERGED = (
    "file_record_unique_key NOT IN (SELECT file_record_unique_key FROM gold_loans)"
)

# ``logged_runs`` aggregates the deduplicated audit events into one row per run.
LOGGED_RUNS_CTES = """
distinct_events AS (SELECT DISTINCT * FROM audit_events),
logged_runs AS (
    SELECT run_id, min(event_time) AS started, max(event_time) FILTER (step_name = 'END') AS ended,
           string_agg(message, chr(10) ORDER BY seq, event_id) AS report,
           string_agg(chr(10) || '--' || message, '' ORDER BY seq, event_id)
               FILTER (severity IN ('WARNING', 'EXCEPTION')) AS exceptions,
           bool_or(severity = 'EXCEPTION' AND step_name <> 'DISCOVER') AS failed
    FROM distinct_events GROUP BY run_id)"""
