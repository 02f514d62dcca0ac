"""Pipeline run reports built from step events and the audit history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    forall,
    from_json,
    get,
    inline_outer,
    isnotnull,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tapedeck.functions.json_arrays import (
    is_object,
    parse_json_array,
    sum_integer_values,
    text_field,
)
from tapedeck.functions.times import elapsed_seconds, utc_month
from tapedeck.operators.audit import (
    END_MESSAGE_PREFIX,
    END_TIME,
    EXCEPTION_PREFIX,
    IS_FAILURE,
    ROWS_INSERTED,
    START_TIME,
)
from tapedeck.operators.discovery import get_successful_attempts
from tapedeck.operators.gate import MISMATCH_COLUMNS
from tapedeck.operators.running import (
    add_running_aggregates,
    sum_following,
    sum_preceding,
)


def parse_step_results(events: DataFrame, step: str, *keys: str) -> DataFrame:
    """Deduplicate a step's events and parse their JSON into ``elements``, which is null unless it is a valid array."""
    step_events = (
        events.filter(col("step_name") == step)
        .select("event_id", "run_id", "result_json")
        .distinct()
    )
    return step_events.select(
        "event_id", "run_id", parse_json_array("result_json", keys).alias("elements")
    )


def summarize_run_outcomes(events: DataFrame) -> DataFrame:
    """Return each run's outcome (based on its first exception), duration, and rejected file and inserted row counts."""
    runs = events.groupBy("run_id").agg(
        expr(START_TIME),
        expr(END_TIME),
        expr(
            "min(IF(severity = 'EXCEPTION', struct(seq, event_id, step_name), NULL)).step_name AS failed_step"
        ),
        expr("bool_or(severity = 'WARNING') AS warned"),
    )
    file_names = transform(
        "elements", lambda mismatch: text_field(mismatch, "INBOUND_FILE_NAME")
    )
    schema_checks = parse_step_results(events, "SCHEMA_CHECK", "INBOUND_FILE_NAME")
    mismatches = schema_checks.select("run_id", explode(file_names).alias("file"))
    rejections = mismatches.groupBy("run_id").agg(
        count_distinct("file").alias("rejected_files")
    )
    inserted = F.sum(sum_integer_values("elements", ROWS_INSERTED))
    merges = (
        parse_step_results(events, "MERGE", ROWS_INSERTED)
        .groupBy("run_id")
        .agg(inserted.alias("rows_inserted"))
    )
    outcome = """
        CASE WHEN failed_step = 'DISCOVER' THEN 'NO_NEW_FILES'
             WHEN failed_step = 'SCHEMA_CHECK' THEN 'ALL_REJECTED'
             WHEN failed_step = 'COPY' THEN 'LOAD_FAILURE'
             WHEN failed_step = 'MERGE' THEN 'MERGE_FAILURE'
             WHEN failed_step IS NOT NULL THEN 'OTHER_ERROR'
             WHEN end_time IS NULL THEN 'UNFINISHED'
             WHEN warned THEN 'SUCCESS_WITH_SKIPS'
             ELSE 'SUCCESS' END AS outcome
    """
    elapsed = elapsed_seconds("start_time", "end_time").alias("elapsed_seconds")
    count_columns = ["rejected_files", "rows_inserted"]
    joined = runs.join(rejections, "run_id", "left").join(merges, "run_id", "left")
    return joined.select("run_id", expr(outcome), elapsed, *count_columns).fillna(
        0, count_columns
    )


def check_copy_results(events: DataFrame) -> DataFrame:
    """Summarize each ``COPY`` event. ``failed`` is true if any file is not ``LOADED``, including skipped files."""
    copy_events = parse_step_results(
        events, "COPY", "status", "rows_loaded", "first_error"
    )
    loads = copy_events.withColumn(
        "files", when(forall("elements", is_object), col("elements"))
    )
    not_loaded_count = array_size(
        F.filter("files", lambda file: text_field(file, "status") != "LOADED")
    )
    errors = array_compact(
        transform("files", lambda file: text_field(file, "first_error"))
    )
    return loads.select(
        "event_id",
        "run_id",
        isnotnull("files").alias("readable"),
        array_size("files").cast("long").alias("file_count"),
        not_loaded_count.cast("long").alias("not_loaded"),
        (not_loaded_count > 0).alias("failed"),
        sum_integer_values("files", "rows_loaded").alias("rows_loaded"),
        get(errors, 0).alias("first_error"),
    )


def build_full_reports(file_results: DataFrame, events: DataFrame) -> DataFrame:
    """Build a detailed report for the given runs, with one row per ``run_id``, ``step_name`` and finding.

    ``DISCOVER`` lists every new file, ``SCHEMA_CHECK`` every ``UNEXPECTED`` or ``MISSING`` column, and ``COPY`` the
    result of every file that passed validation. ``MERGE``, ``SYSTEM`` and ``END`` have one row each if reached.
    """
    discovered = file_results.selectExpr(
        "run_id", "'DISCOVER' AS step_name", "file_name", "'NEW' AS status"
    )
    fields = ", ".join(f"{name.upper()}: string" for name in MISMATCH_COLUMNS)
    mismatches = from_json(
        expr("concat('[', mismatch_report, ']')"), f"array<struct<{fields}>>"
    )
    rejected = (
        file_results.filter("file_status = 'SCHEMA_REJECTED'")
        .select("*", inline_outer(mismatches))
        .selectExpr(
            *("run_id", "'SCHEMA_CHECK' AS step_name", "file_name"),
            """CASE WHEN INBOUND_FILE_ORDER_ID IS NOT NULL THEN 'UNEXPECTED'
                WHEN ADMIN_FILE_SCHEMA_ORDER_ID IS NOT NULL THEN 'MISSING' ELSE file_status END AS status""",
            "coalesce(INBOUND_FILE_COLUMN_NAME, ADMIN_FILE_SCHEMA_COLUMN_NAME) AS column_name",
            "bigint(coalesce(INBOUND_FILE_ORDER_ID, ADMIN_FILE_SCHEMA_ORDER_ID)) AS order_id",
            "coalesce(INBOUND_FILE_DATATYPE, ADMIN_FILE_SCHEMA_DATATYPE) AS data_type",
        )
    )
    copied = file_results.filter("file_status <> 'SCHEMA_REJECTED'").selectExpr(
        *("run_id", "'COPY' AS step_name", "file_name", "file_status AS status"),
        *("rows_parsed", "rows_loaded", "errors_seen", "first_error"),
    )
    final_steps = (
        events.filter("step_name IN ('MERGE', 'SYSTEM', 'END')")
        .distinct()
        .selectExpr(
            *("run_id", "step_name"),
            f"""CASE WHEN step_name = 'END' THEN replace(message, '{END_MESSAGE_PREFIX}')
                 WHEN step_name = 'SYSTEM' THEN 'OTHER_ERROR'
                 WHEN severity = 'EXCEPTION' THEN 'MERGE_FAILURE' ELSE 'SUCCESS' END AS status""",
            f"""try_cast(get_json_object(result_json, "$[0]['{ROWS_INSERTED}']") AS bigint) AS rows_loaded""",
            "IF(severity = 'EXCEPTION', message, NULL) AS first_error",
        )
    )
    steps = discovered, rejected, copied, final_steps
    return reduce(
        lambda report, step: report.unionByName(step, allowMissingColumns=True), steps
    )


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return the latest run, adding ``run_json``: its non-null columns as a JSON object with uppercase keys."""
    latest_run = history.orderBy(desc("start_time"), desc("run_id")).limit(1)
    fields = struct(*(col(name).alias(name.upper()) for name in history.columns))
    return latest_run.withColumn(
        "run_json", to_json(fields, {"timeZone": "UTC", "ignoreNullFields": "true"})
    )


def count_exceptions(history: DataFrame) -> DataFrame:
    """Count each exception message by month: occurrences, affected runs, and times it was a run's last exception."""
    message_array = array_remove(split("exception_messages", EXCEPTION_PREFIX), "")
    messages = history.withColumn("pieces", message_array).selectExpr(
        "run_id",
        "start_time",
        "size(pieces) - 1 AS last",
        "posexplode(pieces) AS (position, message)",
    )
    return messages.groupBy(utc_month("start_time").alias("run_month"), "message").agg(
        expr("count(*) AS occurrences"),
        expr("count(DISTINCT run_id) AS run_count"),
        expr("count_if(position = last) AS times_last"),
        expr("min(start_time) AS first_seen"),
        expr("max(start_time) AS last_seen"),
    )


def summarize_monthly_health(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return total, failed and unfinished run counts, exact duration percentiles and rows loaded by start month."""
    runs = events.groupBy("run_id").agg(
        expr(START_TIME), expr(END_TIME), expr(f"bool_or({IS_FAILURE}) AS failed")
    )
    loaded_counts = (
        get_successful_attempts(ledger)
        .groupBy("run_id")
        .agg(F.sum("rows_loaded").alias("rows_loaded"))
    )
    month = utc_month("start_time").alias("run_month")
    seconds = elapsed_seconds("start_time", "end_time").alias("seconds")
    durations = (
        runs.join(loaded_counts, "run_id", "left")
        .groupBy(month, seconds)
        .agg(
            expr("count(*) AS runs"),
            expr("count(end_time) AS finished"),
            expr("count_if(failed) AS failed"),
            expr("sum(rows_loaded) AS rows_loaded"),
        )
    )
    faster_count = sum_preceding("finished")
    slower_count = sum_following("finished")
    ranked = add_running_aggregates(
        durations, ["run_month"], ["seconds"], faster=faster_count, slower=slower_count
    )

    def percentile_sql(percent: int) -> str:
        return f"min(IF(100 * (faster + finished) >= {percent} * (faster + finished + slower), seconds, NULL))"

    return ranked.groupBy("run_month").agg(
        expr("sum(runs) AS run_count"),
        expr("sum(failed) AS failed_runs"),
        expr("sum(runs - finished) AS unfinished_runs"),
        expr(f"{percentile_sql(50)} AS median_seconds"),
        expr(f"{percentile_sql(95)} AS p95_seconds"),
        expr("max(seconds) AS max_seconds"),
        expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
    )


def overlapping_runs(history: DataFrame) -> DataFrame:
    """Return finished runs that overlap others (endpoints inclusive), and how many were active when each started.

    A single sweep-line pass gives both counts without a self-join: the runs that overlap a given run are those
    started by its end, minus those that ended before its start.
    """
    # The phase breaks timestamp ties: start events first, then probes that count active runs, then end events.
    sweep_events = history.filter("end_time >= start_time").selectExpr(
        "run_id",
        "stack(3, start_time, 1, start_time, 2, end_time, 3) AS (instant, phase)",
    )
    started = sum_preceding(expr("int(phase = 1)"))
    ended = sum_preceding(expr("int(phase = 3)"))
    with_counts = add_running_aggregates(
        sweep_events, [], ["instant", "phase", "run_id"], opened=started, closed=ended
    )
    runs = (
        with_counts.filter("phase > 1")
        .groupBy("run_id")
        .agg(
            expr("min(instant) AS start_time"),
            expr("max(instant) AS end_time"),
            expr("max(opened) - min(closed) - 1 AS overlapping_runs"),
            expr("min(opened) - min(closed) - 1 AS active_at_start"),
        )
    )
    return runs.filter("overlapping_runs > 0")
