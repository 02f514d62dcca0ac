"""Build audit events from file results, and aggregate the events into the run history.

All functions handle any number of runs at once. Events may be duplicated, late or out of order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from tapedeck.functions.times import run_duration

EVENTS_SCHEMA = """
    event_id bigint, run_id string, seq bigint, event_time timestamp, step_name string, severity string,
    message string, result_json string
"""
RUNS_SCHEMA = """
    run_id string, start_time timestamp, end_time timestamp, processing_time_hhmmss string,
    procedure_run_report string, exception_messages string
"""

# The steps of a run, in order. SYSTEM represents an unexpected error.
STEPS = ("START", "DISCOVER", "SCHEMA_CHECK", "COPY", "MERGE", "SYSTEM", "END")
EXCEPTION_PREFIX = "\n--"
END_MESSAGE_PREFIX = "Closed with outcome "
ROWS_INSERTED = "number of rows inserted"
ROWS_UPDATED = "number of rows updated"

# A run's start and end times, aggregated from its events.
START_TIME = "min(event_time) AS start_time"
END_TIME = "max(IF(step_name = 'END', event_time, NULL)) AS end_time"

# Finding no new files is logged as an exception, but is not a failure.
IS_FAILURE = "severity = 'EXCEPTION' AND step_name <> 'DISCOVER'"

# Maximum number of sequence positions per chunk when sorting a run's messages.
_CHUNK_LENGTH = 4096

# The name, severity and message of each ingestion step, derived from the columns of :func:`run_totals`.
_DISCOVER_STEP = """
    IF(new_files = 0,
       ('DISCOVER', 'EXCEPTION', 'Nothing new in the landing folder; stopping as expected'),
       ('DISCOVER', 'INFO', concat('New files in the landing folder: ', new_files)))
"""
_SCHEMA_CHECK_STEP = """
    IF(rejected_files = 0,
       ('SCHEMA_CHECK', 'INFO', 'Every new file has the expected columns'),
       ('SCHEMA_CHECK', IF(outcome = 'ALL_REJECTED', 'EXCEPTION', 'WARNING'),
        format_string('Rejected %d of %d files for their columns; the first in file_results is %s',
                      rejected_files, new_files, first_rejection)))
"""
_COPY_STEP = """
    ('COPY', IF(outcome = 'LOAD_FAILURE', 'EXCEPTION', 'INFO'),
     concat_ws('; the first error in the ledger is ',
               format_string('Load results: %d files loaded with %d rows, %d skipped, %d failed',
                             loaded_files, rows_loaded, skipped_files, failed_files),
               first_error))
"""


def run_totals(results: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the file results of each run, identified by ``keys``, and derive its ingestion ``outcome``.

    Rows with a null ``file_status`` represent files that are not new.
    """
    rejection = "concat_ws(': ', file_name, coalesce(first_error, mismatch_report))"
    totals = results.groupBy(*keys).agg(
        expr("count(file_status) AS new_files"),
        expr("count_if(file_status = 'SCHEMA_REJECTED') AS rejected_files"),
        expr("count_if(file_status = 'LOAD_SKIPPED') AS skipped_files"),
        expr("count_if(file_status IN ('LOAD_FAILED', 'HELD_BACK')) AS failed_files"),
        expr("count_if(file_status = 'LOADED') AS loaded_files"),
        expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
        expr(
            "min(concat(file_name, ': ', first_error)) FILTER (WHERE errors_seen > 0) AS first_error"
        ),
        expr(
            f"min(IF(file_status = 'SCHEMA_REJECTED', {rejection}, NULL)) AS first_rejection"
        ),
    )
    return totals.selectExpr(
        "*",
        """CASE WHEN new_files = 0 THEN 'NO_NEW_FILES'
                WHEN rejected_files = new_files THEN 'ALL_REJECTED'
                WHEN skipped_files + failed_files > 0 THEN 'LOAD_FAILURE'
                WHEN rejected_files > 0 THEN 'SUCCESS_WITH_SKIPS'
                ELSE 'SUCCESS' END AS outcome""",
    )


def ingestion_steps(totals: DataFrame) -> DataFrame:
    """Return one row per run and ingestion step reached, adding ``step_name``, ``severity`` and ``message``."""
    steps = f"array({_DISCOVER_STEP}, {_SCHEMA_CHECK_STEP}, {_COPY_STEP})"
    step_count = (
        "CASE outcome WHEN 'NO_NEW_FILES' THEN 1 WHEN 'ALL_REJECTED' THEN 2 ELSE 3 END"
    )
    return totals.selectExpr(
        "*",
        f"inline(slice({steps}, 1, {step_count})) AS (step_name, severity, message)",
    )


def build_start_events(runs: DataFrame, source: Column, start: datetime) -> DataFrame:
    """Build the ``START`` event for each ``run_id``, with ``source`` describing what the run ingests."""
    return _as_events(
        _with_step(
            runs, "START", "INFO", concat(lit("Opened the ingestion of "), source)
        ),
        lit(start),
    )


def build_completion_events(totals: DataFrame, end: datetime) -> DataFrame:
    """Build the events after ``START`` from each run's :func:`run_totals` and the ``error`` that stopped it, if any."""
    ingested = ingestion_steps(totals.filter("error IS NULL"))
    failed = _with_step(
        totals.filter("error IS NOT NULL"), "SYSTEM", "EXCEPTION", col("error")
    )
    ended = _with_step(
        totals, "END", "INFO", concat(lit(END_MESSAGE_PREFIX), "outcome")
    )
    return _as_events(
        failed.union(ended).unionByName(ingested, allowMissingColumns=True), lit(end)
    )


def _with_step(runs: DataFrame, name: str, severity: str, message: Column) -> DataFrame:
    step_columns = {
        "step_name": lit(name),
        "severity": lit(severity),
        "result_json": lit(None).cast("string"),
    }
    return runs.withColumns({**step_columns, "message": message})


def build_file_events(results: DataFrame, event_time: Column) -> DataFrame:
    """Build one event per file with its mismatches or load result as JSON, so event size is independent of run size."""
    load_result = """
        to_json(named_struct('file', file_name, 'status', file_status, 'rows_parsed', rows_parsed,
                             'rows_loaded', rows_loaded, 'errors_seen', errors_seen, 'first_error', first_error))
    """
    steps = results.selectExpr(
        "run_id",
        "IF(file_status = 'SCHEMA_REJECTED', 'SCHEMA_CHECK', 'COPY') AS step_name",
        "'INFO' AS severity",
        "CAST(NULL AS string) AS message",
        "coalesce(mismatch_report, to_json(named_struct('INBOUND_FILE_NAME', file_name))) AS rejection",
        f"concat('[', IF(file_status = 'SCHEMA_REJECTED', rejection, {load_result}), ']') AS result_json",
    )
    return _as_events(steps, event_time)


def _as_events(steps: DataFrame, event_time: Column) -> DataFrame:
    """Convert steps to ``EVENTS_SCHEMA`` rows by adding a timestamp, a sequence number and a content hash as ID."""
    return steps.select(
        expr("xxhash64(run_id, step_name, message, result_json) AS event_id"),
        "run_id",
        expr(f"array_position(array{STEPS}, step_name) AS seq"),
        event_time.alias("event_time"),
        "step_name",
        "severity",
        "message",
        "result_json",
    )


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return one row per run with ``start_time``, ``end_time``, ``procedure_run_report`` and ``exception_messages``.

    The report lists all messages in order, one per line. The exception messages cover warnings and exceptions, each
    prefixed with ``EXCEPTION_PREFIX``. Long runs are aggregated in chunks, so the final task for a run only receives
    text that is already concatenated.
    """
    chunks = events.groupBy("run_id", expr(f"seq DIV {_CHUNK_LENGTH} AS passage")).agg(
        expr(START_TIME),
        expr(END_TIME),
        expr(
            "sort_array(collect_set(IF(message IS NULL, NULL, struct(seq, event_id, severity, message)))) AS said"
        ),
    )
    chunk_reports = chunks.withColumn("prefix", lit(EXCEPTION_PREFIX)).selectExpr(
        "*",
        r"IF(size(said) > 0, array_join(said.message, '\n'), NULL) AS report",
        """array_join(transform(said, e -> IF(e.severity IN ('WARNING', 'EXCEPTION'), prefix || e.message, '')), '')
           AS exceptions""",
    )
    runs = chunk_reports.groupBy("run_id").agg(
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
        expr(
            "sort_array(collect_list(IF(report IS NULL, NULL, struct(passage, report, exceptions)))) AS texts"
        ),
    )
    return runs.selectExpr(
        "run_id",
        "start_time",
        "end_time",
        r"IF(size(texts) > 0, array_join(texts.report, '\n'), NULL) AS procedure_run_report",
        "nullif(array_join(texts.exceptions, ''), '') AS exception_messages",
    )


def build_new_run_rows(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``start_time`` for runs that have events but no history row yet."""
    start_times = events.groupBy("run_id").agg(expr(START_TIME))
    return start_times.join(history.select("run_id"), "run_id", "left_anti")


def build_updated_run_rows(events: DataFrame, history: DataFrame) -> DataFrame:
    """Rebuild history rows, preserving stored start times. ``events`` must hold all events of each run it covers."""
    return (
        summarize_runs(events)
        .join(
            history.selectExpr("run_id", "start_time AS stored_start"), "run_id", "left"
        )
        .withColumn("start_time", coalesce("stored_start", "start_time"))
        .withColumn(
            "processing_time_hhmmss", run_duration("start_time", "end_time", wrap=True)
        )
        .select(*history.columns)
    )
