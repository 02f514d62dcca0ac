"""Audited runs. A run never raises: it always ends with an outcome and a completed row in the audit history."""

import json
import logging
import secrets
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from enum import StrEnum
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapedeck.operators.audit import (
    END_MESSAGE_PREFIX,
    EVENTS_SCHEMA,
    EXCEPTION_PREFIX,
    RUNS_SCHEMA,
    STEPS,
    build_updated_run_rows,
)
from tapedeck.reports.runs import build_full_reports
from tapedeck.session import run_concurrently, create_small_df
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)


class Outcome(StrEnum):
    """The final status of a run."""

    SUCCESS = "SUCCESS"
    SUCCESS_WITH_SKIPS = "SUCCESS_WITH_SKIPS"
    NO_NEW_FILES = "NO_NEW_FILES"
    ALL_REJECTED = "ALL_REJECTED"
    LOAD_FAILURE = "LOAD_FAILURE"
    MERGE_FAILURE = "MERGE_FAILURE"
    OTHER_ERROR = "OTHER_ERROR"

    @property
    def succeeded(self) -> bool:
        return self in (Outcome.SUCCESS, Outcome.SUCCESS_WITH_SKIPS)

    @property
    def needs_attention(self) -> bool:
        return not self.succeeded and self is not Outcome.NO_NEW_FILES


@dataclass
class RunResult:
    """A run's outcome and metrics. Per-file results are in the ``file_results`` table under the same ``run_id``."""

    run_id: str
    outcome: Outcome = Outcome.SUCCESS
    new_files: int = 0
    rejected_files: int = 0
    skipped_files: int = 0
    failed_files: int = 0
    loaded_files: int = 0
    bronze_rows_added: int = 0
    gold_rows_inserted: int = 0
    gold_rows_updated: int = 0
    failed_column: str | None = None
    unconvertible_rows: int = 0
    error: Exception | None = None

    def raise_for_error(self) -> "RunResult":
        """Re-raise the unexpected exception that ended the run, if any."""
        if self.error is not None:
            raise self.error
        return self


def results_to_dataframe(
    spark: SparkSession, results: Sequence[RunResult]
) -> DataFrame:
    """Convert run results to a DataFrame with a column for every field except ``error``."""
    result_fields = (field for field in fields(RunResult) if field.name != "error")
    column_types = {
        field.name: "bigint" if field.type is int else "string"
        for field in result_fields
    }
    rows = [[getattr(result, name) for name in column_types] for result in results]
    return create_small_df(
        spark,
        rows,
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items()),
    )


class Event(NamedTuple):
    """An audit event row matching ``EVENTS_SCHEMA``."""

    event_id: int
    run_id: str
    seq: int
    event_time: datetime
    step_name: str
    severity: str
    message: str
    result_json: str | None


class Run:
    """A run in progress. It generates its own ID, so it can never reuse another run's audit row."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.result = RunResult(str(uuid.uuid4()))
        self._first_event_id = secrets.randbits(62)
        self._events: list[Event] = []
        self._saved = 0

    def log(
        self,
        step_name: str,
        message: str,
        severity: str = "INFO",
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Buffer an audit event for a step. The next :meth:`save` persists it."""
        event_id = self._first_event_id + len(self._events)
        seq = STEPS.index(step_name) + 1
        result_json = json.dumps([counts]) if counts else None
        event = Event(
            event_id,
            self.result.run_id,
            seq,
            datetime.now(UTC),
            step_name,
            severity,
            message,
            result_json,
        )
        self._events.append(event)
        logger.info("Run %s, %s: %s", self.result.run_id, step_name, message)

    def open(self, job: str) -> None:
        """Persist the initial audit row, so the run is recorded even if the process crashes."""
        self.log("START", f"Opened {job} of feed {self.warehouse.spec.name}")
        self.save()

    @contextmanager
    def absorbing_errors(self) -> Iterator[None]:
        """Catch any exception in the ``with`` block and record it as an ``OTHER_ERROR`` outcome."""
        try:
            yield
        except Exception as error:
            logger.debug("Run %s failed", self.result.run_id, exc_info=True)
            self.result.outcome, self.result.error = (
                Outcome.OTHER_ERROR,
                self.result.error or error,
            )
            self.log("SYSTEM", describe_error(error), "EXCEPTION")

    def save(self) -> None:
        """Flush buffered events and upsert the run's row into the audit history."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        events = create_small_df(spark, self._events[self._saved :], EVENTS_SCHEMA)
        row = create_small_df(spark, [self._history_row()], RUNS_SCHEMA)
        run_concurrently(
            spark,
            lambda: warehouse.audit_events.append(events),
            lambda: warehouse.audit_runs.upsert(row),
        )
        self._saved = len(self._events)

    def _history_row(self) -> tuple:
        """Build the run's audit history row.

        Mirrors ``operators.audit.build_updated_run_rows`` on the driver, to avoid a Spark job for so few events.
        """
        first_event = self._events[0]
        last_event = self._events[-1]
        end_time = duration = None
        if last_event.step_name == "END":
            end_time = last_event.event_time
            elapsed_seconds = int(end_time.timestamp()) - int(
                first_event.event_time.timestamp()
            )
            duration = f"{datetime.fromtimestamp(elapsed_seconds, UTC):%H:%M:%S}"
        report = "\n".join(event.message for event in self._events)
        exceptions = "".join(
            EXCEPTION_PREFIX + event.message
            for event in self._events
            if event.severity != "INFO"
        )
        return (
            self.result.run_id,
            first_event.event_time,
            end_time,
            duration,
            report,
            exceptions or None,
        )


def open_run(warehouse: Warehouse, job: str) -> Run:
    """Start a run. The caller is responsible for closing it."""
    run = Run(warehouse)
    run.open(job)
    return run


def audited_run(
    warehouse: Warehouse, job: str, work: Callable[[Run], object]
) -> RunResult:
    """Open a run, call ``work`` and close the run. Any exception, even from an audit write, becomes ``OTHER_ERROR``."""
    run = Run(warehouse)
    with run.absorbing_errors(), scratch_scope():
        run.open(job)
        work(run)
    with run.absorbing_errors():
        run.log("END", f"{END_MESSAGE_PREFIX}{run.result.outcome}")
        run.save()
    return run.result


def build_run_report(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Build a run's full report using only data persisted in the warehouse."""
    tables = warehouse.file_results, warehouse.audit_events
    return build_full_reports(
        *(table.read().filter(col("run_id") == run_id) for table in tables)
    )


def upsert_run_history(warehouse: Warehouse) -> int:
    """Upsert a history row for every run in the event log, and return the row count. Idempotent."""
    history = warehouse.audit_runs
    return history.upsert(
        build_updated_run_rows(warehouse.audit_events.read(), history.read())
    ).row_count


def describe_error(error: Exception) -> str:
    """Format an exception's message and its JVM cause chain, without stack traces."""
    messages, cause = [], (
        error.java_exception if isinstance(error, Py4JJavaError) else None
    )
    while cause is not None:
        messages.append(cause.toString())
        cause = cause.getCause()
    messages = messages or [f"{type(error).__name__}: {error}"]
    return "; caused by ".join(
        message.partition("\n\tat ")[0].strip() for message in messages
    )
