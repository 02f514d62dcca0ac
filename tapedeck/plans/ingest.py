"""Audited ingestion: discover new files, validate their schemas, and append their records to bronze."""

import uuid
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, md5

from tapedeck.functions.lineage import extract_pool
from tapedeck.functions.times import utc_month
from tapedeck.operators import audit
from tapedeck.operators.discovery import (
    new_files,
    get_successful_attempts,
    select_period_files,
)
from tapedeck.operators.inference import file_layouts
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.records import PATH
from tapedeck.plans.loads import load_files
from tapedeck.plans.runs import Outcome, Run, RunResult, audited_run, describe_error
from tapedeck.policy import STANDARD, LoadPolicy
from tapedeck.session import create_small_df
from tapedeck.sources.stage import Reading, Stage
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import store


def ingest(
    stage: Stage,
    warehouse: Warehouse,
    policy: LoadPolicy = STANDARD,
    *,
    loaded_at: datetime | None = None,
    files: DataFrame | None = None,
) -> RunResult:
    """Ingest new files from the stage, restricted to the ``files`` listing if one is given.

    The run fails if a file passes schema validation but is not loaded. Files that did load are not rolled back.
    """
    return audited_run(
        warehouse,
        "an ingestion",
        lambda run: run_ingestion_step(run, stage, policy, loaded_at, files),
    )


def ingest_previous_month(
    stage: Stage, warehouse: Warehouse, run_date: date, policy: LoadPolicy = STANDARD
) -> RunResult:
    """Ingest only files named for the month before ``run_date``, using midnight UTC on that date as the load time."""

    def run_steps(run: Run) -> None:
        files = select_period_files(stage.listing(), run_date, warehouse.spec)
        run_ingestion_step(
            run, stage, policy, datetime.combine(run_date, time(), UTC), files
        )

    return audited_run(warehouse, "an ingestion of the previous month", run_steps)


def run_ingestion_step(
    run: Run,
    stage: Stage,
    policy: LoadPolicy,
    loaded_at: datetime | None,
    files: DataFrame | None = None,
) -> None:
    """Ingest files as part of ``run``, log each step and populate the run result."""
    warehouse, result = run.warehouse, run.result
    files = (stage.listing() if files is None else files).withColumn(
        "run_id", lit(result.run_id)
    )
    if load := load_files(stage, warehouse, policy, files, loaded_at):
        file_results = load.results.rows
        added_columns = load.added_columns
    else:
        file_results = warehouse.file_results.no_rows()
        added_columns = ()

    steps = audit.ingestion_steps(audit.run_totals(file_results)).collect()
    for step in steps:
        run.log(step.step_name, step.message, step.severity)
    for column in added_columns:
        run.log(
            "COPY",
            f"Added the column {column.column_name!r} as {column.data_type}",
            "WARNING",
        )

    totals = steps[0]
    result.outcome = Outcome(totals.outcome)
    result.new_files, result.rejected_files = totals.new_files, totals.rejected_files
    result.skipped_files, result.failed_files = (
        totals.skipped_files,
        totals.failed_files,
    )
    result.loaded_files, result.bronze_rows_added = (
        totals.loaded_files,
        totals.rows_loaded,
    )


def ingest_by_delivery(
    stage: Stage,
    warehouse: Warehouse,
    policy: LoadPolicy = STANDARD,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest files with one run per pool and arrival month, and return each run's totals and outcome.

    All runs share a single pass over the data, so the Spark job count is independent of the number of runs. An
    unreadable file fails only its own run, which loads nothing and ends in ``OTHER_ERROR`` with the reason in
    ``error``. If the shared pass itself fails, all runs fail this way.
    """
    delivery_columns = {
        "pool": extract_pool(PATH),
        "arrival_month": utc_month("last_modified"),
    }
    run_id = md5(concat(lit(uuid.uuid4().hex), "arrival_month", "pool"))
    files = store(
        stage.listing().withColumns(delivery_columns).withColumn("run_id", run_id)
    ).rows
    runs, history = (
        files.select("run_id", *delivery_columns).distinct(),
        warehouse.audit_runs,
    )
    subject = expr("concat(pool, ' for ', arrival_month)")
    start_events = warehouse.audit_events.append(
        audit.build_start_events(runs, subject, datetime.now(UTC))
    ).rows
    history.upsert(audit.build_updated_run_rows(start_events, history.no_rows()))
    errors = create_small_df(warehouse.spark, [], "run_id string, error string")

    def exclude_unreadable_deliveries(
        candidates: DataFrame, read_result: Reading
    ) -> DataFrame:
        nonlocal errors
        if read_result.unreadable is None:
            errors = errors.limit(0)
            return candidates
        errors = (
            candidates.join(read_result.unreadable, PATH)
            .groupBy("run_id")
            .agg(F.min("error").alias("error"))
        )
        return lookup_join(candidates, errors, "run_id", "left_anti", spread_by=PATH)

    try:
        load = load_files(
            stage, warehouse, policy, files, loaded_at, exclude_unreadable_deliveries
        )
    except Exception as error:
        load, errors = None, runs.select(
            "run_id", lit(describe_error(error)).alias("error")
        )

    file_results = load.results.rows if load else warehouse.file_results.no_rows()
    file_details = files.withColumnRenamed(PATH, "file_name").join(
        file_results.drop("run_id"), "file_name", "left"
    )
    counts = audit.run_totals(file_details, ["run_id", *delivery_columns]).join(
        errors, "run_id", "left"
    )
    totals = store(
        counts.withColumn(
            "outcome", expr(f"IF(error IS NULL, outcome, '{Outcome.OTHER_ERROR}')")
        )
    ).rows
    completion_events = warehouse.audit_events.append(
        audit.build_completion_events(totals, datetime.now(UTC))
    ).rows
    history.upsert(
        audit.build_updated_run_rows(
            start_events.union(completion_events), history.no_rows()
        )
    )
    return totals


def exclude_blocking_files(
    stage: Stage, ledger: DataFrame, separator: str
) -> DataFrame:
    """List staged files, excluding those that would fail a run: already loaded or containing a malformed record."""
    unloaded_files = store(new_files(stage.listing(), get_successful_attempts(ledger)))
    malformed_files = file_layouts(
        stage.read(unloaded_files).whole(), [separator]
    ).filter("malformed_count > 0")
    return unloaded_files.rows.join(malformed_files, PATH, "left_anti")
