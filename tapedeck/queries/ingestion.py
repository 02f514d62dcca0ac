"""Ingestion under each load policy, the monthly job, and maintenance of bronze and the landing folder."""

from datetime import date, datetime, timedelta
from functools import partial
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tapedeck.functions.lineage import extract_pool
from tapedeck.loans import LOAN_FEED
from tapedeck.operators.discovery import get_successful_attempts
from tapedeck.operators.records import PATH, filter_non_empty_lines
from tapedeck.plans import archiving, upkeep
from tapedeck.plans import ingest as ingestion
from tapedeck.plans.ingest import ingest
from tapedeck.plans.loads import prepare_load, publish_bronze_rows
from tapedeck.plans.monthly import run_incremental, run_monthly
from tapedeck.plans.repack import compact_files
from tapedeck.plans.runs import (
    Run,
    audited_run,
    open_run,
    build_run_report,
    results_to_dataframe,
)
from tapedeck.policy import Gate, LoadPolicy, Memory, OnError
from tapedeck.queries.dates import EARLIER_RUN_TIME, RUN_TIME
from tapedeck.session import run_concurrently, create_small_df
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.dataset import Dataset
from tapedeck.sources.landing import LandingFolder
from tapedeck.storage.scratch import create_scratch_folder, store
from tapedeck.storage.tables import Table

PAYLOAD = LOAN_FEED.payload

# Extra columns known to appear in some source files.
OPTIONAL_COLUMNS = ("days_past_due", "escrow_balance", "investor_code")


def ingest_to_bronze(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIME
) -> DataFrame:
    """Ingest new gzip files from a landing folder, and return the rows added to bronze."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    base_version = warehouse.bronze.version().number
    ingest(data.stage().restore(), warehouse, loaded_at=loaded_at).raise_for_error()
    return warehouse.bronze.added_since(base_version)


def ingest_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, and return each staged file's load status with its row and error counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "gold", "ledger")
    ingest(data.stage(), warehouse, loaded_at=RUN_TIME).raise_for_error()
    count_columns = ["rows_parsed", "rows_loaded", "errors_seen"]
    files_df = data.files.selectExpr(f"{PATH} AS file_name").join(
        warehouse.file_results.read(), "file_name", "left"
    )
    results_df = files_df.select(
        "file_name", "file_status", *count_columns, "first_error_line", "first_error"
    )
    return results_df.fillna(
        {"file_status": "NOT_NEW", **dict.fromkeys(count_columns, 0)}
    )


def monthly_run_to_gold(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIME
) -> DataFrame:
    """Run the monthly job, excluding files that would block it, and return the rows added to gold."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    base_version = warehouse.gold.version().number
    run_monthly(
        _stage_without_blocking_files(data).restore(), warehouse, loaded_at=loaded_at
    ).raise_for_error()
    return warehouse.gold.added_since(base_version)


def monthly_run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job on all staged files, and return its outcome and counts as one row."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    result = run_monthly(data.stage(), warehouse, loaded_at=RUN_TIME)
    return results_to_dataframe(spark, [result]).drop(
        "gold_rows_updated", "failed_column", "unconvertible_rows"
    )


def run_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job without blocking files, then with all files, and return both run reports."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    stages = _stage_without_blocking_files(data), data.stage()
    runs = [
        run_monthly(stage, warehouse, loaded_at=RUN_TIME).raise_for_error()
        for stage in stages
    ]
    first_report_df, second_report_df = (
        build_run_report(warehouse, run.run_id) for run in runs
    )
    return first_report_df.selectExpr("1L AS run_number", "*").union(
        second_report_df.selectExpr("2L", "*")
    )


def monthly_runs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job on the early files, then twice on all files; return one row per run."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    schedule = [
        (data.stage(_filter_early_files(data)), EARLIER_RUN_TIME),
        (data.stage(), RUN_TIME),
        (data.stage(), RUN_TIME),
    ]
    rows = []
    for number, (stage, loaded_at) in enumerate(schedule, 1):
        run = run_incremental(stage, warehouse, loaded_at=loaded_at).raise_for_error()
        counts = warehouse.bronze.read().count(), warehouse.gold.read().count()
        rows.append(
            (
                number,
                run.new_files,
                run.loaded_files,
                run.bronze_rows_added,
                run.gold_rows_inserted,
                *counts,
            )
        )
    schema = """run_number bigint, new_files bigint, loaded_files bigint, bronze_rows_added bigint,
                gold_rows_inserted bigint, bronze_rows bigint, gold_rows bigint"""
    return create_small_df(spark, rows, schema)


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the bronze and ledger writes, rerun ingestion, and return the rows added to bronze."""
    data = Dataset(spark, data_dir)
    policy = LoadPolicy(remember=(Memory.GOLD, Memory.LEDGER))
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    base_version = warehouse.bronze.version().number

    interrupted_run = open_run(warehouse, "an ingestion")
    early_files_df = _filter_early_files(data).withColumn(
        "run_id", lit(interrupted_run.result.run_id)
    )
    if load := prepare_load(
        data.stage(), warehouse, policy, early_files_df, EARLIER_RUN_TIME
    ):
        publish_bronze_rows(warehouse, load)

    ingest(data.stage(), warehouse, policy, loaded_at=RUN_TIME).raise_for_error()
    added_df = warehouse.bronze.added_since(base_version)
    return added_df.select(
        "file_name", "file_row_number", "loaded_at", "file_unique_key", *PAYLOAD
    )


def overlapping_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent ingestions of one folder; return the new bronze rows with per-file successful load stats."""
    data = Dataset(spark, data_dir)
    start_barrier = Barrier(2, timeout=600)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    landing = data.stage().restore()
    base_version = warehouse.bronze.version().number

    def ingest_after_barrier(offset_seconds: int, run: Run) -> None:
        start_barrier.wait()
        ingestion.run_ingestion_step(
            run, landing, LoadPolicy(), RUN_TIME + timedelta(seconds=offset_seconds)
        )

    runs = (
        partial(
            audited_run,
            warehouse,
            "an ingestion",
            partial(ingest_after_barrier, offset),
        )
        for offset in (0, 1)
    )
    for result in run_concurrently(spark, *runs):
        result.raise_for_error()
    stats_df = (
        get_successful_attempts(warehouse.ledger.read())
        .groupBy("file_name")
        .agg(
            count("*").alias("receipts"),
            F.max("rows_loaded").alias("receipt_rows"),
            F.max("attempted_at").alias("receipt_at"),
        )
    )
    added_df = (
        warehouse.bronze.added_since(base_version)
        .join(store(stats_df).rows, "file_name", "left")
        .fillna(0, "receipts")
    )
    return added_df.select(
        "file_name",
        "file_row_number",
        "file_month",
        "loaded_at",
        *PAYLOAD,
        *stats_df.columns[1:],
    )


def ingest_previous_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_TIME.date()
) -> DataFrame:
    """Load only the gzip files named for the month before ``run_date``, and return their rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "ledger")
    policy = LoadPolicy(remember=(Memory.LEDGER,))
    ingestion.ingest_previous_month(
        data.stage().restore(), warehouse, run_date, policy
    ).raise_for_error()
    return warehouse.bronze.read().select(
        "file_name", "file_row_number", "file_month", *PAYLOAD
    )


def ingest_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load by column name, adding any new columns to the bronze schema; return bronze with ``OPTIONAL_COLUMNS``."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "ledger")
    policy = LoadPolicy(remember=(Memory.LEDGER,), gate=Gate.EVOLVING)
    ingest(data.stage(), warehouse, policy, loaded_at=RUN_TIME).raise_for_error()
    bronze_df = warehouse.bronze.read()
    optional_exprs = _optional_column_exprs(bronze_df, *OPTIONAL_COLUMNS)
    return bronze_df.selectExpr(
        "file_name", "loaded_at", "file_row_number", *PAYLOAD, *optional_exprs
    )


def evolve_schema_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate new source columns to gold over two runs, and return gold with each row's ``run_number``."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    gold = warehouse.gold
    policy = LoadPolicy(remember=(Memory.LEDGER,), gate=Gate.EVOLVING)
    part_groups = [gold.version().parts]
    for files_df, loaded_at in (
        (_filter_early_files(data), EARLIER_RUN_TIME),
        (data.files, RUN_TIME),
    ):
        run_incremental(
            data.stage(files_df), warehouse, policy, loaded_at=loaded_at
        ).raise_for_error()
        part_groups.append(gold.version().parts[sum(map(len, part_groups)) :])
    columns = [
        *LOAN_FEED.columns,
        *_optional_column_exprs(gold.read(), *OPTIONAL_COLUMNS),
    ]
    existing_df, first_run_df, second_run_df = (
        gold.read_parts(parts).selectExpr(*columns) for parts in part_groups
    )
    inserted_df = first_run_df.selectExpr("*", "1L AS run_number").union(
        second_run_df.selectExpr("*", "2L")
    )
    return inserted_df.unionByName(existing_df, allowMissingColumns=True)


def load_skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed records and quarantine malformed ones; return both with their line number and ``outcome``."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns")
    policy = LoadPolicy(
        gate=Gate.SAME_HEADER, on_error=OnError.SKIP_RECORD, provenance=("line_number",)
    )
    ingest(data.stage(), warehouse, policy, loaded_at=RUN_TIME).raise_for_error()
    loaded_df = warehouse.bronze.read().withColumn("outcome", lit("LOADED"))
    rejected_df = warehouse.rejected_lines.read().withColumn("outcome", lit("REJECTED"))
    records_df = loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    return records_df.select(
        "file_name", "file_row_number", "line_number", "outcome", *PAYLOAD, "raw_line"
    )


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a pool only if it has no malformed records; return each candidate file with any blocking file and line."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "ledger")
    policy = LoadPolicy(
        remember=(Memory.LEDGER,), gate=Gate.SAME_HEADER, on_error=OnError.STOP_POOL
    )
    ingest(data.stage(), warehouse, policy, loaded_at=RUN_TIME).raise_for_error()
    candidates_df = warehouse.file_results.read().filter(
        "file_status <> 'SCHEMA_REJECTED'"
    )
    return candidates_df.withColumn("pool", extract_pool("file_name")).selectExpr(
        "file_name",
        "pool",
        "file_status AS load_status",
        "rows_parsed",
        "rows_loaded",
        "blocking_file",
        "blocking_line",
    )


def load_mixed_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pipe-, comma- and semicolon-delimited files into one table, and return it with each row's delimiter."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns")
    policy = LoadPolicy(
        gate=Gate.SAME_HEADER,
        on_error=OnError.SKIP_RECORD,
        separators=("|", ",", ";"),
        provenance=("separator",),
    )
    ingest(data.stage(), warehouse, policy, loaded_at=RUN_TIME).raise_for_error()
    bronze_df = warehouse.bronze.read()
    return bronze_df.selectExpr(
        "file_name",
        "file_row_number",
        *_optional_column_exprs(bronze_df, "separator"),
        *PAYLOAD,
    )


def ingest_runs_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate ingestion for each pool and arrival month; return one row per run."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "gold", "ledger")
    return ingestion.ingest_by_delivery(
        data.stage(), warehouse, loaded_at=RUN_TIME
    ).selectExpr(
        "pool",
        "arrival_month",
        "outcome",
        "new_files",
        "rejected_files",
        "skipped_files + failed_files AS unloaded_files",
        "loaded_files",
        "rows_loaded",
    )


def reload_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows of files redelivered with changed content, and return bronze with reloaded rows flagged."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze")
    bronze = warehouse.bronze
    reloaded = upkeep.reload_corrected_files(data.stage(), warehouse, RUN_TIME)
    flagged_df = _mark_reloaded(
        bronze, [bronze.part_name(reloaded.path)] if reloaded else []
    )
    return flagged_df.select(
        "file_name", "loaded_at", "file_row_number", *PAYLOAD, "reloaded"
    )


def purge_partial_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete bronze loads that the ledger does not confirm, and return the purged loads."""
    return upkeep.purge_partial_loads(
        Dataset(spark, data_dir).working_copy("bronze", "ledger")
    )


def reload_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge partial loads, reload them from the recovery folder, and return bronze with reloaded rows flagged."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "ledger")
    run = upkeep.reload_after_purge(
        data.recovery().restore(), warehouse, RUN_TIME
    ).raise_for_error()
    return _mark_reloaded(
        warehouse.bronze,
        warehouse.bronze.version().parts[-1:] if run.bronze_rows_added else [],
    )


def archive_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing folder and archive files verified against bronze; return one row per file in either folder."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy("expected_columns", "bronze", "gold", "ledger")
    landing = data.stage().restore()
    archive = LandingFolder(spark, create_scratch_folder(spark, "archive"))
    ingest(landing, warehouse, loaded_at=RUN_TIME).raise_for_error()
    findings_df = archiving.archive_loaded_files(landing, warehouse, archive)
    files_df = _list_files_with_counts(landing, "LANDING").union(
        _list_files_with_counts(archive, "ARCHIVE")
    )
    return files_df.join(findings_df, PATH, "left").select(
        PATH, "location", "finding", "record_count"
    )


def compact_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staged files into a few gzip files per month, and return the records read back from them."""
    data = Dataset(spark, data_dir)
    return compact_files(
        data.stage(), data.contract, create_scratch_folder(spark, "compacted")
    )


def _stage_without_blocking_files(data: Dataset) -> ArchivedStage:
    return data.stage().only(
        ingestion.exclude_blocking_files(data.stage(), data.ledger, LOAN_FEED.separator)
    )


def _mark_reloaded(bronze: Table, new_parts: list[str]) -> DataFrame:
    existing_df = bronze.read_parts(
        [part for part in bronze.version().parts if part not in new_parts]
    )
    return existing_df.selectExpr("*", "false AS reloaded").union(
        bronze.read_parts(new_parts).selectExpr("*", "true")
    )


def _list_files_with_counts(folder: LandingFolder, location: str) -> DataFrame:
    """List the files in a folder with their record counts."""
    files = store(folder.listing())
    counts_df = (
        filter_non_empty_lines(folder.read(files).whole())
        .groupBy(PATH)
        .agg(expr("count(*) - 1 AS record_count"))
    )
    return (
        files.rows.join(counts_df, PATH, "left")
        .fillna(0, "record_count")
        .withColumn("location", lit(location))
    )


def _filter_early_files(data: Dataset) -> DataFrame:
    return data.files.filter(col("last_modified") < lit(EARLIER_RUN_TIME))


def _optional_column_exprs(bronze: DataFrame, *names: str) -> list[str]:
    """Build SQL select expressions for optional columns, using NULL for any that bronze lacks."""
    return [
        name if name in bronze.columns else f"CAST(NULL AS string) AS {name}"
        for name in names
    ]
