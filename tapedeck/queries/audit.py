"""Queries that update the audit history and report on past runs."""

from pyspark.sql import DataFrame, SparkSession

from tapedeck.plans.runs import upsert_run_history
from tapedeck.reports import runs as reports
from tapedeck.sources.dataset import Dataset


def audit_history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the audit history from the event log and return it."""
    warehouse = Dataset(spark, data_dir).working_copy("audit_runs", "audit_events")
    upsert_run_history(warehouse)
    return warehouse.audit_runs.read()


def audit_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's outcome, duration, rejected file count and merged row count."""
    return reports.summarize_run_outcomes(Dataset(spark, data_dir).events)


def copy_result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged load's JSON results and flag loads in which any file was not loaded."""
    return reports.check_copy_results(Dataset(spark, data_dir).events)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run in the audit history, along with its JSON representation."""
    return reports.get_latest_run(Dataset(spark, data_dir).runs)


def exception_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audit history's exception messages by month to identify recurring failures."""
    return reports.count_exceptions(Dataset(spark, data_dir).runs)


def run_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs by month: failures, unfinished runs, duration percentiles and rows loaded."""
    dataset = Dataset(spark, data_dir)
    return reports.summarize_monthly_health(dataset.events, dataset.ledger)


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped in time and so could have loaded the same files."""
    return reports.overlapping_runs(Dataset(spark, data_dir).runs)
