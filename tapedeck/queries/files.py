"""Queries over the staged files and the load ledger."""

from pyspark.sql import DataFrame, SparkSession

from tapedeck.loans import LOAN_FEED
from tapedeck.operators import inference
from tapedeck.operators.discovery import build_manifest, mark_loaded_before, new_files
from tapedeck.operators.gate import mismatch_report, schema_diff, with_mismatches
from tapedeck.operators.records import PATH
from tapedeck.queries.dates import DUE_MONTHS
from tapedeck.reports import files as reports
from tapedeck.sources.dataset import Dataset


def profile_staged_files(data: Dataset) -> DataFrame:
    """Return the staged file listing joined with each file's profile."""
    return inference.with_profiles(
        data.files, inference.file_profiles(data.lines, [LOAN_FEED.separator])
    )


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged files not yet in gold, in load order, flagging those that would be skipped as already loaded."""
    data = Dataset(spark, data_dir)
    manifest_df = build_manifest(
        mark_loaded_before(new_files(data.files, data.gold), data.ledger), LOAN_FEED
    )
    return manifest_df.select(
        PATH, "manifest_position", "size_bytes", "file_month", "loaded_before"
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, position, inferred type and value count of every column in each staged file."""
    return inference.infer_file_schemas(
        Dataset(spark, data_dir).lines, LOAN_FEED.separator
    )


def schema_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report for each file that does not match the expected schema, and return one row per mismatch."""
    data = Dataset(spark, data_dir)
    checked_df = with_mismatches(profile_staged_files(data), data.contract)
    rejected_df = checked_df.filter("size(mismatches) > 0").select(
        PATH, "mismatches", mismatch_report().alias("report")
    )
    return schema_diff(
        data.working_copy().table("mismatch_reports").replace(rejected_df).rows
    )


def schema_gate_widened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per file, the standard schema check with one that ignores precision but rejects reordered columns."""
    data = Dataset(spark, data_dir)
    return reports.compare_schema_checks(profile_staged_files(data), data.contract)


def schema_drift_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each distinct header layout with its usage counts and its missing or extra columns."""
    data = Dataset(spark, data_dir)
    return reports.summarize_header_layouts(data.files, data.lines, data.contract)


def duplicate_files_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another path, which deduplicating by name would miss."""
    data = Dataset(spark, data_dir)
    return reports.find_duplicate_files(data.files, data.lines)


def missing_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pool's months missing from bronze, and whether the file is pending, failed or was never received."""
    data = Dataset(spark, data_dir)
    return reports.find_missing_months(
        data.bronze, data.files, data.ledger, LOAN_FEED, DUE_MONTHS
    )


def file_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's load attempts: counts by status, attempts before the first success, and the last error."""
    return reports.summarize_load_attempts(Dataset(spark, data_dir).ledger)
