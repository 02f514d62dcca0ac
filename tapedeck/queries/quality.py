"""Data quality queries for bronze loads and records."""

from pyspark.sql import DataFrame, SparkSession

from tapedeck.loans import LOAN_FEED
from tapedeck.operators import quality
from tapedeck.plans.upkeep import quarantine_records
from tapedeck.reports import lineage, loads
from tapedeck.reports import quality as reports
from tapedeck.sources.dataset import Dataset


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze rows that fail validation to the failover (quarantine) table and return its contents."""
    return quarantine_records(Dataset(spark, data_dir).working_copy("bronze")).read()


def row_count_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load's row count against a threshold based on the standard deviation across all loads."""
    return quality.check_row_counts(Dataset(spark, data_dir).bronze, LOAN_FEED)


def row_count_threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's original and current threshold, and whether later loads changed its pass/fail result."""
    return loads.compute_threshold_history(Dataset(spark, data_dir).bronze, LOAN_FEED)


def row_count_band_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag undersized and oversized loads using iterative sigma clipping."""
    return loads.flag_row_count_outliers(
        Dataset(spark, data_dir).bronze, LOAN_FEED.spread_factor
    )


def record_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bronze row by why it is included in or excluded from the clean view."""
    return lineage.classify_bronze_records(Dataset(spark, data_dir).bronze, LOAN_FEED)


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in bronze and classify them as exact duplicates, revisions or conflicts."""
    return reports.find_duplicate_business_keys(Dataset(spark, data_dir).bronze)


def business_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose business key is not the concatenation of their loan ID and reporting month."""
    return reports.find_business_key_mismatches(Dataset(spark, data_dir).bronze)


def payload_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload columns by file month: null, empty, distinct and unparseable counts, and maximum length."""
    return reports.compute_column_profile(Dataset(spark, data_dir).bronze)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row counts across the ledger, bronze, the clean view and gold."""
    dataset = Dataset(spark, data_dir)
    return lineage.reconcile_layers(
        dataset.ledger, dataset.bronze, dataset.gold, LOAN_FEED
    )


def servicer_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each servicer's invalid and duplicate rows, the loads it invalidates, and its excluded valid rows."""
    return reports.build_servicer_scorecard(Dataset(spark, data_dir).bronze)


def late_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each servicer's reporting lag in months and count records that arrive out of order."""
    return reports.profile_late_records(Dataset(spark, data_dir).bronze)


def state_cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which state values the clean view's partial normalization maps correctly, misses or maps incorrectly."""
    dataset = Dataset(spark, data_dir)
    return reports.audit_state_normalization(
        dataset.bronze, dataset.read("state_names")
    )
