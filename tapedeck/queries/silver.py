"""Queries for the silver clean view, its variants, and the portfolio reports built on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapedeck.loans import LOAN_FEED
from tapedeck.operators import silver
from tapedeck.plans.ingest import ingest
from tapedeck.queries.dates import LOAD_HISTORY_END, RUN_TIME
from tapedeck.reports import portfolio
from tapedeck.reports.lineage import find_changes_since
from tapedeck.sources.dataset import Dataset
from tapedeck.storage.scratch import store


def silver_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best record of each loan from the trusted loads, sorted, and also offered as view ``loan_monthly_clean``."""
    return silver.register_clean_view(Dataset(spark, data_dir).bronze, LOAN_FEED)


def clean_view_follows_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean view once and snapshot it with early history, with full history, and after an ingestion."""
    dataset = Dataset(spark, data_dir)
    is_early_load = col("loaded_at") < lit(LOAD_HISTORY_END)
    warehouse = dataset.working_copy("expected_columns", "gold", "ledger")

    def take_snapshot(number: int) -> DataFrame:
        return store(spark.sql("SELECT * FROM loan_monthly_clean")).rows.selectExpr(
            f"{number}L AS reading", "*"
        )

    warehouse.bronze.append(dataset.bronze.filter(is_early_load))
    silver.register_clean_view(warehouse.bronze, LOAN_FEED)
    early_history_df = take_snapshot(1)
    warehouse.bronze.append(dataset.bronze.filter(~is_early_load))
    full_history_df = take_snapshot(2)
    ingest(dataset.stage(), warehouse, loaded_at=RUN_TIME).raise_for_error()
    return early_history_df.union(full_history_df).union(take_snapshot(3))


def silver_drop_bad_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per loan, dropping only invalid rows rather than their entire loads."""
    return silver.clean_view_by_row(Dataset(spark, data_dir).bronze, LOAN_FEED)


def silver_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per loan by UTC timestamp, flagging where string ordering selects a different one."""
    return silver.clean_view_by_instant(Dataset(spark, data_dir).bronze, LOAN_FEED)


def silver_by_loan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per loan and reporting month, preserving late corrections to earlier months."""
    return silver.clean_view_by_month(
        Dataset(spark, data_dir).bronze, LOAN_FEED, "reporting_month"
    )


def silver_changes_since(
    spark: SparkSession, data_dir: str, since: datetime = LOAD_HISTORY_END
) -> DataFrame:
    """Return the loans added, replaced or removed in the clean view by loads at or after ``since``."""
    return find_changes_since(
        Dataset(spark, data_dir).bronze, LOAN_FEED, since, ["balance", "updated_at"]
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan count, total balance and balance-weighted rate by servicer and state, with subtotals."""
    return portfolio.summarize_portfolio(Dataset(spark, data_dir).bronze)


def loan_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each monthly loan record as new, unchanged or changed, and report changed columns and skipped months."""
    return portfolio.detect_monthly_changes(Dataset(spark, data_dir).bronze)


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each servicer's monthly balance roll-forward: loans gained, loans lost and changes on retained loans."""
    return portfolio.compute_balance_roll_forward(Dataset(spark, data_dir).bronze)
