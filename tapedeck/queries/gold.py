"""Merges into gold, plus the downstream tables and checks."""

from pyspark.sql import DataFrame, SparkSession

from tapedeck.loans import LOAN_FEED
from tapedeck.operators.quality import find_unparseable_amounts
from tapedeck.plans import marts, merge
from tapedeck.plans.backfill import backfill_gold
from tapedeck.plans.upkeep import set_aside_unreadable_loads
from tapedeck.reports.lineage import check_gold_lineage
from tapedeck.session import create_small_df
from tapedeck.sources.dataset import Dataset
from tapedeck.spec import RECORD_KEY


def merge_into_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the silver view into gold, and return all gold rows with the new ones flagged as ``inserted``."""
    warehouse = Dataset(spark, data_dir).working_copy("bronze", "gold")
    gold = warehouse.gold
    base_version = warehouse.gold.version().number
    merge.merge_into_gold(warehouse).raise_for_error()
    existing_df = gold.read(base_version)
    inserted_df = gold.added_since(base_version)
    return existing_df.selectExpr("*", "false AS inserted").union(
        inserted_df.selectExpr("*", "true AS inserted")
    )


def merge_retry_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with ``file_month`` wrongly typed as int, then retry twice as string; return one row per attempt."""
    warehouse = Dataset(spark, data_dir).working_copy("bronze", "gold")
    rows = []
    for attempt, month_type in enumerate(["int", "string", "string"], 1):
        run = merge.merge_into_gold(
            warehouse, {"file_month": month_type}
        ).raise_for_error()
        count = warehouse.gold.read().count()
        rows.append(
            (
                attempt,
                run.outcome,
                run.failed_column,
                run.unconvertible_rows,
                run.gold_rows_inserted,
                count,
            )
        )
    schema = """attempt bigint, outcome string, failed_column string, unconvertible_rows bigint, rows_inserted bigint,
                gold_rows bigint"""
    return create_small_df(spark, rows, schema)


def merge_strict_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict merge, quarantine loads with non-numeric amounts, and retry; return one row per attempt."""
    warehouse = Dataset(spark, data_dir).working_copy("bronze", "gold")

    def attempt_merge(attempt: int) -> tuple:
        errors_df = find_unparseable_amounts(
            warehouse.bronze.read(), LOAN_FEED
        ).selectExpr(
            "count_if(column_name = 'balance')",
            "count_if(column_name = 'interest_rate')",
            f"min({RECORD_KEY})",
        )
        run = merge.merge_into_gold(warehouse, strict=True).raise_for_error()
        return (
            attempt,
            run.outcome,
            *errors_df.first(),
            run.gold_rows_inserted,
            warehouse.gold.read().count(),
        )

    first_attempt = attempt_merge(1)
    set_aside_unreadable_loads(warehouse)
    schema = """attempt bigint, outcome string, unreadable_balances bigint, unreadable_rates bigint,
                first_record_key string, rows_inserted bigint, gold_rows bigint"""
    return create_small_df(spark, [first_attempt, attempt_merge(2)], schema)


def gold_upsert_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the silver view into a table with one current row per loan, and return it with ``merge_action``."""
    warehouse = Dataset(spark, data_dir).working_copy("bronze", "gold")
    merge.upsert_into_gold(warehouse).raise_for_error()
    return merge.get_or_create_current_gold(warehouse).read()


def gold_backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from scratch by replaying every monthly merge, and return it with each row's ``merged_month``."""
    warehouse = Dataset(spark, data_dir).working_copy("bronze")
    backfill_gold(warehouse).raise_for_error()
    return warehouse.gold.read()


def gold_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold with date, decimal and timestamp types; return all rows, with ``failed_columns`` for rejects."""
    typed, rejects = marts.publish_typed_gold(
        Dataset(spark, data_dir).working_copy("gold")
    )
    return typed.read().unionByName(
        marts.cast_loan_columns(rejects.read(), "failed_columns"),
        allowMissingColumns=True,
    )


def loan_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each loan's version history with validity periods (SCD Type 2)."""
    return marts.publish_version_history(
        Dataset(spark, data_dir).working_copy("bronze")
    ).read()


def gold_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each gold row as orphaned, altered, from a rejected load, current or superseded."""
    data = Dataset(spark, data_dir)
    return check_gold_lineage(data.gold, data.bronze, LOAN_FEED)
