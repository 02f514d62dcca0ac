"""Sketch-based and ML queries. Results are evaluated on accuracy, so there is no SQL equivalent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapedeck.loans import LOAN_FEED
from tapedeck.models.anomalies import rank_anomalous_records
from tapedeck.models.balance import score_balances
from tapedeck.models.column_names import suggest_column_names
from tapedeck.models.load_size import flag_anomalous_loads
from tapedeck.queries.dates import ARRIVAL_HISTORY_END, LOAD_HISTORY_END
from tapedeck.reports import sketches
from tapedeck.reports.similar_loads import find_similar_loads
from tapedeck.sources.dataset import Dataset


def approx_distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a loan ID sketch per servicer and file month, and estimate distinct loans from the sketches alone."""
    data = Dataset(spark, data_dir)
    group_keys = ["servicer_name", "file_month"]
    sketch_table = data.working_copy().table("loan_sketches")
    sketch_table.replace(
        sketches.build_distinct_sketches(data.bronze, "loan_id", group_keys)
    )
    grain_expr = "array('TOTAL', 'SERVICER', 'MONTH')[depth] AS grain"
    rollup_df = sketches.roll_up_distinct_sketches(sketch_table.read(), group_keys)
    return rollup_df.selectExpr(
        grain_expr, *group_keys, "row_count", "estimate AS approx_loans"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance and interest rate percentiles for each file month."""
    return sketches.estimate_amount_quantiles(
        Dataset(spark, data_dir).bronze, [1, 25, 50, 75, 99]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values, such as placeholder IDs, that make up at least 1% of a key, servicer or state column."""
    columns = ["loan_id", "business_key", "servicer_name", "state"]
    return sketches.find_frequent_values(Dataset(spark, data_dir).bronze, columns)


def near_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of loads that share at least 80% of their distinct records."""
    pairs_df = find_similar_loads(Dataset(spark, data_dir).bronze, LOAN_FEED)
    return pairs_df.withColumnRenamed("similarity", "approx_similarity")


def expected_row_count_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = LOAD_HISTORY_END
) -> DataFrame:
    """Fit each pool's expected row count on earlier loads, and flag anomalies in later loads."""
    return flag_anomalous_loads(
        Dataset(spark, data_dir).working_copy("bronze"), learn_before
    )


def expected_balance_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = LOAD_HISTORY_END
) -> DataFrame:
    """Fit a model of balance changes on earlier months, and score later records for likely data entry errors."""
    return score_balances(
        Dataset(spark, data_dir).working_copy("bronze"), learn_before.date()
    )


def renamed_column_suggestions(
    spark: SparkSession, data_dir: str, learn_before: datetime = ARRIVAL_HISTORY_END
) -> DataFrame:
    """Train on the values of each expected column, and predict the column names of later files from their values."""
    data = Dataset(spark, data_dir)
    return suggest_column_names(
        data.stage(), data.working_copy("expected_columns"), learn_before
    )


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bronze records by an anomaly score based on balance, rate, state, servicer and timing."""
    return rank_anomalous_records(Dataset(spark, data_dir).working_copy("bronze"))
