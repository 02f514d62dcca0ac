"""Measure the cost of an action's Spark jobs using the session's task metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapedeck import LOAN_FEED
from tapedeck.storage.scratch import store


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of every stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return [stage for stage in stages if stage.numCompleteTasks()]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def generate_bronze_df(
    spark: SparkSession, num_rows: int, **overrides: str
) -> DataFrame:
    """Materialize synthetic bronze rows in valid loads of 200 records. ``overrides`` sets SQL expressions by column."""
    column_exprs = {
        "loaded_at": "timestamp'2025-06-15'",
        "file_name": "string(id DIV 200)",
        "file_unique_key": "md5(string(id DIV 200))",
        "file_row_number": "id",
        "balance": "'1'",
        "interest_rate": "'5%'",
        **overrides,
    }
    columns = (
        f"{column_exprs.get(name, 'string(id)')} AS {name}"
        for name in LOAN_FEED.columns
    )
    return store(
        spark.range(num_rows, numPartitions=1).selectExpr(*columns),
        {"parquet.block.size": 2**20},
    ).rows
