"""Detect row count anomalies with per-pool limits instead of a single global threshold.

A pool's expected row count is its median. The limits are a ratio around it, based on the median absolute deviation
(MAD) of loads on a log scale. Using medians keeps past truncated or duplicated loads from widening the limits.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, median

from tapedeck.functions.lineage import extract_pool
from tapedeck.models.metrics import record_metrics
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.quality import file_row_counts
from tapedeck.session import create_small_df
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import LOAD_KEY
from tapedeck.storage.scratch import store

# The limits lie this many MADs from the median, which is about four standard deviations.
_OUTLIER_DEVIATIONS = 6
# For a known pool, the limits are clamped to a factor of 1.1 to 2 around the median.
_NARROWEST, _WIDEST = math.log(1.1), math.log(2)
# Pools with fewer loads have too little history to contribute to the within-pool MAD.
_MIN_HISTORY = 3


def summarize_pool_loads(bronze: DataFrame) -> DataFrame:
    """Return one row per load with its ``pool``, ``loaded_at`` and ``record_count``."""
    return file_row_counts(bronze).select(
        LOAD_KEY, extract_pool("file_name").alias("pool"), "loaded_at", "record_count"
    )


def fit(loads: DataFrame) -> DataFrame:
    """Compute ``expected_rows``, ``lower_limit`` and ``upper_limit`` per pool. The null pool row covers unseen pools.

    Exact medians are affordable because they buffer each distinct value once: fewer than sqrt(2n) row counts for
    n bronze rows, and a few thousand deviations rounded to three decimals.
    """
    (global_median,) = loads.agg(median("record_count")).first()
    pool_stats = store(
        loads.groupBy("pool").agg(
            median("record_count").alias("expected_rows"), count("*").alias("history")
        )
    )
    joined = lookup_join(
        loads,
        pool_stats.rows,
        "pool",
        size_bound=pool_stats.byte_count,
        spread_by=LOAD_KEY,
    )
    pool_mad, global_mad = (
        joined.withColumn("overall", lit(global_median).cast("double"))
        .selectExpr(
            f"median(IF(history >= {_MIN_HISTORY}, round(abs(ln(record_count / expected_rows)), 3), NULL))",
            "median(round(abs(ln(record_count / overall)), 3))",
        )
        .first()
    )

    known_width = (
        _WIDEST
        if pool_mad is None
        else min(max(_OUTLIER_DEVIATIONS * pool_mad, _NARROWEST), _WIDEST)
    )
    fallback = (
        []
        if global_median is None
        else [(None, global_median, max(_OUTLIER_DEVIATIONS * global_mad, known_width))]
    )
    widths = pool_stats.rows.select(
        "pool", "expected_rows", lit(known_width).alias("width")
    )
    return widths.union(
        create_small_df(
            loads.sparkSession, fallback, "pool string, rows double, width double"
        )
    ).selectExpr(
        "pool",
        "expected_rows",
        "expected_rows / exp(width) AS lower_limit",
        "expected_rows * exp(width) AS upper_limit",
    )


def score(loads: DataFrame, model: DataFrame) -> DataFrame:
    """Add each load's prediction, whether it is ``flagged``, and the global median as ``baseline_rows``."""
    predictions = model.selectExpr(
        "pool", "struct(expected_rows, lower_limit, upper_limit) AS own"
    )
    fallback = predictions.filter("pool IS NULL").select("own").scalar()
    joined = lookup_join(
        loads, predictions, "pool", "left", spread_by=LOAD_KEY
    ).withColumn("fallback", fallback)
    return (
        joined.selectExpr(
            "*",
            "coalesce(own, fallback) AS prediction",
            "fallback.expected_rows AS baseline_rows",
        )
        .filter("prediction IS NOT NULL")
        .selectExpr(*loads.columns, "prediction.*", "baseline_rows")
        .withColumn(
            "flagged", expr("record_count NOT BETWEEN lower_limit AND upper_limit")
        )
    )


def flag_anomalous_loads(warehouse: Warehouse, train_cutoff: datetime) -> DataFrame:
    """Train on loads before ``train_cutoff``, save the model, score the remaining loads and record error metrics."""
    loads = store(summarize_pool_loads(warehouse.bronze.read())).rows
    is_train = col("loaded_at") < lit(train_cutoff)
    model = warehouse.table("load_size_model")
    model.replace(fit(loads.filter(is_train)))
    scores = warehouse.table("load_size_scores").replace(
        score(loads.filter(~is_train), model.read()),
        median_error=expr("percentile(abs(record_count - expected_rows), 0.5)"),
        baseline_median_error=expr(
            "percentile(abs(record_count - baseline_rows), 0.5)"
        ),
    )
    record_metrics(warehouse, "load_size", scores.metrics)
    return scores.rows.drop("loaded_at", "baseline_rows")
