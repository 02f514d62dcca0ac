"""Approximate reports built from mergeable sketches, whose size does not grow with the bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tapedeck.functions.values import parse_double, strip_percent

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
_RANK_ACCURACY = 2000
# This many counters keep the error in a frequent value's count below 0.1% of the total count.
_COUNTERS = 3072
# Merge partial sketches into this many groups first, so no single task merges one sketch per input split.
_NUM_MERGE_GROUPS = 64


def build_distinct_sketches(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog ``sketch`` of the non-null values of ``column`` for each group."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(column), _LOG_REGISTERS)
    return (
        df.dropna(subset=column)
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def roll_up_distinct_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into a distinct count ``estimate`` for each prefix of ``keys``; ``depth`` is the prefix length."""
    return sketches.rollup(*keys).agg(
        expr(f"{len(keys)} - bit_count(grouping_id()) AS depth"),
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
    )


def estimate_amount_quantiles(
    bronze: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate ``percentiles`` of parseable balances and rates by file month. Each estimate is an observed value."""
    amounts = {
        "balance": parse_double("balance"),
        "interest_rate": parse_double(strip_percent("interest_rate")),
    }
    unpivoted = bronze.withColumns(amounts).unpivot(
        "file_month", list(amounts), "measure", "value"
    )
    stats = unpivoted.groupBy("file_month", "measure").agg(
        count("value").alias("value_count"),
        percentile_approx(
            "value", [percent / 100 for percent in percentiles], _RANK_ACCURACY
        ).alias("estimate"),
    )
    non_empty = stats.filter("value_count > 0").withColumn(
        "percentile", lit(list(percentiles)).cast("array<bigint>")
    )
    result = non_empty.select(
        "file_month",
        "measure",
        "value_count",
        inline(arrays_zip("percentile", "estimate")),
    )
    return result.select(
        "file_month", "measure", "percentile", "value_count", "estimate"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_support`` of a string column's non-null values.

    Slightly rarer values may also be returned. ``min_support`` must be at least 0.005 for the sketch to avoid false
    negatives.
    """
    if min_support < 0.005:
        raise ValueError(f"The sketch cannot find values as rare as {min_support}")
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    partial_sketches = (
        unpivoted.selectExpr(
            "*", f"spark_partition_id() % {_NUM_MERGE_GROUPS} AS shard"
        )
        .groupBy("column_name", "shard")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(value, {_COUNTERS}) AS sketch"),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        expr("sum(n) AS value_total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_COUNTERS}), {round(2 / min_support)}) AS top"
        ),
    )
    return merged.selectExpr(
        "column_name", "inline(top) AS (frequent_value, approx_count)", "value_total"
    ).filter(f"approx_count >= {0.75 * min_support}d * value_total")
