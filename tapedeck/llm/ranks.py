"""Assign row numbers within a small number of arbitrarily large groups, in a deterministic pseudorandom order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tapedeck.llm.execution import column, materialize, unique_column_name
from tapedeck.session import get_shuffle_partitions, create_small_df

_BUCKETS_PER_TASK = 8


def rank_in_groups(
    df: DataFrame, group_col: str, key_cols: Sequence[str], rank_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """Add ``rank_col``, a contiguous zero-based row number within each group, ordered by a hash of ``key_cols``.

    Large groups are split into buckets by hash range, so no task sorts an entire group. Group and bucket sizes are
    collected or broadcast, so the integer column ``group_col`` must have bounded cardinality. The number of buckets
    exceeds the number of groups by at most a few per task.

    Returns:
        The ranked DataFrame and the row count of each group.
    """
    spark = df.sparkSession
    hash_col, bucket_col, offset_col = (
        unique_column_name(df, prefix) for prefix in ("draw", "lane", "before")
    )
    materialized = materialize(
        df.withColumn(hash_col, xxhash64(lit("draw"), *map(column, key_cols)))
    )
    group_sizes = dict(
        materialized.rows.select(col(group_col).alias("group"))
        .groupBy("group")
        .count()
        .collect()
    )

    bucket_size = materialized.row_count / (
        _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    )
    bucket_counts = [
        (group_id, math.ceil(size / bucket_size))
        for group_id, size in group_sizes.items()
    ]
    bucketed_df = materialized.rows.join(
        broadcast(
            create_small_df(
                spark, bucket_counts, f"{group_col} long, {bucket_col} long"
            )
        ),
        group_col,
    )
    bucketed_df = bucketed_df.withColumn(
        bucket_col, shiftright((shiftright(hash_col, 32) + 2**31) * col(bucket_col), 32)
    )

    preceding_buckets = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        count("*").alias(offset_col)
    )
    offsets_df = offsets_df.withColumn(
        offset_col, zeroifnull(F.sum(offset_col).over(preceding_buckets))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(
            hash_col, *map(column, key_cols)
        )
    )
    joined_df = bucketed_df.join(broadcast(offsets_df), [group_col, bucket_col])
    return (
        joined_df.select(
            *map(column, df.columns),
            (col(offset_col) + rank_in_bucket - 1).alias(rank_col),
        ),
        group_sizes,
    )
