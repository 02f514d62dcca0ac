"""Running totals, lags and leads over groups of any size.

A window processes each group in a single task, which does not scale when the data is skewed or there is only one
group. This module range-partitions the rows, applies the window within each range, and uses a small broadcast table
to carry the aggregates across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tapedeck.session import get_shuffle_partitions
from tapedeck.storage.scratch import store

RANGE = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row in its group."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    after: bool = False

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Reverse the sort for following rows: Spark updates growing frames incrementally but recomputes shrinking ones.
        sort_order = [desc(name) for name in order_by] if self.after else order_by
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_preceding(column: Column | str) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(F.sum, _null_safe_add, column)


def sum_following(column: Column | str) -> RunningAggregate:
    """Define a sum over the following rows, which is 0 for the last row."""
    return RunningAggregate(F.sum, _null_safe_add, column, after=True)


def max_preceding(column: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows. On a struct that starts with the sort key, this acts as ``lag``."""
    return RunningAggregate(F.max, greatest, column)


def min_following(column: Column | str) -> RunningAggregate:
    """Define a minimum over the following rows. On the sort key, this acts as ``lead``."""
    return RunningAggregate(F.min, least, column, after=True)


def assign_range_partitions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the partition ID column ``RANGE``, which is non-decreasing in sort order.

    The result is materialized to keep the partition boundaries stable.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        RANGE, spark_partition_id()
    )
    return store(partitioned_df).rows


def add_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure to the output of :func:`assign_range_partitions`, or a filtered subset of it."""
    # A struct join key also matches null keys.
    join_key = struct(*keys, RANGE).alias("_piece")
    range_totals = df.groupBy(*keys, RANGE).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    carry_exprs = {
        f"_carried_{name}": m.aggregate(name).over(m.frame(keys, [RANGE]))
        for name, m in measures.items()
    }
    # Safe to broadcast: only groups spanning a range boundary carry values over, giving at most two rows per range.
    carry_df = (
        range_totals.withColumns(carry_exprs)
        .select(join_key, *carry_exprs)
        .dropna("all", subset=list(carry_exprs))
    )

    local_exprs = {
        name: m.aggregate(m.value).over(m.frame([RANGE, *keys], order_by))
        for name, m in measures.items()
    }
    return (
        df.repartitionById(get_shuffle_partitions(df.sparkSession), RANGE)
        .withColumns({**local_exprs, "_piece": join_key})
        .join(broadcast(carry_df), "_piece", "left")
        .withColumns(
            {
                name: m.combine(col(name), col(f"_carried_{name}"))
                for name, m in measures.items()
            }
        )
        .drop("_piece", *carry_exprs)
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, grouped by ``keys`` and ordered by ``order_by``.

    ``order_by`` should be unique within a group: tied rows are processed by one task, in nondeterministic order.
    """
    return add_running_aggregates_by_range(
        assign_range_partitions(rows, keys, order_by), keys, order_by, **measures
    ).drop(RANGE)


def add_global_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number all rows consecutively from 1, in ascending order of ``order_by``."""
    return add_running_aggregates(
        rows, [], order_by, **{output_column: sum_preceding(lit(1))}
    ).withColumn(output_column, col(output_column) + 1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
