"""Spark execution helpers for batching Python UDF calls and materializing intermediate tables."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tapedeck.llm.arrays import slices_by_size
from tapedeck.session import using_setting
from tapedeck.shipping import ship_library
from tapedeck.storage.scratch import (
    MaterializedData,
    create_scratch_folder,
    write_with_metrics,
)

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_size: int = 1 << 21,
) -> Column:
    """Apply ``func`` to a string, binary or array column in batches of about ``batch_size`` bytes or elements."""

    def apply(batch: pa.Array) -> pa.Array:
        sizes = (
            batch.value_lengths()
            if pa.types.is_list(batch.type)
            else pc.binary_length(batch)
        )
        slices = list(slices_by_size(sizes.fill_null(0).to_numpy(), batch_size)) or [
            slice(0)
        ]
        return pa.concat_arrays([func(batch[batch_slice]) for batch_slice in slices])

    ship_library(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for each use of the result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def materialize(
    df: DataFrame,
    folder: str | None = None,
    row_group_bytes: int = 1 << 24,
    **metrics: Column,
) -> MaterializedData:
    """Write ``df`` to shared scratch storage and clean up its upstream shuffle files.

    The data then survives executor loss, and a multi-step job retains shuffle files for only one step at a time.
    """
    spark = df.sparkSession
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": row_group_bytes,
        "parquet.page.size.row.check.min": 1,
    }
    with using_setting(spark, _RELEASE_SHUFFLES, "true"):
        return write_with_metrics(
            df,
            f"{folder or create_scratch_folder(spark, 'step')}/rows",
            options,
            **metrics,
        )


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name
