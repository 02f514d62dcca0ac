"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, protects it from executor loss, and yields exact size statistics, which
let a join decide safely whether to broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tapedeck.session import is_local
from tapedeck.storage.files import Location, TemporaryFolder

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class MaterializedData:
    """A DataFrame materialized at ``path``, with the metrics collected during the write."""

    path: str
    rows: DataFrame
    row_count: int
    byte_count: int
    metrics: Mapping[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapedeck-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing :func:`scratch_scope` ends or Spark exits."""
    folder = Location(
        spark, f"{get_checkpoint_dir(spark)}/tapedeck-{label}-{uuid.uuid4().hex}"
    ).make_temporary_folder()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in long-lived sessions."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def write_with_metrics(
    rows: DataFrame,
    path: str,
    options: Mapping[str, Any] | None = None,
    **metrics: Column,
) -> MaterializedData:
    """Write ``rows`` to a new Parquet folder, computing their size and the ``metrics`` aggregates in the same pass.

    ``options`` are passed to the Parquet writer.
    """
    observation = Observation()
    sizes = [
        expr("count(*) AS row_count"),
        expr(f"coalesce(sum({_row_bytes_sql(rows.schema)}), 0) AS byte_count"),
    ]
    observed_df = rows.observe(
        observation, *sizes, *(value.alias(name) for name, value in metrics.items())
    )
    observed_df.write.options(**(options or {})).parquet(path)
    stats = dict(observation.get)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return MaterializedData(
        path, written_df, stats.pop("row_count"), stats.pop("byte_count"), stats
    )


def store(
    rows: DataFrame, options: Mapping[str, Any] | None = None, **metrics: Column
) -> MaterializedData:
    """Materialize ``rows`` in a new scratch folder using :func:`write_with_metrics`."""
    return write_with_metrics(
        rows,
        f"{create_scratch_folder(rows.sparkSession, 'step')}/rows",
        options,
        **metrics,
    )


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression for the ``byte_count`` that rows of ``schema`` would have if materialized."""
    return expr(f"coalesce(sum({_row_bytes_sql(schema)}), 0)")


def _row_bytes_sql(schema: StructType) -> str:
    """Build SQL that estimates a row's uncompressed size in memory: 8 bytes per column plus variable-width data."""
    names = [
        field.name.replace("`", "``")
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    lengths = [f"coalesce(octet_length(CAST(`{name}` AS string)), 0)" for name in names]
    return " + ".join([f"{8 * (len(schema) + 1)}L", *lengths])
