"""Replay historical data through a streaming job, for example to backfill its tables before it goes live.

All rows are delivered, split into a few batches. The job stops after each batch and resumes from its checkpoint.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tapedeck.operators.records import PATH
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.landing import LandingFolder
from tapedeck.storage.files import Location
from tapedeck.storage.scratch import create_scratch_folder

DEFAULT_NUM_BATCHES = 3


def replay_table(
    df: DataFrame,
    id_column: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run ``job`` over ``df`` as a stream, hash-partitioned on ``id_column`` into evenly sized batches."""
    spark = df.sparkSession
    source_folder = create_scratch_folder(spark, "inbox")
    for batch_index, batch_folder in enumerate(
        _split_into_batches(df, id_column, num_batches)
    ):
        Location(spark, batch_folder).rename(f"{source_folder}/{batch_index}")
        job(
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(source_folder)
        ).awaitTermination()


def replay_deliveries(
    archive: ArchivedStage,
    job: Callable[[LandingFolder], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Restore archived files to a landing folder in batches, running ``job`` after each batch."""
    spark = archive.files.sparkSession
    landing_root = create_scratch_folder(spark, "landing")
    for batch_folder in _split_into_batches(archive.files, PATH, num_batches):
        batch_archive = archive.only(
            spark.read.schema(archive.files.schema).parquet(batch_folder)
        )
        job(batch_archive.restore(landing_root)).awaitTermination()


def _split_into_batches(
    df: DataFrame, id_column: str, num_batches: int
) -> Iterator[str]:
    """Hash-partition ``df`` into ``num_batches`` Parquet folders in a single pass and yield their paths."""
    spark = df.sparkSession
    root = f"{create_scratch_folder(spark, 'portions')}/rows"
    batched_df = df.withColumn("portion", pmod(xxhash64(id_column), lit(num_batches)))
    batched_df.write.partitionBy("portion").parquet(root)
    for batch_index in range(num_batches):
        batch_folder = f"{root}/portion={batch_index}"
        Location(spark, batch_folder).make_folder()
        yield batch_folder
