import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession

from tapedeck import LOAN_FEED, Warehouse, build_session
from tapedeck.loans import LOAN_FILE_COLUMNS
from tapedeck.session import using_setting

pytest.register_assert_rewrite("tests.compare")

# Tests run thousands of tiny stages, so the JVM is tuned for fast startup rather than peak throughput.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xms4g"
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code path used for large data."""
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def large_batches(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[Accumulator]:
    """Count Arrow batches over 2 MB sent to Python workers, using a single shuffle partition."""
    large_batch_count = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def count_if_large(batch):
        large_batch_count.add(int(batch.nbytes > 2 * 1024**2))
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_if_large, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    with using_setting(spark, "spark.sql.shuffle.partitions", 1):
        yield large_batch_count


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), LOAN_FEED)
    empty_warehouse.expect(LOAN_FILE_COLUMNS)
    return empty_warehouse
