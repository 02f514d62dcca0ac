"""Test that table writes are atomic and that scratch storage is shared and cleaned up."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tapedeck.session import run_concurrently
from tapedeck.storage.files import Location
from tapedeck.storage.scratch import scratch_scope, get_checkpoint_dir, store
from tapedeck.storage.tables import KeyedTable, Table, open_table
from tests.builders import collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint")


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().count() == 0


def test_earlier_versions_stay_readable(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    assert collect_sorted(table.added_since(1)) == [2]
    table.replace(table.read().filter("id > 0"))
    assert [collect_sorted(table.read(version)) for version in (1, 2, 3)] == [
        [0, 1],
        [0, 1, 2],
        [1, 2],
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2), {"step": 1})
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('halfway'), id) AS id"
            ),
            {"step": 2},
        )
    assert (collect_sorted(table.read()), table.note("step")) == ([0, 1], 1)


def test_new_columns_are_null_in_existing_rows(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'new' AS extra", "id"))
    assert collect_sorted(table.read()) == [(0, None), (1, "new")]


def test_external_data_is_never_modified(spark, table, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    table.adopt(source_path)
    table.replace(table.read().filter("id = 1"))
    assert (
        collect_sorted(table.read()),
        collect_sorted(spark.read.parquet(source_path)),
    ) == ([1], [0, 1, 2])


def test_table_can_be_moved(spark, table, tmp_path):
    table.append(spark.range(2))
    assert collect_sorted(
        open_table(spark, str(Path(table.path).rename(tmp_path / "moved"))).read()
    ) == [0, 1]


def test_upserts_overwrite_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"])
    expected = {}
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 3).selectExpr(
                "nullif(id, 3) AS id", f"{batch_id} AS turn"
            )
        )
        expected |= {
            None if key == 3 else key: batch_id for key in range(batch_id, batch_id + 3)
        }
        actual = collect_sorted(open_table(spark, table.path).read())
        assert len(actual) == len(expected) and dict(actual) == expected
        assert len(table.version().parts) <= 3


def test_deleted_keys_stay_deleted_after_minor_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "'old' AS value"))
    (base_part,) = table.version().parts
    table.upsert(
        spark.sql("SELECT 0L AS id, 'new' AS value"),
        deleted=spark.range(1, 3, numPartitions=1),
    )
    table.upsert(spark.sql("SELECT 2L AS id, 'back' AS value"))
    assert table.version().parts[0] == base_part and len(table.version().parts) == 2
    assert collect_sorted(table.read().filter("id < 4")) == [
        (0, "new"),
        (2, "back"),
        (3, "old"),
    ]


def test_concurrent_appends_all_commit_and_small_parts_are_compacted(
    spark, table, monkeypatch
):
    parts = [table.write(spark.range(n, n + 1, numPartitions=1)).path for n in range(8)]
    run_concurrently(
        spark,
        *(
            partial(Table(spark, table.path, "id bigint").publish, [part])
            for part in parts
        ),
    )
    assert table.version().number == 8
    monkeypatch.setattr(Table, "MAX_PARTS", 7)
    table.fold()
    assert len(table.version().parts) == 4 and collect_sorted(table.read()) == list(
        range(8)
    )


def test_latest_version_lookup_cost_does_not_grow_with_history(table, monkeypatch):
    for _ in range(100):
        table.publish()
    table.version()
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    assert table.version().number == 100 and len(exists_calls) == 1


def test_store_collects_metrics_and_cleans_up_on_scope_exit(spark):
    with scratch_scope():
        materialized = store(
            spark.range(10).selectExpr("id", "repeat('é', 50) AS text"), top=F.max("id")
        )
        scratch_dir = Path(urlparse(materialized.path).path)
        assert scratch_dir.is_dir() and scratch_dir.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
        assert (
            materialized.row_count,
            materialized.byte_count,
            materialized.metrics,
        ) == (10, 10 * (24 + 100), {"top": 9})
    assert not scratch_dir.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        sparkContext=fake_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(fake_spark) == "hdfs:///shared"
    fake_spark.conf.clear()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
