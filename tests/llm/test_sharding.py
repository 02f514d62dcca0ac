"""Tests that shards are balanced, follow the hash ring, and have few rows reassigned when a shard is added."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tapedeck.llm import queries
from tapedeck.llm.sharding import HashRing, assign_shards, write_shards
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    frame,
    make_edge_case_documents,
    add_conflicting_columns,
)


def loads(sharded_df, n_shards):
    """Assert that each shard's slots are contiguous, then return the row count per shard."""
    assignments = collect_sorted(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    return [counts[shard] for shard in range(n_shards)]


def test_rows_skip_only_shards_at_capacity(spark):
    ring = HashRing(7, 4)
    sharded_df = assign_shards(
        spark.range(1000).toDF("doc_id"), 7, virtual_nodes=4, slack=0.05
    )
    counts = loads(sharded_df, 7)
    skipped_shards = Counter()
    for position, shard in collect_sorted(
        sharded_df.select(xxhash64("doc_id").alias("position"), "shard")
    ):
        node = np.searchsorted(ring.positions, position)
        clockwise_shards = ring.owners[node:] + ring.owners[:node]
        skipped_shards.update(clockwise_shards[: clockwise_shards.index(shard)])
    assert (
        max(counts) == 150
        and skipped_shards
        and all(counts[shard] == 150 for shard in skipped_shards)
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.07), (0.25, 0.03)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    df = spark.range(40_000).toDF("doc_id")
    before, after = (
        set(collect_sorted(assign_shards(df, n, slack=slack), "doc_id", "shard"))
        for n in (40, 41)
    )
    assert 0.015 < len(after - before) / 40_000 < most_moved


def test_hot_key_assignment_is_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3001).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS doc_id")
    sharded_df = assign_shards(df, 10)
    assert loads(sharded_df, 10) == [301] + [300] * 9
    assert collect_sorted(sharded_df) == collect_sorted(
        assign_shards(df.repartition(3), 10)
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    sharded_df = assign_shards(
        add_conflicting_columns(
            frame(spark, make_edge_case_documents()), "shard", "slot"
        ),
        40,
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert sorted(loads(sharded_df, 40)) == [0] * 20 + [1] * 20


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(75).toDF("doc_id"), 3),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        slots = [
            pq.read_table(file, partitioning=None)["slot"].to_pylist() for file in files
        ]
        assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_empty_input(spark):
    assert assign_shards(frame(spark, []), 3).collect() == []


def test_ring_shards_query(spark, small_folder, small_corpus):
    sharded_df = queries.ring_shards(spark, small_folder)
    assert np.ptp(loads(sharded_df, 40)) <= 1
    assert collect_sorted(sharded_df, "doc_id", "size") == [
        (doc_id, len(text.encode()) + 16) for doc_id, text in small_corpus
    ]
