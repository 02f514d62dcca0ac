"""Test that micro-batch replay is idempotent and that the materialized clean view tracks each load's validation status."""

import os
import shutil
from dataclasses import replace
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tapedeck import LOAN_FEED, Warehouse, clean_view
from tapedeck.plans.merge import get_or_create_current_gold
from tapedeck.session import create_small_df, using_setting
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.stage import LINES_SCHEMA
from tapedeck.streaming import files, records
from tapedeck.streaming.replay import replay_table
from tapedeck.streaming.silver import refresh_silver, get_silver_table
from tests.builders import (
    HEADER,
    LandingFileWriter,
    make_bronze_df,
    load,
    make_loan,
    make_loans,
    monthly_file_path,
    collect_sorted,
)
from tests.costs import generate_bronze_df, count_rows_read, collect_stage_metrics


def alert_on_empty_files(arrivals_df, warehouse):
    stage = ArchivedStage(
        arrivals_df, create_small_df(warehouse.spark, [], LINES_SCHEMA)
    )
    return files.alert_on_schema_drift(arrivals_df, stage, warehouse)


def simulate_stop_before_commit(warehouse, target_dir):
    """Copy the warehouse without its checkpoint commit logs, as if its streams had stopped just before committing a batch."""
    shutil.copytree(
        urlparse(warehouse.root).path,
        target_dir,
        ignore=shutil.ignore_patterns("commits"),
    )
    return Warehouse(warehouse.spark, str(target_dir), warehouse.spec)


def test_files_load_exactly_once_despite_old_mtime_and_stream_failure(
    spark, warehouse, tmp_path
):
    writer = LandingFileWriter(spark, tmp_path / "landing")
    writer.send(monthly_file_path(1), make_loans(2))
    writer.send("north/letter.txt", [], header="hello")
    files.ingest_on_arrival(writer.landing, warehouse).awaitTermination()

    restarted = simulate_stop_before_commit(warehouse, tmp_path / "restarted")
    # Simulate a corrupt file: these bytes are not valid gzip.
    writer.send_bytes(monthly_file_path(2), b"not an archive")
    os.utime(writer.folder / monthly_file_path(2), (10**9, 10**9))
    with pytest.raises(StreamingQueryException):
        files.ingest_on_arrival(writer.landing, restarted).awaitTermination()
    writer.send(monthly_file_path(2), make_loans(3))
    files.ingest_on_arrival(writer.landing, restarted).awaitTermination()

    assert collect_sorted(restarted.bronze.read().groupBy("file_name").count()) == [
        (monthly_file_path(1), 2),
        (monthly_file_path(2), 3),
    ]
    assert (
        restarted.bronze.read()
        .select("file_name", "loaded_at")
        .dropna()
        .distinct()
        .count()
        == 2
    )
    assert collect_sorted(restarted.file_results.read(), "file_status") == [
        "LOADED",
        "LOADED",
        "SCHEMA_REJECTED",
    ]


def test_deduplicates_across_restarts_and_emits_original_rows(spark, warehouse):
    payloads = [
        make_loan("A"),
        make_loan("A", testing_note=""),
        make_loan("A", testing_note=None),
        dict.fromkeys(make_loan("A")),
    ]
    bronze_df = make_bronze_df(spark, *(load(f"f{i}", payloads) for i in range(6)))
    replay_table(
        bronze_df,
        "file_name",
        lambda stream_df: records.drop_repeated_records(stream_df, warehouse),
    )
    distinct_rows = collect_sorted(records.get_distinct_records_table(warehouse).read())
    assert len(distinct_rows) == len({row[6:] for row in distinct_rows}) == 4 and set(
        distinct_rows
    ) <= set(collect_sorted(bronze_df))
    assert (
        records.get_distinct_records_table(warehouse).note("drop_repeated_records") > 0
    )


def test_silver_updates_when_loads_are_rejected_or_reaccepted(spark, warehouse):
    january = load("a", make_loans(6))
    february = load("b", [*make_loans(6, 2, first=3), make_loan(None)])
    march = load("c", make_loans(6, 3, first=5))
    batches_and_sources = [
        (january, set()),
        (february[:6], {"a", "b"}),
        (march[:1], set()),
        (march[1:5], {"a", "b", "c"}),
        (march[5:], {"a", "b", "c"}),
        (february[6:], {"a", "c"}),
    ]
    received_rows = []
    for batch_id, (batch, expected_sources) in enumerate(batches_and_sources):
        received_rows += batch
        refresh_silver(warehouse, make_bronze_df(spark, batch), batch_id)
        silver_rows = collect_sorted(get_silver_table(warehouse).read())
        assert silver_rows == collect_sorted(
            clean_view(make_bronze_df(spark, received_rows), LOAN_FEED)
        )
        assert {row[1] for row in silver_rows} == expected_sources


def test_batch_writes_only_changed_silver_rows(spark, warehouse):
    january = load("a", make_loans(41))
    february = load("b", make_loans(41, 2))
    refresh_silver(warehouse, make_bronze_df(spark, january, february[:-1]), 0)
    previous_version = get_silver_table(warehouse).version().number
    refresh_silver(warehouse, make_bronze_df(spark, february[-1:]), 1)
    assert collect_sorted(
        get_silver_table(warehouse).added_since(previous_version), "loan_id"
    ) == ["L40"]
    assert collect_sorted(get_silver_table(warehouse).read(), "file_name") == ["b"] * 41


def test_load_retraction_scans_history_once_excluding_current_batch(spark, warehouse):
    batch_size = 20_000
    first_batch_df = generate_bronze_df(spark, batch_size, loan_id="string(id % 200)")
    # The second batch duplicates the first, but with an invalid row in the load that supplies most silver rows.
    second_batch_df = generate_bronze_df(
        spark,
        batch_size,
        loan_id="string(id % 200)",
        balance="IF(id = 9999, '-1', '1')",
    )
    refresh_silver(warehouse, first_batch_df, 0)
    assert "49" in collect_sorted(get_silver_table(warehouse).read(), "file_name")

    # Expect three scans of the batch (write, count and rank) plus one scan of the earlier rows.
    assert (
        count_rows_read(spark, lambda: refresh_silver(warehouse, second_batch_df, 1))
        < 4.5 * batch_size
    )
    silver_rows = collect_sorted(get_silver_table(warehouse).read())
    assert silver_rows == collect_sorted(
        clean_view(first_batch_df.union(second_batch_df), LOAN_FEED)
    )
    assert len(silver_rows) == 200 and "49" not in {row[1] for row in silver_rows}


def test_small_rejected_load_list_is_not_materialized_per_lookup(spark, tmp_path):
    first_batch_df = generate_bronze_df(spark, 4000, loan_id="string(id % 10)")
    second_batch_df = generate_bronze_df(
        spark, 4000, loan_id="string(id % 10)", balance="IF(id = 999, '-1', '1')"
    )

    def count_rows_written(broadcast_threshold):
        warehouse = Warehouse(spark, str(tmp_path / broadcast_threshold), LOAN_FEED)
        with using_setting(
            spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
        ):
            refresh_silver(warehouse, first_batch_df, 0)
            stages = collect_stage_metrics(
                spark, lambda: refresh_silver(warehouse, second_batch_df, 1)
            )
        return sum(stage.outputRecords() for stage in stages)

    # The lower threshold fits the one rejected load and its ten loans, but not the validation results for all twenty loads.
    assert count_rows_written("512") == count_rows_written("10MB")


@pytest.mark.parametrize("limit", ["10MB", 30])
def test_silver_tracks_load_status_changes_with_null_keys_and_duplicates(
    spark, warehouse, limit
):
    warehouse = Warehouse(spark, warehouse.root, replace(LOAN_FEED, min_rows=3))
    undersized_load = load("a", [make_loan("A"), make_loan("", updated_at=None)])
    rejected_load = load(
        "b",
        [*(make_loan(loan_id, 2) for loan_id in "ABC"), dict.fromkeys(make_loan("A"))],
    )
    null_key_load = [
        (*row[:3], None, *row[4:])
        for row in load("c", [make_loan("B"), make_loan(None)])
    ]
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        for batch_id, batch in enumerate(
            [
                [*undersized_load, *rejected_load[:3], *null_key_load],
                [undersized_load[0], rejected_load[3]],
                [],
            ]
        ):
            refresh_silver(warehouse, make_bronze_df(spark, batch), batch_id)
    sources = collect_sorted(get_silver_table(warehouse).read(), "loan_id", "file_name")
    assert sources == [(None, "c"), ("", "a"), ("A", "a"), ("B", "c")]


def test_schema_drift_alerts_are_emitted_once_per_file(spark, warehouse, tmp_path):
    writer = LandingFileWriter(spark, tmp_path / "landing")
    for path in ("_first.gz", "second"):
        writer.send(path, make_loans(2), header=f"{HEADER}|extra")
        files.watch_headers(writer.landing, warehouse).awaitTermination()
    alerts = collect_sorted(
        files.get_schema_alerts_table(warehouse).read(),
        "relative_path",
        "column_name",
        "alert",
    )
    assert alerts == [("_first.gz", "extra", "ADDED"), ("second", "extra", "ADDED")]
