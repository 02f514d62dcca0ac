"""Test that Python worker memory stays bounded from archive to bronze, regardless of the number of files per task."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from tapedeck import Outcome, ingest
from tapedeck.plans.repack import compact_files
from tapedeck.session import run_concurrently
from tapedeck.sources import landing as landing_source
from tapedeck.sources.folders import Folder
from tests.builders import (
    LandingFileWriter,
    make_archive,
    make_large_archive,
    make_loans,
    make_loans_with_long_notes,
    monthly_file_path,
    collect_sorted,
)


def read_file_batches(folder, paths):
    """Return the Arrow record batches that one task produces when reading the given files in full."""
    splits = pa.RecordBatch.from_pylist(
        [{"relative_path": path, "start": 0, "end": None} for path in paths]
    )
    return list(landing_source._read_splits(f"file:{folder}", False, iter([splits])))


def test_ingestion_keeps_batches_small(spark, warehouse, large_batches):
    assert (
        ingest(make_large_archive(spark).restore(), warehouse).bronze_rows_added == 400
    )
    assert large_batches.value == 0


def test_concurrent_ingestions_keep_batches_small(spark, warehouse, large_batches):
    run_ingest = partial(ingest, make_large_archive(spark).restore(), warehouse)
    assert (
        sum(
            result.bronze_rows_added
            for result in run_concurrently(spark, run_ingest, run_ingest)
        )
        == 400
    )
    assert large_batches.value == 0


def test_recovery_keeps_batches_small(spark, warehouse, large_batches):
    landing = make_large_archive(spark).restore()
    # Simulate a corrupt file: these bytes are not valid gzip.
    Folder(landing.root).write("broken.gz", [b"not an archive"])
    assert ingest(landing, warehouse).outcome is Outcome.OTHER_ERROR
    landing.withdraw("broken.gz")
    assert ingest(landing, warehouse).bronze_rows_added == 400
    assert large_batches.value == 0


@pytest.mark.parametrize("path", ["north/loans.csv", "north/loans.csv.gz"])
def test_concurrent_ingestions_of_long_lines_keep_batches_small(
    spark, warehouse, large_batches, path
):
    records = make_loans_with_long_notes(300)
    run_ingest = partial(
        ingest, make_archive(spark, path, records).restore(), warehouse
    )
    assert (
        sum(
            result.bronze_rows_added
            for result in run_concurrently(spark, run_ingest, run_ingest)
        )
        == 300
    )
    expected_notes = [
        (row_number, record["testing_note"])
        for row_number, record in enumerate(records, 1)
    ]
    assert (
        collect_sorted(warehouse.bronze.read(), "file_row_number", "testing_note")
        == expected_notes
    )
    assert large_batches.value == 0


def test_recovery_with_long_lines_keeps_batches_small(spark, warehouse, large_batches):
    landing = make_archive(
        spark, monthly_file_path(1), make_loans_with_long_notes(300)
    ).restore()
    # Simulate a corrupt file: these bytes are not valid gzip.
    Folder(landing.root).write("broken.gz", [b"not an archive"])
    assert ingest(landing, warehouse).outcome is Outcome.OTHER_ERROR
    landing.withdraw("broken.gz")
    assert ingest(landing, warehouse).bronze_rows_added == 300
    assert large_batches.value == 0


def test_compaction_with_long_lines_keeps_batches_small_and_records_intact(
    spark, warehouse, tmp_path, large_batches
):
    records = make_loans_with_long_notes(300)
    stage = make_archive(spark, monthly_file_path(1), records)
    compacted_df = compact_files(
        stage, warehouse.contract(), str(tmp_path / "repacked"), max_file_bytes=10_000
    )
    assert collect_sorted(compacted_df, "testing_note") == [
        record["testing_note"] for record in records
    ]
    assert large_batches.value == 0


def test_short_lines_are_read_in_small_batches(tmp_path):
    (tmp_path / "loans.csv").write_text("a\n\n" * 250_000)
    batches = read_file_batches(tmp_path, ["loans.csv"])
    lines = pa.Table.from_batches(batches).to_pydict()
    assert lines["line"] == [b"a", b""] * 250_000
    assert lines["line_number"] == list(range(1, 500_001))
    assert lines["file_row_number"] == [i // 2 for i in range(500_000)]
    assert max(batch.nbytes for batch in batches) < 5 * 1024**2


@pytest.fixture
def large_readings(spark, monkeypatch):
    """Return an accumulator that counts the Arrow batches over 5 MB produced by file-reading tasks."""
    large_batch_count = spark.sparkContext.accumulator(0)
    original_read_splits = landing_source._read_splits

    def read_splits_spy(*args):
        for batch in original_read_splits(*args):
            large_batch_count.add(int(batch.nbytes > 5 * 1024**2))
            yield batch

    monkeypatch.setattr(landing_source, "_read_splits", read_splits_spy)
    return large_batch_count


def test_concurrent_ingestions_read_padded_file_in_small_batches(
    spark, warehouse, tmp_path, large_readings
):
    writer = LandingFileWriter(spark, tmp_path / "landing")
    writer.send(
        monthly_file_path(1),
        [line for record in make_loans(10) for line in (record, *[""] * 20_000)],
    )
    run_ingest = partial(ingest, writer.landing, warehouse)
    assert (
        sum(
            result.bronze_rows_added
            for result in run_concurrently(spark, run_ingest, run_ingest)
        )
        == 10
    )
    assert collect_sorted(warehouse.bronze.read(), "file_row_number", "loan_id") == [
        (n + 1, f"L{n}") for n in range(10)
    ]
    assert large_readings.value == 0


def test_unreadable_files_are_reported_in_small_batches(tmp_path):
    paths = [f"{i}.gz" for i in range(1000)]
    for path in paths:
        # Simulate a corrupt file: these bytes are not valid gzip.
        (tmp_path / path).write_bytes(b"not an archive")
    batches = read_file_batches(tmp_path, paths)
    read_errors = pa.Table.from_batches(batches).to_pydict()
    assert read_errors["relative_path"] == paths
    assert all("is not a gzip file" in error for error in read_errors["error"])
    assert max(map(len, batches)) <= 256


@pytest.mark.parametrize(("path", "recursive"), [("north", False), ("", True)])
def test_listing_large_folder_uses_bounded_memory(tmp_path, path, recursive):
    (tmp_path / "north").mkdir()
    for i in range(5000):
        (tmp_path / "north" / f"{i}.csv").touch()
    folder = Folder(f"file:{tmp_path}")
    tracemalloc.start()
    try:
        file_count = sum(info.is_file for _, info in folder.entries(path, recursive))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert file_count == 5000
    assert peak_bytes < 100_000
