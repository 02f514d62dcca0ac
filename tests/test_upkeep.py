"""Test that maintenance and backfill jobs are idempotent and resumable, and avoid unnecessary rewrites."""

import pytest

from tapedeck import LOAN_FEED, LandingFolder, Outcome, ingest
from tapedeck.plans import backfill
from tapedeck.plans.archiving import archive_loaded_files
from tapedeck.queries.gold_sql import GOLD_BACKFILL_REPLAY
from tapedeck.session import using_setting
from tapedeck.sources.dataset import Dataset
from tests.builders import (
    LandingFileWriter,
    make_timestamp,
    load,
    make_loans,
    monthly_file_path,
    collect_sorted,
)
from tests.compare import assert_matches_sql
from tests.costs import generate_bronze_df, count_shuffled_rows
from tests.odd_data import write_edge_case_export


def test_archiving_preserves_file_contents_and_is_idempotent(
    spark, warehouse, tmp_path
):
    writer = LandingFileWriter(spark, tmp_path / "landing")
    archive = LandingFolder(spark, str(tmp_path / "archive"))
    for month in (1, 2):
        writer.send(monthly_file_path(month), make_loans(2))
    ingest(writer.landing, warehouse).raise_for_error()
    original_bytes = (writer.folder / monthly_file_path(1)).read_bytes()
    writer.send(monthly_file_path(2), make_loans(2)[::-1])
    writer.send(monthly_file_path(3), make_loans(2))

    remaining = [
        (monthly_file_path(2), "CONTENT_DIFFERS"),
        (monthly_file_path(3), "NOT_LOADED"),
    ]
    assert collect_sorted(archive_loaded_files(writer.landing, warehouse, archive)) == [
        (monthly_file_path(1), "VERIFIED"),
        *remaining,
    ]
    assert (
        collect_sorted(archive_loaded_files(writer.landing, warehouse, archive))
        == remaining
    )
    assert (
        tmp_path / "archive" / monthly_file_path(1)
    ).read_bytes() == original_bytes and warehouse.bronze.version().number == 1
    with pytest.raises(ValueError, match="outside"):
        archive_loaded_files(
            writer.landing, warehouse, LandingFolder(spark, str(writer.folder / "done"))
        )


def test_interrupted_backfill_resumes_with_same_result(spark, tmp_path, monkeypatch):
    write_edge_case_export(tmp_path)
    warehouse = Dataset(spark, str(tmp_path)).working_copy("bronze")
    original_replay_merges = backfill.replay_merges

    def fail_after_first_pass(*args):
        if warehouse.gold.note("replayed_through"):
            raise OSError("lost the cluster")
        return original_replay_merges(*args)

    with monkeypatch.context() as patched:
        patched.setattr(backfill, "replay_merges", fail_after_first_pass)
        failed_run = backfill.backfill_gold(warehouse, months_per_pass=5)
    resumed_run = backfill.backfill_gold(warehouse)

    assert (failed_run.outcome, resumed_run.outcome) == (
        Outcome.OTHER_ERROR,
        Outcome.SUCCESS,
    )
    assert failed_run.gold_rows_inserted and resumed_run.gold_rows_inserted
    assert_matches_sql(warehouse.gold.read(), str(tmp_path), GOLD_BACKFILL_REPLAY)
    assert warehouse.audit_events.read().filter("step_name = 'MERGE'").count() == 12


def test_replay_rejects_more_months_than_fit_in_a_long(warehouse):
    with pytest.raises(ValueError):
        backfill.replay_merges(
            warehouse.bronze.read(),
            warehouse.spec,
            [f"{year}-01" for year in range(1900, 2000)],
        )


def test_replay_shuffles_bronze_once_when_loads_exceed_broadcast_threshold(spark):
    bronze_df = generate_bronze_df(
        spark,
        30_000,
        loaded_at="IF(id % 200 < 100, timestamp'2025-05-15', timestamp'2025-06-15')",
        loan_id="IF(id % 10 = 0, 'hot', string(id % 9950))",
        balance="IF(id % 3000 IN (0, 399), '-1', '1')",
    )

    def run_replay():
        return collect_sorted(
            backfill.replay_merges(bronze_df, LOAN_FEED, ["2025-05", "2025-06"])
        )

    def check_replay():
        assert run_replay() == broadcast_result

    broadcast_result = run_replay()
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1024):
        assert 0 < count_shuffled_rows(spark, check_replay) < 30_000
