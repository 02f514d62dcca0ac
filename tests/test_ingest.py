"""Tests for load policies and failure recovery, including their effect on the metadata and audit tables."""

from threading import Barrier

import pytest

from tapedeck import (
    Gate,
    LoadPolicy,
    Memory,
    OnError,
    Outcome,
    Warehouse,
    ingest,
    run_incremental,
)
from tapedeck.plans import loads
from tapedeck.plans.ingest import ingest_by_delivery
from tapedeck.plans.loads import prepare_load, publish_load
from tapedeck.policy import INCREMENTAL, STANDARD
from tapedeck.queries.ingestion import ingest_load_results, ingest_to_bronze
from tapedeck.reports.runs import summarize_run_outcomes
from tapedeck.session import run_concurrently
from tapedeck.storage.tables import ConcurrentModificationError, Table
from tests.builders import (
    HEADER,
    LandingFileWriter,
    line,
    make_loan,
    make_loans,
    monthly_file_path,
    collect_sorted,
)
from tests.odd_data import write_edge_case_export


@pytest.fixture
def sender(spark, tmp_path):
    return LandingFileWriter(spark, tmp_path / "landing")


class SimulatedCrash(BaseException):
    """Simulate a process crash. Extends BaseException so that error handlers cannot clean up."""


@pytest.mark.parametrize("table_name", ["bronze", "ledger", "file_results"])
def test_recovers_from_crash_before_publish_without_loss_or_duplicates(
    spark, sender, warehouse, monkeypatch, table_name
):
    sender.send(monthly_file_path(1), make_loans(3) * 2)
    original_publish = Table.publish

    def publish_or_crash(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise SimulatedCrash
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Table, "publish", publish_or_crash)
        ingest(sender.landing, warehouse, INCREMENTAL)

    restarted = Warehouse(spark, warehouse.root, warehouse.spec)
    assert not ingest(sender.landing, restarted, INCREMENTAL).outcome.needs_attention
    assert collect_sorted(restarted.bronze.read(), "file_row_number") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    (loaded_at,) = set(collect_sorted(restarted.bronze.read(), "loaded_at"))
    assert collect_sorted(
        restarted.ledger.read(), "load_status", "rows_loaded", "attempted_at"
    ) == [("LOADED", 6, loaded_at)]
    assert restarted.file_results.read().count() == 1
    assert [
        end is None for end in collect_sorted(restarted.audit_runs.read(), "end_time")
    ] == [True, False]


def test_only_one_of_two_conflicting_loads_is_published(sender, warehouse):
    sender.send(monthly_file_path(1), make_loans(3))
    files_df = sender.landing.listing().selectExpr("*", "'slow' AS run_id")
    stale_load = prepare_load(sender.landing, warehouse, STANDARD, files_df, None)
    assert ingest(sender.landing, warehouse).outcome is Outcome.SUCCESS
    with pytest.raises(ConcurrentModificationError):
        publish_load(warehouse, stale_load)
    assert (warehouse.bronze.read().count(), warehouse.ledger.read().count()) == (3, 1)


def test_concurrent_runs_both_complete_and_load_records_exactly_once(
    spark, sender, warehouse, monkeypatch
):
    sender.send(monthly_file_path(1), make_loans(3))
    barrier = Barrier(2, timeout=120)

    def publish_after_barrier(*args):
        barrier.wait()
        publish_load(*args)

    def run_ingest():
        return ingest(
            sender.landing,
            Warehouse(spark, warehouse.root, warehouse.spec),
            INCREMENTAL,
        )

    monkeypatch.setattr(loads, "publish_load", publish_after_barrier)
    results = run_concurrently(spark, run_ingest, run_ingest)
    assert {result.outcome for result in results} == {
        Outcome.SUCCESS,
        Outcome.NO_NEW_FILES,
    }
    completed_runs_df = warehouse.audit_runs.read().filter("end_time IS NOT NULL")
    assert collect_sorted(completed_runs_df, "run_id") == sorted(
        result.run_id for result in results
    )
    assert (
        collect_sorted(warehouse.bronze.read(), "file_row_number"),
        warehouse.ledger.read().count(),
    ) == ([1, 2, 3], 1)


def test_audit_write_failure_returns_error_outcome(sender, warehouse, monkeypatch):
    def raise_disk_full(*args, **kwargs):
        raise OSError("the disk is full")

    sender.send(monthly_file_path(1), make_loans(1))
    monkeypatch.setattr(warehouse.audit_runs, "publish", raise_disk_full)
    assert ingest(sender.landing, warehouse).outcome is Outcome.OTHER_ERROR
    assert warehouse.bronze.version().number == 0


def test_zero_byte_file_is_rejected(sender, warehouse):
    sender.send_bytes(monthly_file_path(1), b"")
    assert ingest(sender.landing, warehouse).outcome is Outcome.ALL_REJECTED
    assert collect_sorted(
        warehouse.file_results.read(), "file_name", "file_status"
    ) == [(monthly_file_path(1), "SCHEMA_REJECTED")]


def test_landing_files_and_archived_lines_load_same_row_counts(spark, tmp_path):
    write_edge_case_export(tmp_path)
    row_counts = collect_sorted(
        ingest_to_bronze(spark, str(tmp_path)).groupBy("file_name").count()
    )
    results_df = ingest_load_results(spark, str(tmp_path)).filter(
        "file_status = 'LOADED'"
    )
    assert (
        row_counts == collect_sorted(results_df, "file_name", "rows_loaded")
        and ("pool5/.sent 10:30.csv", 22) in row_counts
    )


def test_file_is_reloaded_only_when_forced(sender, warehouse):
    sender.send(monthly_file_path(1), make_loans(3))
    runs = [
        ingest(sender.landing, warehouse, LoadPolicy(force=force))
        for force in (False, False, True)
    ]
    assert [(run.skipped_files, run.bronze_rows_added) for run in runs] == [
        (0, 3),
        (1, 0),
        (0, 3),
    ]


@pytest.mark.parametrize(
    ("gate", "loaded"), [(Gate.STANDARD, "swapped.csv"), (Gate.WIDENED, "narrow.csv")]
)
def test_schema_validation_modes_differ_on_column_order_and_precision(
    sender, warehouse, gate, loaded
):
    sender.send(
        "swapped.csv",
        make_loans(1),
        header=HEADER.replace("loan_id|servicer_name", "servicer_name|loan_id"),
    )
    sender.send("narrow.csv", [make_loan("A", balance="1.25")])
    assert (
        ingest(sender.landing, warehouse, LoadPolicy(gate=gate)).outcome
        is Outcome.SUCCESS_WITH_SKIPS
    )
    assert collect_sorted(warehouse.bronze.read(), "file_name") == [loaded]


def test_skipped_records_preserve_row_number_and_raw_line(sender, warehouse):
    sender.send(monthly_file_path(1), [make_loan("A"), "", "too|few", make_loan("B")])
    assert (
        ingest(
            sender.landing, warehouse, LoadPolicy(on_error=OnError.SKIP_RECORD)
        ).outcome
        is Outcome.SUCCESS
    )
    assert collect_sorted(warehouse.bronze.read(), "file_row_number", "loan_id") == [
        (1, "A"),
        (3, "B"),
    ]
    assert collect_sorted(
        warehouse.rejected_lines.read(), "file_row_number", "line_number", "raw_line"
    ) == [(2, 4, "too|few")]
    assert collect_sorted(
        warehouse.ledger.read(), "rows_parsed", "rows_loaded", "errors_seen"
    ) == [(3, 2, 1)]


def test_blocked_pool_loads_after_malformed_file_is_withdrawn(sender, warehouse):
    policy = LoadPolicy(remember=(Memory.RESULTS,), on_error=OnError.STOP_POOL)
    sender.send(monthly_file_path(1), make_loans(1))
    sender.send(monthly_file_path(2), [make_loan("A"), "too|few"])
    sender.send(monthly_file_path(1, "south"), make_loans(1))
    assert ingest(sender.landing, warehouse, policy).outcome is Outcome.LOAD_FAILURE
    assert collect_sorted(warehouse.bronze.read(), "file_name") == [
        monthly_file_path(1, "south")
    ]

    assert ingest(sender.landing, warehouse, policy).loaded_files == 0
    sender.landing.withdraw(monthly_file_path(2))
    assert ingest(sender.landing, warehouse, policy).outcome is Outcome.SUCCESS
    assert collect_sorted(warehouse.bronze.read(), "file_name") == [
        monthly_file_path(1),
        monthly_file_path(1, "south"),
    ]


def test_schema_evolution_adds_optional_columns_to_bronze(sender, warehouse):
    policy = LoadPolicy(remember=(Memory.LEDGER,), gate=Gate.EVOLVING)
    sender.send(
        monthly_file_path(1),
        [f"30|{line(make_loan('A'))}|other"],
        header=f"days_late|{HEADER}|BALANCE",
    )
    ingest(sender.landing, warehouse, policy).raise_for_error()
    sender.send(monthly_file_path(2), [make_loan("B")])
    sender.send(
        monthly_file_path(3),
        [f"again|{line(make_loan('C'))}"],
        header=f"BALANCE|{HEADER}",
    )
    assert ingest(sender.landing, warehouse, policy).loaded_files == 2

    assert collect_sorted(warehouse.expected_columns.read())[9:] == [
        (9, "BALANCE", "TEXT"),
        (10, "days_late", "NUMBER(2, 0)"),
    ]
    assert collect_sorted(
        warehouse.bronze.read(),
        "loan_id",
        "balance",
        *warehouse.contract().stored_names[9:],
    ) == [
        ("A", "123456.78", "other", "30"),
        ("B", "123456.78", None, None),
        ("C", "123456.78", "again", None),
    ]
    clean_run_message, warning_message = collect_sorted(
        warehouse.audit_runs.read(), "exception_messages"
    )
    assert (
        clean_run_message is None
        and "days_late" in warning_message
        and "BALANCE" in warning_message
    )


def test_each_delivery_has_its_own_completed_audit_run(sender, warehouse):
    sender.send(monthly_file_path(1), make_loans(2))
    sender.send(monthly_file_path(1, "south"), [make_loan("A"), "too|few"])
    sender.send(monthly_file_path(1, "west"), [], header="hello")
    runs_df = ingest_by_delivery(sender.landing, warehouse)

    expected_outcomes = [
        ("north", "SUCCESS"),
        ("south", "LOAD_FAILURE"),
        ("west", "ALL_REJECTED"),
    ]
    assert collect_sorted(runs_df, "pool", "outcome") == expected_outcomes
    assert collect_sorted(
        warehouse.audit_runs.read().filter("end_time IS NOT NULL"), "run_id"
    ) == collect_sorted(runs_df, "run_id")
    summary_df = summarize_run_outcomes(warehouse.audit_events.read())
    assert collect_sorted(summary_df, "run_id", "outcome") == collect_sorted(
        runs_df, "run_id", "outcome"
    )
    assert (
        warehouse.ledger.read().join(runs_df, "run_id").count()
        == warehouse.bronze.read().count()
        == 2
    )


def test_corrupt_archive_fails_only_its_own_delivery(sender, warehouse):
    sender.send(monthly_file_path(1), make_loans(2))
    sender.send(monthly_file_path(1, "south"), make_loans(3))
    # Synthetic test data: a truncated gzip file.
    sender.send_bytes(
        monthly_file_path(2, "south"),
        (sender.folder / monthly_file_path(1)).read_bytes()[:-20],
    )
    runs_df = ingest_by_delivery(sender.landing, warehouse)

    assert collect_sorted(runs_df, "pool", "outcome") == [
        ("north", "SUCCESS"),
        ("south", "OTHER_ERROR"),
    ]
    assert (
        collect_sorted(warehouse.bronze.read(), "file_name")
        == [monthly_file_path(1)] * 2
    )
    completed_runs_df = warehouse.audit_runs.read().filter("end_time IS NOT NULL")
    clean_run_message, error_message = collect_sorted(
        completed_runs_df, "exception_messages"
    )
    assert clean_run_message is None and monthly_file_path(2, "south") in error_message


def test_column_limit_rejects_only_offending_file_and_added_columns_stay_optional(
    sender, warehouse, monkeypatch
):
    monkeypatch.setattr("tapedeck.operators.expected.MAX_COLUMNS", 12)
    sender.send(
        monthly_file_path(1),
        [f"{line(make_loan('A'))}|1|2|3|4"],
        header=f"{HEADER}|a|b|c|null",
    )
    sender.send(
        monthly_file_path(2), [f"{line(make_loan('B'))}|kept"], header=f"{HEADER}|null"
    )
    assert (
        ingest(sender.landing, warehouse, LoadPolicy(gate=Gate.EVOLVING)).outcome
        is Outcome.SUCCESS_WITH_SKIPS
    )
    (reason,) = collect_sorted(
        warehouse.file_results.read().filter("file_status = 'SCHEMA_REJECTED'"),
        "first_error",
    )
    assert "beyond 12" in reason

    sender.send(monthly_file_path(3), [make_loan("C")])
    assert run_incremental(sender.landing, warehouse).outcome is Outcome.SUCCESS
    assert collect_sorted(warehouse.gold.read(), "loan_id", "null") == [
        ("B", "kept"),
        ("C", None),
    ]
